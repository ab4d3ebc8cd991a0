"""Declared schemas of the page tables and the warehouse tables.

Integers are BIGINT (counts outgrow 32 bits), page numbers and price bands INT,
timestamps are UTC+9 wall-clock times without a zone (TIMESTAMP_NTZ).
"""

from pyspark.sql import types as T

LISTING_PAGES = T.StructType([
    T.StructField("crawl_date", T.DateType()),
    T.StructField("category_id", T.StringType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

PRODUCT_PAGES = T.StructType([
    T.StructField("crawl_date", T.DateType()),
    T.StructField("goods_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

REVIEW_PAGES = T.StructType([
    T.StructField("crawl_date", T.DateType()),
    T.StructField("goods_id", T.LongType()),
    T.StructField("review_type", T.StringType()),
    T.StructField("page_num", T.IntegerType()),
    T.StructField("path", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

PRODUCTS = T.StructType([
    T.StructField("goods_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("main_thumbnail_url", T.StringType()),
    T.StructField("regular_price", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("sub_category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SNAPSHOTS = T.StructType([
    T.StructField("mutable_goods_info_id", T.StringType()),
    T.StructField("goods_id", T.LongType()),
    T.StructField("sale_price", T.LongType()),
    T.StructField("views_in_recent_month", T.LongType()),
    T.StructField("sales_in_recent_year", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("star_rating", T.DecimalType(2, 1)),
    T.StructField("reviews", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("goods_id", T.LongType()),
    T.StructField("content", T.StringType()),
    T.StructField("main_thumbnail_url", T.StringType()),
    T.StructField("likes", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

REVIEW_CURSORS = T.StructType([
    T.StructField("goods_id", T.LongType()),
    T.StructField("style", T.DateType()),
    T.StructField("photo", T.DateType()),
    T.StructField("goods", T.DateType()),
])

PRICE_BAND_SALES = T.StructType([
    T.StructField("goods_id", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("sales", T.LongType()),
    T.StructField("price_range", T.IntegerType()),
])

WORD_COUNTS = T.StructType([
    T.StructField("goods_id", T.LongType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])

TABLES = {
    "listing_pages": LISTING_PAGES,
    "product_pages": PRODUCT_PAGES,
    "review_pages": REVIEW_PAGES,
    "products": PRODUCTS,
    "snapshots": SNAPSHOTS,
    "reviews": REVIEWS,
    "review_cursors": REVIEW_CURSORS,
    "band_sales_prior": PRICE_BAND_SALES,
    "word_counts_prior": WORD_COUNTS,
}

REVIEW_TYPES = ("style", "photo", "goods")
