"""Page-level operators: parse once, pick the page version that counts, type the product fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import prices as P
from shoplens.functions.dates import resolve_head_date
from shoplens.functions.keys import product_path_keys
from shoplens.operators.extract import extract_products, parse_review_pages

REVIEW_PAGE_KEY = ["crawl_date", "goods_id", "review_type", "page_num"]


def with_html_digest(pages: DataFrame) -> DataFrame:
    """Add html length and MD5 so later steps can compare page versions without carrying the html."""
    return pages.withColumn("html_len", F.length("html")).withColumn("html_md5", F.md5("html"))


def _version_order():
    return [F.col("fetched_at").desc(), F.col("html_len").desc(), F.col("html_md5").desc()]


def typed_product_fields(parsed: DataFrame) -> DataFrame:
    """Add typed product values (prices, counts, engagement, categories, brand) and label checks."""
    a = F.col("attributes")
    views_text = P.attr_value(a, P.LABEL_VIEWS, 0)
    sales_text = P.attr_value(a, P.LABEL_SALES, 0)
    likes_text = P.attr_value(a, P.LABEL_LIKES, 0)
    rating_text = P.attr_value(a, P.LABEL_REVIEWS, 0)
    count_text = P.attr_value(a, P.LABEL_REVIEWS, 1)
    return parsed.select(
        "*",
        P.normalize_price(F.col("regular_price_text")).alias("regular_price"),
        P.normalize_price(F.col("sale_price_text")).alias("sale_price"),
        F.get(F.col("categories"), 0).alias("category"),
        F.get(F.col("categories"), 1).alias("sub_category"),
        P.attr_value(a, P.LABEL_BRAND, 1).alias("brand"),
        P.expand_count(views_text).alias("views_in_recent_month"),
        P.expand_count(sales_text).alias("sales_in_recent_year"),
        P.parse_likes(likes_text).alias("likes"),
        P.parse_star_rating(rating_text).alias("star_rating"),
        P.parse_review_count(count_text).alias("reviews"),
    ).withColumn(
        "bad_count",
        (P.has_label(a, P.LABEL_VIEWS) & F.col("views_in_recent_month").isNull())
        | (P.has_label(a, P.LABEL_SALES) & F.col("sales_in_recent_year").isNull())
        | (P.has_label(a, P.LABEL_LIKES) & F.col("likes").isNull())
        | (P.has_label(a, P.LABEL_REVIEWS) & F.col("reviews").isNull()),
    ).withColumn(
        "bad_rating", P.has_label(a, P.LABEL_REVIEWS) & F.col("star_rating").isNull())


def parsed_product_pages(product_pages: DataFrame, selectors: dict[str, str] | None = None) -> DataFrame:
    """Every product page row parsed and typed; html replaced by its length and digest."""
    return typed_product_fields(extract_products(with_html_digest(product_pages), selectors))


def mark_counting_product_pages(parsed: DataFrame) -> DataFrame:
    """Distinct page rows with ``counting``: per path, the rendered row fetched last (then larger html).

    Exact repeats are dropped by digest; the per-path window only ever holds the few
    fetches of one page, so it cannot skew.
    """
    distinct = parsed.dropDuplicates(["crawl_date", "goods_id", "path", "fetched_at", "html_md5"])
    # One fetch filed under several days counts for the day in its path, else for the latest.
    own_day = F.coalesce(F.col("crawl_date") == product_path_keys(F.col("path"))["crawl_date"], F.lit(False))
    w = Window.partitionBy("path", "rendered").orderBy(*_version_order(), own_day.desc(), F.col("crawl_date").desc(),
                                                       F.col("goods_id").desc())
    ranked = distinct.withColumn("_rank", F.row_number().over(w))
    return (ranked.withColumn("counting", F.col("rendered") & (F.col("_rank") == 1))
            .drop("_rank"))


def parsed_review_pages(review_pages: DataFrame) -> DataFrame:
    """Every review page row parsed: head text and date, no-reviews marker, review items."""
    parsed = parse_review_pages(with_html_digest(review_pages))
    return parsed.withColumn("head_date", resolve_head_date(F.col("head_text"), F.col("crawl_date")))


def counting_review_pages(parsed: DataFrame) -> DataFrame:
    """One row per review page key: the version fetched last, ties to the larger html."""
    w = Window.partitionBy(*REVIEW_PAGE_KEY).orderBy(*_version_order())
    return parsed.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
