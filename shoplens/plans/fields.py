"""Field-level views of the fetched pages: what each page says, before any loading rule.

These jobs expose one step of the load at a time (extraction, typing, keys,
dates, ids) over whole page tables, for auditing markup changes and for
checking each rule on real pages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions import prices as P
from shoplens.functions.dates import load_time, resolve_head_date
from shoplens.functions.keys import product_path_keys, review_id, review_path_keys, snapshot_id
from shoplens.functions.html import BLOCKS, SELECTORS
from shoplens.operators.extract import (count_selector_matches, explode_reviews, extract_links, extract_products,
                                        parse_review_pages)
from shoplens.operators.pages import typed_product_fields, with_html_digest
from shoplens.schemas import REVIEW_TYPES
from shoplens.sources.tables import Tables

PAGE_COPY = ["crawl_date", "goods_id", "review_type", "page_num", "fetched_at"]
CATEGORY_IDS = [f"{i:03d}" for i in range(1, 22)]
DEFAULT_URL_TEMPLATES = {
    "listing": "https://shop.example.com/categories/{category_id}",
    "product": "https://shop.example.com/goods/{goods_id}",
    "review": "https://shop.example.com/goods/{goods_id}/reviews/{review_type}?page={page_num}",
}


def extract_product_fields(product_pages: DataFrame) -> DataFrame:
    """Raw fields of every product page row: rendered flag, name, image, price texts, breadcrumbs, attribute map."""
    return extract_products(product_pages).select(
        "crawl_date", "goods_id", "path", "fetched_at", "rendered", "name", "main_thumbnail_url",
        "regular_price_text", "sale_price_text", "categories", "attributes")


def build_attribute_map(product_pages: DataFrame) -> DataFrame:
    """Label-to-values map of each product page's attribute list (last repeat wins) and the brand read from it."""
    return (extract_products(product_pages)
            .select("path", "fetched_at", "attributes", P.attr_value(F.col("attributes"), P.LABEL_BRAND, 1)
                    .alias("brand")))


def split_category_path(product_pages: DataFrame) -> DataFrame:
    """Category (breadcrumb 0) and sub-category (breadcrumb 1) of each product page."""
    return (extract_products(product_pages)
            .select("path", "fetched_at", F.get(F.col("categories"), 0).alias("category"),
                    F.get(F.col("categories"), 1).alias("sub_category")))


def _typed(product_pages: DataFrame) -> DataFrame:
    return typed_product_fields(extract_products(product_pages))


def normalize_prices(product_pages: DataFrame) -> DataFrame:
    """Regular and sale price of each product page in whole won; a sale range gives its upper end."""
    return _typed(product_pages).select("path", "fetched_at", "regular_price", "sale_price")


def expand_counts(product_pages: DataFrame) -> DataFrame:
    """Monthly views and yearly sales of each product page as exact integers from texts like '1.2만 회 이상'."""
    return _typed(product_pages).select("path", "fetched_at", "views_in_recent_month", "sales_in_recent_year")


def normalize_engagement(product_pages: DataFrame) -> DataFrame:
    """Likes, star rating (one decimal, half up) and review count of each product page."""
    return _typed(product_pages).select("path", "fetched_at", "likes", "star_rating", "reviews")


def extract_reviews(review_pages: DataFrame) -> DataFrame:
    """One row per review on every review page: position, date text, cleaned text and photo address."""
    parsed = parse_review_pages(review_pages)
    return explode_reviews(parsed.where(~F.col("empty")), PAGE_COPY)


def clean_review_text(review_pages: DataFrame) -> DataFrame:
    """Stored text of every review: lines joined by line feeds, ends trimmed, long whitespace runs collapsed."""
    return extract_reviews(review_pages).select(*PAGE_COPY, "position", "content")


def resolve_photo_urls(review_pages: DataFrame) -> DataFrame:
    """Absolute address of every review's first photo, NULL when it has none."""
    return extract_reviews(review_pages).select(*PAGE_COPY, "position", "photo_url")


def resolve_review_dates(review_pages: DataFrame) -> DataFrame:
    """Head date of every review page, absolute or relative to its crawl day, as a calendar date."""
    return (parse_review_pages(review_pages)
            .select(*PAGE_COPY, "head_text",
                    resolve_head_date(F.col("head_text"), F.col("crawl_date")).alias("head_date")))


def extract_product_links(listing_pages: DataFrame) -> DataFrame:
    """Product links of every listing page in page order, with the product id each names."""
    return extract_links(listing_pages).select("crawl_date", "category_id", "page_num", "position", "href",
                                               "goods_id")


def stamp_load_time(product_pages: DataFrame, clock: str | None = None) -> DataFrame:
    """Load time of every product page as shop wall-clock time (UTC+9), and its partition date."""
    created = load_time(F.col("crawl_date"), clock)
    return product_pages.select("path", "fetched_at", created.alias("created_at"),
                                F.to_date(created).alias("load_date"))


def derive_page_keys(product_pages: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Crawl day, product, review type and page number parsed from every archived page path."""
    pk = product_path_keys(F.col("path"))
    rk = review_path_keys(F.col("path"))
    products = product_pages.select(F.lit("product").alias("source"), "path", "fetched_at",
                                    pk["crawl_date"].alias("crawl_date"), pk["goods_id"].alias("goods_id"),
                                    F.lit(None).cast("string").alias("review_type"),
                                    F.lit(None).cast("int").alias("page_num"))
    reviews = review_pages.select(F.lit("review").alias("source"), "path", "fetched_at",
                                  rk["crawl_date"].alias("crawl_date"), rk["goods_id"].alias("goods_id"),
                                  rk["review_type"].alias("review_type"), rk["page_num"].alias("page_num"))
    return products.unionByName(reviews)


def assign_review_ids(reviews: DataFrame) -> DataFrame:
    """The 60-bit id of every stored review text, derived from the text alone."""
    return reviews.select("review_id", "goods_id", review_id(F.col("content")).alias("new_id"))


def assign_snapshot_ids(product_pages: DataFrame) -> DataFrame:
    """One stable snapshot id per product and crawl day, the same in every run."""
    return (product_pages.where(F.col("goods_id").isNotNull()).select("goods_id", "crawl_date").distinct()
            .withColumn("mutable_goods_info_id", snapshot_id(F.col("goods_id"), F.col("crawl_date"))))


def _fill(template: str) -> F.Column:
    """A URL template such as '.../goods/{goods_id}' as a column expression."""
    parts, rest = [], template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        if head:
            parts.append(F.lit(head))
        parts.append(F.col(name).cast("string"))
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def build_page_requests(listing_pages: DataFrame, pages_per_listing: int = 3,
                        url_templates: dict[str, str] | None = None) -> DataFrame:
    """Pages to fetch per crawl day: all category listings, linked products, bounded review pages."""
    tpl = {**DEFAULT_URL_TEMPLATES, **(url_templates or {})}
    days = listing_pages.select("crawl_date").distinct()
    listing = days.withColumn("category_id", F.explode(F.array(*[F.lit(c) for c in CATEGORY_IDS])))
    listing = listing.select("crawl_date", F.lit("listing").alias("kind"), "category_id",
                             F.lit(None).cast("bigint").alias("goods_id"), F.lit(None).cast("string").alias("review_type"),
                             F.lit(None).cast("int").alias("page_num"))
    linked = (extract_links(listing_pages).where(F.col("goods_id").isNotNull())
              .select("crawl_date", "goods_id").distinct())
    product = linked.select("crawl_date", F.lit("product").alias("kind"), F.lit(None).cast("string").alias("category_id"),
                            "goods_id", F.lit(None).cast("string").alias("review_type"),
                            F.lit(None).cast("int").alias("page_num"))
    review = (linked.withColumn("review_type", F.explode(F.array(*[F.lit(t) for t in REVIEW_TYPES])))
              .withColumn("page_num", F.explode(F.sequence(F.lit(1), F.lit(pages_per_listing))))
              .select("crawl_date", F.lit("review").alias("kind"), F.lit(None).cast("string").alias("category_id"),
                      "goods_id", "review_type", F.col("page_num").cast("int").alias("page_num")))
    out = listing.unionByName(product).unionByName(review)
    url = (F.when(F.col("kind") == "listing", _fill(tpl["listing"]))
           .when(F.col("kind") == "product", _fill(tpl["product"]))
           .otherwise(_fill(tpl["review"])))
    return out.withColumn("url", url)


def listing_positions(listing_pages: DataFrame) -> DataFrame:
    """Per crawl day and product: link count, listing pages holding it and best position."""
    return (extract_links(listing_pages).where(F.col("goods_id").isNotNull())
            .groupBy("crawl_date", "goods_id")
            .agg(F.count(F.lit(1)).alias("appearances"),
                 F.countDistinct("category_id", "page_num").alias("listing_pages"),
                 F.min("position").alias("best_position")))


def listing_rank_changes(listing_pages: DataFrame) -> DataFrame:
    """Per product and crawl day: its best listing position and the change since its previous crawl day.

    A negative change means the product moved up the listings, a sign of promotion.
    Per-product windows hold one row per crawl day, so they stay small.
    """
    best = listing_positions(listing_pages).select("goods_id", "crawl_date", "best_position")
    w = Window.partitionBy("goods_id").orderBy("crawl_date")
    prev_pos, prev_day = F.lag("best_position").over(w), F.lag("crawl_date").over(w)
    return best.select("goods_id", "crawl_date", "best_position",
                       prev_day.alias("previous_date"), (F.col("best_position") - prev_pos).alias("position_change"))


def assortment_churn(listing_pages: DataFrame) -> DataFrame:
    """Per category and crawl day: products listed, newly listed and no longer listed since the
    category's previous crawl day (on its first crawl day every listed product counts as new).

    Days are those on which the category's listing was fetched, linked or not; the per-category
    window holds one row per crawl day, and the comparisons are joins on (category, day, product).
    """
    listed = (extract_links(listing_pages).where(F.col("goods_id").isNotNull())
              .select("category_id", "crawl_date", "goods_id").distinct())
    w = Window.partitionBy("category_id").orderBy("crawl_date")
    days = (listing_pages.select("category_id", "crawl_date").distinct()
            .withColumn("prev_date", F.lag("crawl_date").over(w)))
    prev = listed.select("category_id", F.col("crawl_date").alias("prev_date"), "goods_id")
    today = listed.join(days, ["category_id", "crawl_date"])
    new = (today.join(prev, ["category_id", "prev_date", "goods_id"], "left_anti")
           .groupBy("category_id", "crawl_date").agg(F.count(F.lit(1)).alias("new_products")))
    gone = (prev.join(days.where(F.col("prev_date").isNotNull()), ["category_id", "prev_date"])
            .join(listed, ["category_id", "crawl_date", "goods_id"], "left_anti")
            .groupBy("category_id", "crawl_date").agg(F.count(F.lit(1)).alias("dropped_products")))
    counts = today.groupBy("category_id", "crawl_date").agg(F.count(F.lit(1)).alias("listed_products"))
    return (days.join(counts, ["category_id", "crawl_date"], "left").join(new, ["category_id", "crawl_date"], "left")
            .join(gone, ["category_id", "crawl_date"], "left")
            .select("category_id", "crawl_date", "prev_date",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("listed_products", "new_products", "dropped_products")]))


def crawl_coverage(listing_pages: DataFrame, product_pages: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Per crawl day: listings, linked products, product and review pages reached, rendered or not."""
    links = extract_links(listing_pages).where(F.col("goods_id").isNotNull())
    lp = listing_pages.groupBy("crawl_date").agg(F.countDistinct("category_id", "page_num").alias("listing_pages"))
    linked = links.groupBy("crawl_date").agg(F.countDistinct("goods_id").alias("linked_products"))
    parsed = extract_products(product_pages).select("crawl_date", "goods_id", "path", "rendered")
    pp = parsed.groupBy("crawl_date").agg(
        F.countDistinct("path").alias("product_pages"),
        F.countDistinct(F.when(F.col("rendered"), F.col("path"))).alias("rendered_product_pages"))
    rendered_ids = parsed.where(F.col("rendered") & F.col("goods_id").isNotNull()).select(
        "crawl_date", "goods_id").distinct()
    crawled = (links.select("crawl_date", "goods_id").distinct().join(rendered_ids, ["crawl_date", "goods_id"])
               .groupBy("crawl_date").agg(F.count(F.lit(1)).alias("crawled_linked")))
    rp = review_pages.groupBy("crawl_date").agg(
        F.countDistinct("goods_id", "review_type", "page_num").alias("review_pages"),
        F.countDistinct("goods_id", "review_type").alias("review_listings"))
    out = lp
    for part in (linked, pp, crawled, rp):
        out = out.join(part, "crawl_date", "full_outer")
    counts = ["listing_pages", "linked_products", "product_pages", "rendered_product_pages", "crawled_linked",
              "review_pages", "review_listings"]
    return out.select("crawl_date", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def selector_match_rates(pages: dict[str, DataFrame], profile: dict[str, dict[str, str]] = SELECTORS) -> DataFrame:
    """Per crawl day, kind of page and selector: distinct pages, those with a match, and elements matched.

    ``pages`` and ``profile`` are by kind; the profile is one that extraction takes, field by field.  A selector whose share
    of matched pages drops from one day to the next points to a change of the shop's markup.
    """
    def rates(kind: str, rows: DataFrame) -> DataFrame:
        selectors = list(dict.fromkeys(s for field, s in profile[kind].items() if field not in BLOCKS))
        counted = count_selector_matches(with_html_digest(rows), selectors)
        # Repeated rows count once; their html is compared by digest.
        distinct = counted.dropDuplicates([c for c in counted.columns if c != "matches"])
        named = F.arrays_zip(F.array(*map(F.lit, selectors)).alias("selector"), F.col("matches").alias("n"))
        return (distinct.select("crawl_date", F.inline(named).alias("selector", "n")).groupBy("crawl_date", "selector")
                .agg(F.count(F.lit(1)).alias("pages"), F.count_if(F.col("n") > 0).alias("matched_pages"),
                     F.sum("n").alias("elements"))
                .select("crawl_date", F.lit(kind).alias("kind"), "selector", "pages", "matched_pages", "elements"))

    return reduce(DataFrame.unionByName, [rates(kind, rows) for kind, rows in pages.items()])


# ---- runners -------------------------------------------------------------------

def run_selector_match_rates(spark, root):
    t = Tables(spark, root)
    return selector_match_rates({"listing": t.listing_pages, "product": t.product_pages, "review": t.review_pages})


def run_extract_products(spark, root):
    return extract_product_fields(Tables(spark, root).product_pages)


def run_build_attribute_map(spark, root):
    return build_attribute_map(Tables(spark, root).product_pages)


def run_split_category_path(spark, root):
    return split_category_path(Tables(spark, root).product_pages)


def run_normalize_prices(spark, root):
    return normalize_prices(Tables(spark, root).product_pages)


def run_expand_counts(spark, root):
    return expand_counts(Tables(spark, root).product_pages)


def run_normalize_engagement(spark, root):
    return normalize_engagement(Tables(spark, root).product_pages)


def run_extract_reviews(spark, root):
    return extract_reviews(Tables(spark, root).review_pages)


def run_clean_review_text(spark, root):
    return clean_review_text(Tables(spark, root).review_pages)


def run_resolve_photo_urls(spark, root):
    return resolve_photo_urls(Tables(spark, root).review_pages)


def run_resolve_review_dates(spark, root):
    return resolve_review_dates(Tables(spark, root).review_pages)


def run_extract_product_links(spark, root):
    return extract_product_links(Tables(spark, root).listing_pages)


def run_stamp_load_time(spark, root):
    return stamp_load_time(Tables(spark, root).product_pages)


def run_derive_page_keys(spark, root):
    t = Tables(spark, root)
    return derive_page_keys(t.product_pages, t.review_pages)


def run_assign_review_ids(spark, root):
    return assign_review_ids(Tables(spark, root).reviews)


def run_assign_snapshot_ids(spark, root):
    return assign_snapshot_ids(Tables(spark, root).product_pages)


def run_build_page_requests(spark, root):
    return build_page_requests(Tables(spark, root).listing_pages)


def run_listing_positions(spark, root):
    return listing_positions(Tables(spark, root).listing_pages)


def run_listing_rank_changes(spark, root):
    return listing_rank_changes(Tables(spark, root).listing_pages)


def run_assortment_churn(spark, root):
    return assortment_churn(Tables(spark, root).listing_pages)


def run_crawl_coverage(spark, root):
    t = Tables(spark, root)
    return crawl_coverage(t.listing_pages, t.product_pages, t.review_pages)
