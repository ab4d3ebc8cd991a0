"""Reports over products, snapshots and reviews: current state, trends and data-quality audits.

Per-product histories (snapshots) grow with calendar days, not with traffic, so
windows partitioned by product stay small; per-product review sets can be huge
(one best seller holds a tenth of all reviews), so review reports use map-side
combined aggregates or salted top-k instead of per-product windows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.prices import price_band
from shoplens.functions.text import unicode_strip
from shoplens.operators.dedupe import latest_per_key, top_k_per_group
from shoplens.operators.quality import enforce_foreign_key
from shoplens.operators.words import count_per_product
from shoplens.session import fresh_dir, stored
from shoplens.sources.tables import Tables

SNAPSHOT_VALUES = ["sale_price", "views_in_recent_month", "sales_in_recent_year", "likes", "star_rating", "reviews"]


def dedupe_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per product and load day: the latest reload, ties to the greatest id.

    Rows without a product are kept unchanged.
    """
    cols = snapshots.columns
    keyed = snapshots.where(F.col("goods_id").isNotNull()).withColumn("_day", F.to_date("created_at"))
    kept = latest_per_key(keyed, ["goods_id", "_day"], ["created_at", "mutable_goods_info_id"]).select(*cols)
    return kept.unionByName(snapshots.where(F.col("goods_id").isNull()))


def latest_product_state(products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Every stored product with the values of its latest snapshot (NULL when it has none)."""
    latest = latest_per_key(snapshots.where(F.col("goods_id").isNotNull())
                            .select("goods_id", "created_at", "mutable_goods_info_id", *SNAPSHOT_VALUES),
                            ["goods_id"], ["created_at", "mutable_goods_info_id"])
    return (products.select("goods_id", "name", "brand", "category", "regular_price")
            .join(latest, "goods_id", "left")
            .select("goods_id", "name", "brand", "category", "regular_price", *SNAPSHOT_VALUES,
                    F.col("created_at").alias("snapshot_at")))


def stale_products(products: DataFrame, snapshots: DataFrame, window_days: int = 30) -> DataFrame:
    """Products with no snapshot within ``window_days`` before the newest snapshot overall."""
    newest = snapshots.agg(F.max("created_at").alias("m")).first()["m"]
    last = (snapshots.where(F.col("goods_id").isNotNull())
            .groupBy("goods_id").agg(F.max("created_at").alias("last_seen")))
    joined = products.select("goods_id").join(last, "goods_id", "left")
    if newest is None:
        return joined.select("goods_id", "last_seen", F.lit(None).cast("int").alias("days_since"))
    m = F.lit(newest.isoformat(sep=" ")).cast("timestamp_ntz")
    cutoff = m - F.make_interval(days=F.lit(window_days))
    return (joined.where(F.col("last_seen").isNull() | (F.col("last_seen") < cutoff))
            .select("goods_id", "last_seen",
                    F.datediff(F.to_date(m), F.to_date("last_seen")).cast("int").alias("days_since")))


def brand_summary(state: DataFrame) -> DataFrame:
    """Per brand as stored: products, summed sales and likes, mean rating."""
    return (state.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.sum("sales_in_recent_year").alias("total_sales"),
                 F.sum("likes").alias("total_likes"),
                 F.avg(F.col("star_rating").cast("double")).alias("avg_rating")))


def top_sellers_per_category(state: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling products per category by trailing-year sales, ties by goods_id."""
    rows = state.where(F.col("sales_in_recent_year").isNotNull()).select(
        "category", "goods_id", F.col("sales_in_recent_year").alias("sales"))
    ranked = top_k_per_group(rows, ["category"], [F.col("sales").desc(), F.col("goods_id").asc()], k,
                             salt_by=["goods_id"])
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "goods_id", "sales")


def discount_depth(state: DataFrame) -> DataFrame:
    """Per category: products, share sold below the regular price, mean discount."""
    rows = state.where(F.col("sale_price").isNotNull() & (F.col("regular_price") > 0))
    discount = F.lit(1.0) - F.col("sale_price").cast("double") / F.col("regular_price").cast("double")
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.avg(F.when(F.col("sale_price") < F.col("regular_price"), 1.0).otherwise(0.0))
                 .alias("discounted_share"),
                 F.avg(discount).alias("avg_discount")))


def approx_price_quantiles(state: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: exact product count and approximate 50th, 90th, 99th sale-price percentiles."""
    q = F.percentile_approx("sale_price", [0.5, 0.9, 0.99], accuracy)
    return (state.where(F.col("sale_price").isNotNull())
            .groupBy("category").agg(F.count(F.lit(1)).alias("products"), q.alias("q"))
            .select("category", "products", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99")))


def category_price_trend(products: DataFrame, snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category and week (Monday): snapshots, products observed, and the sale-price spread.

    Uses one snapshot per product and day (reloads removed) of stored products; prices
    are the approximate median and 90th percentile plus the exact minimum and maximum,
    so a category's week is summarised in bounded memory however many snapshots it has.
    """
    rows = (dedupe_snapshots(snapshots).where(F.col("goods_id").isNotNull())
            .join(products.select("goods_id", "category"), "goods_id")
            .withColumn("week", F.date_trunc("week", "created_at").cast("date")))
    q = F.percentile_approx("sale_price", [0.5, 0.9], accuracy)
    return (rows.groupBy("category", "week")
            .agg(F.count(F.lit(1)).alias("snapshots"), F.countDistinct("goods_id").alias("products"),
                 F.min("sale_price").alias("min_price"), q.alias("q"), F.max("sale_price").alias("max_price"))
            .select("category", "week", "snapshots", "products", "min_price",
                    F.col("q")[0].cast("bigint").alias("median_price"), F.col("q")[1].cast("bigint").alias("p90_price"),
                    "max_price"))


def discount_events(products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each run of consecutive load days a product sold below its regular price.

    Snapshots are reduced to one per product and day (latest reload).  A run is a maximal
    sequence of the product's load days, in order, that are all discounted; a day without a
    discount (or a day with no snapshot between two discounted days) ends it.  Per run: start,
    end, days observed and the deepest discount, 1 - sale_price / regular_price.  This is a
    gaps-and-islands window over one product's days, so each window holds one row per day.
    """
    days = (dedupe_snapshots(snapshots).where(F.col("goods_id").isNotNull())
            .join(products.where(F.col("regular_price") > 0).select("goods_id", "regular_price"), "goods_id")
            .select("goods_id", F.to_date("created_at").alias("day"), "sale_price", "regular_price"))
    w = Window.partitionBy("goods_id").orderBy("day")
    flagged = days.withColumn("_off", F.col("sale_price") < F.col("regular_price")).withColumn("_seq", F.row_number().over(w))
    runs = (flagged.where("_off")
            .withColumn("_island", F.col("_seq") - F.row_number().over(w)))
    depth = F.lit(1.0) - F.col("sale_price").cast("double") / F.col("regular_price").cast("double")
    return (runs.groupBy("goods_id", "_island")
            .agg(F.min("day").alias("start_day"), F.max("day").alias("end_day"), F.count(F.lit(1)).alias("days"),
                 F.max(depth).alias("deepest_discount"))
            .drop("_island"))


def engagement_growth(snapshots: DataFrame) -> DataFrame:
    """Per product: likes at first and last observation and the gain per day between them."""
    rows = snapshots.where(F.col("goods_id").isNotNull() & F.col("likes").isNotNull())
    order = F.struct("created_at", "mutable_goods_info_id", "likes")
    agg = rows.groupBy("goods_id").agg(F.min(order).alias("f"), F.max(order).alias("l"),
                                       F.count(F.lit(1)).alias("n"))
    days = F.datediff(F.to_date("l.created_at"), F.to_date("f.created_at"))
    gain = F.col("l.likes") - F.col("f.likes")
    return (agg.where(F.col("n") >= 2)
            .select("goods_id", F.col("f.created_at").alias("first_at"), F.col("l.created_at").alias("last_at"),
                    F.col("f.likes").alias("likes_first"), F.col("l.likes").alias("likes_last"),
                    gain.alias("likes_gain"),
                    F.when(days != 0, gain.cast("double") / days).alias("per_day")))


def _history(snapshots: DataFrame) -> DataFrame:
    return dedupe_snapshots(snapshots).where(F.col("goods_id").isNotNull())


def price_change_history(snapshots: DataFrame) -> DataFrame:
    """Every change of a product's sale price between consecutive load days."""
    w = Window.partitionBy("goods_id").orderBy("created_at")
    h = _history(snapshots).select("goods_id", "created_at", "sale_price",
                                   F.lag("sale_price").over(w).alias("old_price"))
    change = F.when(F.col("old_price") != 0,
                    F.lit(100.0) * (F.col("sale_price") - F.col("old_price")) / F.col("old_price"))
    return (h.where(F.col("old_price").isNotNull() & (F.col("sale_price") != F.col("old_price")))
            .select("goods_id", F.col("created_at").alias("changed_at"), "old_price",
                    F.col("sale_price").alias("new_price"), change.cast("double").alias("change_pct")))


def sales_velocity(snapshots: DataFrame) -> DataFrame:
    """Per product and load day: rise of trailing-year sales since the previous observation, per day."""
    w = Window.partitionBy("goods_id").orderBy("created_at")
    h = (_history(snapshots).where(F.col("sales_in_recent_year").isNotNull())
         .select("goods_id", "created_at", "sales_in_recent_year",
                 F.lag("sales_in_recent_year").over(w).alias("prev_sales"),
                 F.lag("created_at").over(w).alias("prev_at")))
    gap = F.datediff(F.to_date("created_at"), F.to_date("prev_at"))
    gain = F.col("sales_in_recent_year") - F.col("prev_sales")
    return (h.where(F.col("prev_at").isNotNull())
            .select("goods_id", F.to_date("created_at").alias("day"), gain.alias("sales_gain"),
                    gap.cast("int").alias("gap_days"),
                    F.when(gap != 0, gain.cast("double") / gap).alias("per_day")))


def price_band_migration(snapshots: DataFrame) -> DataFrame:
    """Products whose band differs between first and latest observation, with the number of band moves."""
    rows = (snapshots.where(F.col("goods_id").isNotNull() & (F.col("sale_price") >= 0))
            .select("goods_id", "created_at", "mutable_goods_info_id",
                    price_band(F.col("sale_price")).alias("band")))
    w = Window.partitionBy("goods_id").orderBy("created_at", "mutable_goods_info_id")
    moved = rows.withColumn("_moved", F.when(F.lag("band").over(w) != F.col("band"), 1).otherwise(0))
    order = F.struct("created_at", "mutable_goods_info_id", "band")
    agg = moved.groupBy("goods_id").agg(F.min(order).alias("f"), F.max(order).alias("l"),
                                        F.sum("_moved").alias("moves"))
    return (agg.where(F.col("f.band") != F.col("l.band"))
            .select("goods_id", F.col("f.band").alias("from_band"), F.col("l.band").alias("to_band"),
                    F.col("f.created_at").alias("first_at"), F.col("l.created_at").alias("last_at"),
                    F.col("moves").cast("bigint").alias("moves")))


def daily_new_reviews(reviews: DataFrame) -> DataFrame:
    """Per product and load day: reviews stored that day and the running total up to it."""
    daily = (reviews.where(F.col("goods_id").isNotNull())
             .groupBy("goods_id", F.to_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("new_reviews")))
    w = Window.partitionBy("goods_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("total_reviews", F.sum("new_reviews").over(w))


def review_bursts(reviews: DataFrame, days: int = 7, factor: float = 3.0, min_reviews: int = 10) -> DataFrame:
    """Product load days whose stored reviews jump above the product's own recent rate.

    For each (goods_id, day) with reviews: new_reviews that day, the average per load day over
    the product's previous ``days`` calendar days (days without reviews count as zero), and
    ``burst`` when the day has at least ``min_reviews`` and more than ``factor`` times that
    average.  Per-product windows hold one row per load day, so they stay small.
    """
    daily = (reviews.where(F.col("goods_id").isNotNull())
             .groupBy("goods_id", F.to_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("new_reviews"))
             .withColumn("_d", F.unix_date("day")))
    w = Window.partitionBy("goods_id").orderBy("_d").rangeBetween(-days, -1)
    avg = F.coalesce(F.sum("new_reviews").over(w), F.lit(0)) / F.lit(float(days))
    return (daily.withColumn("recent_average", avg)
            .withColumn("burst", (F.col("new_reviews") >= min_reviews)
                        & (F.col("new_reviews") > F.lit(factor) * F.col("recent_average")))
            .select("goods_id", "day", "new_reviews", "recent_average", "burst"))


def has_photo(url) -> F.Column:
    s = unicode_strip(url)
    return s.isNotNull() & (F.upper(s) != "NULL") & (s != "")


def review_photo_share(reviews: DataFrame) -> DataFrame:
    """Per product: stored reviews, how many carry a real photo address, and the share."""
    photo = F.when(has_photo(F.col("main_thumbnail_url")), 1).otherwise(0)
    return (reviews.where(F.col("goods_id").isNotNull())
            .groupBy("goods_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.sum(photo).cast("bigint").alias("with_photo"))
            .withColumn("photo_share", F.col("with_photo") / F.col("reviews")))


def review_count_gap(state: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review count shown on the page against reviews actually stored, per product."""
    stored = (reviews.where(F.col("goods_id").isNotNull())
              .groupBy("goods_id").agg(F.count(F.lit(1)).alias("stored_reviews")))
    return (state.where(F.col("reviews").isNotNull()).select("goods_id", F.col("reviews").alias("shown_reviews"))
            .join(stored, "goods_id", "left")
            .select("goods_id", "shown_reviews",
                    F.coalesce("stored_reviews", F.lit(0)).cast("bigint").alias("stored_reviews"))
            .withColumn("gap", F.col("shown_reviews") - F.col("stored_reviews")))


def new_products_per_day(products: DataFrame) -> DataFrame:
    """Per first-load day and category: new products and distinct brands."""
    return (products.groupBy(F.to_date("created_at").alias("day"), "category")
            .agg(F.count(F.lit(1)).alias("products"), F.countDistinct("brand").alias("brands")))


def brand_name_variants(products: DataFrame) -> DataFrame:
    """Stored brand strings that differ from another only in case or surrounding whitespace."""
    per_brand = (products.where(F.col("brand").isNotNull()).groupBy("brand")
                 .agg(F.count(F.lit(1)).alias("products"))
                 .withColumn("normalized", F.lower(unicode_strip(F.col("brand")))))
    shared = (per_brand.groupBy("normalized").agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") >= 2))
    return per_brand.join(shared, "normalized").select("brand", "normalized", "products", "variants")


def orphan_rows(reviews: DataFrame, snapshots: DataFrame, products: DataFrame) -> DataFrame:
    """Stored reviews and snapshots pointing at a product missing from the product table."""
    _, r = enforce_foreign_key(reviews.select("review_id", "goods_id"), products, "goods_id")
    _, s = enforce_foreign_key(snapshots.select("mutable_goods_info_id", "goods_id"), products, "goods_id")
    return (r.select(F.lit("review").alias("source"), F.col("review_id").cast("string").alias("row_id"), "goods_id")
            .unionByName(s.select(F.lit("snapshot").alias("source"), F.col("mutable_goods_info_id").alias("row_id"),
                                  "goods_id")))


def sampled_review_audit(reviews: DataFrame, k: int = 5, seed: int = 17) -> DataFrame:
    """Up to k stored reviews per product, a uniform sample without replacement fixed by ``seed``.

    Each review gets a pseudo-random key from a hash of (seed, review_id); the k smallest
    keys of a product are a uniformly drawn subset, found with a salted top-k.
    """
    keyed = (reviews.where(F.col("goods_id").isNotNull())
             .select("review_id", "goods_id", "content",
                     F.xxhash64(F.lit(seed), F.col("review_id")).alias("_key")))
    picked = top_k_per_group(keyed, ["goods_id"], [F.col("_key").asc(), F.col("review_id").asc()], k,
                             salt_by=["review_id"])
    return picked.select("review_id", "goods_id", "content")


MODEL_TERMS = ["intercept", "log_views", "log_likes", "star_rating", "discount"]


def sales_from_engagement_model(spark: SparkSession, state: DataFrame) -> DataFrame:
    """Least-squares fit of ln(1 + yearly sales) on views, likes, rating and discount.

    One distributed pass sums the cross products of the five terms and the target;
    only that 6x6 summary reaches the driver, where the normal equations are solved.
    """
    rows = state.where(F.col("sales_in_recent_year").isNotNull() & F.col("views_in_recent_month").isNotNull()
                       & F.col("likes").isNotNull() & F.col("star_rating").isNotNull()
                       & (F.col("sale_price") >= 0) & (F.col("regular_price") > 0))
    x = [F.lit(1.0), F.log1p(F.col("views_in_recent_month").cast("double")),
         F.log1p(F.col("likes").cast("double")), F.col("star_rating").cast("double"),
         F.lit(1.0) - F.col("sale_price").cast("double") / F.col("regular_price").cast("double")]
    y = F.log1p(F.col("sales_in_recent_year").cast("double"))
    feats = rows.select(*[c.alias(f"x{i}") for i, c in enumerate(x)], y.alias("y"))
    n = len(x)
    sums = [F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"xx{i}{j}") for i in range(n) for j in range(i, n)]
    sums += [F.sum(F.col(f"x{i}") * F.col("y")).alias(f"xy{i}") for i in range(n)]
    sums += [F.sum(F.col("y") * F.col("y")).alias("yy"), F.count(F.lit(1)).alias("rows")]
    s = feats.agg(*sums).first()
    count = int(s["rows"])
    schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType()),
                           T.StructField("r2", T.DoubleType()), T.StructField("rows", T.LongType())])
    if count == 0:
        return spark.createDataFrame([(t, None, None, 0) for t in MODEL_TERMS], schema)
    xtx = np.zeros((n, n))
    for i in range(n):
        for j in range(i, n):
            xtx[i, j] = xtx[j, i] = s[f"xx{i}{j}"]
    xty = np.array([s[f"xy{i}"] for i in range(n)])
    beta = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    ss_res = float(s["yy"] - 2 * beta @ xty + beta @ xtx @ beta)
    ss_tot = float(s["yy"] - s["xy0"] ** 2 / count)
    r2 = 1.0 - ss_res / ss_tot if ss_tot > 0 else None
    return spark.createDataFrame([(t, float(b), r2, count) for t, b in zip(MODEL_TERMS, beta)], schema)


def sales_by_price_spell(snapshots: DataFrame) -> DataFrame:
    """Each run of a product's consecutive observations at one sale price, and how fast it sold meanwhile.

    ``sales_gain`` is the change of trailing-year sales between the first and last observation where they are
    known, ``per_day`` the same per day.  A price that comes back starts a new run.
    """
    by_time = Window.partitionBy("goods_id").orderBy("created_at")
    days = dedupe_snapshots(snapshots.where(F.col("goods_id").isNotNull()))
    starts = ~F.col("sale_price").eqNullSafe(F.lag("sale_price").over(by_time)) | (F.row_number().over(by_time) == 1)
    runs = (days.select("goods_id", "created_at", "sale_price", "sales_in_recent_year", starts.cast("int").alias("starts"))
            .withColumn("run", F.sum("starts").over(by_time)))
    known = F.when(F.col("sales_in_recent_year").isNotNull(), F.struct("created_at", "sales_in_recent_year"))
    spells = runs.groupBy("goods_id", "run", "sale_price").agg(
        F.min("created_at").alias("started_at"), F.max("created_at").alias("last_at"), F.count(F.lit(1)).alias("observations"),
        F.min(known).alias("first"), F.max(known).alias("last"))
    gain = F.when(F.col("last.created_at") > F.col("first.created_at"),
                  F.col("last.sales_in_recent_year") - F.col("first.sales_in_recent_year"))
    length = F.datediff(F.to_date("last.created_at"), F.to_date("first.created_at"))
    return spells.select("goods_id", "started_at", "last_at", "sale_price", "observations", gain.alias("sales_gain"),
                         F.when(gain.isNotNull(), gain / length).cast("double").alias("per_day"))


def word_rating_gap(reviews: DataFrame, products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per review word: the mean star rating of the products whose reviews use it, and of all other rated products.

    A product counts once per word, however often its reviews use it.
    """
    rated = (latest_product_state(products, snapshots).where(F.col("star_rating").isNotNull())
             .select("goods_id", F.col("star_rating").cast("decimal(20,1)").alias("rating")))
    total = rated.agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum")).first()
    used = count_per_product(reviews, drop_empty=True).join(rated, "goods_id")
    words = used.groupBy("word").agg(F.count(F.lit(1)).alias("products"), F.sum("rating").alias("sum"))
    others = F.lit(total["n"]) - F.col("products")
    return words.select("word", "products", (F.col("sum").cast("double") / F.col("products")).alias("avg_rating"),
                        F.when(others > 0, (F.lit(total["sum"]) - F.col("sum")).cast("double") / others).alias("other_rating"))


def category_price_index(products: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Monthly sale-price index per category, 100 in its first month, that compares each product with itself.

    ``change`` is the geometric mean of the price ratios of the products also seen in the category's previous
    month with observations, so products that come or go don't move the index.
    """
    month = F.trunc("created_at", "month").cast("date").alias("month")
    prices = (dedupe_snapshots(snapshots.where(F.col("goods_id").isNotNull())).where("sale_price > 0")
              .groupBy("goods_id", month).agg(F.avg(F.log("sale_price")).alias("price"))
              .join(products.select("goods_id", "category"), "goods_id"))
    months = prices.select("category", "month").distinct()
    before = F.lag("month").over(Window.partitionBy("category").orderBy("month"))
    months = months.select(F.col("category").alias("_category"), F.col("month").alias("_month"), before.alias("_before"))
    by_month = Window.partitionBy("goods_id").orderBy("month")
    matched = F.lag("month").over(by_month).alias("last_month"), F.lag("price").over(by_month).alias("last_price")
    rows = prices.select("*", *matched).join(
        months, F.col("category").eqNullSafe(F.col("_category")) & (F.col("month") == F.col("_month")))
    ratio = F.when(F.col("last_month") == F.col("_before"), F.col("price") - F.col("last_price"))
    steps = rows.groupBy("category", "month").agg(F.count(F.lit(1)).alias("products"), F.count(ratio).alias("matched"),
                                                  F.avg(ratio).alias("step"))
    so_far = F.sum(F.coalesce("step", F.lit(0.0))).over(Window.partitionBy("category").orderBy("month"))
    return steps.select("category", "month", "products", "matched", F.exp("step").alias("change"),
                        (100 * F.exp(so_far)).alias("price_index"))


def stem_review_words(reviews: DataFrame) -> DataFrame:
    """The stem of every Korean review word: its beginning that other words share most firmly.

    A beginning of n syllables has the cohesion (words starting with it / words starting with its first syllable)
    to the power 1/(n-1), counted over all occurrences.  The highest one wins, the longest of equal ones.
    """
    found = F.explode(F.regexp_extract_all("content", F.lit("[\\uAC00-\\uD7A3]+"), F.lit(0)))
    words = stored(reviews.select(found.alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count")))
    length = F.explode(F.sequence(F.lit(1), F.length("word"))).alias("n")
    beginnings = words.select("word", "count", length).withColumn("start", F.expr("substring(word, 1, n)"))
    often = stored(beginnings.groupBy("start").agg(F.sum("count").alias("f")))
    first = often.where(F.length("start") == 1).select(F.col("start").alias("syllable"), F.col("f").alias("f1"))
    scored = (beginnings.where("n > 1").join(often, "start").withColumn("syllable", F.substring("word", 1, 1))
              .join(first, "syllable").select("word", "n", F.pow(F.col("f") / F.col("f1"), 1 / (F.col("n") - 1)).alias("cohesion")))
    best = scored.groupBy("word").agg(F.max("cohesion").alias("most"), F.collect_list(F.struct("n", "cohesion")).alias("all"))
    near = F.array_max(F.filter("all", lambda b: b["cohesion"] >= F.col("most") - 1e-9))
    return (words.join(best.select("word", near.alias("stem")), "word", "left")
            .select("word", "count", F.coalesce(F.expr("substring(word, 1, stem.n)"), "word").alias("stem"),
                    F.col("stem.cohesion").alias("cohesion")))


def stem_counts(reviews: DataFrame, stems: DataFrame) -> DataFrame:
    """Occurrences of each stem per product, over the Korean words of its reviews."""
    found = F.explode(F.regexp_extract_all("content", F.lit("[\\uAC00-\\uD7A3]+"), F.lit(0)))
    counts = (reviews.where(F.col("goods_id").isNotNull()).select("goods_id", found.alias("word"))
              .groupBy("goods_id", "word").agg(F.count(F.lit(1)).alias("count")))
    return counts.join(stems.select("word", "stem"), "word").groupBy("goods_id", "stem").agg(F.sum("count").alias("count"))


# ---- runners over a table root -------------------------------------------------

def _state(t: Tables) -> DataFrame:
    return latest_product_state(t.products, t.snapshots)


def run_dedupe_snapshots(spark, root):
    return dedupe_snapshots(Tables(spark, root).snapshots)


def run_latest_product_state(spark, root):
    return _state(Tables(spark, root))


def run_stale_products(spark, root):
    t = Tables(spark, root)
    return stale_products(t.products, t.snapshots)


def run_brand_summary(spark, root):
    return brand_summary(_state(Tables(spark, root)))


def run_top_sellers_per_category(spark, root):
    return top_sellers_per_category(_state(Tables(spark, root)))


def run_discount_depth(spark, root):
    return discount_depth(_state(Tables(spark, root)))


def run_approx_price_quantiles(spark, root):
    return approx_price_quantiles(_state(Tables(spark, root)))


def run_category_price_trend(spark, root):
    t = Tables(spark, root)
    return category_price_trend(t.products, t.snapshots)


def run_discount_events(spark, root):
    t = Tables(spark, root)
    return discount_events(t.products, t.snapshots)


def run_engagement_growth(spark, root):
    return engagement_growth(Tables(spark, root).snapshots)


def run_price_change_history(spark, root):
    return price_change_history(Tables(spark, root).snapshots)


def run_sales_velocity(spark, root):
    return sales_velocity(Tables(spark, root).snapshots)


def run_price_band_migration(spark, root):
    return price_band_migration(Tables(spark, root).snapshots)


def run_daily_new_reviews(spark, root):
    return daily_new_reviews(Tables(spark, root).reviews)


def run_review_bursts(spark, root):
    return review_bursts(Tables(spark, root).reviews)


def run_review_photo_share(spark, root):
    return review_photo_share(Tables(spark, root).reviews)


def run_review_count_gap(spark, root):
    t = Tables(spark, root)
    return review_count_gap(_state(t), t.reviews)


def run_new_products_per_day(spark, root):
    return new_products_per_day(Tables(spark, root).products)


def run_brand_name_variants(spark, root):
    return brand_name_variants(Tables(spark, root).products)


def run_orphan_rows(spark, root):
    t = Tables(spark, root)
    return orphan_rows(t.reviews, t.snapshots, t.products)


def run_sampled_review_audit(spark, root):
    return sampled_review_audit(Tables(spark, root).reviews)


def run_sales_from_engagement_model(spark, root):
    return sales_from_engagement_model(spark, _state(Tables(spark, root)))


def run_sales_by_price_spell(spark, root):
    return sales_by_price_spell(Tables(spark, root).snapshots)


def run_word_rating_gap(spark, root):
    t = Tables(spark, root)
    return word_rating_gap(t.reviews, t.products, t.snapshots)


def run_category_price_index(spark, root):
    t = Tables(spark, root)
    return category_price_index(t.products, t.snapshots)


def run_stem_review_words(spark, root):
    """Find the stems, write the word counts per product and stem, and return the stems."""
    reviews = Tables(spark, root).reviews
    stems = stored(stem_review_words(reviews))
    stem_counts(reviews, stems).write.parquet(fresh_dir(spark, "stem_counts"))
    return stems
