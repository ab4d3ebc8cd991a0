"""Keeping the warehouse right: auditing the marts, and moving old tables to the current rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.keys import review_id, snapshot_id
from shoplens.operators.dedupe import earliest_per_key
from shoplens.plans.marts import BAND_KEYS, WORD_KEYS, price_band_sales, word_frequency
from shoplens.plans.reports import dedupe_snapshots
from shoplens.schemas import REVIEWS
from shoplens.session import fresh_dir, stored
from shoplens.sources.tables import Tables


def _range_digests(rows: DataFrame, keys: list[str], ranges: int) -> DataFrame:
    """Per range of key hashes: the number of rows and two digests of them that don't depend on order."""
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in rows.columns]
    digest = F.xxhash64(*values)
    return (rows.groupBy(F.pmod(F.xxhash64(*keys), F.lit(ranges)).alias("range"))
            .agg(F.count(F.lit(1)).alias("n"), F.bit_xor(digest).alias("x"), F.sum(F.shiftright(digest, 24)).alias("s")))


def differing_rows(found: DataFrame, right: DataFrame, keys: list[str], ranges: int = 4096) -> DataFrame:
    """Keys whose rows differ, as (keys, found, right): each side's other columns as a struct, or NULL.

    Digests of ``ranges`` parts of the keys are compared first.  Only rows in parts that differ are joined, so a
    mart that is right is read once and never shuffled.  Keys are never NULL.
    """
    values = [c for c in right.columns if c not in keys]
    found = found.select(*right.columns)
    both = _range_digests(found, keys, ranges).alias("a").join(_range_digests(right, keys, ranges).alias("b"), "range", "full_outer")
    same = F.col("a.n").eqNullSafe(F.col("b.n")) & F.col("a.x").eqNullSafe(F.col("b.x")) & F.col("a.s").eqNullSafe(F.col("b.s"))
    suspect = stored(both.where(~same).select("range"))

    def side(rows: DataFrame, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64(*keys), F.lit(ranges))
        return (rows.withColumn("range", part).join(F.broadcast(suspect), "range", "left_semi")
                .select(*keys, F.struct(*values).alias(name)))

    joined = side(found, "found").join(side(right, "right"), keys, "full_outer")
    return joined.where(~F.col("found").eqNullSafe(F.col("right")))


def audit_marts(word_counts: DataFrame, band_sales: DataFrame, products: DataFrame, snapshots: DataFrame,
                reviews: DataFrame) -> DataFrame:
    """Every row of the two stored marts that a full recount doesn't confirm.

    ``issue`` is 'missing' (only the recount has the key), 'extra' (only the mart has it) or 'differs'.
    """
    def issues(mart: str, rows: DataFrame, item: str, value: str) -> DataFrame:
        issue = F.when(F.col("found").isNull(), "missing").when(F.col("right").isNull(), "extra").otherwise("differs")
        return rows.select(F.lit(mart).alias("mart"), "goods_id", F.col(item).cast("string").alias("item"), issue.alias("issue"),
                           F.col(f"found.{value}").alias("stored"), F.col(f"right.{value}").alias("expected"))

    words = differing_rows(word_counts, stored(word_frequency(reviews)), WORD_KEYS)
    sales = differing_rows(band_sales, stored(price_band_sales(products, snapshots)), BAND_KEYS)
    return issues("words", words, "word", "count").unionByName(issues("sales", sales, "price_range", "sales"))


def migrated_reviews(reviews: DataFrame) -> DataFrame:
    """One row per text, the earliest, with the id made from the text and real NULLs for missing photos."""
    first = earliest_per_key(reviews, ["content"], ["created_at", "review_id"])
    photo = F.regexp_replace("main_thumbnail_url", "^(https:)+", "https:")
    return first.select(review_id(F.col("content")).alias("review_id"), "goods_id", "content",
                        F.when(F.col("main_thumbnail_url") != "NULL", photo).alias("main_thumbnail_url"), "likes", "created_at")


def migrated_products(products: DataFrame) -> DataFrame:
    """The products, with NULL instead of the text 'None' for a missing image."""
    return products.withColumn("main_thumbnail_url", F.when(F.col("main_thumbnail_url") != "None", F.col("main_thumbnail_url")))


def migrated_snapshots(snapshots: DataFrame) -> DataFrame:
    """One snapshot per product and day, with the id made from both; those without a product stay as they are."""
    stable = snapshot_id(F.col("goods_id"), F.to_date("created_at"))
    return dedupe_snapshots(snapshots).withColumn(
        "mutable_goods_info_id", F.when(F.col("goods_id").isNull(), F.col("mutable_goods_info_id")).otherwise(stable))


def migrate_warehouse(tables: Tables, out: str) -> Tables:
    """Write the three tables under the current rules to ``out``; returns them.  The old tables stay."""
    migrated_reviews(tables.reviews).write.parquet(f"{out}/reviews.parquet")
    migrated_products(tables.products).write.parquet(f"{out}/products.parquet")
    migrated_snapshots(tables.snapshots).write.parquet(f"{out}/snapshots.parquet")
    return Tables(tables.spark, out)


def run_audit_marts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return audit_marts(t.word_counts_prior, t.band_sales_prior, t.products, t.snapshots, t.reviews)


def run_migrate_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Migrate the stored tables to a new folder and return the migrated reviews."""
    return migrate_warehouse(Tables(spark, root), fresh_dir(spark, "warehouse")).reviews.select(*REVIEWS.names)
