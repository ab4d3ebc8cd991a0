"""Streaming jobs: running word counts, daily review counts, snapshot dedupe, band sales,
price changes, page ingest and new review pages.

Each ``start_*`` function takes streaming DataFrames and an output folder and
returns a started ``StreamingQuery``; each ``read_*`` returns the current result
from the output folder.  ``run_*`` functions stream the stored tables under a root
with ``trigger(availableNow=True)``: process what is there, then stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.prices import price_band
from shoplens.functions.text import split_words
from shoplens.operators.pages import mark_counting_product_pages, parsed_product_pages, parsed_review_pages
from shoplens.schemas import PRICE_BAND_SALES, PRODUCT_PAGES, REVIEW_PAGES, SNAPSHOTS, WORD_COUNTS
from shoplens.session import checkpointed, fresh_dir
from shoplens.sources.tables import Tables
from shoplens.streaming.listing_state import OUTPUT_SCHEMA, STATE_STORE, ListingPages

DAILY_COUNTS = T.StructType([T.StructField("goods_id", T.LongType()), T.StructField("day", T.DateType()),
                             T.StructField("reviews", T.LongType())])
PRICE_CHANGES = T.StructType([
    T.StructField("goods_id", T.LongType()), T.StructField("changed_at", T.TimestampNTZType()),
    T.StructField("old_price", T.LongType()), T.StructField("new_price", T.LongType()),
    T.StructField("change_pct", T.DoubleType())])
NEW_PAGES = T.StructType([
    T.StructField("crawl_date", T.DateType()), T.StructField("goods_id", T.LongType()),
    T.StructField("review_type", T.StringType()), T.StructField("page_num", T.IntegerType()),
    T.StructField("path", T.StringType()), T.StructField("head_date", T.DateType())])


def stream_table(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """The files of a table as a stream with a declared schema; ``path`` is their folder, or one file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def _table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    # Streams take a plain path for a folder; a pattern also finds a table that is a single file.
    return stream_table(spark, f"{root.rstrip('/')}/{name}.parque[t]", Tables.schema(name))


def _start(df: DataFrame, out: str, handler, mode: str = "update", available_now: bool = True) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/_checkpoint")
              .foreachBatch(handler))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---- running word counts -----------------------------------------------------------


# ---- daily review counts -----------------------------------------------------------


# ---- snapshot dedupe ------------------------------------------------------------------

_DEDUPE_KEYS = ["goods_id", "_day", "_solo"]


def _dedupe_state(snapshots: DataFrame) -> DataFrame:
    keyed = (snapshots.withColumn("_day", F.to_date("created_at"))
             .withColumn("_solo", F.when(F.col("goods_id").isNull(), F.col("mutable_goods_info_id"))))
    best = F.max(F.struct("created_at", "mutable_goods_info_id", *[c for c in SNAPSHOTS.names
                                                                   if c not in ("created_at", "mutable_goods_info_id")]))
    return keyed.groupBy(*_DEDUPE_KEYS).agg(best.alias("s")).select(*_DEDUPE_KEYS, *[
        F.col(f"s.{c}").alias(c) for c in SNAPSHOTS.names if c != "goods_id"])


# ---- band sales -----------------------------------------------------------------------


# ---- price changes --------------------------------------------------------------------

def _changes_of(history: DataFrame) -> DataFrame:
    """Price changes from per-product histories already reduced to one row per load day."""
    w = Window.partitionBy("goods_id").orderBy("created_at")
    h = history.withColumn("old_price", F.lag("sale_price").over(w))
    pct = F.when(F.col("old_price") != 0, F.lit(100.0) * (F.col("sale_price") - F.col("old_price")) / F.col("old_price"))
    return (h.where(F.col("old_price").isNotNull() & (F.col("sale_price") != F.col("old_price")))
            .select("goods_id", F.col("created_at").alias("changed_at"), "old_price",
                    F.col("sale_price").alias("new_price"), pct.cast("double").alias("change_pct")))


# ---- page ingest ----------------------------------------------------------------------

PAGE_UNION = T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("crawl_date", T.DateType()),
    T.StructField("goods_id", T.LongType()), T.StructField("review_type", T.StringType()),
    T.StructField("page_num", T.IntegerType()), T.StructField("path", T.StringType()),
    T.StructField("html", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType())])


def union_pages(product_pages: DataFrame, review_pages: DataFrame) -> DataFrame:
    """Product and review pages as one stream of (kind, keys, path, html, fetched_at)."""
    p = product_pages.select(F.lit("product").alias("kind"), "crawl_date", "goods_id",
                             F.lit(None).cast("string").alias("review_type"), F.lit(None).cast("int").alias("page_num"),
                             "path", "html", "fetched_at")
    r = review_pages.select(F.lit("review").alias("kind"), "crawl_date", "goods_id", "review_type", "page_num",
                            "path", "html", "fetched_at")
    return p.unionByName(r)


# ---- new review pages -----------------------------------------------------------------


# ---- runners over a table root --------------------------------------------------------

def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
