"""Review words: one row per occurrence, and counts per product and word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.text import split_words


def tokenize(reviews: DataFrame, keep: list[str]) -> DataFrame:
    """One row per word occurrence of every non-NULL review text, with its 0-based position."""
    return (reviews.where(F.col("content").isNotNull())
            .select(*keep, F.posexplode(split_words(F.col("content"))).alias("position", "word"))
            .withColumn("position", F.col("position").cast("int")))


def words(reviews: DataFrame, keep: list[str], drop_empty: bool = False) -> DataFrame:
    """One row per word occurrence (no position), optionally without the empty word."""
    out = (reviews.where(F.col("content").isNotNull())
           .select(*keep, F.explode(split_words(F.col("content"))).alias("word")))
    return out.where(F.col("word") != "") if drop_empty else out


def count_per_product(reviews: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Occurrences per (goods_id, word) over reviews with a text and a product.

    The aggregate is combined map-side, so the hot product's words spread over
    the shuffle by word instead of landing in one task.
    """
    return (words(reviews.where(F.col("goods_id").isNotNull()), ["goods_id"], drop_empty)
            .groupBy("goods_id", "word").agg(F.count(F.lit(1)).alias("count")))
