"""Keep-one-row-per-key and top-k-per-group, built to survive hot keys.

``latest_per_key`` is a hash aggregate over a struct, so Spark combines rows on
the map side before the shuffle and a key holding a third of all rows costs one
partial row per task, not one giant sort.  ``top_k_per_group`` ranks inside salted
sub-groups first, so no task ever sorts a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _pick(df: DataFrame, keys: list[str], order: list[str], agg) -> DataFrame:
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = agg(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest (later ones break ties).

    Remaining columns break any further tie, so the result never depends on partitioning.
    """
    return _pick(df, keys, order, F.max)


def earliest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are least."""
    return _pick(df, keys, order, F.min)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank", salt_by: list[str] | None = None,
                    salt_buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order`` (which must be a total order), ranked 1..k.

    Rows are first ranked within (group, hash of ``salt_by`` mod ``salt_buckets``) and only
    the local top k survive, so the final ranking sees at most ``k * salt_buckets`` rows per group.
    """
    if salt_by:
        salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(salt_buckets)))
        local = Window.partitionBy(*group, "_salt").orderBy(*order)
        df = (salted.withColumn("_local", F.row_number().over(local))
              .where(F.col("_local") <= k).drop("_local", "_salt"))
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
