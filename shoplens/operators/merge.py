"""Key-based merges of a delta into a stored mart, as pure functions of their inputs.

The result is written to a new folder, never over the input being read, so a
failed or repeated run leaves the previous version intact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_replace(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``delta`` replace stored rows with the same key; other stored rows stay."""
    kept = target.join(delta.select(*keys).distinct(), on=keys, how="left_anti")
    return kept.select(*target.columns).unionByName(delta.select(*target.columns))


def upsert_add(target: DataFrame, delta: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Add ``delta``'s value to the stored one per key; a missing side counts as 0.

    A stored NULL stays NULL.  Apply to the previous version only, never to its own output.
    """
    t = target.select(*keys, F.col(value).alias("_stored"), F.lit(True).alias("_has_stored"))
    d = delta.groupBy(*keys).agg(F.sum(value).alias("_delta"))
    joined = t.join(d, on=keys, how="full_outer")
    total = (F.when(F.col("_has_stored"), F.col("_stored") + F.coalesce(F.col("_delta"), F.lit(0)))
             .otherwise(F.col("_delta")))
    return joined.select(*keys, total.cast("bigint").alias(value))


def merge_tracked(target: DataFrame, delta: DataFrame, keys: list[str],
                  combine: Callable[[Column, Column], Column] = lambda old, new: new) -> DataFrame:
    """``target`` merged with ``delta`` by key, with flags ``_added`` (new key) and ``_changed`` (other values).

    ``combine`` gives the values (a struct) of a key in both; by default those of ``delta``.  Keys are
    never NULL and unique on each side.
    """
    values = [c for c in target.columns if c not in keys]
    old, new = F.col("_old"), F.col("_new")
    joined = (target.select(*keys, F.struct(*values).alias("_old"))
              .join(delta.select(*keys, F.struct(*values).alias("_new")), keys, "full_outer"))
    merged = joined.withColumn("_now", F.when(old.isNull(), new).when(new.isNull(), old).otherwise(combine(old, new)))
    return merged.select(*[F.col(c) if c in keys else F.col(f"_now.{c}").alias(c) for c in target.columns],
                         old.isNull().alias("_added"), (old.isNotNull() & ~old.eqNullSafe(F.col("_now"))).alias("_changed"))
