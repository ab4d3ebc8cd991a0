"""Helpers shared by the corpus operators: reading tables and numbering rows in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.session import checkpointed


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


#: Values that a table may hold in all to be sent to every task: at most some tens of MB.
MAX_BROADCAST_VALUES = 1_000_000


def sent_if_small(table: DataFrame, values=None) -> DataFrame:
    """``table`` marked for a broadcast join if it is small, so that the other side needn't be shuffled.

    ``table`` must be stored already, as it is counted first.  ``values`` is the number of values in a row;
    2 by default.  Larger tables are joined by a shuffle.
    """
    held = table.agg(F.sum(F.lit(2) if values is None else values)).first()[0] or 0
    return F.broadcast(table) if held <= MAX_BROADCAST_VALUES else table


def numbered(rows: DataFrame, *order, output: str = "rank") -> DataFrame:
    """``rows`` with their position (from 0) in the given order, without a single-task window.

    Rows are range-sorted and written once; see :func:`numbered_as_sorted`.
    """
    return numbered_as_sorted(rows.orderBy(*order), output)


def numbered_as_sorted(rows: DataFrame, output: str = "rank") -> DataFrame:
    """Sorted ``rows`` with their position (from 0).

    Each gets its place within its partition plus the sizes of the partitions before.  Only the
    partition sizes meet in one task.
    """
    placed = checkpointed(rows.withColumn("_id", F.monotonically_increasing_id()))
    part = F.shiftright("_id", 33)
    sizes = placed.groupBy(part.alias("_part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("_part", before.alias("_before"))
    return (placed.withColumn("_part", part).join(starts, "_part")
            .withColumn(output, F.col("_before") + F.col("_id").bitwiseAND((1 << 33) - 1))
            .drop("_part", "_before", "_id"))
