"""An index of stored review texts that a load can search without moving the review history.

The index holds a 16-byte digest of every stored text, bucketed by it.  Joining new texts with it moves only the
new texts: Spark sends them to the buckets, and reads the stored side where it lies.  Each load
appends the digests it stored under its own id, so those of a load that never finished can be left out.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources import store


def text_digest(content: str | Column) -> Column:
    return F.unhex(F.md5(content))


class TextIndex:
    """The index in folder ``path``.

    ``buckets`` is fixed when the index is made, by default to the session's number of shuffle
    partitions; a bucket should hold no more digests than a task can sort.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        made = [name for name in store.list_children(spark, path) if name.startswith("buckets-")]
        folder = made[0] if made else f"buckets-{buckets or spark.conf.get('spark.sql.shuffle.partitions')}"
        location = f"{path}/{folder}"
        # The catalog entry belongs to the session; the files are all that lasts.
        self.table = f"review_texts_{hashlib.md5(location.encode()).hexdigest()[:16]}"
        if not spark.catalog.tableExists(self.table):
            spark.sql(f"CREATE TABLE {self.table} (digest BINARY, load STRING) USING parquet PARTITIONED BY (load) "
                      f"CLUSTERED BY (digest) INTO {folder.split('-')[1]} BUCKETS LOCATION '{location}'")
            if made:
                spark.catalog.recoverPartitions(self.table)

    def add(self, reviews: DataFrame, load: str) -> None:
        """Append the texts of ``reviews`` under the id ``load``."""
        texts = reviews.where(F.col("content").isNotNull()).select(text_digest("content").alias("digest"), F.lit(load).alias("load"))
        texts.write.insertInto(self.table)

    def without_stored(self, reviews: DataFrame, loads: list[str]) -> DataFrame:
        """``reviews`` whose text none of the ``loads`` has stored."""
        stored = self.spark.table(self.table).where(F.col("load").isin(loads)).select(F.col("digest").alias("_digest"))
        return reviews.join(stored, text_digest("content") == F.col("_digest"), "left_anti")
