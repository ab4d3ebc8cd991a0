"""Versioned Parquet folders for marts and loaded tables.

Each write goes to a new ``version=...`` folder; readers take the newest folder
that Spark marked complete with ``_SUCCESS``.  Nothing is ever overwritten in
place, so a job can read the current version while writing the next one.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def new_version_name() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"version={now}-{uuid.uuid4().hex[:8]}"


ATTEMPT = "attempt"


def new_attempt_id() -> str:
    """A folder-safe id that sorts by creation time."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def write_attempt(df: DataFrame, base: str, attempt: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` into the new folder ``{base}/attempt={attempt}``; nothing existing is touched.

    Spark marks the folder complete with ``_SUCCESS`` only when every task has committed.
    """
    path = f"{base.rstrip('/')}/{ATTEMPT}={attempt}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def complete_attempts(spark: SparkSession, base: str) -> list[str]:
    """Ids of the attempts under ``base`` that finished writing, oldest first."""
    names = [n for n in list_children(spark, base) if n.startswith(f"{ATTEMPT}=")]
    return [n.split("=", 1)[1] for n in names if exists(spark, f"{base.rstrip('/')}/{n}/_SUCCESS")]


def read_attempts(spark: SparkSession, base: str, schema=None, attempts: list[str] | None = None) -> DataFrame:
    """Rows of the complete attempts under ``base`` (or of ``attempts``), with an ``attempt`` column.

    ``schema`` lists the data columns and any partition columns inside an attempt; without
    it the schema is read from the files, and at least one attempt must exist.
    """
    from pyspark.sql import functions as F
    from pyspark.sql import types as T
    chosen = complete_attempts(spark, base) if attempts is None else attempts
    paths = [f"{base.rstrip('/')}/{ATTEMPT}={a}" for a in chosen]
    if schema is None:
        return spark.read.option("basePath", base).parquet(*paths).where(F.col(ATTEMPT).isin(chosen))
    full = T.StructType(list(schema.fields) + [T.StructField(ATTEMPT, T.StringType())])
    if not chosen:
        return spark.createDataFrame([], full)
    return spark.read.schema(full).option("basePath", base).parquet(*paths).where(F.col(ATTEMPT).isin(chosen))


def write_version(df: DataFrame, base: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version under ``base`` and return its folder."""
    path = f"{base.rstrip('/')}/{new_version_name()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, base: str) -> str | None:
    """Folder of the newest complete version under ``base``, or None."""
    for name in reversed(list_children(spark, base)):
        if name.startswith("version=") and exists(spark, f"{base.rstrip('/')}/{name}/_SUCCESS"):
            return f"{base.rstrip('/')}/{name}"
    return None


def read_parquet(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a Parquet folder with a declared schema; a folder with no files reads as no rows."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def write_and_read_back(spark: SparkSession, df: DataFrame, base: str,
                        partition_by: list[str] | None = None) -> DataFrame:
    """Write a new version and return it as read from storage."""
    path = write_version(df, base, partition_by)
    return spark.read.parquet(path)
