"""Read warehouse and page tables stored as Parquet under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``{root}/{name}.parquet`` with its declared schema.

    The declared schema fixes column types no matter how the files were written,
    and Parquet's column pruning and filter pushdown still apply.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, root).products`` reads ``products`` from ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @staticmethod
    def schema(name: str):
        return TABLES[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
