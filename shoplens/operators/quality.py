"""Table constraints as operators: declared types, required columns and foreign keys.

Parquet stores whatever it is given, so the constraints a database would enforce
are applied here, and every refused row carries the reasons it was refused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def enforce_schema(df: DataFrame, schema: T.StructType, required: list[str]) -> tuple[DataFrame, DataFrame]:
    """Coerce ``df`` to ``schema`` and split it into (accepted, rejected).

    A value that does not convert to its declared type is refused as ``bad_<column>``;
    a NULL in a required column as ``missing_<column>``.  Rejected rows keep their
    original values and get a sorted ``reasons`` array.
    """
    checks, typed = [], []
    for f in schema.fields:
        src = F.col(f.name)
        cast = src.try_cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)
        typed.append(cast.alias(f.name))
        if f.name in df.columns:
            checks.append(F.when(src.isNotNull() & cast.isNull(), F.lit(f"bad_{f.name}")))
        if f.name in required:
            checks.append(F.when(cast.isNull(), F.lit(f"missing_{f.name}")))
    reasons = F.array_sort(F.filter(F.array(*checks), lambda x: x.isNotNull())) if checks else F.array()
    marked = df.withColumn("_reasons", reasons)
    accepted = marked.where(F.size("_reasons") == 0).select(*typed)
    rejected = marked.where(F.size("_reasons") > 0).withColumnRenamed("_reasons", "reasons")
    return accepted, rejected


def enforce_foreign_key(df: DataFrame, parent: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (accepted, orphans): a NULL key passes, a key missing from ``parent`` does not."""
    keys = parent.select(key).where(F.col(key).isNotNull()).distinct()
    accepted = df.where(F.col(key).isNull()).unionByName(df.join(keys, key, "left_semi").select(*df.columns))
    orphans = df.where(F.col(key).isNotNull()).join(keys, key, "left_anti").select(*df.columns)
    return accepted, orphans
