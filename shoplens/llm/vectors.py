"""Near-duplicate embeddings by counting collisions over random projections.

Vectors are projected onto many random lines.  In a space of many dimensions a window on a single
line that is wide enough for two similar vectors also holds about half of all others, so lines are
taken in sets: two vectors collide in a set when they fall on the same side of the centre on every
line of it.  The lines per set grow with the logarithm of the table, which keeps chance collisions
in proportion to it, and the number of sets follows from the miss rate allowed for a pair at the
threshold.  Pairs that collide in at least ``LEAST_COLLISIONS`` sets are verified with their exact
cosine.

Equal vectors are folded into one first and counted by their number.  Vectors that are NULL, empty or
zero, or hold NULL or non-finite components, are linked with nothing; so are vectors of different
lengths with each other.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.graph import connected_components
from shoplens.session import checkpointed

LEAST_COLLISIONS = 2
#: Share of the pairs exactly at the threshold that may be missed.
MISS_RATE = 1e-4


def collision_plan(rows: int, cosine: float) -> tuple[int, int]:
    """(lines per set, sets) for a table of ``rows`` vectors."""
    lines = max(8, math.ceil(math.log2(max(rows, 2))))
    hit = (1 - math.acos(cosine) / math.pi) ** lines
    sets = LEAST_COLLISIONS
    while sum(math.comb(sets, k) * hit**k * (1 - hit) ** (sets - k) for k in range(LEAST_COLLISIONS)) > MISS_RATE:
        sets += 1
    return lines, sets


def _projected(values: np.ndarray, lines: int, sets: int) -> np.ndarray:
    """A key for each vector and set: the sides it falls on, and the number of the set."""
    size = values.shape[1]
    directions = np.random.default_rng(size).standard_normal((size, lines * sets))
    sides = (values @ directions > 0).reshape(len(values), sets, lines)
    powers = np.uint64(1) << np.arange(lines, dtype=np.uint64)
    keys = (sides * powers).sum(axis=2, dtype=np.uint64)
    marks = np.arange(sets, dtype=np.uint64) + np.uint64(size * 100_003)
    return (keys * np.uint64(0x9E3779B97F4A7C15) + marks * np.uint64(0xC2B2AE3D27D4EB4F)).view(np.int64)


def similar_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.95) -> DataFrame:
    """(id, n_links, component, kept) for every row of ``table``.

    Rows are linked when their cosine is at least ``cosine``.  ``component`` is the smallest id
    reachable over links; the row that has it is ``kept``.
    """
    usable = (F.size(vector) > 0) & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    usable = F.coalesce(usable & F.exists(vector, lambda x: x != 0) & F.col(key).isNotNull(), F.lit(False))
    rows = table.select(F.col(key).alias("id"), F.when(usable, F.col(vector).cast("array<double>")).alias("vector"))
    # 0.0 + x turns -0.0 into 0.0, so equal vectors have equal digests.
    digest = F.sha2(F.array_join(F.transform("vector", lambda x: (x + F.lit(0.0)).cast("string")), ","), 256)
    rows = checkpointed(rows.withColumn("digest", digest))
    classes = checkpointed(rows.where(F.col("digest").isNotNull()).groupBy("digest")
                           .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.first("vector").alias("vector")))
    lines, sets = collision_plan(classes.count(), cosine)

    @F.pandas_udf("array<long>")
    def keys(vectors: pd.Series) -> pd.Series:
        out = pd.Series(index=vectors.index, dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            found = _projected(np.stack(same.to_numpy()), lines, sets)
            for row, at in enumerate(same.index):
                out[at] = found[row]
        return out

    @F.pandas_udf("double")
    def cosines(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([float(a @ b / math.sqrt((a @ a) * (b @ b))) if len(a) == len(b) else -1.0
                          for a, b in zip(left, right)], dtype=float)

    placed = checkpointed(classes.select("first", F.explode(keys("vector")).alias("key")))
    pairs = (placed.withColumnRenamed("first", "a").join(placed.withColumnRenamed("first", "b"), "key")
             .where(F.col("a") < F.col("b")).groupBy("a", "b").count().where(F.col("count") >= LEAST_COLLISIONS))
    one = classes.select(F.col("first").alias("a"), F.col("vector").alias("left"), F.col("copies").alias("copies_a"))
    two = classes.select(F.col("first").alias("b"), F.col("vector").alias("right"), F.col("copies").alias("copies_b"))
    links = checkpointed(pairs.join(one, "a").join(two, "b").where(cosines("left", "right") >= cosine)
                         .select("a", "b", "copies_a", "copies_b"))
    both = links.select(F.col("a").alias("first"), F.col("copies_b").alias("n")).unionAll(
        links.select(F.col("b").alias("first"), F.col("copies_a").alias("n")))
    counts = both.groupBy("first").agg(F.sum("n").alias("others"))
    groups = connected_components(links, "a", "b").withColumnRenamed("vertex", "first")
    found = checkpointed(classes.select("digest", "first", "copies").join(counts, "first", "left")
                         .join(groups, "first", "left")
                         .select("digest", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                                 F.coalesce("component", "first").alias("component")))
    return (rows.select("id", "digest").join(found, "digest", "left")
            .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))
