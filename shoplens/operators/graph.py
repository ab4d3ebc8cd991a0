"""Connected components of an undirected graph held as an edge DataFrame.

Labels start as the vertex id.  Each round a vertex takes the least label among its
neighbours and also its label's own label (pointer jumping), so a chain of length d
settles in about log d rounds instead of d.  Each round is two joins and a map-side
combined aggregate; each round's labels are written to the shared folder, which cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import released, stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) where component is the least vertex id reachable from it."""
    both = stored(edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
                        .unionByName(edges.select(F.col(dst).alias("a"), F.col(src).alias("b")))
                        .where(F.col("a") != F.col("b")).distinct())
    found = stored(both.select(F.col("a").alias("vertex")).distinct().withColumn("component", F.col("vertex")))
    while True:
        labels = found.select("vertex", "component")
        offered = (both.join(labels, both["b"] == labels["vertex"])
                   .select(F.col("a").alias("vertex"), "component"))
        parent = labels.select(F.col("vertex").alias("_p"), F.col("component").alias("_pc"))
        jumped = (labels.join(parent, labels["component"] == parent["_p"])
                  .select("vertex", F.col("_pc").alias("component"), F.col("component").alias("before")))
        last, found = found, stored(offered.withColumn("before", F.lit(None)).unionByName(jumped).groupBy("vertex")
                                    .agg(F.min("component").alias("component"), F.min("before").alias("before")))
        released(last)
        if found.where(F.col("component") < F.col("before")).isEmpty():
            released(both)
            return found.select("vertex", "component")
