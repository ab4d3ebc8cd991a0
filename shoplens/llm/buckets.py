"""Linking similar items that share buckets, without making all pairs of a bucket.

All members of a bucket are first compared with two of them, the lowest and the highest id, which links
most of a group of copies.  In a bucket of up to three these are all pairs.  In larger ones, members outside the
bucket's largest group are then compared with a few members of that group, twice, as near copies that
differ from one member are often like another.  Those still in different groups are at last compared with each other.
No link between groups is lost, and pairs inside a group that hangs together are never made.

Near copies share many buckets.  Of the buckets with the same members, only one is worked on.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import sent_if_small
from shoplens.operators.dedupe import top_k_per_group
from shoplens.operators.graph import connected_components
from shoplens.session import released, stored

#: How often, and with how many members of a bucket's largest group, the others are compared before all pairs are.
_TURNS, _HUBS = 2, 8


def linked_groups(members: DataFrame, near: Callable[[Column, Column], Column],
                  texts: Callable[[DataFrame], DataFrame], confirm: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(vertex, component) of the items with links; ``component`` is the smallest id reachable.

    ``members`` has a row (id, profile, bucket) for each bucket of an item.  ``near`` compares two
    profiles cheaply.  ``texts`` gives (id, text) for a table of ids, and ``confirm`` keeps the true links
    of (a, b, left, right), where left and right are the texts.
    """
    # Most buckets hold one item.  Counting short hashes of them first keeps the bulk of the rows small.
    short = F.hash("bucket")
    shared = stored(members.groupBy(short.alias("short")).count().where("count > 1").select("short"))
    places = stored(members.join(sent_if_small(shared), short == F.col("short")).select("id", "profile", "bucket"))
    released(shared)
    ends = (places.groupBy("bucket")
            .agg(F.count("*").alias("n"), F.min("id").alias("low"), F.min_by("profile", "id").alias("p"),
                 F.max("id").alias("high"), F.max_by("profile", "id").alias("q"),
                 F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y")).where("low < high"))
    ends = stored(ends.groupBy("n", "low", "high", "x", "y")
                  .agg(F.min("bucket").alias("bucket"), F.first("p").alias("p"), F.first("q").alias("q")).drop("x", "y"))
    wider = ends.where("n > 2")
    between = (places.join(sent_if_small(wider, F.lit(8)), "bucket").where(~F.col("id").isin(F.col("low"), F.col("high")))
               .select("id", F.explode(F.array(F.when(near(F.col("profile"), F.col("p")), F.col("low")),
                                               F.when(near(F.col("profile"), F.col("q")), F.col("high")))).alias("hub"))
               .where("hub IS NOT NULL"))
    tried = stored(between.select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
                   .unionByName(ends.where(near(F.col("p"), F.col("q"))).select(F.col("low").alias("a"), F.col("high").alias("b")))
                   .distinct())

    def confirmed(pairs: DataFrame) -> DataFrame:
        ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        full = stored(texts(ids))
        left = full.select(F.col("id").alias("a"), F.col("text").alias("left"))
        right = full.select(F.col("id").alias("b"), F.col("text").alias("right"))
        links = stored(confirm(pairs.join(left, "a").join(right, "b")).select("a", "b"))
        released(ids, full)
        return links

    links = confirmed(tried)
    groups = connected_components(links, "a", "b")

    large = stored(places.join(sent_if_small(ends.where("n > 3").select("bucket")), "bucket"))
    released(places, ends)

    def torn() -> DataFrame:
        """(bucket, id, profile, group, main) of the buckets whose members are in several groups."""
        grouped = stored(large.join(groups, large["id"] == groups["vertex"], "left")
                         .select("bucket", "id", "profile", F.coalesce("component", "id").alias("group")))
        main = (grouped.groupBy("bucket", "group").count().groupBy("bucket")
                .agg(F.max(F.struct("count", "group")).alias("most"), F.count("*").alias("groups")).where("groups > 1"))
        found = stored(grouped.join(main.select("bucket", F.col("most.group").alias("main")), "bucket"))
        released(grouped)
        return found

    apart = torn()
    for turn in range(_TURNS):
        asked = apart.where(F.col("group") != F.col("main")).select("id", "profile", F.col("main").alias("of")).distinct()
        within = apart.where(F.col("group") == F.col("main")).select(F.col("main").alias("of"), F.col("id").alias("hub"),
                                                                     F.col("profile").alias("p")).distinct()
        chosen = top_k_per_group(within.withColumn("order", F.xxhash64("hub", F.lit(turn))), ["of"],
                                 [F.col("order"), F.col("hub")], _HUBS, salt_by=["hub"])
        pairs = (asked.join(chosen, "of").where(near(F.col("profile"), F.col("p")))
                 .select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
                 .join(tried, ["a", "b"], "left_anti"))
        pairs = stored(pairs)
        if pairs.isEmpty():
            break
        done, more = (tried, links, apart, pairs), confirmed(pairs)
        tried, links = stored(tried.unionByName(pairs)), stored(links.unionByName(more))
        released(*done, more)
        groups = connected_components(links, "a", "b")
        apart = torn()

    outside = apart.where(F.col("group") != F.col("main")).select("bucket", F.col("id").alias("x"),
                                                                  F.col("profile").alias("p"), F.col("group").alias("of"))
    others = apart.select("bucket", F.col("id").alias("y"), F.col("profile").alias("q"), "group", "main")
    once = (F.col("group") == F.col("main")) | (F.col("of") > F.col("group"))
    crossing = (outside.join(others, "bucket").where(once & near(F.col("p"), F.col("q")))
                .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
                .join(tried, ["a", "b"], "left_anti"))
    crossing = stored(crossing)
    released(large, apart, tried)
    if crossing.isEmpty():
        return groups
    return connected_components(links.unionByName(confirmed(crossing)), "a", "b")
