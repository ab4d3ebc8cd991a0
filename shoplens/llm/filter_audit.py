"""Audits how quality filters interact: what each removes, depending on the order they run in.

Filters overlap, so the share one removes depends on those before it.  Documents are reduced to the
set of filters that they fail; what happens to such a set is the same for all of its documents.
Each order of the filters is folded over each set once, weighted by the number of its documents.
The work after the counting doesn't grow with the corpus.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def text_filters(text: str | Column) -> dict[str, Column]:
    """Conditions under which a text fails, by filter letter; NULL counts as empty.

    A: under 100 words.  B: under 80% of the words are distinct.  C: over 10% of the characters are A-Z.
    D: holds a character of #$%&*|.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    return {"A": F.size(words) < 100,
            "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failed_sets(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], repeats: str = "E", key: str = "doc_id",
                text: str = "text", part: str = "lang") -> DataFrame:
    """(part, failed, docs, good, toxic): documents by part and the set of filters that they fail.

    ``failed`` has a bit per filter, in the order of ``filters``, and a last one for ``repeats``: the whole
    text also belongs to a smaller key.  A text is shuffled as its digest.  Its copies are counted where they
    are read, so that a text with very many copies costs a few rows per task.

    Repeated rows of a document count each, and are no copies of each other.  A document without a key is
    no copy and has none.  Several labels of a document count as one: good or toxic if any says so.
    """
    bits = sum(F.when(fails, 1 << n).otherwise(0) for n, fails in enumerate(filters.values()))
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), bits.alias("failed"),
                       F.when(F.col(key).isNotNull(), F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("digest"))
    marks = labels.groupBy(F.col(key).alias("id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    kind = ["part", "failed", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic")]
    rows = rows.join(marks, "id", "left").groupBy("digest", "id", *kind).agg(F.count("*").alias("n"))
    copies = (rows.groupBy("digest", "part", "failed", "good", "toxic")
              .agg(F.sum("n").alias("n"), F.min(F.struct("id", "n")).alias("first")))
    # A digest has a row per part and label here, however many documents share it.
    firsts = copies.groupBy("digest").agg(F.min("first.id").alias("id"), F.collect_list(
        F.struct("part", "failed", "good", "toxic", "n", "first")).alias("copies"))
    copies = firsts.select("id", F.inline("copies"))
    original = F.when(F.col("first.id").eqNullSafe(F.col("id")), F.col("first.n")).otherwise(0)
    counts = copies.select("part", "good", "toxic", F.explode(F.array(
        F.struct("failed", original.alias("n")),
        F.struct((F.col("failed") + (1 << len(filters))).alias("failed"), (F.col("n") - original).alias("n")))).alias("set"))
    number = lambda of: F.coalesce(F.sum(F.when(of, F.col("set.n"))), F.lit(0))
    return (counts.groupBy("part", F.col("set.failed").alias("failed"))
            .agg(F.sum("set.n").alias("docs"), number(F.col("good")).alias("good"), number(F.col("toxic")).alias("toxic")))


def audit_orders(sets: DataFrame, names: str) -> DataFrame:
    """(part, filter_order, step, counts...): a row for each step of each order of the filters ``names``.

    ``sets`` is what :func:`failed_sets` returns.  Each set yields an array of weighted structs, one per step
    of each order; the arrays of a part (one per set at most) are added up element by element.
    """
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    n_orders, letters = len(list(permutations(names))), F.array(*map(F.lit, names))
    weight = lambda condition, of="docs": F.when(condition, F.col(of)).otherwise(0).cast("long")
    n_failed = F.bit_count("failed")

    def steps(order: Column) -> Column:
        def step(done: Column, number: Column) -> Column:
            letter = F.substring(order, number, F.lit(1))
            fails = F.getbit("failed", F.array_position(letters, letter).cast("int") - 1) == 1
            removed = fails & ~done["gone"]
            gone = done["gone"] | fails
            counts = F.struct(
                order.alias("filter_order"), number.alias("step"), weight(~gone).alias("kept"),
                weight(removed).alias("removed"), weight(fails & done["gone"]).alias("redundant"),
                weight(fails & (n_failed == 1)).alias("unique_fails"), weight(removed, "good").alias("good_lost"),
                weight(removed, "toxic").alias("toxic_lost"),
                # Each of the filters that a document fails comes first in an equal share of all orders.
                F.when(fails, F.col("docs") * F.floor(n_orders / F.greatest(n_failed, F.lit(1)))).otherwise(0).cast("long").alias("shapley"))
            return F.struct(gone.alias("gone"), F.concat(done["steps"], F.array(counts)).alias("steps"))

        shape = "array<struct<filter_order:string,step:int,%s>>" % ",".join(f"{c}:bigint" for c in _COUNTS)
        start = F.struct(F.lit(False).alias("gone"), F.array().cast(shape).alias("steps"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(len(names))), start, step, lambda done: done["steps"])

    def added(one: Column, other: Column) -> Column:
        return F.zip_with(one, other, lambda a, b: F.struct(
            a["filter_order"].alias("filter_order"), a["step"].alias("step"), *[(a[c] + b[c]).alias(c) for c in _COUNTS]))

    folded = sets.select("part", F.flatten(F.transform(orders, steps)).alias("steps"))
    merged = folded.groupBy("part").agg(F.collect_list("steps").alias("sets")).select(
        "part", F.aggregate(F.slice("sets", 2, 1 << len(names)), F.get("sets", F.lit(0)), added).alias("steps"))
    return merged.select("part", F.inline("steps"))
