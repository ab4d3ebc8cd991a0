"""Mixes sources to target weights that change over the course of training.

A source's weight runs linearly from ``start`` to ``end`` between training position 0 and 1.
The mean weight sets how many words the source gives in total.  The integral of its weight up
to a position says how many of them are due by then; inverting that integral turns the running
word count of the source's documents into training positions, and the mix is sorted by position.

Documents of a source follow each other in a fixed pseudo-random order, and start over when the
source is asked for more words than it has.  The last document taken may be cut, so that the
words taken match the target.  Running counts are kept per source and hash bucket first, so a
source with most of the corpus is spread over many tasks.

A NULL source is a source of its own.  Documents without words, and sources without a weight, are
never taken; they stay in the plan with ``taken`` 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.tables import numbered
from shoplens.session import checkpointed

_BUCKET_BITS = 12
_GAP = r"[ \t-\r]"
_WORD = r"[^ \t-\r]+"


def word_count(text: str | Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def first_words(text: str, count: str) -> Column:
    """The part of ``text`` up to the end of word number ``count``."""
    pattern = F.concat(F.lit(f"^(?:{_GAP}*+{_WORD}+){{"), F.col(count).cast("string"), F.lit("}+"))
    return F.call_function("regexp_extract", F.col(text), pattern, F.lit(0))


def _key(source: str) -> Column:
    """A key that is never NULL and keeps NULL apart from every string."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def repeating_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), source: str = "source",
                      tilt: float = 0.5) -> DataFrame:
    """(source, start, end): ``weights`` in turn for the sources by code point, NULL last.

    Heavy sources fade by ``tilt`` around their mean weight and light ones grow, so training
    moves from broad to scarce sources; the mean weights are exactly ``weights``.
    """
    ranked = numbered(docs.select(F.col(source).alias("source")).distinct(), F.col("source").asc_nulls_last())
    turn = F.pmod("rank", F.lit(len(weights)))
    mean = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int"))
    lean = F.lit(tilt) * (1 - 2 * turn / max(1, len(weights) - 1))
    return ranked.select("source", (mean * (1 + lean)).alias("start"), (mean * (1 - lean)).alias("end"))


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``: words to take from each.

    The sources share ``share`` of all words by weight.  None gives more than ``max_repeats`` times
    its own words; what it can't give goes to the others by weight.
    """
    level, full = None, -1
    while True:
        over = F.lit(False) if level is None else F.col("source_size") * max_repeats <= F.col("weight") * level
        found = sources.agg(
            (share * F.sum("source_size")).alias("wanted"),
            F.sum(F.when(over, F.col("source_size") * max_repeats).otherwise(0.0)).alias("given"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.count(F.when(over, 1)).alias("full")).first()
        if found["full"] == full or not found["open"]:
            break
        level, full = (found["wanted"] - found["given"]) / found["open"], found["full"]
    most = F.col("source_size") * F.lit(float(max_repeats))
    return sources.withColumn("target", F.least(most, F.col("weight") * F.lit(float(level or 0))))


def plan_mix(docs: DataFrame, weights: DataFrame, size: str = "size", source: str = "source", order: tuple[str, ...] = ("doc_id",),
             share: float = 1.5, max_repeats: float = 2.0, seed: int = 0) -> DataFrame:
    """``docs`` with ``source_size``, ``target`` (of its source), ``taken`` and ``positions``.

    ``weights`` has a row (source, start, end) per source.  ``taken`` counts the words taken from a
    document, repeats included; ``positions`` has the training position of each of its copies.
    Rows that agree in the ``order`` columns and ``size`` are interchangeable, so reruns agree.
    Columns of ``docs`` with the names of these results are replaced.
    """
    docs = docs.drop("source_size", "target", "taken", "positions")
    spread = F.xxhash64(*order, F.lit(seed))
    bucket = F.shiftrightunsigned("_order", 64 - _BUCKET_BITS)
    keyed = (docs.withColumn("_source", _key(source)).withColumn("_order", spread).withColumn("_bucket", bucket))
    sums = checkpointed(keyed.groupBy("_source", "_bucket").agg(F.sum(size).alias("_words")))
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_start", F.coalesce(F.sum("_words").over(earlier), F.lit(0)))

    curve = weights.select(_key("source").alias("_source"), F.col("start").alias("_from"), F.col("end").alias("_to"))
    sources = (sums.groupBy("_source").agg(F.sum("_words").alias("source_size")).join(curve, "_source", "left")
               .withColumn("weight", F.coalesce((F.col("_from") + F.col("_to")) / 2, F.lit(0.0))))
    targets = source_targets(checkpointed(sources), share, max_repeats)

    within = (Window.partitionBy("_source", "_bucket").orderBy("_order", *order, size)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (keyed.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
              .join(starts.drop("_words"), ["_source", "_bucket"])
              .join(targets.withColumnRenamed("weight", "_weight"), "_source")
              .withColumn("_at", F.col("_start") + F.col("_within")))
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - F.col("_rounds") * F.col("source_size") - F.col("_at")
    placed = (placed.withColumn("_rounds", rounds)
              .withColumn("_rest", F.greatest(F.lit(0), F.least(F.col(size), rest)).cast("long"))
              .withColumn("taken", (F.col("_rounds") * F.col(size) + F.col("_rest")).cast("long")))

    def position(turn: Column) -> Column:
        """Where the integral of the weight reaches the share of words taken before this copy."""
        due = F.least(F.lit(1.0), (F.col("_at") + turn * F.col("source_size")) / F.col("target")) * F.col("_weight")
        root = F.sqrt(F.greatest(F.lit(0.0), F.col("_from") ** 2 + 2 * (F.col("_to") - F.col("_from")) * due))
        return F.when(due > 0, 2 * due / (F.col("_from") + root)).otherwise(0.0)

    copies = (F.col("_rounds") + F.when(F.col("_rest") > 0, 1).otherwise(0)).cast("int")
    positions = F.when((F.col("taken") > 0), F.transform(F.sequence(F.lit(0), copies - 1), position))
    placed = placed.withColumn("positions", F.coalesce(positions, F.array().cast("array<double>")))
    return placed.select(*docs.columns, "source_size", "target", "taken", "positions")


def mixed(plan: DataFrame, text: str | None = "text", size: str = "size", order: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The training mix of a plan: a row per copy taken, sorted by ``position``; the last copy may be cut.

    Copies at one position are sorted by the ``order`` columns, so reruns agree.  A plan without texts is
    mixed with ``text`` None; ``words`` tells how many words of a document each copy has.
    Columns ``copy``, ``position`` and ``words`` of the plan are replaced.
    """
    copies = plan.drop("copy", "position", "words").select("*", F.posexplode("positions").alias("copy", "position"))
    left = F.least(F.col(size), F.col("taken") - F.col("copy") * F.col(size))
    copies = copies.withColumn("words", left)
    if text is not None:
        cut = F.when(F.col("words") < F.col(size), first_words(text, "words")).otherwise(F.col(text))
        copies = copies.withColumn(text, cut)
    return (copies.drop("positions")
            .repartitionByRange("position").sortWithinPartitions("position", *order, "copy"))
