"""Removes repeated lines, exact or nearly so, keeping the first occurrence of each group.

Lines are compared as their words in lower case: the runs of letters and digits.
Two lines are alike when at most a tenth of the words of the longer one has to be changed, added or left
out to make the other.  Each such edit touches at most ``RUN`` of the runs of so many neighbouring words.  So if
every line files one more of its runs than the edits may touch, taken in one order that all lines share, lines
that are alike always have a filed run in common.  Rare runs come first in that order, which keeps unlike
lines apart.  Lines that share a filed run are candidates; their edit distance decides.
Connected lines form a group.  The occurrence with the smallest (id, position) stays, all others go.

Lines of fewer than ``MIN_WORDS`` words always stay: headings and closing words repeat in clean text.
NULL texts and rows without an id are left as they are.  Rows that repeat both id and text are treated alike.

Everything runs as DataFrame functions.  For the edit distance a line is written with one character per word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.buckets import linked_groups
from shoplens.llm.tables import sent_if_small
from shoplens.session import released, stored

MIN_WORDS = 5
EDIT_SIMILARITY = 0.9
#: Words in a run.  Longer ones keep unlike lines apart better, but a line has to file more of them.
RUN = 3
#: How common runs of words are is counted in so many counters.  It only sets the order of the runs, so
#: runs that share a counter change the time taken and never the result.
_COUNTERS = 1 << 16


def normalised(line: str | Column) -> Column:
    """The runs of letters and digits of ``line`` in lower case, with a space between."""
    return F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]++", " "))


def word_characters(line: str) -> Column:
    """One character per word, from a range of 20,480 that holds no special ones."""
    code = lambda word: F.hex(F.lit(0x4E00) + F.pmod(F.xxhash64(word), F.lit(20_480)))
    return F.decode(F.unhex(F.array_join(F.transform(F.split(line, " "), code), "")), "UTF-16BE")


def edits_allowed(size: Column, similarity: float = EDIT_SIMILARITY) -> Column:
    """The most edits between two lines of which the longer has ``size`` words."""
    return F.floor((1 - similarity) * size + 1e-9).cast("int")


def _hashes(line: str) -> Column:
    """The hashes of the words of ``line``."""
    return F.transform(F.split(line, " "), lambda word: F.xxhash64(word))


def _runs(words: str) -> Column:
    """A hash for each ``RUN`` neighbours in ``words``."""
    count = F.greatest(F.size(words) - (RUN - 1), F.lit(0))
    runs = F.slice(words, 1, count)
    for at in range(2, RUN + 1):
        runs = F.zip_with(runs, F.slice(words, at, count), lambda run, word: F.xxhash64(run, word))
    return runs


def _commonness(lines: DataFrame) -> Column:
    """An array with the rounded logarithm of each counter, over the runs of words in ``lines``."""
    runs = lines.select(F.explode(_runs("words")).alias("run"))
    counts = runs.groupBy(F.pmod("run", F.lit(_COUNTERS)).alias("counter")).count().collect()
    levels = ["0"] * _COUNTERS
    for row in counts:
        levels[row["counter"]] = str(min(63, int(2 * math.log2(row["count"]))))
    return F.split(F.lit(",".join(levels)), ",").cast("array<int>")


def filed_runs(words: str, commonness: Column, similarity: float = EDIT_SIMILARITY) -> Column:
    """The rarest runs of a line, one more than the edits to the longest line like it may touch."""
    def rank(run: Column) -> Column:
        level = F.coalesce(F.get(commonness, F.pmod(run, F.lit(_COUNTERS)).cast("int")), F.lit(0))
        return F.shiftleft(level.cast("long"), 57).bitwiseOR(F.shiftrightunsigned(run, 7))

    ranked = F.sort_array(F.transform(_runs(words), rank))
    longest = F.floor(F.size(words) / similarity + 1e-9)
    return F.array_distinct(F.slice(ranked, 1, RUN * edits_allowed(longest, similarity) + 1))


def _profile(words: str) -> Column:
    """48 bits, each telling if an odd number of words falls on it, and 16 bits with the number of words."""
    odd = F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: bits.bitwiseXOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(word, F.lit(48)).cast("int"))))
    return F.shiftleft(odd, 16).bitwiseOR(F.least(F.size(words), F.lit(0xFFFF)).cast("long"))


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(id, version, position, line) of every line of the rows with an id.

    ``version`` tells texts with one id apart.  It is computed below the explode, else Spark would hash
    the whole text again for each line.
    """
    texts = (docs.where(F.col(key).isNotNull() & F.col(text).isNotNull())
             .select(F.col(key).alias("id"), F.xxhash64(text).alias("version"), F.col(text).alias("text")))
    return texts.select("id", "version", F.posexplode(F.split("text", "\n")).alias("position", "line"))


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS,
                   similarity: float = EDIT_SIMILARITY) -> DataFrame:
    """(id, version, position) of the line occurrences to remove."""
    lines = _lines(docs, key, text)

    def read(lines: DataFrame) -> DataFrame:
        # The cleaned line passes through an array of one item, so that it is made once for all its uses.
        clean = lines.select("id", "version", "position", F.xxhash64("line").alias("raw"),
                             F.explode_outer(F.array(normalised("line"))).alias("line"))
        return (clean.where(F.size(F.split("line", " ")) >= min_words)
                .select("id", "version", "position", "raw", F.xxhash64("line").alias("hash"),
                        F.explode(F.array(_hashes("line"))).alias("words")))

    commonness = _commonness(read(lines))
    found = stored(read(lines).select("id", "version", "position", "raw", "hash", _profile("words").alias("profile"),
                                      filed_runs("words", commonness, similarity).alias("filed")))
    distinct = stored(found.groupBy("hash").agg(F.first("profile").alias("profile"), F.first("filed").alias("filed"),
                                                 F.min("raw").alias("raw"), F.count("*").alias("n")))
    occurrences = stored(found.select("id", "version", "position", "hash"))
    released(found)
    members = distinct.select(F.col("hash").alias("id"), "profile", F.explode("filed").alias("bucket"))

    def near(left: Column, right: Column) -> Column:
        sizes = [side.bitwiseAND(0xFFFF) for side in (left, right)]
        most = edits_allowed(F.greatest(*sizes), similarity)
        return ((F.abs(sizes[0] - sizes[1]) <= most)
                & (F.bit_count(F.shiftrightunsigned(left.bitwiseXOR(right), 16)) <= 2 * most))

    def texts(wanted: DataFrame) -> DataFrame:
        chosen = distinct.select(F.col("hash").alias("id"), "raw").join(wanted, "id")
        return (lines.select(F.xxhash64("line").alias("raw"), "line").join(sent_if_small(stored(chosen)), "raw")
                .select("id", word_characters(normalised("line")).alias("text")).groupBy("id")
                .agg(F.min("text").alias("text")))

    def confirm(pairs: DataFrame) -> DataFrame:
        most = edits_allowed(F.greatest(F.length("left"), F.length("right")), similarity)
        return pairs.where(F.call_function("levenshtein", F.col("left"), F.col("right"), most) >= 0)

    groups = linked_groups(members, near, texts, confirm).select(F.col("vertex").alias("hash"), F.col("component").alias("group"))
    copied = distinct.where("n > 1").select("hash", F.col("hash").alias("group")).join(groups, "hash", "left_anti")
    repeated = stored(groups.unionByName(copied))
    grouped = stored(occurrences.join(sent_if_small(repeated), "hash").select("id", "version", "position", "group"))
    released(occurrences, distinct, repeated)
    firsts = stored(grouped.groupBy("group").agg(F.min(F.struct("id", "version", "position")).alias("first")))
    return (grouped.join(firsts, "group").where(F.struct("id", "version", "position") != F.col("first"))
            .select("id", "version", "position"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str = "n_removed",
                        **settings) -> DataFrame:
    """``docs`` with the repeated lines taken out of ``text`` and their number in ``removed``.

    A document that loses all its lines keeps an empty text.
    """
    gone = stored(repeated_lines(docs, key, text, **settings).groupBy("id", "version")
                        .agg(F.collect_list("position").alias("_gone"))
                        .withColumnsRenamed({"id": "_id", "version": "_version"}))
    lines = F.split(text, "\n")
    others = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "_gone")
    flag = lambda positions, stays: F.transform(positions, lambda at: F.struct(at.alias("at"), F.lit(stays).alias("stays")))
    flags = F.array_sort(F.concat(flag(others, True), flag(F.col("_gone"), False)))
    kept = F.array_join(F.zip_with(lines, flags, lambda line, f: F.when(f["stays"], line)), "\n")
    joined = docs.withColumn("_hash", F.xxhash64(text)).join(
        sent_if_small(gone, F.size("_gone") + 2), (F.col(key) == F.col("_id")) & (F.col("_hash") == F.col("_version")), "left")
    changed = {text: F.when(F.col("_gone").isNull(), F.col(text)).otherwise(kept),
               removed: F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone")).cast("long")}
    return joined.withColumns(changed).select(*dict.fromkeys([*docs.columns, removed]))
