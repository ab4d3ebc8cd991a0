"""Prepares a document corpus for training, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame.  ``run`` writes it as Parquet and gives
what was written to the next stage.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import curriculum, decontaminate, line_dedup, minhash, toxicity
from shoplens.llm.tables import read, sent_if_small
from shoplens.session import fresh_dir, stored

#: Benchmark items of fewer words are everyday phrases that clean documents hold too.
TELLING_WORDS = 6


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity threshold."""
    model = toxicity.fit_toxicity(docs, read(spark, root, "labels"))
    scored = toxicity.score_toxicity(docs, model, output="_toxicity")
    return scored.where(F.col("_toxicity.score") < toxicity.THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that occur before; those left without any text of their own go.

    What is left of a document is its own unless every line with words also stands in an earlier document.
    """
    cleaned = line_dedup.drop_repeated_lines(docs, removed="_removed")
    # A line long enough to be compared would be gone if it stood in an earlier document.
    lines = F.filter(F.transform(F.split("text", "\n"), line_dedup.normalised), lambda line: line != "")
    full = F.exists(lines, lambda line: F.size(F.split(line, " ")) >= line_dedup.MIN_WORDS)
    left = stored(cleaned.where((F.col("_removed") > 0) & ~full)
                  .select("doc_id", F.xxhash64("text").alias("_left"), F.explode(lines).alias("line")).distinct())
    asked = stored(left.select("line").distinct())
    firsts = (docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
              .select("doc_id", F.explode(F.array(line_dedup.normalised("line"))).alias("line"))
              .join(sent_if_small(asked), "line").groupBy("line").agg(F.min("doc_id").alias("first")))
    own = stored(left.join(firsts, "line").where(F.col("doc_id") == F.col("first")).select("doc_id", "_left").distinct())
    own = own.select(F.col("doc_id").alias("_id"), "_left", F.lit(True).alias("_own"))
    marked = cleaned.join(sent_if_small(own), (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_left")), "left")
    stays = (F.col("_removed") == 0) | full | F.col("_own").isNotNull()
    length = F.when(F.col("_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return marked.where(stays).withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    groups = minhash.near_duplicate_groups(docs)
    gone = groups.where(~F.col("kept")).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of the benchmark, or any whole item too short for one."""
    found = decontaminate.find_benchmark_hits(docs, read(spark, root, "benchmark"), least_words=TELLING_WORDS,
                                              output="_hits")
    return found.where(F.col("_hits.n_hit") == 0).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mix: a row for each copy of a document, in training order."""
    sized = docs.withColumn("size", curriculum.word_count("text"))
    plan = curriculum.plan_mix(sized, curriculum.repeating_weights(docs))
    return curriculum.mixed(plan)


STAGES = [
    ("drop toxic documents", drop_toxic_documents),
    ("drop repeated lines", drop_repeated_lines),
    ("drop near duplicates", drop_near_duplicates),
    ("drop benchmark leaks", drop_benchmark_leaks),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` under ``root``; returns what the last one wrote."""
    docs, folder = read(spark, root, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
