"""The corpus operators applied to the tables of a folder.

Each function takes (spark, root) and returns the operator's result for every row of its table,
reduced to ids, counts and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (curriculum, decontaminate, filter_audit, licenses, line_dedup, main_text, minhash, search,
                          suffixes, toxicity, vectors)
from shoplens.llm import personal_data as personal_data_spans
from shoplens.llm.tables import numbered_as_sorted, read
from shoplens.session import stored


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, the places of stated licence phrases, and all licence labels."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return licenses.scan_licenses(docs).select("doc_id", "license.*")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Per page: the main text of its html."""
    pages = read(spark, root, "pages").select("page_id", "url", "html")
    return (main_text.extract_main_text(pages).select("page_id", "url", "text")
            .withColumn("n_chars", F.length("text").cast("long")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words the training mix takes, and where in training they come.

    ``taken`` and ``places`` are read from the sorted mix: the words of its rows, and their numbers from 0.
    """
    docs = (read(spark, root, "documents")
            .select("doc_id", "source", curriculum.word_count("text").alias("size"), F.monotonically_increasing_id().alias("row")))
    plan = stored(curriculum.plan_mix(docs, curriculum.repeating_weights(docs)))
    mix = curriculum.mixed(plan, text=None).select("row", "words")
    found = (numbered_as_sorted(mix, "place").groupBy("row")
             .agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list("place")).alias("places")))
    return (plan.drop("taken").join(found, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"),
                    "positions", F.coalesce("places", F.array().cast("array<long>")).alias("places")))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many of its words stand in passages of the benchmark, and of which items."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_hits(docs, read(spark, root, "benchmark")).select("doc_id", "benchmark.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its toxicity, learnt from the two thirds of the labelled documents not held out."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.fit_toxicity(docs, read(spark, root, "labels").where(~held_out))
    return (toxicity.score_toxicity(docs, model)
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"))
            .withColumn("predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its group of near duplicates by four-word shingles, and whether it is kept."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    groups = minhash.near_duplicate_groups(docs, width=4)
    return groups.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                         F.col("component").alias("component_id"), "kept")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Per embedding: how many others are nearly parallel to it, its group, and whether it is kept."""
    groups = vectors.similar_vectors(read(spark, root, "embeddings"))
    return groups.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its text without the lines that occur before, and how many were removed."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_removed", "text")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many spans of personal data of each kind it has, and where."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    found = personal_data_spans.find_personal_data(docs)
    count = lambda kind: F.size(F.filter("personal", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("personal", lambda s: s["kind"] != "id")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in personal_data_spans.KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"), listed("personal").alias("spans"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the bytes that repeat an earlier passage of 100 bytes or more, and a digest of the rest."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return suffixes.remove_repeats(docs).select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans",
                                                F.col("kept.sha256").alias("kept_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """Per language, filter order and step: what five text filters remove, keep and lose."""
    docs = read(spark, root, "documents").select("doc_id", "text", "lang")
    filters = filter_audit.text_filters("text")
    sets = filter_audit.failed_sets(docs, read(spark, root, "labels"), filters)
    return filter_audit.audit_orders(sets, "".join(filters) + "E")


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """Per benchmark item: the 50 documents that share most with it."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return search.rank_documents(docs, read(spark, root, "benchmark"))
