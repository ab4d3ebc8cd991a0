"""Finds the best documents for each of many queries, by the words they share.

A rare term weighs more than a common one, and an occurrence counts more in a short document.  Scores are
exact integers, so every run ranks alike.

Queries and documents form two hierarchies.  A node of queries knows every term below it with its weight,
and a node of documents knows the most that any document below it gains from each term.  The product of
the two is a bound on all scores below both.  If it is less than the weakest score that the node's queries
still need for their lists, no pair below is scored.  Documents are bounded as batches, then as leaves of
similar documents; queries as groups that share common terms, then one by one.

A first search of one document in 64 finds scores that each list has at least.  They only save work: all
documents are searched after it.  They also keep the number of rows that each task sends small.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shoplens.llm.words import utf8, words
from shoplens.session import stored

#: Queries are searched in blocks with about this many terms, which every task holds.
BLOCK_TERMS = 100_000
_GROUP = 32
_LEAF = 32
_CELLS = 1 << 22
_SEED_SHARE = 64


class _Queries:
    """The hierarchy of a block of queries: groups of similar ones with the weights of their terms."""

    def __init__(self, terms: list[list[int]], weights: list[int]):
        self.weights = np.array(weights, np.int64)
        self.commonest = np.argsort(self.weights, kind="stable")
        place = np.argsort(self.commonest)
        order = sorted(range(len(terms)), key=lambda n: sorted(place[terms[n]].tolist()))
        most = max((int(self.weights[t].sum()) for t in terms), default=0) * 1_000_000
        self.number = np.float64 if most < 1 << 53 else np.int64  # whole numbers, exact in either
        self.groups = []
        for at in range(0, len(order), _GROUP):
            members = np.array(order[at:at + _GROUP])
            held = np.unique(np.concatenate([np.array(terms[n], np.int64) for n in members]))
            matrix = np.zeros((len(held), len(members)), self.number)
            for column, n in enumerate(members):
                rows = np.searchsorted(held, terms[n])
                matrix[rows, column] = self.weights[terms[n]]
            self.groups.append((members, held, matrix.max(axis=1), matrix))


class _Best:
    """The ``k`` best documents of each query so far; ``least`` is what another one has to reach."""

    def __init__(self, k: int, least: np.ndarray):
        self.k, self.least = k, least.copy()
        self.rows = [np.zeros(0, np.int64)] * 3  # query, score, document

    def add(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        query, score, doc = map(np.concatenate, zip(self.rows, *found))
        order = np.lexsort((doc, -score, query))
        query, score, doc = query[order], score[order], doc[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        self.rows = [column[rank < self.k] for column in (query, score, doc)]


def _search(queries: _Queries, best: _Best, ids: np.ndarray, gains: np.ndarray) -> None:
    """Adds a batch of documents to ``best``; ``gains`` has a row per document and a column per term."""
    held = gains[:, queries.commonest] > 0
    first = held.argmax(axis=1)
    held[np.arange(len(held)), first] = False
    order = np.lexsort((held.argmax(axis=1), first))
    ids, gains = ids[order], gains[order]
    leaves = np.arange(0, len(ids), _LEAF)
    most = np.maximum.reduceat(gains, leaves, axis=0)
    whole = most.max(axis=0)
    found = []
    for members, terms, heaviest, matrix in queries.groups:
        least = np.maximum(best.least[members], 1)
        if whole[terms] @ heaviest < least.min():
            continue
        near = np.flatnonzero(most[:, terms] @ heaviest >= least.min())
        near = near[(most[np.ix_(near, terms)] @ matrix >= least).any(axis=1)]
        rows = (leaves[near][:, None] + np.arange(_LEAF)).ravel()
        rows = rows[rows < len(ids)]
        scores = gains[np.ix_(rows, terms)] @ matrix
        row, column = np.nonzero(scores >= least)
        found.append((members[column], scores[row, column].astype(np.int64), ids[rows[row]]))
    if found:
        best.add(found)


def _term_counts(docs: DataFrame, key: str, text: str, numbers: dict[bytes, int]) -> DataFrame:
    """(id, size, terms, counts): the number of terms in each text, and which of ``numbers`` it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                sizes, terms, counts = [], [], []
                for value in part.column(1):
                    found = words(value.as_py())
                    held = Counter(number for number in map(numbers.get, found) if number is not None)
                    sizes.append(len(found))
                    terms.append(list(held))
                    counts.append(list(held.values()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                     pa.array(counts, pa.list_(pa.int64()))], ["id", "size", "terms", "counts"])

    return docs.select(F.col(key).cast("long").alias("id"), utf8(text).alias("text")).mapInArrow(
        count, "id long, size long, terms array<int>, counts array<long>")


def _best_documents(counted: DataFrame, queries: _Queries, n_docs: int, n_terms: int, k: int, least: np.ndarray) -> DataFrame:
    """(query, doc_id, score, rank) of the ``k`` best documents per query that reach ``least``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, width = _Best(k, least), len(queries.weights)
        step = max(1, _CELLS // max(1, width))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                ids, sizes, terms, counts = batch.slice(at, step).columns
                length = np.array([50 + 50 * n * n_docs // n_terms for n in sizes.to_pylist()], np.int64)
                row = np.repeat(np.arange(len(ids)), np.diff(terms.offsets.to_numpy()))
                often = counts.flatten().to_numpy()
                gains = np.zeros((len(ids), width), queries.number)
                gains[row, terms.flatten().to_numpy()] = 1_000_000_000 * often // (1000 * often + 20 * length[row])
                _search(queries, best, ids.to_numpy(), gains)
        yield pa.RecordBatch.from_arrays([pa.array(best.rows[n]) for n in (0, 2, 1)], ["query", "doc_id", "score"])

    found = counted.where("id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "query long, doc_id long, score long")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` documents with the highest scores above 0 for each item.

    Equal scores are ranked by document key.  Terms are runs of letters, digits and characters above ASCII;
    only A-Z are lower-cased.  Texts that are NULL or empty have no terms and match nothing.  Repeated rows of
    a document are ranked each; rows with the same item key are one item with the terms of all of them.
    Documents without a key count in the statistics, but are not ranked.
    """
    spark = docs.sparkSession
    terms = stored(items.select(F.col(item_key).alias("item_id"), F.explode(F.regexp_extract_all(
        F.translate(F.col(item_text), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))).alias("term")).distinct())
    blocks = -(-terms.count() // BLOCK_TERMS)
    results = []
    for block in range(blocks):
        rows = (terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
                .groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms")).orderBy("item_id").collect())
        if not rows:
            continue
        numbers = {term: n for n, term in enumerate(sorted({term for row in rows for term in row["terms"]}))}
        counted = stored(_term_counts(docs, key, text, {term.encode(): n for term, n in numbers.items()}))
        total = counted.agg(F.count(F.when(F.col("size") > 0, 1)), F.sum("size")).first()
        n_docs, n_terms = total[0], total[1] or 1
        held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(n, 0) + 1))) for n in range(len(numbers))]
        queries = _Queries([[numbers[term] for term in row["terms"]] for row in rows], weights)

        least = np.zeros(len(rows), np.int64)
        seeds = counted.where(F.pmod(F.xxhash64("id"), F.lit(_SEED_SHARE)) == 0)
        for query, score in (_best_documents(seeds, queries, n_docs, n_terms, k, least)
                             .where(F.col("rank") == k).select("query", "score").collect()):
            least[query] = score
        names = spark.createDataFrame([(n, row["item_id"]) for n, row in enumerate(rows)],
                                      f"query long, item_id {terms.schema['item_id'].dataType.simpleString()}")
        found = _best_documents(counted, queries, n_docs, n_terms, k, least)
        results.append(stored(found.join(names, "query").select("item_id", F.col("rank").cast("int").alias("rank"),
                                                                "doc_id", "score")))
    if not results:
        shape = f"item_id {terms.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
        return spark.createDataFrame([], shape)
    while len(results) > 1:
        results = [results[0].unionByName(results[1]), *results[2:]]
    return results[0]
