"""Finds benchmark items inside training documents by their windows of consecutive words.

Every window of ``width`` words of an item, and the whole of a shorter item, goes into a hash set
that is broadcast to the tasks.  A document is read as numbers of benchmark words; stretches made
of benchmark words alone are hashed window by window, looked up, and verified word by word.  A
benchmark too large for one broadcast is taken in blocks of bounded size, one pass for each.  The hits
of a block are stored before the next one is sent, so only one block is held at a time.

NULL and empty texts have no words: as documents they have no hits, as items no windows.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import sent_if_small
from shoplens.llm.words import utf8, words
from shoplens.session import stored

#: Text of the benchmark items whose windows are broadcast at once.
MAX_BLOCK_BYTES = 8_000_000

RESULT = "n_words long, n_hit long, spans array<int>, items array<string>"


class WindowSet:
    """Windows of benchmark words by length, with the items they come from."""

    def __init__(self, items: list[tuple[str, bytes]], width: int, least_words: int):
        self.numbers: dict[bytes, int] = {}
        windows: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            found = words(text)
            if len(found) < max(least_words, 1):
                continue
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in found], np.int32)
            size = min(width, len(ids))
            for at in range(len(ids) - size + 1):
                windows[size][ids[at:at + size].tobytes()].add(item)
        self.windows = {size: {key: tuple(sorted(of)) for key, of in found.items()} for size, found in windows.items()}
        self.hashes = {size: np.sort(self._hash(np.frombuffer(b"".join(found), np.int32).reshape(-1, size)))
                       for size, found in self.windows.items()}

    @staticmethod
    def _hash(rows: np.ndarray) -> np.ndarray:
        powers = np.cumprod(np.full(rows.shape[1], 0x9E3779B97F4A7C15, np.uint64))
        return (rows.astype(np.uint64) * powers).sum(axis=1, dtype=np.uint64)

    def hits(self, found: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Word spans (start, end) of the windows that occur in ``found``, and their items."""
        ids = np.fromiter(map(self.numbers.get, found, repeat(0)), np.int32, len(found))
        known = np.concatenate(([0], np.cumsum(ids > 0)))
        spans, items = [], set()
        for size, hashes in self.hashes.items():
            if len(ids) < size:
                continue
            starts = np.flatnonzero(known[size:] - known[:-size] == size)
            if not len(starts):
                continue
            rows = np.lib.stride_tricks.sliding_window_view(ids, size)[starts]
            keys = self._hash(rows)
            at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
            for start in starts[hashes[at] == keys]:
                of = self.windows[size].get(ids[start:start + size].tobytes())
                if of:
                    spans.append((int(start), int(start) + size))
                    items.update(of)
        return spans, items


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text", width: int = 10, least_words: int = 1,
                        output: str = "benchmark", max_block_bytes: int = MAX_BLOCK_BYTES) -> DataFrame:
    """``docs`` with a struct column ``output`` (see ``RESULT``); an existing column of that name is replaced.

    ``n_hit`` counts the words inside any window of the benchmark, ``spans`` has the merged word
    spans as start, end, start, end..., and ``items`` the sorted ids of the items found.  Items of
    fewer than ``least_words`` words are passed over.
    """
    context = docs.sparkSession.sparkContext
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), utf8(item_text).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // max_block_bytes + 1
    block = F.pmod(F.xxhash64("id", "text"), F.lit(blocks))
    none = F.lit(None)
    earlier = None
    for number in range(blocks):
        rows = [(r["id"] or "", bytes(r["text"])) for r in items.where(block == number).collect()]
        shared = context.broadcast(WindowSet(rows, width, least_words))
        scanned = _scanner(shared)
        if number == blocks - 1:
            break
        # Hits depend on the text alone, so a digest of it stands for all rows that have it.
        hits = (docs.select(utf8(text).alias("text"))
                .select(F.sha2("text", 256).alias("_digest"), scanned("text", none.cast("array<int>"), none.cast("array<string>")).alias("hits"))
                .where("hits.n_hit > 0").select("_digest", "hits.spans", "hits.items"))
        hits = stored(hits)
        shared.destroy()
        earlier = hits if earlier is None else earlier.unionByName(hits)
    if earlier is None:
        return docs.withColumn(output, scanned(utf8(text), none.cast("array<int>"), none.cast("array<string>")))
    merged = stored(earlier.distinct().groupBy("_digest").agg(F.flatten(F.collect_list("spans")).alias("_spans"),
                                                              F.flatten(F.collect_list("items")).alias("_items")))
    joined = docs.withColumn("_digest", F.sha2(utf8(text), 256)).join(
        sent_if_small(merged, F.size("_spans") + F.size("_items") + 4), "_digest", "left")
    return joined.withColumn(output, scanned(utf8(text), "_spans", "_items")).select(*dict.fromkeys([*docs.columns, output]))


def _scanner(shared: Broadcast):
    """Adds the hits of one block of the benchmark to those of the blocks before."""
    @F.pandas_udf(RESULT)
    def scanned(texts: pd.Series, spans: pd.Series, seen: pd.Series) -> pd.DataFrame:
        made = []
        for value, spans_before, items_before in zip(texts, spans, seen):
            document = words(value)
            hits, items = shared.value.hits(document)
            if spans_before is not None:
                hits += zip(spans_before[::2], spans_before[1::2])
            if items_before is not None:
                items.update(items_before)
            hits = _merged(hits)
            made.append((len(document), sum(int(end - start) for start, end in hits),
                         [int(at) for span in hits for at in span], sorted(items)))
        return pd.DataFrame(made, columns=["n_words", "n_hit", "spans", "items"])

    return scanned
