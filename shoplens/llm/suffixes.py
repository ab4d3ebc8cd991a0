"""Removes byte strings that occur earlier in the corpus, by sorting suffixes.

Every byte covered by a string of ``length`` bytes that also starts earlier goes: in a document with a
smaller id, or earlier in the same one.  Matches may overlap but never cross documents.

Most suffixes share no long string with any other, so they are told apart before sorting.  Each window of
``length`` bytes is filed under the smallest hash of the 20-byte strings in it.  Neighbouring windows
mostly have the same one and make a segment; equal windows always meet under the same hash.  Segments
whose hash is unique are done, and of equal segments only the first is looked at further.

The suffixes left under a hash are sorted deep-shallow.  A first sort looks at 16 bytes only.  Suffixes that
agree so far are put into blind tries: each is compared with the first of its group, and branches off
by the depth and the value of its first difference.  Those without one repeat that first suffix.

A passage that very many documents hold, each with other text around it, leaves as many different segments
under one hash.  Such a hash is not sorted in one place: its windows are dealt out by a digest of all their
bytes, and of equal windows only the first of each batch is sent.

NULL is read as an empty text.  Texts shorter than ``length``, and rows without an id, lose nothing.
Ids are expected to be unique; rows that repeat one share their removals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_128_digest

from shoplens.llm.tables import sent_if_small
from shoplens.llm.words import utf8
from shoplens.session import stored

_GRAM = 20
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))
#: An odd number and its inverse modulo 2^64.
_BASE = 0x2545F4914F6CDD1D
_UNBASE = pow(_BASE, -1, 1 << 64)
_PLACE_BITS = np.uint64(20)
#: Texts are filed in pieces of this many bytes, overlapping by one window; segments of a hash are sorted
#: together with others up to this many bytes.
_PIECE = 1 << 19
_BATCH_BYTES = 1 << 22
#: A hash with more different segments than this is dealt out window by window.
MAX_SEGMENTS = 1000
#: Windows that are held at once to find equal ones before they are sent.
_HELD_WINDOWS = 1 << 18


def _digits(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on, as a number."""
    return np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)).copy()


def _windowed_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima of blocks in both directions."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:count], forward[width - 1:width - 1 + count])


@lru_cache(2)
def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of ``base`` modulo 2^64."""
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def segments(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, content, start, windows) of the segments of ``text``; ``content`` is a digest of the bytes."""
    found = []
    for offset in range(0, max(len(text) - length + 1, 0), _PIECE):
        data = np.frombuffer(text[offset:offset + _PIECE + length - 1], np.uint8)
        words = _digits(data)
        size = len(data) - _GRAM + 1
        grams = words[:size] * _MIX[0]
        grams ^= grams >> np.uint64(32)
        grams = (grams ^ words[8:8 + size]) * _MIX[1]
        grams ^= grams >> np.uint64(29)
        grams = (grams ^ words[12:12 + size]) * _MIX[2]
        grams ^= grams >> np.uint64(32)
        ranked = (grams & ~((np.uint64(1) << _PLACE_BITS) - np.uint64(1))) | np.arange(size, dtype=np.uint64)
        lowest = _windowed_min(ranked, length - _GRAM + 1)
        starts = np.concatenate(([0], np.flatnonzero(lowest[1:] != lowest[:-1]) + 1))
        ends = np.append(starts[1:], len(lowest))
        place = (lowest[starts] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
        # The grams of a segment stand for its bytes, each weighted by its place in it; where the lowest stands counts too.
        weighted = grams * (grams | np.uint64(1)) * _powers(_BASE, _PIECE + length)[:size]
        totals = np.concatenate((np.zeros(1, np.uint64), np.cumsum(weighted, dtype=np.uint64)))
        content = (totals[ends - 1 + length - _GRAM + 1] - totals[starts]) * _powers(_UNBASE, _PIECE + length)[starts]
        content = (content ^ (place - starts).astype(np.uint64) * _MIX[0]) * _MIX[1] ^ (ends - starts).astype(np.uint64)
        found.append((grams[place], content, starts + offset, ends - starts))
    if not found:
        return tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64, np.int64))
    return tuple(map(np.concatenate, zip(*found)))


def repeated_suffixes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes agree over ``length`` bytes with one that stands before them in ``starts``."""
    digits, repeated = _digits(data), np.zeros(len(starts), bool)
    first, second = digits[starts], digits[starts + 8]
    order = np.lexsort((np.arange(len(starts)), second, first))
    new = np.ones(len(order), bool)
    new[1:] = (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])
    depths = np.array([*range(16, length - 8, 8), length - 8])
    while True:
        group = np.cumsum(new) - 1
        sizes = np.bincount(group)
        keep = sizes[group] > 1
        if not keep.any():
            return repeated
        order, new = order[keep], new[keep]
        group = np.cumsum(new) - 1
        leader = order[np.flatnonzero(new)][group]
        branch, value = np.full(len(order), -1), np.zeros(len(order), np.uint64)
        for number, depth in enumerate(depths):
            open_ = np.flatnonzero(branch < 0)
            mine = digits[starts[order[open_]] + depth]
            differs = mine != digits[starts[leader[open_]] + depth]
            branch[open_[differs]], value[open_[differs]] = number, mine[differs]
        same = branch < 0
        repeated[order[same & ~new]] = True
        order, group, branch, value = order[~same], group[~same], branch[~same], value[~same]
        if not len(order):
            return repeated
        sort = np.lexsort((order, value, branch, group))
        order, group, branch, value = order[sort], group[sort], branch[sort], value[sort]
        new = np.ones(len(order), bool)
        new[1:] = (group[1:] != group[:-1]) | (branch[1:] != branch[:-1]) | (value[1:] != value[:-1])


def _runs(ids: np.ndarray, starts: np.ndarray, length: int) -> pa.RecordBatch:
    """Byte ranges covered by repeated windows; neighbouring windows become one range."""
    new = np.ones(len(ids), bool)
    new[1:] = (ids[1:] != ids[:-1]) | (starts[1:] != starts[:-1] + 1)
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(ids)) - 1
    return pa.RecordBatch.from_pydict({"id": ids[at], "start": starts[at], "end": starts[last[:len(at)]] + length})


def _later(windows: list[tuple[bytes, int, int]], firsts: dict[bytes, tuple[int, int]]) -> list[tuple[int, int]]:
    """The (id, start) of the (digest, id, start) that repeat an earlier one; ``firsts`` keeps the others."""
    repeated = []
    for digest, *place in windows:
        place = tuple(place)
        first = firsts.setdefault(digest, place)
        if first != place:
            firsts[digest] = min(first, place)
            repeated.append(max(first, place))
    return repeated


def _ranges(places: list[tuple[int, int]], length: int) -> pa.RecordBatch:
    ids, starts = np.array(sorted(places), np.int64).reshape(-1, 2).T
    return _runs(ids, starts, length)


def filed_segments(texts: DataFrame, length: int) -> DataFrame:
    """(hash, content, id, start, windows, known) of the segments of ``texts`` (id, text).

    Segments that are read together and have the same hash are ``known`` to share it, and have numbers there that
    tell them apart.  For all others to find, a row with nothing but the hash stands for them.  So not even a passage
    in very many texts brings many rows with the same ``hash`` and ``known``.
    """
    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [segments(value.as_py(), length) for value in part.column(1)]
                ids = np.repeat(part.column(0).to_numpy(), [len(f[0]) for f in found])
                hashes, content, starts, windows = map(np.concatenate, zip(*found))
                different, which, counts = np.unique(hashes.view(np.int64), return_inverse=True, return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "hash": hashes.view(np.int64), "content": content.view(np.int64), "id": ids, "start": starts,
                    "windows": windows, "known": pa.array(np.arange(len(ids)), mask=counts[which] == 1)})
                shared = different[counts > 1]
                nothing = pa.nulls(len(shared), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(shared), *[nothing] * 5],
                                                 ["hash", "content", "id", "start", "windows", "known"])

    return texts.mapInArrow(file, "hash long, content long, id long, start long, windows long, known long")


def repeated_ranges(docs: DataFrame, key: str, text: str, length: int, max_segments: int = MAX_SEGMENTS) -> DataFrame:
    """(id, start, end) of byte ranges to remove; ranges may overlap."""
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), utf8(text).alias("text"))

    # Most hashes are unique, and their segments are not kept.
    sharing = F.count("*").over(Window.partitionBy("hash", "known"))
    filed = stored(filed_segments(texts, length).withColumn("sharing", sharing)
                   .where("known IS NOT NULL OR (sharing > 1 AND id IS NOT NULL)").drop("known", "sharing"))
    kinds = stored(filed.groupBy("hash", "content").agg(F.min(F.struct("id", "start", "windows")).alias("first"),
                                                        F.count("*").alias("n")))
    copies = (filed.join(kinds.where("n > 1"), ["hash", "content"])
              .where((F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start")))
              .select("id", "start", (F.col("start") + F.col("windows") - 1 + length).alias("end")))

    several = (kinds.groupBy("hash").count().where(F.col("count") > 1)
               .select("hash", (F.col("count") > max_segments).alias("dealt")))
    open_ = kinds.join(several, "hash").select("hash", "dealt", "first.*")
    wanted = stored(open_.groupBy("id").agg(F.collect_list(F.struct("start", "windows", "hash", "dealt")).alias("segments")))

    # Rows are segments (no end), single windows (their digest as bytes), or ranges known to repeat (no bytes).
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts: dict[bytes, tuple[int, int]] = {}

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "hash": pa.array([int.from_bytes(digest[:8], "little", signed=True) for digest in firsts], pa.int64()),
                "id": pa.array([place[0] for place in firsts.values()], pa.int64()),
                "start": pa.array([place[1] for place in firsts.values()], pa.int64()),
                "end": pa.array([place[1] + length for place in firsts.values()], pa.int64()),
                "bytes": pa.array(list(firsts), pa.binary())})

        for batch in batches:
            for owner, value, asked in zip(*(batch.column(n) for n in range(3))):
                owner, value, asked = owner.as_py(), value.as_py(), asked.as_py()
                whole = [s for s in asked if not s["dealt"]]
                yield pa.RecordBatch.from_pydict({
                    "hash": pa.array([s["hash"] for s in whole], pa.int64()),
                    "id": pa.array([owner] * len(whole), pa.int64()),
                    "start": pa.array([s["start"] for s in whole], pa.int64()),
                    "end": pa.nulls(len(whole), pa.int64()),
                    "bytes": pa.array([value[s["start"]:s["start"] + s["windows"] - 1 + length] for s in whole], pa.binary())})
                known = _later([(xxh3_128_digest(value[at:at + length]), owner, at) for s in asked if s["dealt"]
                                for at in range(s["start"], s["start"] + s["windows"])], firsts)
                if known:
                    ranges = _ranges(known, length)
                    yield pa.RecordBatch.from_pydict({"hash": ranges["id"], "id": ranges["id"], "start": ranges["start"],
                                                      "end": ranges["end"], "bytes": pa.nulls(len(ranges), pa.binary())})
                if len(firsts) >= _HELD_WINDOWS:
                    yield sent()
                    firsts.clear()
        if firsts:
            yield sent()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
            known = [r[1:4] for r in rows if r[4] is None]
            if known:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*known)], ["id", "start", "end"])
            repeated = _later([(r[4], r[1], r[2]) for r in rows if r[3] is not None and r[4] is not None], {})
            if repeated:
                yield _ranges(repeated, length)
            rows = sorted((r for r in rows if r[3] is None), key=lambda r: r[1:3])
            if not rows:
                return
            sizes = np.array([len(r[4]) for r in rows])
            counts = sizes - length + 1
            begins = np.cumsum(sizes) - sizes
            inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            hits = repeated_suffixes(np.frombuffer(b"".join(r[4] for r in rows), np.uint8),
                                     np.repeat(begins, counts) + inner, length)
            ids = np.repeat(np.array([r[1] for r in rows], np.int64), counts)[hits]
            yield _runs(ids, (np.repeat(np.array([r[2] for r in rows], np.int64), counts) + inner)[hits], length)

        held, size = [], 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= _BATCH_BYTES and row[0] != held[-1][0]:
                    yield from done(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4] or b"") + 16
        if held:
            yield from done(held)

    strings = texts.join(sent_if_small(wanted, 4 * F.size("segments")), "id").select("id", "text", "segments").mapInArrow(
        cut, "hash long, id long, start long, end long, bytes binary")
    matches = strings.repartition("hash").sortWithinPartitions("hash").mapInArrow(compare, "id long, start long, end long")
    return copies.unionByName(matches)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 100,
                   output: str = "kept") -> DataFrame:
    """``docs`` with a struct ``output``: n_bytes, n_removed, n_spans, the remaining ``bytes`` and their sha256."""
    ranges = repeated_ranges(docs, key, text, length)
    gone = stored(ranges.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("_gone"))
                  .withColumnRenamed("id", "_id"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, bytes binary, sha256 string")
    def without(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for value, start, end in zip(texts, starts, ends):
            kept, at, removed, spans = [], 0, 0, 0
            if start is not None:
                reach = -1
                for a, b in sorted(zip(start, end)):
                    if a > reach:
                        kept.append(value[at:a])
                        spans += 1
                    removed += max(0, b - max(a, reach))
                    reach = at = max(reach, b)
            kept = b"".join([*kept, value[at:]])
            out.append((len(value), removed, spans, kept, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "bytes", "sha256"])

    joined = docs.join(sent_if_small(gone, 2 * F.size("_gone")), F.col(key) == F.col("_id"), "left")
    return joined.withColumn(output, without(utf8(text), F.col("_gone.start"), F.col("_gone.end"))).drop("_id", "_gone")
