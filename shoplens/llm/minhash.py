"""Near-duplicate documents by b-bit MinHash over word shingles.

Each document's distinct shingles are hashed; the smallest value under each of many hash functions
is its signature.  Rows of the signature are joined into bands, and documents that agree on a band
are candidates.  Of every minimum only the two lowest bits are kept beside, packed into longs: the
share of equal bit pairs, corrected for chance agreement, estimates the similarity of a candidate
pair and dismisses clear misses.  What is left is confirmed on the full shingle sets.

Documents with equal shingle sets are first folded into one, and candidates are linked without making
all pairs of a large group (see ``buckets``).

Texts without words, NULL texts and rows without an id are linked with nothing.  Rows that repeat an
id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from shoplens.llm.buckets import linked_groups
from shoplens.llm.tables import sent_if_small
from shoplens.llm.words import utf8
from shoplens.session import stored

BANDS, ROWS = 24, 4
_BITS_PER_LONG = 32
_CHUNK = 16384
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``width`` words; all words as one run if fewer."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    size = min(width, len(found))
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    joined = np.zeros(len(found) - size + 1, np.uint64)
    for at in range(size):
        joined = (joined ^ hashes[at:len(hashes) - size + 1 + at]) * _MIX
        joined ^= joined >> np.uint64(29)
    return np.unique(joined)


class Signer:
    """MinHash bands and packed low bits of a set of hashes."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 7):
        random = np.random.default_rng(seed)
        self.bands, self.rows = bands, rows
        self.factors = random.integers(1, 2**63, bands * rows, np.uint64) * np.uint64(2) + np.uint64(1)
        self.offsets = random.integers(0, 2**63, bands * rows, np.uint64)

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        lowest = np.full(self.bands * self.rows, np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(hashes), _CHUNK):
            values = hashes[at:at + _CHUNK, None] * self.factors + self.offsets
            values ^= values >> np.uint64(32)
            np.minimum(lowest, (values * _MIX).min(axis=0), out=lowest)
        return lowest

    def sign(self, hashes: np.ndarray) -> tuple[list[int], list[int]]:
        lowest = self.minima(hashes)
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in lowest.reshape(self.bands, self.rows).T:
            keys = (keys ^ row) * _MIX
            keys ^= keys >> np.uint64(31)
        low = np.zeros(-(-len(lowest) // _BITS_PER_LONG) * _BITS_PER_LONG, np.uint64)
        # The minima are small numbers, but their low bits are as random as any.
        low[:len(lowest)] = lowest & np.uint64(3)
        shifts = np.arange(0, 64, 2, dtype=np.uint64)
        packed = np.bitwise_or.reduce(low.reshape(-1, _BITS_PER_LONG) << shifts, axis=1)
        return keys.view(np.int64).tolist(), packed.view(np.int64).tolist()


def signatures(docs: DataFrame, key: str, text: str, width: int) -> DataFrame:
    """(id, size, digest, bands, bits) of every row; without words all but the size are NULL."""
    signer = Signer()

    @F.pandas_udf("size long, digest binary, bands array<long>, bits array<long>")
    def signed(texts: pd.Series) -> pd.DataFrame:
        out = []
        for value in texts:
            hashes = shingle_hashes(value, width)
            out.append((len(hashes), xxh3_128_digest(hashes.tobytes()), *signer.sign(hashes)) if len(hashes)
                       else (0, None, None, None))
        return pd.DataFrame(out, columns=["size", "digest", "bands", "bits"])

    return docs.select(F.col(key).alias("id"), signed(utf8(text)).alias("s")).select("id", "s.*")


def estimated_similarity(left: Column, right: Column, count: int = BANDS * ROWS) -> Column:
    """Share of equal minima, from the packed bit pairs: unequal minima agree by chance in a quarter."""
    def unequal(x: Column) -> Column:
        return F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))

    differing = F.aggregate(F.zip_with(left, right, lambda a, b: a.bitwiseXOR(b)), F.lit(0),
                            lambda total, x: total + unequal(x))
    return ((1 - differing / count) - 0.25) / 0.75


def similar_texts(left: Iterable[bytes], right: Iterable[bytes], width: int, percent: int) -> list[bool]:
    """Which pairs of texts have full shingle sets of the wanted similarity.

    A text's set is kept while it comes again on the same side, so a text with very many partners is hashed once.
    """
    out, texts, sets = [], [None, None], [None, None]
    for pair in zip(left, right):
        for side, text in enumerate(pair):
            if text != texts[side]:
                texts[side], sets[side] = text, shingle_hashes(text, width)
        one, other = sets
        common = len(np.intersect1d(one, other, assume_unique=True))
        out.append(100 * common >= percent * (len(one) + len(other) - common))
    return out


def _confirmed(pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b, left, right) whose texts have full shingle sets of the wanted similarity."""
    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(similar_texts(left, right, width, percent), dtype=bool)

    return pairs.where(similar("left", "right"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5,
                          percent: int = 80) -> DataFrame:
    """(id, size, component, kept) for every row of ``docs``.

    Documents are linked when their shingle sets share at least ``percent`` % of their union.
    ``component`` is the smallest id reachable over links; the document that has it is ``kept``.
    """
    signed = stored(signatures(docs, key, text, width))
    linkable = signed.where(F.col("digest").isNotNull() & F.col("id").isNotNull())
    sets = stored(linkable.groupBy("digest").agg(
        F.min("id").alias("first"), F.first("size").alias("size"), F.first("bands").alias("bands"),
        F.first("bits").alias("bits")))
    members = sets.select(F.col("first").alias("id"), F.struct("size", "bits").alias("profile"),
                          F.explode("bands").alias("bucket"))

    def texts(wanted: DataFrame) -> DataFrame:
        found = docs.select(F.col(key).alias("id"), utf8(text).alias("text")).join(sent_if_small(wanted), "id")
        return found.groupBy("id").agg(F.min("text").alias("text"))

    groups = linked_groups(members, lambda one, other: _may_match(one, other, percent), texts,
                           lambda pairs: _confirmed(pairs, width, percent))
    classes = stored(sets.join(groups, sets["first"] == groups["vertex"], "left")
                           .select("digest", F.coalesce("component", "first").alias("component")))
    return (signed.join(classes, "digest", "left")
            .select("id", "size", F.coalesce("component", "id").alias("component"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True))))


def _may_match(one: Column, other: Column, percent: int) -> Column:
    """Set sizes allow the similarity, and the estimate is within five standard errors of it."""
    least, count = percent / 100, BANDS * ROWS
    equal = least + (1 - least) / 4
    margin = 5 * (equal * (1 - equal) / count) ** 0.5 / 0.75
    sizes = 100 * F.least(one["size"], other["size"]) >= percent * F.greatest(one["size"], other["size"])
    return sizes & (estimated_similarity(one["bits"], other["bits"]) >= least - margin)
