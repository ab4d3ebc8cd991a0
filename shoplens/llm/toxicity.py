"""Scores texts for toxicity by how well two zstandard dictionaries compress their windows.

One dictionary is made from toxic text, the other from ordinary text.  A window that the toxic
dictionary makes shorter than the ordinary one does holds what toxic text is made of.  The gains of
a document's windows, in bytes, are turned into a probability by a logistic curve that is fitted on
labelled texts; texts over the threshold are toxic.

Natural text gives zstandard too little to go by in a short window: a single insult costs about as
many bytes as the reference to it.  So words are first cut to their stems (their first bytes) and
each stem is written as a 16-byte code, which only compresses if the dictionary or the window
itself has it.  A dictionary holds the stems that its class uses significantly and several times more often.

NULL and empty texts have no gain and get the score of a text without toxic words.  With no
labelled text of either class, every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shoplens.llm.words import utf8, words

STEM_CHARACTERS = 5
WINDOW_WORDS = 16
_CODE = 16
#: The classifier is fitted on this many different labelled texts of each class at most.
MAX_TEXTS_PER_CLASS = 4000
#: Stems in each dictionary at most.
MAX_STEMS = 2000
THRESHOLD = 0.7
#: A stem is telling if its class uses it in at least this many times the other's share of texts.
MIN_RATIO = 3


def _stem(word: bytes) -> bytes:
    """The first characters of ``word``, which may be several bytes each."""
    return word[:STEM_CHARACTERS] if word.isascii() else word.decode(errors="replace")[:STEM_CHARACTERS].encode()


def _codes(text: bytes) -> bytes:
    return b"".join([xxh3_128_digest(_stem(w)) for w in words(text)])


def _compressor(stems: list[bytes]) -> zstandard.ZstdCompressor:
    content = b"".join(map(xxh3_128_digest, reversed(stems))) + bytes(_CODE)
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, min_match=6, window_log=17, hash_log=14, chain_log=6, search_log=1,
        target_length=1, write_checksum=False, write_content_size=False, write_dict_id=False)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


@dataclass
class ToxicityModel:
    """Stems of both dictionaries, most telling first, and the logistic curve over the gains."""

    toxic: list[bytes]
    ordinary: list[bytes]
    curve: tuple[float, ...] | None = None

    def gains(self, texts) -> np.ndarray:
        """Per text: the gains of all its windows and of its best window, in codes saved, and its words."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)
        step, out = WINDOW_WORDS * _CODE, np.zeros((len(texts), 3))
        for row, text in enumerate(texts):
            codes, total, best = _codes(text), 0, 0
            for at in range(0, len(codes), step):
                window = codes[at:at + step]
                gain = len(ordinary.compress(window)) - len(toxic.compress(window))
                total += gain
                best = max(best, gain)
            out[row] = max(0, total) / _CODE, best / _CODE, len(codes) // _CODE
        return out

    def scores(self, gains: np.ndarray) -> np.ndarray:
        if self.curve is None:
            return np.zeros(len(gains))
        return 1 / (1 + np.exp(-np.clip(_features(gains) @ np.array(self.curve), -30, 30)))


def _features(gains: np.ndarray) -> np.ndarray:
    total, best, length = gains.T
    return np.column_stack((np.ones(len(gains)), np.log1p(total), np.log1p(best), total / (1 + length / 100)))


def _fit_curve(gains: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a little ridge so that separable classes converge."""
    x = _features(gains)
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-3] + [0.1] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - ridge @ beta
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(b) for b in beta)


def _sample(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> tuple[DataFrame, dict[int, int]]:
    """Different labelled texts (label, text) within the bound, and how many there are of each class."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).select(key, F.col(label).alias("label"))
    hashed = docs.where(F.col(text).isNotNull()).select(key, F.xxhash64(text).alias("hash"))
    texts = hashed.join(known, key).groupBy("label", "hash").agg(F.min(key).alias(key))
    counts = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    chosen = None
    for value in (0, 1):
        some = texts.where(F.col("label") == value).orderBy("hash").limit(MAX_TEXTS_PER_CLASS)
        chosen = some if chosen is None else chosen.unionByName(some)
    picked = docs.select(key, text).join(F.broadcast(chosen.withColumnRenamed("hash", "_hash")), key)
    return picked.where(F.xxhash64(text) == F.col("_hash")).select("label", utf8(text).alias("text")), counts


def _telling_stems(sample: DataFrame, least: float = 5.0) -> tuple[list[bytes], list[bytes]]:
    """Stems in significantly and several times more texts of one class than of the other, the most significant first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                stems = list({_stem(w) for w in words(text)})
                yield pa.RecordBatch.from_pydict({"stem": pa.array([*stems, b""], pa.binary()),
                                                  "label": pa.array([label] * (len(stems) + 1), pa.int32())})

    seen = (sample.select(F.col("label").cast("int"), "text").mapInArrow(count, "stem binary, label int")
            .groupBy("stem").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")))
    # The empty stem stands once in every text, so its counts are those of the classes.
    total = seen.where(F.length("stem") == 0).first()
    if total is None or not total["bad"] or not total["good"]:
        return [], []
    bad, good = total["bad"], total["good"]
    share = (F.col("bad") + F.col("good") + 1) / (bad + good + 2)
    z = (F.col("bad") / bad - F.col("good") / good) / F.sqrt(share * (1 - share) * (1 / bad + 1 / good))
    scored = seen.where(F.length("stem") > 0).select("stem", "bad", "good", z.alias("z"))
    # With many texts even a common word's slight surplus is significant, so the surplus must be large too.
    in_toxic, in_plain = F.col("bad") / bad, F.col("good") / good
    toxic = (scored.where((F.col("z") >= least) & (F.col("bad") >= 3) & (in_toxic >= MIN_RATIO * in_plain))
             .orderBy(F.desc("z"), "stem").limit(MAX_STEMS))
    plain = (scored.where((F.col("z") <= -least) & (F.col("good") >= 3) & (in_plain >= MIN_RATIO * in_toxic))
             .orderBy("z", "stem").limit(MAX_STEMS))
    return [bytes(r["stem"]) for r in toxic.collect()], [bytes(r["stem"]) for r in plain.collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic") -> ToxicityModel:
    """Fits the dictionaries and the curve on the texts of ``docs`` that ``labels`` marks 0 or 1."""
    sample, counts = _sample(docs, labels, key, text, label)
    model = ToxicityModel(*_telling_stems(sample))
    if not counts.get(0) or not counts.get(1):
        return model
    rows = _with_gains(sample, model, "text", "gains").select("label", "gains.*").collect()
    toxic = np.array([r["label"] for r in rows], float)
    gains = np.array([[r["total"], r["best"], r["words"]] for r in rows])
    weight = np.where(toxic == 1, counts[1] / max(1, toxic.sum()), counts[0] / max(1, (1 - toxic).sum()))
    model.curve = _fit_curve(gains, toxic, weight * len(toxic) / weight.sum())
    return model


def _with_gains(docs: DataFrame, model: ToxicityModel, text: str, output: str) -> DataFrame:
    @F.pandas_udf("total double, best double, words double, score double")
    def measured(texts: pd.Series) -> pd.DataFrame:
        gains = model.gains(texts)
        return pd.DataFrame({"total": gains[:, 0], "best": gains[:, 1], "words": gains[:, 2],
                             "score": model.scores(gains)})

    return docs.withColumn(output, measured(utf8(text)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """``docs`` with a struct ``output``: total and best window gain, and ``score`` from 0 to 1."""
    return _with_gains(docs, model, text, output)

