"""Toxicity by compression distance between two zstandard dictionaries.

One dictionary is trained on ordinary text, the other on what toxic text
repeats more often than ordinary text does.  Both share the ordinary part, so
a window of text compresses alike with either unless it holds toxic wording.
Every window is compressed twice; the difference in length is weighed by how
much more often that difference occurs in toxic than in ordinary labelled
texts, and the sum over a text is turned into a score whose 0.5 is the
threshold that separates the labelled texts best.

A window is one lower-case word between fixed padding.  The padding keeps
zstandard from storing short windows as they are, and equal words share one
result, which whole texts need to be scored quickly.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import read_table

DICTIONARY_BYTES = 32 << 10
LEVEL = 12
PADDING = b"\n" * 64
SPREAD = 20  # differences beyond this many bytes count as this many
#: ASCII letters and all bytes of other letters stay, everything else parts words.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
#: Words remembered at most, in two halves of which the older goes first.
CACHED_WORDS = 120_000
#: A toxic word occurs in so many times more toxic texts than its use in ordinary texts would give.
TIMES = 4
#: Labelled texts that the dictionaries are fitted on, at most, and their greatest length.
TOXIC_TEXTS = 2_000
ORDINARY_TEXTS = 4_000
TEXT_CHARS = 20_000


def _words(text: str) -> list[bytes]:
    return text.lower().encode().translate(LETTERS).split()


@dataclass(frozen=True)
class ToxicityModel:
    """Two raw dictionaries, a weight for each length difference, and the calibration of the sum."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]
    threshold: float
    scale: float


class _Scorer(dict):
    """Maps a word to the difference of its compressed lengths, or to that difference's weight."""

    def __init__(self, ordinary: bytes, toxic: bytes, weights: tuple[float, ...] | None = None):
        super().__init__()
        self.older: dict = {}
        self.weights = weights
        self.lengths = [self._compressor(d) for d in (ordinary, toxic)]

    @staticmethod
    def _compressor(content: bytes):
        raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=raw, write_content_size=False).compress

    def _measured(self, word: bytes):
        window = PADDING + b" " + word + b" " + PADDING[:16]
        ordinary, toxic = (len(compress(window)) for compress in self.lengths)
        found = max(-SPREAD, min(SPREAD, ordinary - toxic)) + SPREAD
        return found if self.weights is None else self.weights[found]

    def __missing__(self, word: bytes):
        value = self.older.get(word)
        if value is None:
            value = self._measured(word)
        if len(self) >= CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value


def _dictionaries(toxic: list[list[bytes]], ordinary: list[list[bytes]]) -> tuple[bytes, bytes]:
    """Ordinary and toxic dictionary; words repeated clearly more often in toxic texts make the difference."""
    joined = [b" " + b" ".join(words) + b" " for words in ordinary]
    samples = [t[i : i + 400] for t in joined for i in range(0, len(t), 400)][:20_000]
    try:
        shared = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        shared = b"".join(samples)[-DICTIONARY_BYTES:]
    often, usual = (Counter(w for words in texts for w in set(words)) for texts in (toxic, ordinary))
    ratio = len(toxic) / len(ordinary)
    expected = {w: ratio * (usual[w] + 1) for w in often}
    # Several times as often, so that a language or topic with slightly more toxic texts is not marked whole.
    marked = [w for w, n in often.items() if n > 1 and n > TIMES * expected[w] and n - expected[w] > 2.5 * math.sqrt(n + expected[w])]
    special = b"".join(b" " + w + b" " for w in sorted(marked, key=lambda w: (often[w], w)))[-DICTIONARY_BYTES:]
    # Ordinary words that share parts with toxic ones would gain too; with them in the shared part they don't.
    gain = _Scorer(shared + bytes(len(special)), shared + special)
    toxic_words = set(marked)
    alike = [w for w, n in usual.items() if n > 2 and w not in toxic_words and gain[w] > SPREAD]
    shared += b"".join(b" " + w + b" " for w in sorted(alike, key=lambda w: (usual[w], w)))[-DICTIONARY_BYTES:]
    # Bytes that no word holds keep both dictionaries equally long, so offsets cost the same.
    return shared + bytes(len(special)), shared + special


def train(texts: list[tuple[str, int]]) -> ToxicityModel | None:
    """Fit the model on ``(text, 1 if toxic else 0)`` pairs; None unless both labels occur with words."""
    split = [(w, y) for w, y in ((_words(t), y) for t, y in texts) if w]
    toxic, ordinary = ([w for w, y in split if y == k] for k in (1, 0))
    if not toxic or not ordinary:
        return None
    dictionaries = _dictionaries(toxic, ordinary)
    differences = _Scorer(*dictionaries)
    counts = np.array([np.bincount([differences[w] for w in words], minlength=2 * SPREAD + 1) for words, _ in split])
    labels = np.array([y for _, y in split])
    per_label = np.array([counts[labels == k].sum(0) for k in (0, 1)])
    expected = per_label.sum(0) * per_label.sum(1, keepdims=True) / per_label.sum()
    weights = np.log((per_label[1] + 1) / (expected[1] + 1)) - np.log((per_label[0] + 1) / (expected[0] + 1))
    sums = counts @ weights
    order = np.argsort(sums, kind="stable")
    # Errors if everything from position i on counts as toxic.
    errors = np.concatenate([[0], np.cumsum(labels[order])]) + np.concatenate([[0], np.cumsum(1 - labels[order][::-1])])[::-1]
    edges = np.concatenate([[sums.min() - 1], (sums[order][1:] + sums[order][:-1]) / 2, [sums.max() + 1]])
    best = np.flatnonzero(errors == errors.min())
    threshold = float(edges[best[len(best) // 2]])
    return ToxicityModel(*dictionaries, tuple(weights.tolist()), threshold, max(float(sums[labels == 1].std()) / 4, 0.5))


@lru_cache(maxsize=2)
def _loaded(model: ToxicityModel) -> _Scorer:
    return _Scorer(model.ordinary, model.toxic, model.weights)


def _sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-max(-60.0, min(60.0, x))))


def toxicity(text: Column, model: ToxicityModel | None) -> Column:
    """Score of each whole text from 0 to 1; 0.5 and more counts as toxic.

    Null and empty texts score as a text without any word; without a model every score is 0.
    """
    if model is None:
        return F.lit(0.0)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weight = _loaded(model).__getitem__
        sums = (math.fsum(map(weight, _words(t.as_py() or ""))) for t in texts)
        return pa.array((_sigmoid((s - model.threshold) / model.scale) for s in sums), pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are for testing only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Train on labelled documents that are not held out.

    Takes at most ``TOXIC_TEXTS`` and ``ORDINARY_TEXTS`` texts of at most
    ``TEXT_CHARS`` characters, chosen by a hash of the doc_id, so the driver
    holds a bounded sample.  A doc_id labelled twice counts as toxic if one of
    its labels does.
    """
    known = labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("y"))
    by_hash = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = by_hash.where("y = 1").limit(TOXIC_TEXTS).unionByName(by_hash.where("y = 0").limit(ORDINARY_TEXTS))
    short = docs.where(F.length("text") <= TEXT_CHARS).select("doc_id", "text")
    rows = short.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y").collect()
    return train([(r["text"], r["y"]) for r in sorted(rows)])


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document, with the fold it belongs to."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit(docs, read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
