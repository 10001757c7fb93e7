"""Document quality by labelling its lines as content or boilerplate.

A linear-chain conditional random field scores each line by a few measures of
its make-up and each pair of neighbouring lines by their labels; Viterbi
decoding finds the best labelling of all lines of a document together.  The
share of words in content lines decides whether the document is kept, after
two fixed rules on length and repetition.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import read_table

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT = 0.5
#: Labelled documents that the field is fitted on, at most, for each label.
TRAINING_TEXTS = 2_000
TRAINING_CHARS = 20_000
PIECE = 64  # lines of a training sequence; longer documents count as several
N_MEASURES = 10
MEASURES_TYPE = "struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,content_share:double>"
_ARROW = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] + [("content_share", pa.float64())]
)


@dataclass(frozen=True)
class LineModel:
    """Weight of each measure for content over boilerplate, and scores of neighbouring labels."""

    weights: tuple[float, ...]
    moves: tuple[tuple[float, float], tuple[float, float]]


#: Without labelled documents every line counts as content.
ALL_CONTENT = LineModel((1.0,) + (0.0,) * (N_MEASURES - 1), ((0.0, 0.0), (0.0, 0.0)))


def lines_of(text: str) -> tuple[np.ndarray, np.ndarray, int]:
    """Measures and word counts of the lines that have a word, and how many repeat an earlier line."""
    rows, sizes, seen = [], [], set()
    for line in text.split("\n"):
        words = line.encode().split()  # bytes: only ASCII blanks part words
        if not words:
            continue
        n, chars = len(words), len(line)
        symbols = sum(map(line.count, SYMBOLS))
        capitals = sum(map(str.isupper, line)) if not line.islower() else 0
        rows.append(
            (
                1.0,
                line in seen,
                symbols > 0.02 * chars,
                symbols > 0.1 * chars,
                capitals > 0.3 * chars,
                line.count("!") > 0.03 * chars,
                len(set(words)) < 0.5 * n,
                n < 4,
                n > 15,
                sum(map(line.count, "0123456789")) > 0.1 * chars,
            )
        )
        sizes.append(n)
        seen.add(line)
    return np.array(rows, np.float64).reshape(-1, N_MEASURES), np.array(sizes, np.int64), len(rows) - len(seen)


def viterbi(scores: np.ndarray, moves: tuple[tuple[float, float], tuple[float, float]]) -> np.ndarray:
    """Best labels (1: content) for lines whose score for content over boilerplate is given."""
    (stay0, up), (down, stay1) = moves
    best0, best1, came = 0.0, 0.0, []
    for i, s in enumerate(scores.tolist()):
        if i:
            from0, from1 = (best0 + stay0 >= best1 + down), (best0 + up > best1 + stay1)
            best0, best1 = (best0 + stay0 if from0 else best1 + down), (best0 + up if from1 else best1 + stay1)
            came.append((0 if from0 else 1, 0 if from1 else 1))
        best1 += s
    labels = [int(best1 >= best0)]
    for back in reversed(came):
        labels.append(back[labels[-1]])
    return np.array(labels[::-1][: len(scores)], np.int64)


def _gradient(x: np.ndarray, used: np.ndarray, y: np.ndarray, w: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradient of the mean log-likelihood by forward-backward over padded sequences of one label each."""
    n, length, _ = x.shape
    emit = np.stack([np.zeros((n, length)), x @ w], axis=2) * used[:, :, None]
    ahead, back = np.zeros((length, n, 2)), np.zeros((length, n, 2))
    ahead[0] = emit[:, 0]
    join = lambda a: np.logaddexp(a[..., 0], a[..., 1])
    for i in range(1, length):
        step = np.stack([join(ahead[i - 1] + t[:, k]) for k in (0, 1)], axis=1) + emit[:, i]
        ahead[i] = np.where(used[:, i, None], step, ahead[i - 1])
    for i in range(length - 2, -1, -1):
        step = np.stack([join(back[i + 1] + emit[:, i + 1] + t[k]) for k in (0, 1)], axis=1)
        back[i] = np.where(used[:, i + 1, None], step, back[i + 1])
    total = join(ahead[-1])
    content = np.exp(ahead[:, :, 1] + back[:, :, 1] - total).T * used
    of_weights = np.einsum("nl,nlf->f", (y[:, None] - content) * used, x)
    pairs = used[:, 1:].T
    of_moves = np.empty((2, 2))
    for a in (0, 1):
        for b in (0, 1):
            chance = np.exp(ahead[:-1, :, a] + t[a, b] + emit[:, 1:, b].T + back[1:, :, b] - total) * pairs
            of_moves[a, b] = (pairs * ((y == a) & (y == b))).sum() - chance.sum()
    return of_weights / used.sum(), of_moves / used.sum()


def train(texts: list[tuple[str, int]], steps: int = 150) -> LineModel:
    """Fit on ``(text, 1 if good else 0)`` pairs; a document's label holds for all its lines."""
    pieces, labels = [], []
    for text, good in texts:
        rows = lines_of(text)[0]
        pieces += [rows[i : i + PIECE] for i in range(0, len(rows), PIECE)]
        labels += [good] * -(-len(rows) // PIECE)
    if len(set(labels)) < 2:
        return ALL_CONTENT
    y = np.array(labels)
    x, used = np.zeros((len(pieces), PIECE, N_MEASURES)), np.zeros((len(pieces), PIECE), bool)
    for i, rows in enumerate(pieces):
        x[i, : len(rows)], used[i, : len(rows)] = rows, True
    w, t = np.zeros(N_MEASURES), np.zeros((2, 2))
    speed_w, speed_t = np.zeros(N_MEASURES), np.zeros((2, 2))
    for _ in range(steps):
        of_w, of_t = _gradient(x, used, y, w, t)
        speed_w = 0.9 * speed_w + of_w - 0.001 * w
        speed_t = 0.9 * speed_t + of_t - 0.02 * t
        w, t = w + speed_w, t + speed_t
    return LineModel(tuple(w.tolist()), tuple(map(tuple, t.tolist())))


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    odd = np.uint64(0x9E3779B97F4A7C15)
    windows = (ids[:-2] * odd + ids[1:-1]) * odd + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = twice.copy()
    covered[1:] |= twice[:-1]
    covered[2:] |= twice[:-2]
    return int(covered.sum())


def _measured(text: str, model: LineModel) -> tuple:
    rows, sizes, repeats = lines_of(text)
    words = text.encode().split()
    content = int(sizes[viterbi(rows @ np.array(model.weights), model.moves) == 1].sum()) if len(sizes) else 0
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        repeats,
        _repeated_words(words),
        content / len(words) if words else 0.0,
    )


def measures(text: Column, model: LineModel) -> Column:
    """Counts and content share of each whole text; a null text counts as empty."""

    @F.arrow_udf(MEASURES_TYPE)
    def measure(texts: pa.Array) -> pa.Array:
        rows = [_measured(t.as_py() or "", model) for t in texts]
        return pa.array([dict(zip(_ARROW.names, r)) for r in rows], _ARROW)

    return measure(text)


def fit(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit the line model on at most ``TRAINING_TEXTS`` documents of either quality label.

    They are chosen by a hash of the doc_id among texts of at most
    ``TRAINING_CHARS`` characters, so the driver holds a bounded sample.  Of
    several labels for one doc_id the lower counts.
    """
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("good"))
    by_hash = known.orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = by_hash.where("good = 1").limit(TRAINING_TEXTS).unionByName(by_hash.where("good = 0").limit(TRAINING_TEXTS))
    short = docs.where(F.length("text") <= TRAINING_CHARS).select("doc_id", "text")
    rows = short.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "good").collect()
    return train([(r["text"], r["good"]) for r in sorted(rows)])


def judged(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id``, the measures, ``base_failed`` and ``kept`` for every row of ``docs``."""
    found = docs.select("doc_id", measures(F.col("text"), model).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("content_share") >= MIN_CONTENT))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, fixed rules and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = judged(docs, fit(docs, read_table(spark, tables_dir, "labels")))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"
    )
