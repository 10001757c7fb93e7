"""Periodic runs: stretches of a text in which the same few words come again and again.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q``
apart are equal) that is at least ``MIN_PERIODS`` periods and ``MIN_WORDS``
words long and that no neighbouring word extends.

Texts are joined into one sequence of word numbers, parted by marks that occur
once.  For every period ``q``, each run of that period contains a pair of places
``q`` apart on a grid of ``(MIN_PERIODS - 1) * q`` words, so only those pairs are
extended to both sides; over all periods this makes a harmonic sum of pairs.

How far two places agree is answered in constant time: only suffixes at places
of a difference cover are sorted.  From any two places, fewer than ``COVERED``
words lead to two such places at once; from there on the least common prefix
between their ranks, from a sparse table, tells the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import as_bytes, by_bytes

MIN_WORDS = 6
MIN_PERIODS = 4
BATCH_BYTES = 2 << 20
#: Places whose remainders by COVERED are in COVER; every difference of two remainders occurs among them.
COVER, COVERED = (0, 1, 3, 9), 13
#: Pairs of places looked at together.
PAIRS = 1 << 21
RUN = "struct<start:int,length:int,period:int>"


class CommonPrefixes:
    """Lengths of the longest common prefixes of suffixes of ``words``, whose last value occurs nowhere else."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.words = words
        # For remainders x and y of two places: how far to go until both are in the cover.
        pairs = {(b - a) % COVERED: a for a in COVER for b in COVER}
        self.shift = np.array([[(pairs[(y - x) % COVERED] - x) % COVERED for y in range(COVERED)] for x in range(COVERED)])
        self.number = np.zeros(COVERED, np.int64)
        self.number[list(COVER)] = range(len(COVER))
        places = np.arange(0, n + COVERED, COVERED)[:, None] + np.array(COVER)
        places = places.ravel()[: np.searchsorted(places.ravel(), n)]
        levels = self._ranks(places)
        order = np.argsort(levels[-1])
        self.rank = levels[-1]
        self.table = self._minima(self._neighbours(places, levels, order))

    def _ranks(self, places: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first ``COVERED`` words, twice as many, and so on until all differ."""
        words = np.concatenate([self.words + 1, np.zeros(2 * COVERED, np.int64)])
        bits = int(words.max()).bit_length()
        each = 63 // bits
        keys = []
        for first in range(0, COVERED, each):
            key = np.zeros(len(places), np.int64)
            for k in range(first, min(first + each, COVERED)):
                key = key << bits | words[places + k]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.zeros(len(places), bool)
        for key in keys:
            new[1:] |= key[order][1:] != key[order][:-1]
        levels, step = [self._numbered(order, new)], len(COVER)
        while levels[-1].max(initial=0) < len(places) - 1:
            rank = levels[-1].astype(np.int64)
            later = np.zeros(len(rank), np.int64)
            later[:-step] = rank[step:] + 1
            key = rank * (len(rank) + 1) + later
            order = np.argsort(key, kind="stable")
            new = np.diff(key[order], prepend=key[order[:1]]) != 0
            levels.append(self._numbered(order, new))
            step *= 2
        return levels

    @staticmethod
    def _numbered(order: np.ndarray, new: np.ndarray) -> np.ndarray:
        rank = np.empty(len(order), np.int32)
        rank[order] = np.cumsum(new)
        return rank

    def _neighbours(self, places: np.ndarray, levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """The common prefix of each sampled suffix, in order, with the one before it."""
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            rank, step = levels[k], len(COVER) << k
            inside = (a < len(rank)) & (b < len(rank))
            same = inside.copy()
            same[inside] = rank[a[inside]] == rank[b[inside]]
            common += same * (COVERED << k)
            a += same * step
            b += same * step
        left, right = places[order[:-1]] + common, places[order[1:]] + common
        return np.concatenate([[0], common + self._agreeing(left, right, np.full(len(left), COVERED))])

    def _agreeing(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of the first ``limit`` words (up to ``COVERED``) from two places agree."""
        agreed = np.zeros(len(a), np.int64)
        open_pairs = np.flatnonzero((limit > 0) & (np.maximum(a, b) < len(self.words)))
        for k in range(COVERED):
            x, y = a[open_pairs] + k, b[open_pairs] + k
            open_pairs = open_pairs[self.words[x] == self.words[y]]
            agreed[open_pairs] += 1
            open_pairs = open_pairs[limit[open_pairs] > k + 1]
            if not len(open_pairs):
                break
        return agreed

    @staticmethod
    def _minima(values: np.ndarray) -> list[np.ndarray]:
        """Least values of all windows of 1, 2, 4, ... places."""
        table, width = [values], 1
        while 2 * width <= len(values):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix lengths of the suffixes at places ``a`` and ``b``, which differ pairwise."""
        shift = self.shift[a % COVERED, b % COVERED]
        common = self._agreeing(a, b, shift)
        far = np.flatnonzero(common == shift)
        x, y = a[far] + shift[far], b[far] + shift[far]
        x, y = (self.rank[p // COVERED * len(COVER) + self.number[p % COVERED]] for p in (x, y))
        low, high = np.minimum(x, y) + 1, np.maximum(x, y) + 1
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            least = np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << k)])
            common[far[at]] += least
        return common


def _grid_pairs(starts: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at, in chunks: for each text and period, a grid of places with one period after them."""
    periods = np.where(sizes >= MIN_WORDS, np.maximum(sizes // MIN_PERIODS, 1), 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (MIN_PERIODS - 1) * period
    counts = -(-(sizes[text] - period) // step)
    chunk = np.cumsum(counts) // PAIRS
    edges = np.flatnonzero(np.diff(chunk, prepend=-1, append=-1))
    for low, high in zip(edges[:-1], edges[1:]):
        n = counts[low:high]
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(starts[text[low:high]], n) + nth * np.repeat(step[low:high], n), np.repeat(period[low:high], n)


def find_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The runs of texts given as words: number of the text, first word, length and period, in that order."""
    numbers: dict[bytes, int] = {}
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes + 1) - sizes
    words = np.empty(int(sizes.sum()) + len(texts) + 1, np.int64)
    inner = np.ones(len(words), bool)
    inner[np.append(starts - 1, len(words) - 1)] = False
    words[inner] = [numbers.setdefault(w, len(numbers)) for t in texts for w in t]
    words[~inner] = len(numbers) + np.arange(len(texts) + 1)

    found = []
    forward = backward = None
    for place, period in _grid_pairs(starts, sizes):
        same = words[place] == words[place + period]
        place, period = place[same], period[same]
        if not len(place):
            continue
        if forward is None:
            forward, backward = CommonPrefixes(words), CommonPrefixes(words[::-1].copy())
        after = forward(place, place + period)
        before = backward(len(words) - place, len(words) - place - period)
        length = before + period + after
        long = length >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
        found.append(np.stack([place - before, length, period])[:, long])
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    # A stretch found with several periods is a run of the smallest.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    first = (np.diff(start, prepend=-1) != 0) | (np.diff(length, prepend=-1) != 0)
    start, length, period = start[first], length[first], period[first]
    text = np.searchsorted(starts, start, "right") - 1
    start -= starts[text]
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def _collapsed(words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> bytes:
    """``words`` without those that a run repeats, joined by blanks."""
    if len(start):
        depth = np.zeros(len(words) + 1, np.int64)
        np.add.at(depth, start + period, 1)
        np.add.at(depth, start + length, -1)
        words = [w for w, d in zip(words, np.cumsum(depth).tolist()) if not d]
    return b" ".join(words)


def periodic_runs(text: Column) -> Column:
    """``n_words`` of each text, its ``runs`` by start, then period, and the text ``collapsed``.

    Words are what ASCII white space parts, numbered from 0.  In the collapsed
    text each run keeps its first period only, and one blank parts the words.
    Null and empty texts have no words and no runs and collapse to nothing.
    """
    run = pa.struct([("start", pa.int32()), ("length", pa.int32()), ("period", pa.int32())])
    fields = [pa.field("n_words", pa.int64()), pa.field("runs", pa.list_(run)), pa.field("collapsed", pa.string())]

    @F.arrow_udf(f"struct<n_words:long,runs:array<{RUN}>,collapsed:string>")
    def scan(texts: pa.Array) -> pa.Array:
        lengths, sizes, runs, collapsed = [], [0], [], []
        for part in by_bytes(texts, BATCH_BYTES):
            words = [t.split() for t in as_bytes(part)]
            owner, *found = find_runs(words)
            edges = np.searchsorted(owner, np.arange(len(words) + 1))
            lengths += map(len, words)
            sizes += (edges[1:] + sizes[-1]).tolist()
            runs.append(np.stack(found))
            collapsed += [_collapsed(w, *(c[a:b] for c in found)).decode() for w, a, b in zip(words, edges, edges[1:])]
        columns = np.concatenate(runs, axis=1) if runs else np.zeros((3, 0))
        flat = pa.StructArray.from_arrays([pa.array(c.astype(np.int32)) for c in columns], fields=list(run))
        lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), flat)
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), lists, pa.array(collapsed, pa.string())], fields=fields)

    return scan(text)


def strongest(runs: Column) -> Column:
    """The run that repeats its period most often; of equal ones the first.  Null without runs."""
    more = lambda r, best: r["length"].cast("long") * best["period"] > best["length"].cast("long") * r["period"]
    return F.aggregate(runs, F.lit(None).cast(RUN), lambda best, r: F.when(best.isNull() | more(r, best), r).otherwise(best))


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the strongest one and digests of all runs and of the collapsed text, for each row of ``doc_id, text``."""
    found = docs.select("doc_id", periodic_runs(docs["text"]).alias("found")).select("doc_id", "found.*")
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    top = F.col("top")
    return found.withColumn("top", strongest(F.col("runs"))).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[top[c].cast("long").alias(c) for c in ("start", "length", "period")],
        F.expr("1000L * top.length div top.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
