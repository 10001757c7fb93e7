"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint has a bit set where more than half of the text's shingle hashes
have it.  Two fingerprints at most ``2k + 1`` bits apart differ in at most
``k`` bits of one of their halves.  So each fingerprint emits, for either half,
all variants within ``k`` bits (half the radius); rows meet on equal variants
with the plain halves, and the whole fingerprints of those that meet are
compared.  Equal fingerprints are one row before any of this.  All joins sort
and merge, so that no side of them is gathered in the driver's memory.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.spans import row_keys
from feedyard.operators.components import connected_components
from feedyard.session import read_table, reliable_checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
HALF = (1 << 32) - 1
_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def _fingerprint(text: str, size: int) -> int:
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII blanks part words
    if not words:
        return 0
    n = max(len(words) - size + 1, 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)))) if len(words) >= size else [b" ".join(words)]
    hashes = np.fromiter(map(_hash, shingles), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 14):
        part = hashes[start : start + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.uint32)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit fingerprint of each whole text as a signed long; no words (or null) give zero."""

    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array((_fingerprint(t.as_py() or "", shingle_words) for t in texts), pa.int64())

    return of(text)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints (column ``fp``) at most ``max_bits`` apart, each once."""
    flips = [sum(1 << b for b in bits) for r in range(max_bits // 2 + 1) for bits in combinations(range(32), r)]
    halves = [F.col("fp").bitwiseAND(HALF), F.shiftrightunsigned("fp", 32)]
    keyed = lambda masks: F.explode(
        F.array(*[F.struct(F.lit(i).alias("half"), h.bitwiseXOR(F.lit(m)).alias("bits")) for i, h in enumerate(halves) for m in masks])
    ).alias("k")
    left = prints.select(F.col("fp").alias("a"), keyed([0])).select("a", "k.half", "k.bits")
    right = prints.select(F.col("fp").alias("b"), keyed(flips)).select("b", "k.half", "k.bits")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    met = left.join(right.hint("merge"), (left["half"] == right["half"]) & (left["bits"] == right["bits"]) & near)
    return met.select("a", "b").distinct()


def _grouped(prints: DataFrame, max_bits: int) -> DataFrame:
    """``fp, component_id`` for the distinct fingerprints of ``prints`` (``doc_id, fp``)."""
    nodes = reliable_checkpoint(prints.groupBy("fp").agg(F.min("doc_id").alias("node")))
    found = reliable_checkpoint(links(nodes.select("fp"), max_bits))
    named = nodes.where("node is not null")
    edges = found.join(named.select(F.col("fp").alias("a"), F.col("node").alias("u")).hint("merge"), "a").join(
        named.select(F.col("fp").alias("b"), F.col("node").alias("v")).hint("merge"), "b"
    )
    roots = connected_components(named.select("node").distinct(), edges.select("u", "v"))
    return nodes.join(roots.hint("merge"), "node", "left").select("fp", F.col("root").alias("component_id"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs``.

    ``component_id`` is the least doc_id reachable over fingerprints at most
    ``max_bits`` apart.  Rows without doc_id keep their fingerprint; they join
    the component of an equal fingerprint, or have none.
    """
    prints = reliable_checkpoint(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    return prints.join(_grouped(prints, max_bits).hint("merge"), "fp").select("doc_id", "fp", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates, the one with the least doc_id; columns as in ``docs``.

    Rows are told apart by digests of doc_id and text, so of rows that repeat
    both exactly one stays.  Rows without doc_id stay unless a document with
    one has an equal fingerprint.
    """
    keys = row_keys()
    prints = reliable_checkpoint(
        docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp"), *[k.alias(n) for n, k in keys.items()])
    )
    groups = _grouped(prints.select("doc_id", "fp"), max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fp", *keys)).alias("first")
    kept = (
        prints.join(groups.hint("merge"), "fp")
        .groupBy(F.coalesce("component_id", "fp").alias("g"), F.col("component_id").isNull().alias("alone"))
        .agg(first)
        .select("first._row1", "first._row2")
    )
    found = docs.withColumns(keys).join(kept.hint("merge"), list(keys), "left_semi")
    return found.dropDuplicates(list(keys)).select(*docs.columns)


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
