"""Token counts of whole texts with a SentencePiece BPE model.

Arrow functions hand whole columns to Python workers, which return lengths
only.  The model writes a blank as a mark at the start of the next piece, and
no piece has such a mark after another character.  A place where a blank
follows something else is therefore a safe boundary: the tokens before and
after it never merge.  Texts are cut at these places, equal parts are counted
once, and new parts go to the library in batches of about equal bytes.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from feedyard.session import read_table

MODEL = "piece_bpe_32k.model"
#: How the model writes a blank; in a text it counts as one.
BLANK = "▁"
PARTS = re.compile(r" +[^ ]+| +\Z")
BATCH_BYTES = 1 << 20
CACHED_PARTS = 1_000_000
CACHED_LENGTH = 40


class TokenCounter:
    """Counts tokens by part; ``counts`` remembers the short parts seen so far."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.counts: dict[str, int] = {}

    def _count(self, parts: list[str]) -> dict[str, int]:
        # The library puts a blank in front of each text, so a part goes without its first one.
        ids = self.library.encode([p[1:] for p in parts], num_threads=1)
        # A single blank at the end of a text is one token, though alone it leaves an empty text here.
        return {p: max(len(i), 1) for p, i in zip(parts, ids)}

    def _learn(self, new: set[str]) -> dict[str, int]:
        found: dict[str, int] = {}
        batch, size = [], 0
        for part in sorted(new, key=len):
            batch.append(part)
            size += 4 * len(part)
            if size >= BATCH_BYTES:
                found |= self._count(batch)
                batch, size = [], 0
        return found | self._count(batch)

    def count(self, texts: list[str]) -> list[int]:
        split = [PARTS.findall(" " + t.replace(BLANK, " ")) if t else [] for t in texts]
        if len(self.counts) > CACHED_PARTS:
            self.counts.clear()
        known = self.counts
        new = {p for parts in split for p in parts if p not in known}
        found = self._learn(new)
        known |= {p: n for p, n in found.items() if len(p) <= CACHED_LENGTH}
        long = {p: n for p, n in found.items() if len(p) > CACHED_LENGTH}
        if long:
            return [sum(known[p] if p in known else long[p] for p in parts) for parts in split]
        return [sum(map(known.__getitem__, parts)) for parts in split]


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def balanced(texts: pa.Array, limit: int):
    """Cut a column into lists of texts with about ``limit`` bytes each; a longer text stands alone."""
    batch, size = [], 0
    for text in texts:
        value = text.as_py() or ""
        if batch and size + len(value) > limit:
            yield batch
            batch, size = [], 0
        batch.append(value)
        size += len(value)
    if batch:
        yield batch


def read_model(folder: str | None = None, name: str = MODEL) -> bytes:
    """The model file's bytes; the folder defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def n_tokens(text: Column, model: bytes) -> Column:
    """Number of tokens of each text, without begin or end tokens; null counts as empty."""

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter = _loaded(model)
        return pa.array((n for batch in balanced(texts, BATCH_BYTES) for n in counter.count(batch)), pa.int64())

    return count(text)


def run_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents")
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        n_tokens(F.col("text"), read_model()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
