"""Byte-pair encoding and decoding with a segment tree over pair ranks.

A word's symbols are the leaves of a tree whose nodes hold the least
``(rank, position)`` of the adjacent pairs below them.  The root therefore
names the leftmost merge of lowest rank; a merge changes three leaves, so it
costs a logarithmic update however long the word is.  Merging ends when no
adjacent pair has a rank.

The vocabulary is a ``tokenizers`` JSON file of the word-end kind: NFC, lower
case, white space dropped, bytes shown as printable characters, ``</w>`` at
word ends and no decoder, so decoding joins the token strings with blanks.
Ids travel as packed little-endian unsigned 32-bit integers, four bytes each.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.batches import by_bytes
from feedyard.session import read_table

VOCABULARY = "word_bpe_49k.json"
WORD_END = "</w>"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
NONE = 1 << 62
#: Bytes of memory for remembered pieces, about, and what one takes beside its own bytes.
CACHE_BYTES = 128 << 20
ENTRY_BYTES = 190
CACHED_LENGTH = 40
BATCH_BYTES = 1 << 20


def _byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return [chr(b) if b in set(shown) else chr(256 + hidden.index(b)) for b in range(256)]


class PairTree:
    """The symbols of one word and the merges still possible among them."""

    def __init__(self, symbols: list[int], ranks: dict[int, int]):
        self.symbols, self.ranks = symbols, ranks
        n = len(symbols)
        self.after = list(range(1, n + 1))
        self.before = list(range(-1, n - 1))
        self.leaves = 1 << max(n - 2, 0).bit_length()
        self.tree = [NONE] * (2 * self.leaves)
        for i in range(n - 1):
            self.tree[self.leaves + i] = self._pair(i, i + 1)
        for k in range(self.leaves - 1, 0, -1):
            self.tree[k] = min(self.tree[2 * k], self.tree[2 * k + 1])

    def _pair(self, left: int, right: int) -> int:
        rank = self.ranks.get(self.symbols[left] << 32 | self.symbols[right])
        return NONE if rank is None else rank << 32 | left

    def _put(self, leaf: int, value: int) -> None:
        tree, k = self.tree, self.leaves + leaf
        tree[k] = value
        while k > 1:
            k >>= 1
            least = min(tree[2 * k], tree[2 * k + 1])
            if tree[k] == least:
                break
            tree[k] = least

    def merge(self, made: list[int]) -> list[int]:
        """Apply merges until none is left; ``made`` gives each rank's new symbol."""
        n = len(self.symbols)
        while n > 1 and (best := self.tree[1]) != NONE:
            left, right = best & 0xFFFFFFFF, self.after[best & 0xFFFFFFFF]
            self.symbols[left] = made[best >> 32]
            after = self.after[left] = self.after[right]
            if right < n - 1:
                self._put(right, NONE)
            if after < n:
                self.before[after] = left
                self._put(left, self._pair(left, after))
            else:
                self._put(left, NONE)
            if (before := self.before[left]) >= 0:
                self._put(before, self._pair(before, left))
        out, i = [], 0
        while i < n:
            out.append(self.symbols[i])
            i = self.after[i]
        return out


class WordBpe(dict):
    """Maps a piece of text without blanks to its packed ids, remembering short pieces.

    Once the remembered pieces fill half of ``CACHE_BYTES`` they become the
    older half; of these, only pieces that come up again are kept any longer.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.held = 0
        parsed = json.loads(vocabulary)
        ids = parsed["model"]["vocab"]
        pairs = [p.split(" ") if isinstance(p, str) else p for p in parsed["model"]["merges"]]
        self.ranks: dict[int, int] = {}
        for rank, (a, b) in enumerate(pairs):
            self.ranks.setdefault(ids[a] << 32 | ids[b], rank)
        self.made = [ids[a + b] for a, b in pairs]
        characters = _byte_characters()
        self.inner = [ids.get(c) for c in characters]
        self.last = [ids.get(c + WORD_END) for c in characters]
        self.added = {t["content"]: np.uint32(t["id"]).tobytes() for t in parsed["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self.tokens = {i: t for t, i in ids.items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}

    def word(self, word: str) -> list[int]:
        data = word.encode()
        symbols = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        return PairTree([s for s in symbols if s is not None], self.ranks).merge(self.made)

    def __missing__(self, piece: str) -> bytes:
        packed = self.older.get(piece)
        if packed is None:
            found = [i for w in WORDS.findall(piece) for i in self.word(w)]
            packed = np.array(found, "<u4").tobytes()
        if len(piece) <= CACHED_LENGTH:
            if self.held > CACHE_BYTES / 2:
                self.older = dict(self)
                self.clear()
                self.held = 0
            self[piece] = packed
            self.held += ENTRY_BYTES + len(piece) + len(packed)
        return packed

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text; added tokens in it keep their own ids."""
        parts = self.marks.split(text) if self.marks else [text]
        out = []
        for part in parts:
            if part in self.added:
                out.append(self.added[part])
            else:
                # A capital sigma lowers without regard to its place in the word.
                plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += map(self.__getitem__, plain.replace("\n", " ").split(" "))
        return b"".join(out)

    def decode(self, packed: bytes) -> str:
        """Token strings joined by blanks; ids outside the vocabulary are left out."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in np.frombuffer(packed, "<u4").tolist() if i in tokens])


@lru_cache(maxsize=2)
def _loaded(vocabulary: str) -> WordBpe:
    return WordBpe(vocabulary)


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's text; the folder defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoded(text: Column, vocabulary: str) -> Column:
    """Packed ids of each text; a null text counts as empty and gives no ids."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        bpe = _loaded(vocabulary)
        return pa.array((bpe.encode(t.as_py() or "") for t in texts), pa.binary())

    return encode(text)


def decoded(ids: Column, vocabulary: str) -> Column:
    """The text that packed ids stand for; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(packed: pa.Array) -> pa.Array:
        bpe = _loaded(vocabulary)
        return pa.array((bpe.decode(p.as_py() or b"") for p in packed), pa.string())

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, n_tokens, decoded`` for every row of ``docs``, repeated rows included.

    A null text counts as empty.  Results leave the worker in batches of about
    ``BATCH_BYTES`` of text, which bounds its memory whatever the texts' lengths.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(vocabulary)
        for batch in batches:
            start = 0
            for part in by_bytes(batch["text"], BATCH_BYTES):
                ids = [bpe.encode(t.as_py() or "") for t in part]
                columns = [
                    batch["doc_id"].slice(start, len(part)),
                    pa.array(ids, pa.binary()),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(map(bpe.decode, ids), pa.string()),
                ]
                start += len(part)
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "n_tokens", "decoded"])
            # Workers outlive their tasks; what this batch took should not stay with them.
            pa.default_memory_pool().release_unused()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {id_type}, ids binary, n_tokens long, decoded string")


def run_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of both."""
    tokens = encode_documents(read_table(spark, tables_dir, "documents"), read_vocabulary())
    return tokens.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
