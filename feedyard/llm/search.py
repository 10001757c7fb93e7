"""Ranked lexical search: the best documents of a corpus for each of a set of query texts.

A term that few documents hold weighs more, and its occurrences count for less
the more of them a document has and the longer that document is.  The work is
three passes, none of which moves a text between tasks:

1. Texts become rows of query terms and their counts, written as a table.
2. That table gives the number of documents, their mean length and how many
   documents hold each term.
3. Each task goes through its documents in shards.  A shard keeps a posting
   list for each term, cut into blocks of similar documents.  A block's summary
   holds the greatest value of every term in it, so that its product with a
   query bounds the scores of all its documents.  Rare terms come first; blocks
   whose bound stays below the k-th best score so far are skipped, and a query
   ends once its remaining terms cannot reach that score.  Every other document
   is scored exactly, so the result equals that of scoring all documents.

Tasks return their k best documents for each query, from which Spark ranks the
best of all.  Queries are taken in groups of bounded size, one corpus pass each.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.batches import as_bytes, by_bytes
from feedyard.session import read_table, written

#: Letters, digits and everything beyond ASCII stay, with A-Z as a-z; other bytes part terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
BATCH_BYTES = 8 << 20
#: Queries and different terms that share one pass over the corpus; a query with more terms stands alone.
GROUP_QUERIES = 2_000
GROUP_TERMS = 20_000
#: Documents times terms in one shard.
SHARD_CELLS = 16 << 20
#: Documents for each block of a posting list, on average.
BLOCK = 32
#: Bytes of block summaries that a shard holds before it starts anew.
SUMMARY_BYTES = 256 << 20
DIRECTIONS = 16
_FOUND = "query int, doc_id long, score long"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text given as UTF-8."""
    return text.translate(TERM_BYTES).split()


def query_groups(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Ids and term counts of the different rows of ``item_id, text``, in groups of bounded size."""
    group, known = [], set()
    for item_id, text in items.select("item_id", "text").distinct().toLocalIterator():
        terms = Counter(terms_of((text or "").encode()))
        if group and (len(group) >= GROUP_QUERIES or len(known | terms.keys()) > GROUP_TERMS):
            yield group
            group, known = [], set()
        group.append((item_id, terms))
        known |= terms.keys()
    if group:
        yield group


def postings(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id``, ``n`` (terms with repeats) and the numbers and counts of those in ``terms``, for each row."""
    numbers = {t: i for i, t in enumerate(terms)}
    held = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])

    @F.arrow_udf("n long, terms array<int>, counts array<int>")
    def count(texts: pa.Array) -> pa.Array:
        lengths, sizes, found, counts = [], [0], [], []
        for part in by_bytes(texts, BATCH_BYTES):
            for text in as_bytes(part):
                words = terms_of(text)
                known = Counter(filter(None.__ne__, map(numbers.get, words)))
                lengths.append(len(words))
                found.extend(known.keys())
                counts.extend(known.values())
                sizes.append(len(found))
        offsets = pa.array(sizes, pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in (found, counts)]
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), *lists], fields=list(held))

    return docs.select("doc_id", count("text").alias("p")).select("doc_id", "p.*")


@dataclass(frozen=True)
class Corpus:
    """What scoring needs to know of all documents: how many have terms, all their terms, and weights by term."""

    documents: int
    terms: int
    weights: np.ndarray


def corpus_of(index: DataFrame, n_terms: int) -> Corpus:
    """Totals of a table of ``postings``."""
    documents, terms = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(n_terms, np.int64)
    for term, count in index.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[term] = count
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()]
    return Corpus(documents, terms, np.array(weights, np.int64))


class Query:
    """The terms of one query, rarest first, and its best documents so far."""

    def __init__(self, terms: dict[int, int], corpus: Corpus, k: int):
        numbers = np.array(list(terms), np.int64)
        weights = corpus.weights[numbers] * np.array(list(terms.values()), np.int64)
        order = np.argsort(-corpus.weights[numbers], kind="stable")
        self.terms, self.weights, self.k = numbers[order], weights[order], k
        self.scores = self.ids = np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score a document must reach to be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.concatenate([self.scores, scores[good]]), np.concatenate([self.ids, ids[good]])
            best = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[best], ids[best]


class Shard:
    """Some documents with their posting lists, which are cut into blocks when a query first needs them."""

    def __init__(self, ids: np.ndarray, n: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, corpus: Corpus):
        """``terms`` and ``counts`` hold the postings of all documents in turn, ``sizes`` how many each has (not 0)."""
        rows = np.repeat(np.arange(len(ids)), sizes)
        damping = 75 + 25 * n * corpus.documents // corpus.terms
        values = 1_000_000_000 * counts // (1000 * counts + 12 * damping[rows])
        self.ids = ids
        self.values = np.zeros((len(ids), len(corpus.weights)), np.int32)
        self.values[rows, terms] = values
        self.most = self.values.max(axis=0).astype(np.int64)
        order = np.argsort(terms, kind="stable")
        self.holders = rows[order]
        self.starts = np.searchsorted(terms[order], np.arange(len(corpus.weights) + 1))
        # Similar documents point the same way after projection to a few random directions.
        directions = np.random.default_rng(0).normal(size=(len(corpus.weights), DIRECTIONS))
        weighted = directions[terms] * (values * corpus.weights[terms])[:, None]
        place = np.add.reduceat(weighted, np.cumsum(sizes) - sizes, axis=0)
        self.place = place / np.maximum(np.linalg.norm(place, axis=1, keepdims=True), 1e-9)
        self.lists: dict[int, tuple] = {}
        self.held = 0

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents that hold ``term`` ordered by block, the sizes of the blocks and their summaries."""
        if term not in self.lists:
            docs = self.holders[self.starts[term] : self.starts[term + 1]]
            centres = self.place[docs[:: BLOCK]]
            nearest = (self.place[docs] @ centres.T).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            docs = docs[order]
            starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            summaries = np.maximum.reduceat(self.values[docs], starts, axis=0)
            if self.held + summaries.nbytes > SUMMARY_BYTES:
                self.lists.clear()
                self.held = 0
            self.held += summaries.nbytes
            self.lists[term] = docs, np.diff(starts, append=len(docs)), summaries
        return self.lists[term]

    def search(self, query: Query) -> None:
        """Bring the best documents of ``query`` up to date with this shard."""
        within = query.weights * self.most[query.terms]
        remaining = np.cumsum(within[::-1])[::-1]
        seen = np.zeros(len(self.ids), bool)
        for term, bound in zip(query.terms.tolist(), remaining.tolist()):
            if bound < query.least:
                break
            if self.starts[term] == self.starts[term + 1]:
                continue
            docs, sizes, summaries = self.blocks(term)
            open_blocks = summaries[:, query.terms] @ query.weights >= query.least
            docs = docs[np.repeat(open_blocks, sizes)]
            docs = docs[~seen[docs]]
            seen[docs] = True
            query.add(self.values[np.ix_(docs, query.terms)] @ query.weights, self.ids[docs])


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def best_documents(index: DataFrame, corpus: Corpus, queries: list[dict[int, int]], k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query, as ``query`` (its place), ``doc_id`` and ``score``."""
    rows = max(SHARD_CELLS // max(len(corpus.weights), 1), 1)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(i, Query(q, corpus, k)) for i, q in enumerate(queries) if q]
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                sizes = part["terms"].value_lengths().to_numpy(zero_copy_only=False)
                ids, n = (part[c].to_numpy(zero_copy_only=False) for c in ("doc_id", "n"))
                shard = Shard(ids, n, sizes, _flat(part["terms"]), _flat(part["counts"]), corpus)
                for _, query in asked:
                    shard.search(query)
        for i, query in asked:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(query.ids), i, np.int32)), pa.array(query.ids), pa.array(query.scores)],
                names=["query", "doc_id", "score"],
            )

    return index.where(F.size("terms") > 0).mapInArrow(search, _FOUND)


def ranked(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each item.

    ``docs`` has ``doc_id, text`` and ``items`` ``item_id, text``.  Each row of
    ``docs`` is a document, so repeated rows can take several ranks; equal
    scores go by ascending doc_id, and rows without a doc_id are left out of
    the results.  Repeated rows of ``items`` count once.  Null, empty and
    unmatched texts of either table find nothing.
    """
    spark = docs.sparkSession
    id_type = items.schema["item_id"].dataType
    found = None
    for group in query_groups(items):
        terms = sorted({t for _, q in group for t in q})
        numbers = {t: i for i, t in enumerate(terms)}
        index = written(postings(docs, terms), "search_index")
        queries = [{numbers[t]: c for t, c in q.items()} for _, q in group]
        best = best_documents(index.where("doc_id is not null"), corpus_of(index, len(terms)), queries, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(group)], f"query int, item_id {id_type.simpleString()}")
        rows = top.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        found = rows if found is None else found.unionByName(rows)
    if found is None:
        return spark.createDataFrame([], f"item_id {id_type.simpleString()}, rank int, doc_id long, score long")
    return found


def run_ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item, such as those that contain it."""
    return ranked(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
