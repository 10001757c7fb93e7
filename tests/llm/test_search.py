"""Ranked search, against scoring every document.  All texts are made up for the tests."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedyard.llm import search

TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _counts(text):
    return Counter(TERMS.findall((text or "").translate(CAPITALS)))


def _by_scoring_all(docs, items, k):
    held = [(d, _counts(t)) for d, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    rows = []
    for item, text in items:
        scores = []
        for doc_id, c in held:
            damping = 75 + 25 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(
                n * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * damping))
                for t, n in _counts(text).items()
                if t in c
            )
            if score:
                scores.append((-score, doc_id))
        rows += [(item, rank + 1, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k])]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)] + ["É", "ß9", "日本"]
    # Low numbers are common words, as in real texts.
    pick = lambda n: [words[int(i)] for i in np.minimum(rng.zipf(1.3, n), len(words)) - 1]
    docs = [" ".join(pick(int(rng.integers(1, 80)))) for _ in range(600)]
    docs[100:200] = [docs[100]] * 100
    docs[200:260] = ["w0 w1 " + " ".join(pick(5)) for _ in range(60)]
    docs += [None, "", "...", "W1, w1;É_ß9\x85x", "w0 " * 30_000]
    queries = [" ".join(pick(12)) for _ in range(15)] + [docs[100], "w0", "w1 w1 É", "unknown", "", None]
    return list(enumerate(docs)), list(enumerate(queries))


@pytest.mark.parametrize("cells, block", [(search.SHARD_CELLS, search.BLOCK), (10_000, 4)])
def test_ranks_equal_scoring_every_document(spark, texts, monkeypatch, cells, block):
    monkeypatch.setattr(search, "SHARD_CELLS", cells)
    monkeypatch.setattr(search, "BLOCK", block)
    docs, items = texts
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("n", "score", "terms", "query")})
    asked = spark.createDataFrame(items + items[:3], "item_id long, text string").withColumn("rank", F.lit("clash"))
    found = search.ranked(frame.repartition(3), asked, k=7)
    assert sorted(map(tuple, found.collect())) == _by_scoring_all(docs, items, 7)


def test_queries_are_taken_in_groups(spark, texts, monkeypatch):
    monkeypatch.setattr(search, "GROUP_QUERIES", 8)
    docs, items = texts
    found = search.ranked(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=3)
    assert sorted(map(tuple, found.collect())) == _by_scoring_all(docs, items, 3)


def test_empty_tables_and_copies(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "a")], "item_id int, text string")
    assert [(r["rank"], r["doc_id"]) for r in search.ranked(docs, items).orderBy("rank").collect()] == [(1, 1), (2, 1)]
    assert search.ranked(docs.limit(0), items).count() == 0
    assert search.ranked(docs, items.limit(0)).count() == 0


def test_far_blocks_are_skipped():
    rng = np.random.default_rng(8)
    n_docs, n_terms = 2_000, 60
    topics = rng.integers(0, 5, n_docs)
    terms = np.concatenate([np.sort(rng.choice(12, 6, replace=False)) + 12 * t for t in topics])
    terms[::6] = topics * 0  # a term that every document holds
    corpus = search.Corpus(n_docs, 6 * n_docs, np.where(np.arange(n_terms), 1000, 10))
    args = np.arange(n_docs), np.full(n_docs, 6), np.full(n_docs, 6), terms, np.ones(len(terms), np.int64)
    shard = search.Shard(*args, corpus)
    query = search.Query({0: 1, 13: 1, 14: 1, 15: 1}, corpus, 5)
    shard.search(query)
    # Once good documents are known, the term that all hold leads to few others.
    scored = []
    query.add = lambda scores, ids: scored.extend(ids.tolist())
    query.terms, query.weights = query.terms[::-1], query.weights[::-1]
    shard.search(query)
    assert 0 < len(scored) < n_docs / 2
    assert sorted(query.scores.tolist(), reverse=True) == sorted((shard.values[:, query.terms] @ query.weights).tolist())[: -6 : -1]
