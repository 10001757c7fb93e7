"""Periodic runs, against trying every period at every place.  All texts are made up for the tests."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedyard.llm import runs


def _by_trying_all(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


WORDS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)
TEXTS = st.lists(st.builds(lambda a, b, n, c: a + b * n + c, WORDS, WORDS, st.integers(0, 9), WORDS), max_size=5)


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_runs_equal_trying_every_period(texts):
    found = [tuple(map(int, r)) for r in zip(*runs.find_runs(texts))]
    assert found == [(k, *r) for k, t in enumerate(texts) for r in _by_trying_all(t)]


def test_grid_is_taken_in_chunks(monkeypatch):
    texts = [[b"x", b"y", b"z"] * 40, [b"q"] * 500, [str(i % 90).encode() for i in range(900)]]
    monkeypatch.setattr(runs, "PAIRS", 50)
    found = [tuple(map(int, r)) for r in zip(*runs.find_runs(texts))]
    assert found == [(0, 0, 120, 3), (1, 0, 500, 1), (2, 0, 900, 90)]


def test_texts_collapse_to_one_period(spark):
    texts = {
        0: ("so  no no no no\tno no no go", "so no go"),
        1: ("a b a b a b a b c c c c c c", "a b c"),
        2: ("a b a b a b", "a b a b a b"),
        3: (None, ""),
        4: ("", ""),
        5: ("é\x85 é\x85 é\x85 é\x85 é\x85 é\x85", "é\x85"),
        6: ("tick tock " * 50_000, "tick tock"),
    }
    docs = spark.createDataFrame([(k, t) for k, (t, _) in texts.items()], "doc_id long, text string")
    found = docs.select("doc_id", runs.periodic_runs(docs["text"]).alias("f")).select("doc_id", "f.*").collect()
    assert {r["doc_id"]: r["collapsed"] for r in found} == {k: c for k, (_, c) in texts.items()}
    assert {r["doc_id"]: [tuple(x) for x in r["runs"]] for r in found if r["runs"]} == {
        0: [(1, 7, 1)], 1: [(0, 8, 2), (8, 6, 1)], 5: [(0, 6, 1)], 6: [(0, 100_000, 2)]
    }


def test_digests_name_the_strongest_run(spark):
    text = "a b a b a b a b x y x y x y x y x z z z z z z z"
    docs = spark.createDataFrame([(1, text), (1, text), (2, None)], "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("runs", "top", "found")})
    first, again, none = runs.run_digests(docs).orderBy("doc_id").collect()
    assert first == again
    best = max(_by_trying_all(text.encode().split()), key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]))
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (3, *best, 1000 * best[1] // best[2])
    assert (none["n_runs"], none["start"], none["runs_sha256"]) == (0, None, none["collapsed_sha256"])
    assert runs.run_digests(docs.limit(0)).count() == 0
