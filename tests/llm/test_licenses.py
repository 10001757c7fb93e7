"""License scan: template markup against hand-written cases, places against a plain search.  All texts are made up."""

import pytest
from pyspark.sql import functions as F

from feedyard.llm import licenses
from feedyard.llm.license_texts import MENTIONS, WORDINGS
from feedyard.llm.search import terms_of


def _found(template, text):
    return licenses.Automaton([template]).matches(terms_of(text.encode()))


def test_marked_regions_may_differ_and_the_rest_may_not():
    template = "Copy [and sell] it {2} for {free|no fee} today"
    for text in ("copy it for free today", "COPY and sell it (as is) for no fee: today", "copy it all for free today"):
        assert [m[0] for m in _found(template, text)] == [0]
    for text in ("copy and it for free today", "copy it a b c for free today", "copy it for no today", "copy it for free"):
        assert _found(template, text) == []


def test_nested_and_closing_regions_give_the_longest_match():
    assert _found("a [b [c] d] e [f g]", "x a b d e f g h") == [(0, 1, 7)]
    assert _found("a {3} b", "a b b x b b") == [(0, 0, 5)]


@pytest.mark.parametrize("template", ["a [b", "a } b", "[a]", "{3}", "a {b", "{a|b}"])
def test_faulty_templates_are_refused(template):
    with pytest.raises(ValueError):
        licenses.Automaton([template])


def test_places_of_mentions_equal_a_plain_search(spark):
    texts = [
        None, "", "under the MIT License", "The Apache License, Version 2.0 and CC-BY-NC; cc by nc.", "under the mit licenses",
        "cc by cc by nc by nc " * 3000, "UNDER-THE_MIT (license) under the mit\nlicense", "apache license version 2ⅹ",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({c: F.lit("clash") for c in ("base", "matches", "m")})
    for r in licenses.scanned(docs.unionByName(docs)).dropDuplicates().collect():
        words = terms_of((texts[r["doc_id"]] or "").encode())
        phrases = [(name, [w.encode() for w in p.split()]) for name, p in MENTIONS]
        places = [(i, name) for i in range(len(words)) for name, p in phrases if words[i : i + len(p)] == p]
        assert (r["n_words"], r["n_base"]) == (len(words), len(places))
        assert (r["first_word"], r["last_word"]) == (min((i for i, _ in places), default=None), max((i for i, _ in places), default=None))
        assert r["base_labels"] == ",".join(sorted({name for _, name in places}))
        assert set(filter(None, r["base_labels"].split(","))) <= set(filter(None, r["labels"].split(",")))
    assert licenses.scanned(docs.limit(0)).count() == 0


def test_whole_licenses_with_names_and_numbers_filled_in(spark):
    bsd = dict(WORDINGS)["bsd-3"].replace("[1]", "1.").replace("[2]", "").replace("[3]", "*").replace("{12}", "THE AUTHORS")
    altered = bsd.replace("without specific prior", "without any prior")
    gpl = "x is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as " \
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    docs = spark.createDataFrame([(0, "Copyright 2020\n" + bsd), (1, altered), (2, gpl)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scanned(docs).collect()}
    assert [found[i]["labels"] for i in range(3)] == ["bsd-3", "", "gpl-3"]
    assert found[0]["score"] > 0.95 and found[1]["score"] == 0
