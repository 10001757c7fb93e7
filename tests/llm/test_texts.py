"""Operators on single texts, against the tokenizer libraries and plain restatements.

All texts are made up for the tests.
"""

import collections
import os
import re

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedyard.llm import bpe, quality, token_counts, toxicity

TEXTS = [
    None,
    "",
    " ",
    "  two  blanks\tand\n\nlines ",
    "It's 2024, they'RE <|endoftext|> ok <|startoftext|>x",
    "ΑΣ İstanbul ﬁ é ▁a ▁ b　c\x1cd",
    "日本語 🙂🙂 naïve",
    "a" * 3000,
    "word " * 4000,
    "word " * 4000,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


def test_encoding_and_decoding_equal_the_library(docs, tokenizer):
    vocabulary = bpe.read_vocabulary()
    found = bpe.encode_documents(docs, vocabulary)
    rows = found.select("doc_id", "ids", "n_tokens", bpe.decoded(found["ids"], vocabulary).alias("back")).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = "no id" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        want = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(bytes(r["ids"]), "<u4").tolist() == want
        assert r["n_tokens"] == len(want)
        assert r["back"] == tokenizer.decode(want, skip_special_tokens=False)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.integers(0, 4), max_size=40), st.permutations(range(20)))
def test_tree_merges_the_leftmost_lowest_rank(symbols, order):
    pairs = [(a, b) for a in range(5) for b in range(4)]
    ranks = {pairs[p][0] << 32 | pairs[p][1]: rank for rank, p in enumerate(order)}
    made = [5 + rank % 3 for rank in range(20)]
    plain = list(symbols)
    while True:
        found = [(ranks[a << 32 | b], i) for i, (a, b) in enumerate(zip(plain, plain[1:])) if a << 32 | b in ranks]
        if not found:
            break
        rank, i = min(found)
        plain[i : i + 2] = [made[rank]]
    assert bpe.PairTree(list(symbols), ranks).merge(made) == plain


def test_token_counts_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    counted = docs.select("doc_id", token_counts.n_tokens(docs["text"], token_counts.read_model()).alias("n")).collect()
    for r in counted:
        text = "no id" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        assert r["n"] == len(library.encode(text))


def _labelled():
    rng = np.random.default_rng(1)
    plain = ["river", "stone", "walks", "under", "light", "green", "table", "music", "paper", "cloud"]
    rude = ["grumblefoot", "snotwaffle"]
    texts = []
    for i in range(200):
        words = [plain[k] for k in rng.integers(0, 10, 60)]
        if i % 2:
            words[5], words[40] = rude[i % 4 // 2], rude[0]
        texts.append((" ".join(words), i % 2))
    return texts


def test_toxicity_separates_held_out_texts(spark, docs):
    texts = _labelled()
    model = toxicity.train(texts[:120])
    rows = spark.createDataFrame(texts[120:] + [(None, 0), ("", 0)], "text string, y int")
    scored = rows.select("y", toxicity.toxicity(rows["text"], model).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 and (r["s"] >= 0.5) == (r["y"] == 1) for r in scored)
    assert toxicity.train([("only one label", 0)]) is None
    assert docs.select(toxicity.toxicity(docs["text"], None).alias("s")).distinct().count() == 1


def test_quality_counts_equal_a_plain_restatement(spark):
    texts = [None, "", "a b c a b c", "x y\nx y\n\n \nz | <b>", "one two three " * 30, "é\x85ü   q", "#" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.judged(docs, quality.ALL_CONTENT).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        threes = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(threes)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
        assert r["n_words"] == len(words)
        assert r["word_chars"] == sum(map(len, words))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_repeat_words"] == len({i + k for i, t in enumerate(threes) if often[t] > 1 for k in range(3)})
        assert r["kept"] == (not r["base_failed"])


def test_line_labels_are_the_best_of_all(spark):
    rng = np.random.default_rng(3)
    for _ in range(20):
        scores, moves = rng.normal(size=6), tuple(map(tuple, rng.normal(size=(2, 2))))
        worth = lambda y: sum(s for s, k in zip(scores, y) if k) + sum(moves[a][b] for a, b in zip(y, y[1:]))
        every = [[n >> k & 1 for k in range(6)] for n in range(64)]
        assert worth(quality.viterbi(scores, moves).tolist()) == pytest.approx(max(map(worth, every)))


def test_line_model_learns_boilerplate():
    good = "\n".join(["The quick tale of a long river and its many stones goes on here."] * 3)
    bad = "\n".join(["Home | Shop | Cart | Help | Terms | Login"] * 3)
    model = quality.train([(good, 1), (bad, 0)] * 20)
    share = [quality._measured(t, model)[-1] for t in (good, bad)]
    assert share[0] > 0.5 > share[1]
