"""Operators on whole tables, against brute force on small made-up rows."""

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from feedyard.llm import chat, mixing, neighbours, secrets, simhash, substring_dedup

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: A made-up credential.
KEY = "9f8e7d6c5b4a39281706f5e4d3c2b1a09f8e7d6c"


def _words(seed, n):
    rng = np.random.default_rng(seed)
    return ["".join(chr(97 + c) for c in rng.integers(0, 26, 6)) for _ in range(n)]


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], DOCS)


def test_links_find_every_pair_within_the_radius(spark):
    rng = np.random.default_rng(5)
    prints = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 30)]
    for p in prints[:15]:
        for bits in (1, 2, 3, 4):
            mask = sum(1 << int(b) for b in rng.choice(63, bits, replace=False))
            prints.append(p ^ mask)
    prints = sorted(set(prints))
    near = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    found = simhash.links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    assert {tuple(r) for r in found.collect()} == near


def test_links_gather_no_fingerprints_in_the_driver(spark):
    assert "Broadcast" not in simhash.links(spark.range(3).selectExpr("id AS fp"))._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_and_the_one_kept(spark):
    base = _words(1, 400)
    near = base[:200] + ["changed"] + base[201:]
    texts = [" ".join(base), " ".join(near), " ".join(base), " ".join(_words(2, 50)), None, "", "two words"]
    docs = _docs(spark, texts).withColumn("fp", F.lit("clash"))
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert found[4]["fp"] == found[5]["fp"] == 0
    assert found[2]["component_id"] == 0 and found[5]["component_id"] == 4
    one = xxhash.xxh64_intdigest("two words", 42)
    assert found[6]["fp"] == (one - 2**64 if one >> 63 else one)
    kept = simhash.keep_one(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r["component_id"] for r in found.values()})
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_repeated_passages_keep_the_earliest(spark):
    clauses = [" ".join(_words(100 + i, 7)) + "." for i in range(9)]
    passage = " ".join(clauses)
    texts = [f"First text {passage} ends.", f"Another one with {passage} in it.", " ".join(_words(9, 80)), None, ""]
    spans = substring_dedup.repeated_spans(_docs(spark, texts)).collect()
    assert [r["doc_id"] for r in spans] == [1]
    assert texts[1][spans[0]["start"] : spans[0]["end"]].strip() == " ".join(clauses[1:])


def test_repeated_lines_are_reported_whatever_their_length(spark):
    long = " ".join(_words(20, 9)) + ", " + " ".join(_words(21, 4)) + "."
    texts = [f"{long}\nShort line\n* * *\nalone here", f"other words\n{long}\nnew\nshort line\n* * *\n", "Short line", "A short line, alone here"]
    found = substring_dedup.repeated_spans(_docs(spark, texts)).orderBy("doc_id", "start").collect()
    got = [(r["doc_id"], texts[r["doc_id"]][r["start"] : r["end"]], r["words"]) for r in found]
    assert got == [(1, f"{long}\n", 13), (1, "short line\n* * *\n", 2), (2, "Short line", 2)]


def test_later_occurrences_are_cut_out_of_the_texts(spark):
    passage = " ".join(" ".join(_words(40 + i, 7)) + "." for i in range(6))
    texts = [f"Start. {passage} End.", f"Other start. {passage} Other end.\nLast line", None, "", "last line\nkept"]
    docs = _docs(spark, texts)
    clean = substring_dedup.without_repeats(docs)
    assert clean.columns == docs.columns
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {
        0: texts[0], 1: "Other start. Other end.\nLast line", 2: None, 3: "", 4: "kept"
    }


def test_repeated_units_equal_a_plain_search(spark):
    rng = np.random.default_rng(30)
    pool = [" ".join(_words(50 + i, int(rng.integers(1, 5)))) for i in range(12)]
    line = lambda: ", ".join(rng.choice(pool, int(rng.integers(1, 4)))) + "."
    texts = ["\n".join(line() for _ in range(int(rng.integers(1, 6)))) for _ in range(60)]
    texts += [texts[0], None, "", "\n\n"]
    docs = _docs(spark, texts)
    docs = docs.unionByName(docs.where("doc_id = 5"))
    lines, clauses, want = set(), set(), []
    for i, text in enumerate(texts):
        marked, at = np.zeros(len(text or "") + 1, bool), 0
        for one in (text or "").split("\n"):
            parts = [p.strip(" .") for p in one.split(",")] if one else []
            said = " ".join(parts)
            if one and said in lines:
                marked[at : at + len(one) + 1] = True
            inner = at
            for n, part in enumerate(parts):
                size = len(one) + 1 - (inner - at) if n == len(parts) - 1 else len(part) + 2
                if part in clauses:
                    marked[inner : inner + size] = True
                clauses.add(part)
                inner += size
            lines.add(said)
            at += len(one) + 1
        want.append("".join(c for c, m in zip(text, marked) if not m) if text is not None else None)
    rows = substring_dedup.without_repeats(docs, min_words=1).collect()
    assert sorted((r["doc_id"], r["text"] or "") for r in rows) == sorted([*((i, w or "") for i, w in enumerate(want)), (5, "")])
    whole = substring_dedup.repeated_spans(docs).where("doc_id = 5").agg(F.max(F.col("end") - F.col("start"))).first()[0]
    assert whole == len(texts[5])


def test_secrets_are_found_and_numbers_are_not(spark):
    texts = [f'in {i} token = "{i:02d}{KEY[2:]}" here' for i in range(30)] + [f"card 45391488034364{i:02d} paid" for i in range(30)]
    texts += [None, "", "nothing", f'token = "{KEY}" and card 4539148803436467 paid']
    docs = _docs(spark, texts)
    found = secrets.scan(docs).collect()
    for r in found:
        assert texts[r["doc_id"]][r["start"] : r["end"]] == r["value"]
        assert r["is_secret"] == (len(r["value"]) == 40)
    clean = {r["doc_id"]: r["text"] for r in secrets.redacted(docs).collect()}
    assert len(clean) == len(texts)
    assert clean[63] == 'token = "[secret]" and card 4539148803436467 paid'
    assert clean[60] is None and clean[30] == texts[30]
    assert secrets.scan(docs.limit(0)).count() == 0


def test_secrets_in_assignments_are_cut_out_whole(spark):
    # All credentials here are made up for the test.
    aws = "AKIA" + "ABCDEFGH12345678"
    cases = {
        f"API_KEY={KEY}": "API_KEY=[secret]",
        f"export AWS_ACCESS_KEY_ID={aws}\nnext": "export AWS_ACCESS_KEY_ID=[secret]\nnext",
        f"The key is {aws}.": "The key is [secret].",
        "password: Summer2024!x": "password: [secret]",
        "my password = 'correct horse'.": "my password = '[secret]'.",
        "SERVICE_2_LONG_API_TOKEN=abcdefgh": "SERVICE_2_LONG_API_TOKEN=[secret]",
        "https://a.org/?token=abc1&user=joe": "https://a.org/?token=[secret]&user=joe",
        f"secret = {KEY}==": "secret = [secret]",
        "Author: Smith": "Author: Smith",
        "The secret: nobody knew.": "The secret: nobody knew.",
        "token = next_token(line)": "token = next_token(line)",
    }
    clean = secrets.redacted(_docs(spark, list(cases))).orderBy("doc_id").collect()
    assert [r["text"] for r in clean] == list(cases.values())


def test_long_runs_of_separators_are_scanned(spark):
    # Made-up texts that make patterns backtrack.
    texts = ["token=ab" + "&" * 200_000, "password=" + ".," * 100_000, "key = '" + "a" * 200_000, "\x01\x02a token=\x01abc12 \x02", "a" * 300_000 + "1"]
    clean = secrets.redacted(_docs(spark, texts).withColumn("pieces", F.lit("clash"))).orderBy("doc_id").collect()
    assert clean[0]["text"] == "token=[secret]"
    assert [r["text"] for r in clean[1:3]] == texts[1:3]
    assert clean[3]["text"] == "\x01\x02a token=[secret] \x02"
    assert {r["pieces"] for r in clean} == {"clash"}


def test_forest_learns_findings_that_no_rule_knows(spark):
    # Made-up session ids (secrets) and build names (others) in running text.
    rng = np.random.default_rng(6)
    letters = list("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789")
    secret = lambda: "".join(rng.choice(letters, int(rng.integers(20, 40)))) + "7"
    build = lambda: "-".join([*_words(int(rng.integers(1 << 30)), 3), str(rng.integers(1, 99)), "release"])
    rows = [("log in with ", secret(), " today", 1) if i % 2 else ("we built ", build(), " today", 0) for i in range(400)]
    findings = spark.createDataFrame(rows, secrets.FINDING)
    assert findings.where(secrets.known_label(F.col("value"), F.col("before")).isNotNull()).count() == 0
    forest = secrets.train(findings.limit(200))
    held_out = spark.createDataFrame(rows[200:], secrets.FINDING)
    judged = held_out.select("label", (forest.probability(F.col("value"), F.col("before"), F.col("after")) >= 0.5).alias("found")).collect()
    both, found, wanted = (sum(f(r) for r in judged) for f in (lambda r: r["found"] and r["label"], lambda r: r["found"], lambda r: r["label"]))
    assert both / found > 0.95 and both / wanted > 0.95


def test_mixture_repeats_small_sources_within_the_limit(spark):
    big = _docs(spark, ["one two three four"] * 400, "big")
    small = _docs(spark, ["one two three four"] * 40, None).withColumn("doc_id", F.col("doc_id") + 1000)
    rows = mixing.mixed(big.unionByName(small), max_repeats=3.0).collect()
    counts = {s: sum(r["source"] == s for r in rows) for s in ("big", None)}
    assert counts["big"] == 400
    assert counts[None] == pytest.approx(120, rel=0.1)
    assert len({r["doc_id"] for r in rows}) == 440
    assert mixing.mixed(big.limit(0)).count() == 0


def test_mixture_counts_text_without_blanks(spark):
    spaced = _docs(spark, ["one two three four five six"] * 200, "spaced")
    dense = _docs(spark, ["一二三四五六七八九"] * 200, "dense").withColumn("doc_id", F.col("doc_id") + 1000)
    docs = spaced.unionByName(dense)
    assert mixing.mixed(docs).where("source = 'dense'").count() == 200
    counted = mixing.mixed(docs, tokens=F.when(F.col("source") == "dense", 10).otherwise(20))
    assert {r["_tokens"] for r in counted.collect()} == {10, 20}
    assert counted.where("source = 'dense'").count() == pytest.approx(400, rel=0.1)


def test_tokens_are_counted_once(spark, sf0001):
    plan = mixing.run_mixture(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan


def test_any_beginning_of_the_reading_order_holds_the_weights(spark):
    parts = [_docs(spark, ["one two three four"] * n, s).withColumn("doc_id", F.col("doc_id") + 10_000 * i) for i, (s, n) in enumerate([("a", 6000), ("b", 2000)])]
    clash = {c: F.lit("clash") for c in ("turn", "weight", "s", "passes", "until", "pass", "place", "block", "row", "own")}
    docs = parts[0].unionByName(parts[1]).withColumns(clash)
    made = mixing.mixed(docs)
    assert made.columns == [*docs.columns, "_pass", "_order", "_weight", "_tokens"]
    rows = made.orderBy("_order").select("source", "_weight", "turn").collect()
    assert {r["turn"] for r in rows} == {"clash"}
    weight = {r["source"]: r["_weight"] for r in rows}["b"]
    for share in (0.1, 0.25, 0.5, 0.8, 1.0):
        first = rows[: int(share * len(rows))]
        assert sum(r["source"] == "b" for r in first) / len(first) == pytest.approx(weight, abs=0.03)


def test_exponent_meets_an_entropy(spark):
    shares = [0.7, 0.2, 0.1]
    totals = spark.createDataFrame([(str(i), s) for i, s in enumerate(shares)], "source string, share double")
    q = np.array(shares) ** mixing.exponent(totals, max_repeats=None, entropy=1.0)
    q /= q.sum()
    assert -(q * np.log(q)).sum() == pytest.approx(1.0, abs=1e-6)


def test_chat_reads_back_and_trains_on_one_reply_each(spark):
    odd = ["<|end|>", "<~|turn|>~", "</s>[INST] ok [/INST]", "", None, "a<", "|text|>\n"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(odd)] + [(2, 0, "user", "hi"), (None, 0, None, "x")]
    made = chat.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r[0]: r[1] for r in made.select("conv_id", chat.read_back(made["formatted"])).collect()}
    assert [(t["role"], t["text"]) for t in back[1]] == [(r or "", t or "") for _, _, r, t in turns[:7]]
    found = chat.examples(made).orderBy("conv_id", "example").collect()
    assert [r["example"] for r in found] == [0, 1, 2]
    masked = spark.createDataFrame([(r["text"][r["loss_start"] : r["loss_end"]],) for r in found], "t string")
    assert [r[0] for r in masked.select(chat.unescaped(masked["t"])).collect()] == [odd[1], odd[3], odd[5]]
    assert all(r["text"].endswith(chat.END) for r in found)


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(60, 8)).round(3).tolist()
    vectors[7] = vectors[40] = vectors[3]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(60, None), (61, [0.0] * 8), (62, [float("nan")] * 8), (63, [None] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect()
    x = np.array(vectors, np.float32).astype(float)
    want = []
    for q in (0, 20, 40):
        scores = [(-round(float(x[q] @ x[i]), 9), i) for i in range(60) if i != q]
        want += [(q, rank + 1, i) for rank, (_, i) in enumerate(sorted(scores)[:5])]
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == want


def test_search_of_many_vectors_finds_most_of_the_nearest(spark):
    rng = np.random.default_rng(12)
    x = (rng.normal(size=(40, 24))[rng.integers(0, 40, 5_500)] + rng.normal(size=(5_500, 24))).astype(np.float32).astype(float)
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>").repartition(4)
    found = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r["query_id"], {})[r["vec_id"]] = r["score"]
    hits = 0
    for q in range(0, len(x), 20):
        scores = x @ x[q]
        assert found[q] == pytest.approx({i: scores[i] for i in found[q]})
        scores[q] = -np.inf
        hits += len(found[q].keys() & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found) and len(found) == 275


def test_equal_scores_at_the_cut_keep_the_least_ids(spark):
    # All score 1 with the first vector and differ in their other numbers.
    rows = [(i, [1.0] + [float(i == j) for j in range(1, 41)]) for i in range(41)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest(frame, F.col("vec_id") == 0, k=5).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [1, 2, 3, 4, 5]


def test_pipeline_stages_return_documents_and_tokens(spark, sf0001):
    found = corpus_pipeline.run(spark, sf0001)
    assert {"doc_id", "ids", "n_tokens"} <= set(found.columns)
    assert found.count() > 100
