"""License scan: passages of texts that match the wording of a license template.

Templates mark what may be left out or replaced.  All of them are compiled into
one automaton that reads word after word; it accepts a passage if every word
that a template demands is there, in order, and only marked regions differ.
States are combined when a text first reaches them, so a word costs one lookup.

A text is only read from words that can start a template, and only if it holds
all words that some template demands.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.batches import as_bytes, by_bytes
from feedyard.llm.license_texts import MENTIONS, WORDINGS
from feedyard.llm.search import terms_of
from feedyard.session import read_table

BATCH_BYTES = 4 << 20
MARKUP = re.compile(r"\{(\d+)\}|([\[\]{}|])|([^\[\]{}|]+)")
#: Combined states kept for reuse; beyond them the automaton starts anew.
CACHED_STEPS = 200_000
MATCHES = "struct<n_words:long,matches:array<struct<template:int,start:int,end:int>>>"


class Automaton:
    """Reads words and tells which templates they match.

    State 0 is the start of all templates.  ``words``, ``any`` and ``free``
    hold, for each state, the states after a given word, after any word, and
    after none.
    """

    def __init__(self, templates: list[str]):
        self.words: list[dict[bytes, int]] = []
        self.any: list[int | None] = []
        self.free: list[list[int]] = []
        self.accepts: dict[int, int] = {}
        start = self._state()
        self.demanded = []
        for number, template in enumerate(templates):
            first = self._state()
            self.free[start].append(first)
            parts = [m.groups() for m in MARKUP.finditer(template)]
            last, demanded = self._choice(parts, first, None)
            if parts:
                raise ValueError(f"unmatched {parts[0][1]} in a license template")
            if not demanded:
                raise ValueError("a license template without a word that it demands would match everywhere")
            self.accepts[last] = number
            self.demanded.append(frozenset(demanded))
        self.start = self._closed([start])
        self.starts = {w for s in self.start for w in self.words[s]}
        self.open_start = any(self.any[s] is not None for s in self.start)
        self.steps: dict[tuple[frozenset, bytes], frozenset] = {}

    def _state(self) -> int:
        self.words.append({})
        self.any.append(None)
        self.free.append([])
        return len(self.words) - 1

    def _choice(self, parts: list, first: int, closing: str | None) -> tuple[int, set]:
        """Read wordings parted by ``|`` up to ``closing``; return the state after them and the words all demand."""
        end, demanded = self._state(), None
        while True:
            state = self._state()
            self.free[first].append(state)
            words: set[bytes] = set()
            while parts and parts[0][1] not in ("|", "]", "}"):
                wild, mark, text = parts.pop(0)
                if wild:
                    after = self._state()
                    for _ in range(int(wild)):
                        self.free[state].append(after)
                        self.any[state] = following = self._state()
                        state = following
                    self.free[state].append(after)
                    state = after
                elif mark:
                    after, needed = self._choice(parts, state, "]" if mark == "[" else "}")
                    if mark == "[":
                        self.free[state].append(after)
                    else:
                        words |= needed
                    state = after
                else:
                    for word in terms_of(text.encode()):
                        self.words[state][word] = following = self._state()
                        words.add(word)
                        state = following
            self.free[state].append(end)
            demanded = words if demanded is None else demanded & words
            mark = parts[0][1] if parts else None
            if mark == "|":
                parts.pop(0)
            elif mark == closing:
                if closing:
                    parts.pop(0)
                return end, demanded
            else:
                raise ValueError(f"expected {closing or 'the end'} but found {mark or 'the end'} in a license template")

    def _closed(self, states: list[int]) -> frozenset:
        """``states`` and all that are reached from them without a word."""
        found, open_states = set(states), list(states)
        while open_states:
            new = [s for s in self.free[open_states.pop()] if s not in found]
            found.update(new)
            open_states += new
        return frozenset(found)

    def step(self, states: frozenset, word: bytes) -> frozenset:
        """The states after ``word``."""
        after = self.steps.get((states, word))
        if after is None:
            if len(self.steps) >= CACHED_STEPS:
                self.steps.clear()
            known = [self.words[s][word] for s in states if word in self.words[s]]
            after = self._closed(known + [self.any[s] for s in states if self.any[s] is not None])
            self.steps[states, word] = after
        return after

    def matches(self, words: list[bytes]) -> list[tuple[int, int, int]]:
        """``(template, start, end)`` of the longest match of each template from each word on."""
        held = set(words)
        if not any(d <= held for d in self.demanded):
            return []
        found = []
        for start, word in enumerate(words):
            if word not in self.starts and not self.open_start:
                continue
            states, ends = self.start, {}
            for place in range(start, len(words)):
                states = self.step(states, words[place])
                if not states:
                    break
                for s in states & self.accepts.keys():
                    ends[self.accepts[s]] = place + 1
            found += [(template, start, end) for template, end in sorted(ends.items())]
        return found


@lru_cache(maxsize=4)
def _compiled(templates: tuple[str, ...]) -> Automaton:
    return Automaton(list(templates))


def license_matches(text: Column, templates: list[str]) -> Column:
    """``n_words`` of each text and its ``matches``: places in ``templates`` with first word and word after the last.

    Words are numbered from 0.  Null and empty texts have none.  Matches may
    overlap; they are ordered by start, then template.
    """
    wanted = tuple(templates)
    match = pa.struct([("template", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
    fields = [pa.field("n_words", pa.int64()), pa.field("matches", pa.list_(match))]

    @F.arrow_udf(MATCHES)
    def scan(texts: pa.Array) -> pa.Array:
        automaton, lengths, sizes, found = _compiled(wanted), [], [0], []
        for part in by_bytes(texts, BATCH_BYTES):
            for one in as_bytes(part):
                words = terms_of(one)
                lengths.append(len(words))
                found += automaton.matches(words)
                sizes.append(len(found))
        columns = [pa.array(c, pa.int32()) for c in (zip(*found) if found else ([], [], []))]
        lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(match)))
        return pa.StructArray.from_arrays([pa.array(lengths, pa.int64()), lists], fields=fields)

    return scan(text)


def covered_words(matches: Column) -> Column:
    """How many words lie in at least one of ``matches``, which are ordered by start."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).alias("n"))
    grow = lambda a, m: F.struct(
        F.greatest(a["upto"], m["end"]).alias("upto"),
        (a["n"] + F.greatest(m["end"] - F.greatest(a["upto"], m["start"]), F.lit(0))).alias("n"),
    )
    return F.aggregate(matches, start, grow, lambda a: a["n"])


def scanned(docs: DataFrame, mentions: list[tuple[str, str]] = MENTIONS, wordings: list[tuple[str, str]] = WORDINGS) -> DataFrame:
    """The licenses of every row of ``doc_id, text``, by short mentions and by the wordings of grants.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the
    mentions, ``labels`` of both, and ``score`` is the share of the text's words
    that lie in a match: near 1 for a license file, small for a remark.  Without
    a match the word numbers are null, the labels empty and the score 0.
    """
    names = F.array(*[F.lit(name) for name, _ in [*mentions, *wordings]])
    found = docs.select("doc_id", license_matches(docs["text"], [t for _, t in [*mentions, *wordings]]).alias("m")).select("doc_id", "m.*")
    base = F.filter("matches", lambda m: m["template"] < len(mentions))
    labels = lambda ms: F.array_join(F.array_sort(F.array_distinct(F.transform(ms, lambda m: F.get(names, m["template"])))), ",")
    starts = F.transform("base", lambda m: m["start"].cast("long"))
    return found.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"),
        labels("matches").alias("labels"),
        F.coalesce(F.try_divide(covered_words(F.col("matches")), "n_words"), F.lit(0.0)).alias("score"),
    )


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses that the documents mention or are granted under."""
    return scanned(read_table(spark, tables_dir, "documents"))
