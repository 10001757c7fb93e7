"""Lines and passages that occurred earlier in the corpus.

Texts are cut into lines, and these after punctuation into clauses, so that a
copied passage yields the same clauses wherever it stands in a line.  Both are
normalised and hashed; the hashes are grouped over the whole corpus, and the
first occurrence in order of (doc_id, position) is kept.  Every later occurrence
of a whole line is reported.  Later clauses in other lines are reported where
adjacent ones add up to at least ``min_words`` words; shorter runs are everyday
wording, not copies.  Spans refer to the original text.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.spans import replace_spans, row_keys
from feedyard.session import read_table, written

MIN_WORDS = 25
UNITS = re.compile(r"[^\n.,;:!?]*(?:\n|[.,;:!?]+\s*|\Z)")
EDGES = re.compile(r"[\W_]+")
UNIT_TYPE = "array<struct<start:int,size:int,words:int,n:int,line:boolean,digest:bigint>>"
_FIELDS = [("start", pa.int32()), ("size", pa.int32()), ("words", pa.int32()), ("n", pa.int32()), ("line", pa.bool_()), ("digest", pa.int64())]
_ARROW = pa.list_(pa.struct(_FIELDS))


def _digest(words: list[str]) -> int:
    digest = xxhash.xxh64_intdigest(" ".join(words))
    return digest - (1 << 64) if digest >> 63 else digest


def _units(text: str) -> list[tuple[int, int, int, int | None, bool, int]]:
    out, at, n = [], 0, 0
    for line in text.split("\n"):
        size = min(len(line) + 1, len(text) - at)
        clauses, inner, said = [], at, []
        for clause in UNITS.findall(text[at : at + size]):
            words = EDGES.sub(" ", clause.lower()).split()
            if words:
                clauses.append((inner, len(clause), len(words), n, False, _digest(words)))
                said += words
                n += 1
            inner += len(clause)
        if len(clauses) == 1 and clauses[0][1] == size:
            clauses = [(*clauses[0][:4], True, clauses[0][5])]
        elif line.strip():
            # Its words are counted with its clauses.  A line of signs only is known by the signs.
            out.append((at, size, 0, None, True, _digest(said or line.split())))
        out += clauses
        at += size
    return out


def units(text: Column) -> Column:
    """Lines that are not blank and clauses that have a word, in order.

    Clauses are numbered by ``n``; a line that is a single clause is one unit, other lines have no ``n``.
    """

    @F.arrow_udf(UNIT_TYPE)
    def cut(texts: pa.Array) -> pa.Array:
        names = [name for name, _ in _FIELDS]
        return pa.array([[dict(zip(names, u)) for u in _units(t.as_py() or "")] for t in texts], _ARROW)

    return cut(text)


ROW = ["doc_id", "_row1"]


def _stored_units(docs: DataFrame) -> DataFrame:
    """``doc_id``, a digest of the row and the ``units`` of its text as one array, written as a table."""
    return written(docs.select("doc_id", row_keys()["_row1"].alias("_row1"), units(F.col("text")).alias("units")), "text_units")


def _later_spans(stored: DataFrame, min_words: int) -> DataFrame:
    """Spans of all that occurred in an earlier text or earlier in its own; rows that are equal count once."""
    found = stored.select(*ROW, F.inline("units"))
    place, clause = F.struct(*ROW, "start"), F.col("n").isNotNull()
    first = found.groupBy("digest").agg(
        F.min(F.when(clause, place)).alias("clause"), F.min(F.when(F.col("line"), place)).alias("whole"), F.count("*").alias("times")
    )
    # Written out, so that the join deals both sides anew and can split a very common unit.
    repeated = written(first.where("times > 1").select("digest", "clause", "whole"), "repeated_units")
    later = found.join(repeated, "digest").withColumn("line", F.col("line") & (place > F.col("whole")))
    later = later.where(F.col("line") | (clause & (place > F.col("clause")))).withColumn("end", F.col("start") + F.col("size"))
    later = later.select(*ROW, "start", "end", "words", "n", "line").distinct()

    # A line stands before its clauses, which all occurred earlier with it.
    in_text = Window.partitionBy(*ROW).orderBy("start", F.desc("end"), F.desc("line"))
    so_far = in_text.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = later.withColumns(
        {
            "run": F.col("n") - F.count("n").over(so_far),
            "line_end": F.max(F.when(F.col("line"), F.col("end"))).over(so_far),
        }
    )
    runs = runs.withColumn("run_words", F.sum("words").over(Window.partitionBy(*ROW, "run")))
    kept = runs.where((F.col("end") <= F.col("line_end")) | (F.col("run_words") >= min_words))
    before = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    spans = kept.withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
    spans = spans.withColumn("span", F.sum("opens").over(so_far)).groupBy(*ROW, "span")
    return spans.agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("words").alias("words")).drop("span")


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, _row1, start, end, words`` of all that occurred earlier; offsets in characters.

    ``_row1`` is a digest of doc_id and text.  Spans of a row neither overlap
    nor touch.  Rows rank by doc_id, then by that digest, so rows may share a
    doc_id; those without one rank first.  Of rows that repeat doc_id and text,
    each but one also has a span over its whole text, from the first unit to the
    end of the last.  Null, empty and blank texts have no spans.
    """
    stored = _stored_units(docs)
    last = F.element_at("units", -1)
    words = F.aggregate("units", F.lit(0).cast("long"), lambda n, u: n + u["words"])
    sized = stored.where("size(units) > 0").select(*ROW, F.get("units", F.lit(0))["start"].alias("start"), (last["start"] + last["size"]).alias("end"), words.alias("words"))
    copies = sized.groupBy(*ROW, "start", "end", "words").count().where("count > 1")
    whole = copies.select(*ROW, "start", "end", "words", F.explode(F.sequence(F.lit(2).cast("long"), "count"))).drop("col")
    return _later_spans(stored, min_words).unionByName(whole)


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all that occurred earlier cut out of ``text``; all rows and other columns stay.

    ``repeated_spans`` of the same ``docs`` tells what was cut, in offsets of the
    original texts.  Of rows that repeat doc_id and text, one keeps what is new in it
    and the others are left empty.
    """
    return replace_spans(docs, _later_spans(_stored_units(docs), min_words), copies_text="")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and passages of each document that an earlier place of the corpus already holds."""
    found = repeated_spans(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.col("_row1").alias("text_hash"), "start", "end", "words")
