"""Replacing spans of texts found by other operators, and telling rows apart."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def row_keys() -> dict:
    """Two digests of doc_id and text (96 bits together) that name a row of documents."""
    return {"_row1": F.xxhash64("doc_id", "text"), "_row2": F.hash("doc_id", "text")}


def replace_spans(docs: DataFrame, spans: DataFrame, filler: str = "", copies_text: str | None = None) -> DataFrame:
    """``docs`` with ``filler`` in place of each span of ``text``; rows and columns stay as they are.

    ``spans`` has ``start`` and ``end`` in characters, not overlapping, and
    names its rows by doc_id and the first of ``row_keys``.  Of rows that repeat
    doc_id and text, one is cut and the others are left with ``copies_text``, if given.
    """
    digest = {"_row1": row_keys()["_row1"]}
    cuts = spans.groupBy(F.col("doc_id").alias("_doc"), "_row1").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cuts"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), digest["_row1"].alias("_own"))
    joined = rows.join(cuts, (F.col("_own") == F.col("_row1")) & F.col("row.doc_id").eqNullSafe(F.col("_doc")), "left")
    starts = F.concat(F.array(F.lit(0)), F.col("_cuts.end"))
    ends = F.concat(F.col("_cuts.start"), F.array(F.length("row.text")))
    kept = F.zip_with(starts, ends, lambda s, e: F.substring(F.col("row.text"), s + 1, e - s))
    text = F.when(F.col("_cuts").isNull(), F.col("row.text")).otherwise(F.array_join(kept, filler))
    if copies_text is not None:
        copy = F.row_number().over(Window.partitionBy("_own", "row.doc_id").orderBy(F.lit(0)))
        text = F.when((copy > 1) & F.col("row.text").isNotNull(), copies_text).otherwise(text)
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
