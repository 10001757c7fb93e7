"""From raw documents to training tokens, in stages that each read the table the one before has written.

``run(spark, tables_dir)`` applies all ``STAGES`` to the table ``documents``
below ``tables_dir`` and returns the last stage's rows.  A stage takes
``(spark, docs, tables_dir)``; all but the last return the columns of ``docs``.

A null text counts as empty throughout: it is ordinary, a near-duplicate of
other texts without words, holds no secret and has no tokens.  Of rows that
repeat doc_id and text one stays.  An empty table gives an empty one, and
further columns pass through every stage but the last, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm import bpe, mixing, secrets, simhash, toxicity
from feedyard.session import read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    model = toxicity.fit(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets blotted out and ``n_chars`` brought up to date."""
    clean = secrets.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document at least once, those of small sources more often.

    Rows are written in reading order, so that every file holds the sources
    in about their weights.
    """
    return mixing.mixed(docs).orderBy("_order", "doc_id").select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, with a digest of the text they decode to."""
    tokens = bpe.encode_documents(docs, bpe.read_vocabulary())
    return tokens.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of one folder of tables."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
