"""Keeping the road tables current: upserts, folds, refreshes and landing.

Upserts and folds return DataFrames; jobs that write do so below an output
folder they are given and return what they wrote, read back.  Tables are :class:`~feedyard.storage.VersionedTable`
folders, so a rejected batch leaves the previous version in place and a
rerun rewrites the same versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedyard.functions import snapshot_ts, wall_clock
from feedyard.functions.times import wall_clock_literal
from feedyard.operators import fold, merge
from feedyard.operators.checks import accepted_rows, rejected_batches
from feedyard.operators.ordering import newest_file
from feedyard.plans import silver as silver_plans
from feedyard.plans import sqlbits as q
from feedyard.schemas import GOLD, GOLD_COLUMNS, ROAD_FIELDS, ROAD_RECORD, SILVER, SILVER_COLUMNS
from feedyard.session import read_table, run_dir
from feedyard.sources import files
from feedyard.storage import VersionedTable

# Load time used by the table runners when none is given.
DEFAULT_NOW = dt.datetime(2030, 3, 19, 0, 0, 0)

ORDER = ["snapshot_ts", "source_file"]


def stamped(records: DataFrame) -> DataFrame:
    """Road records with the poll time parsed from their file name."""
    return records.withColumn("snapshot_ts", snapshot_ts("source_file"))


def _has_key_faults(batch: DataFrame) -> bool:
    """True when the batch holds a null id or an id twice."""
    faults = batch.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where(F.col("id").isNull() | (F.col("n") > 1))
    return not faults.isEmpty()


def newest_snapshot(records: DataFrame) -> DataFrame:
    """Rows of the file with the latest poll stamp (ties: greatest name)."""
    name, _ = newest_file(records)
    return records.where(F.col("source_file") == F.lit(name)).select(*ROAD_FIELDS)


def upsert_newest(records: DataFrame, silver: DataFrame, now=DEFAULT_NOW, partial: bool = False) -> DataFrame:
    """Upsert the newest landed snapshot into the current-state table.

    A batch with a null or repeated id fails and the table is returned
    unchanged.  Applying the same batch twice equals applying it once.
    """
    batch = newest_snapshot(records)
    if _has_key_faults(batch):
        return silver
    if partial:
        return merge.upsert_partial(silver, batch, now)
    return merge.upsert_full(silver, batch, now)


def run_upsert_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_newest(read_table(spark, tables_dir, "road_records"), read_table(spark, tables_dir, "disruptions_current"))


def run_upsert_partial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_newest(
        read_table(spark, tables_dir, "road_records"), read_table(spark, tables_dir, "disruptions_current"), partial=True
    )


def fold_snapshots(records: DataFrame, partial: bool = False) -> DataFrame:
    """The table that loading every passing snapshot in poll order would leave.

    Snapshots with a null id, an id twice or an over-long id, category or
    severity are skipped whole; the rest fold in one aggregation per id.
    """
    ok = stamped(accepted_rows(records, "source_file"))
    f = fold.fold_partial if partial else fold.fold_full
    return f(ok, ORDER, "snapshot_ts").select(*SILVER_COLUMNS)


def run_fold_snapshots_full(spark, tables_dir):
    return fold_snapshots(read_table(spark, tables_dir, "road_records"))


def run_fold_snapshots_partial(spark, tables_dir):
    return fold_snapshots(read_table(spark, tables_dir, "road_records"), partial=True)


def refresh_from_latest_snapshot(spark: SparkSession, records: DataFrame, table_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Replace a local table with the newest snapshot that passes the load checks.

    Failing snapshots are written to ``<table_dir>/_rejected``; the table
    itself is replaced in one step by writing a new complete version.
    """
    rejected = rejected_batches(records, "source_file")
    rejected.withColumn("snapshot_ts", snapshot_ts("source_file")).write.mode("overwrite").parquet(
        f"{table_dir}/_rejected"
    )
    passing = records.join(rejected.select("source_file"), "source_file", "left_anti")
    name, _ = newest_file(passing)
    table = VersionedTable(spark, f"{table_dir}/table")
    table.ensure(SILVER)
    if name is not None:
        rows = passing.where(F.col("source_file") == F.lit(name)).select(*ROAD_FIELDS)
        table.write(rows.withColumn("extracted_at", wall_clock_literal(now)))
    return table.read()


def run_refresh_from_latest_snapshot(spark, tables_dir):
    return refresh_from_latest_snapshot(
        spark, read_table(spark, tables_dir, "road_records"), run_dir(spark, "refresh_from_latest_snapshot")
    )


def archive_road_snapshots(records: DataFrame, out: str) -> DataFrame:
    """History table of all landed snapshots, partitioned by poll date, copies dropped.

    A filter on ``snapshot_date`` of the returned table reads only the
    matching partition folders.
    """
    cols = ["source_file", "landed_at", *ROAD_FIELDS]
    hist = (
        records.select(*cols)
        .dropDuplicates(cols)
        .withColumn("snapshot_ts", snapshot_ts("source_file"))
        .withColumn("snapshot_date", F.to_date("snapshot_ts"))
    )
    hist.hint("rebalance", "snapshot_date").write.mode("overwrite").partitionBy("snapshot_date").parquet(out)
    back = records.sparkSession.read.parquet(out)
    return back.select("source_file", "snapshot_ts", "landed_at", *ROAD_FIELDS, "snapshot_date")


def run_archive_road_snapshots(spark, tables_dir):
    out = run_dir(spark, "archive_road_snapshots")
    return archive_road_snapshots(read_table(spark, tables_dir, "road_records"), out).drop("snapshot_date")


CSV_FILE = T.StructField("csv_file", T.StringType())


def road_records_to_csv(records: DataFrame, out: str) -> DataFrame:
    """One CSV file with header per landed snapshot file, in a mirrored layout.

    The file ``landing/road/x.jsonl`` becomes the folder
    ``csv_file=landing%2Froad%2Fx.csv`` below ``out`` holding a single CSV
    file.  Returns every file read back by position, with its source file.
    """
    named = records.select(
        F.regexp_replace("source_file", r"\.jsonl$", ".csv").alias("csv_file"), *ROAD_FIELDS
    )
    files.write_csv(named, out, per="csv_file")
    back = files.read_csv(records.sparkSession, out, ROAD_RECORD, per=CSV_FILE)
    return back.select(F.regexp_replace("csv_file", r"\.csv$", ".jsonl").alias("source_file"), *ROAD_FIELDS)


def run_road_jsonl_to_csv(spark, tables_dir):
    return road_records_to_csv(read_table(spark, tables_dir, "road_records"), run_dir(spark, "road_jsonl_to_csv"))


def gold_refresh(spark: SparkSession, silver: DataFrame, gold_dir: str, now=DEFAULT_NOW, initial: DataFrame | None = None) -> DataFrame:
    """Recompute the daily summary from silver and merge it into the gold table.

    The gold table is created if absent (from ``initial`` when given).  Rows
    whose start and end are present but invalid, or whose category or
    severity is null, are written to ``<gold_dir>/_rejected_rows`` and left
    out.  Recomputed groups replace or add their rows with
    ``last_updated = now``; other rows stay, even if stale.  The merged key is
    checked before the new version is written.
    """
    table = VersionedTable(spark, f"{gold_dir}/table")
    table.ensure(GOLD, initial)
    # Rows with equal keys are exact copies of each other; keep one.
    gold = table.read().dropDuplicates()
    candidates = silver.where(
        F.col("startDateTime").isNotNull() & F.col("endDateTime").isNotNull() & (F.col("startDateTime") != "")
    )
    rejected = candidates.where(
        wall_clock("startDateTime").isNull()
        | wall_clock("endDateTime").isNull()
        | F.col("category").isNull()
        | F.col("severity").isNull()
    )
    label = now.strftime("%Y%m%dT%H%M%S") if hasattr(now, "strftime") else "".join(ch for ch in str(now) if ch.isalnum())
    rejected.write.mode("overwrite").parquet(f"{gold_dir}/_rejected_rows/now={label}")
    stats = silver_plans.daily_stats(candidates)
    merged = merge.upsert_aggregate(gold, stats, now).select(*GOLD_COLUMNS)
    bad = merged.groupBy("report_date", "category", "severity").agg(F.count(F.lit(1)).alias("n")).where(
        (F.col("n") > 1) | F.col("report_date").isNull() | F.col("category").isNull() | F.col("severity").isNull()
    )
    if not bad.isEmpty():
        raise ValueError("merged daily summary has a null or repeated key")
    version = table.latest()
    table.write(merged, version + 1)
    return table.read()


def run_gold_refresh(spark, tables_dir):
    return gold_refresh(
        spark,
        read_table(spark, tables_dir, "disruptions_current"),
        run_dir(spark, "gold_refresh"),
        initial=read_table(spark, tables_dir, "daily_road_stats"),
    )


# DuckDB SQL stating the same results with the default load time; the tests compare with it.
_NOW = "TIMESTAMP '2030-03-19 00:00:00'"
_STAMPED = f"r AS (SELECT *, {q.stamp('source_file')} AS ts FROM road_records)"
_NEWEST_BATCH = f"""{_STAMPED},
nf AS (SELECT source_file FROM r ORDER BY ts DESC, source_file DESC LIMIT 1),
b AS (SELECT {q.ROAD} FROM road_records WHERE source_file = (SELECT source_file FROM nf)),
bad AS (SELECT count(*) AS n FROM (SELECT id FROM b GROUP BY id HAVING id IS NULL OR count(*) > 1))"""

UPSERT_FULL_SQL = f"""
WITH {_NEWEST_BATCH}
SELECT * FROM disruptions_current WHERE (SELECT n FROM bad) > 0
UNION ALL
SELECT * FROM disruptions_current WHERE (SELECT n FROM bad) = 0 AND id NOT IN (SELECT id FROM b)
UNION ALL
SELECT *, {_NOW} AS extracted_at FROM b WHERE (SELECT n FROM bad) = 0
"""

UPSERT_PARTIAL_SQL = f"""
WITH {_NEWEST_BATCH}
SELECT * FROM disruptions_current WHERE (SELECT n FROM bad) > 0
UNION ALL
SELECT * FROM disruptions_current WHERE (SELECT n FROM bad) = 0 AND id NOT IN (SELECT id FROM b)
UNION ALL
SELECT b.id, b.category, b.severity, b.location, b.comments,
       CASE WHEN d.id IS NULL THEN b.startDateTime ELSE d.startDateTime END,
       CASE WHEN d.id IS NULL THEN b.endDateTime ELSE d.endDateTime END,
       CASE WHEN d.id IS NULL THEN b.lastModDateTime ELSE d.lastModDateTime END,
       CASE WHEN d.id IS NULL THEN b.point ELSE d.point END,
       {_NOW} AS extracted_at
FROM b LEFT JOIN disruptions_current d ON d.id = b.id WHERE (SELECT n FROM bad) = 0
"""

_ACCEPTED = f"""{_STAMPED},
bad AS (SELECT source_file FROM r GROUP BY source_file
        HAVING count(*) FILTER (WHERE id IS NULL) > 0 OR count(id) > count(DISTINCT id)
            OR coalesce(max(length(rtrim(id))), 0) > 100 OR coalesce(max(length(rtrim(category))), 0) > 100
            OR coalesce(max(length(rtrim(severity))), 0) > 100),
ok AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, source_file DESC) AS last_k,
                 row_number() OVER (PARTITION BY id ORDER BY ts, source_file) AS first_k
       FROM r WHERE source_file NOT IN (SELECT source_file FROM bad))"""

FOLD_SNAPSHOTS_FULL_SQL = f"""
WITH {_ACCEPTED}
SELECT {q.ROAD}, ts AS extracted_at FROM ok WHERE last_k = 1
"""

FOLD_SNAPSHOTS_PARTIAL_SQL = f"""
WITH {_ACCEPTED}
SELECT l.id, l.category, l.severity, l.location, l.comments,
       f.startDateTime, f.endDateTime, f.lastModDateTime, f.point, l.ts AS extracted_at
FROM ok l JOIN ok f ON l.id = f.id AND f.first_k = 1 WHERE l.last_k = 1
"""

REFRESH_FROM_LATEST_SNAPSHOT_SQL = f"""
WITH {_ACCEPTED},
nf AS (SELECT source_file FROM r WHERE source_file NOT IN (SELECT source_file FROM bad)
       ORDER BY ts DESC, source_file DESC LIMIT 1)
SELECT {q.ROAD}, {_NOW} AS extracted_at FROM road_records WHERE source_file = (SELECT source_file FROM nf)
"""

ARCHIVE_ROAD_SNAPSHOTS_SQL = f"""
SELECT DISTINCT source_file, {q.stamp('source_file')} AS snapshot_ts, landed_at, {q.ROAD} FROM road_records
"""

ROAD_JSONL_TO_CSV_SQL = "SELECT source_file, " + ", ".join(f"nullif({c}, '') AS {c}" for c in ROAD_FIELDS) + " FROM road_records"

_G_T, _G_E = q.ts("startDateTime"), q.ts("endDateTime")
GOLD_REFRESH_SQL = f"""
WITH s AS (
  SELECT CAST({_G_T} AS DATE) AS report_date, category, severity,
         CAST(count(*) AS INTEGER) AS total_disruptions,
         sum({q.micros(_G_T, _G_E)})::DOUBLE / count(*) / 3600000000.0 AS avg_duration_hours
  FROM disruptions_current
  WHERE {_G_T} IS NOT NULL AND {_G_E} IS NOT NULL AND category IS NOT NULL AND severity IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT g.* FROM (SELECT DISTINCT * FROM daily_road_stats) g
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.report_date = g.report_date AND s.category = g.category
                  AND s.severity = g.severity)
UNION ALL
SELECT *, {_NOW} AS last_updated FROM s
"""
