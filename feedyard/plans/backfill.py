"""The daily summary rebuilt from the whole landed history.

A nightly run summarises the current-state table as it is at midnight and
replaces the groups that it finds, so a group keeps the values of the last
midnight at which some disruption was in it.  Replaying the runs would read the
table once a night.  Instead, each version of a disruption gets the last
midnight at which the table held it.  The versions of a group that reach its
last midnight are just those that this night's run counted, so one aggregation
gives the summary, whatever the number of nights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedyard.functions import snapshot_ts
from feedyard.functions.times import MICROS_PER_HOUR
from feedyard.operators.checks import rejected_batches
from feedyard.plans import sqlbits as q
from feedyard.plans.silver import counted
from feedyard.schemas import GOLD_COLUMNS
from feedyard.session import read_table, run_dir
from feedyard.storage import VersionedTable

GROUP = ["report_date", "category", "severity"]


def report_skipped(records: DataFrame, path: str) -> DataFrame:
    """Write the snapshots that can't be loaded, with the reasons, and return the report."""
    faulty = rejected_batches(records, "source_file")
    undated = records.select("source_file").distinct().where(snapshot_ts("source_file").isNull()).withColumn("undated", F.lit(True))
    faulty.join(undated, "source_file", "full").write.mode("overwrite").parquet(path)
    return records.sparkSession.read.parquet(path)


def summary_of_nights(loaded: DataFrame) -> DataFrame:
    """The summary after a run at every midnight up to the one after the last snapshot.

    ``loaded`` holds the rows of sound snapshots.  Only a disruption's last
    sighting of a day is in the table at midnight.
    """
    values = ["category", "severity", "startDateTime", "endDateTime"]
    ts = snapshot_ts("source_file")
    sighting = F.struct(ts.alias("ts"), "source_file", *values)
    nightly = loaded.groupBy("id", F.to_date(ts).alias("day")).agg(F.max(sighting).alias("s"))
    last = loaded.agg(F.max(F.to_date(ts))).first()[0]
    # The version of one day lasts up to the midnight that begins the day of the next sighting.
    following = F.lead("day").over(Window.partitionBy("id").orderBy("day"))
    versions = nightly.select("s.*", F.coalesce(following, F.date_add(F.lit(last).cast("date"), 1)).alias("night"))
    by_night = counted(versions, "night").groupBy(*GROUP, "night").agg(
        F.count("*").alias("n"), F.sum(F.col("micros").cast("decimal(38,0)")).alias("micros")
    )
    newest = by_night.groupBy(*GROUP).agg(F.max(F.struct("night", "n", "micros")).alias("g"))
    return newest.select(
        *GROUP,
        F.col("g.n").cast("int").alias("total_disruptions"),
        (F.col("g.micros").cast("double") / F.col("g.n") / F.lit(float(MICROS_PER_HOUR))).alias("avg_duration_hours"),
        F.col("g.night").cast("timestamp_ntz").alias("last_updated"),
    )


def gold_backfill(records: DataFrame, out: str) -> DataFrame:
    """Rebuild the summary from landed records as a new version of the table below ``out``.

    Snapshots without a poll stamp or that fail the load checks are left out
    and listed in ``<out>/skipped``.
    """
    skipped = report_skipped(records, f"{out}/skipped")
    loaded = records.join(skipped.select("source_file"), "source_file", "left_anti")
    table = VersionedTable(records.sparkSession, f"{out}/table")
    return table.read(version=table.write(summary_of_nights(loaded).select(*GOLD_COLUMNS)))


def run_gold_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = read_table(spark, tables_dir, "road_history").unionByName(read_table(spark, tables_dir, "road_records"))
    return gold_backfill(records, run_dir(spark, "gold_backfill"))


# Replays every night.
GOLD_BACKFILL_SQL = f"""
WITH r AS (SELECT *, {q.stamp('source_file')} AS ts FROM (FROM road_history UNION ALL BY NAME FROM road_records)),
ok AS (SELECT source_file FROM r GROUP BY 1
       HAVING min(ts) IS NOT NULL AND count(*) = count(id) AND count(id) = count(DISTINCT id)
          AND coalesce(max(greatest(length(rtrim(id)), length(rtrim(category)), length(rtrim(severity)))), 0) <= 100),
s AS (SELECT id, category, severity, ts, {q.ts('startDateTime')} AS b, {q.ts('endDateTime')} AS e,
             lead(ts) OVER (PARTITION BY id ORDER BY ts, source_file) AS until FROM r WHERE source_file IN (FROM ok)),
nights AS (SELECT unnest(generate_series(min(ts)::DATE + INTERVAL 1 DAY, max(ts)::DATE + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS night FROM s),
g AS (SELECT b::DATE AS d, category, severity, night, count(*)::INTEGER AS n, sum({q.micros('b', 'e')})::DOUBLE / count(*) / 3600000000.0 AS h
      FROM nights JOIN s ON ts < night AND (until IS NULL OR until >= night)
      WHERE b IS NOT NULL AND e IS NOT NULL AND category IS NOT NULL AND severity IS NOT NULL GROUP BY ALL)
SELECT d, category, severity, n, h, night FROM g QUALIFY row_number() OVER (PARTITION BY d, category, severity ORDER BY night DESC) = 1
"""
