"""Streaming loads of landed road snapshots into the current-state table.

Policies:

* ``arrival`` (full upsert): files apply in arrival order, so a late file
  overwrites newer data;
* ``partial``: as above, but times and point keep their first values;
* ``poll_time``: an id only takes a version polled later than the one it
  holds (ties: greater file name), so arrival order and batching do not
  matter; a version without a time counts as the earliest;
* ``replay``: every file comes after the starting table, and files apply in
  order of their poll time (ties: file name), however they arrive.

Every batch checks each file whole (null or repeated id, over-long id,
category or severity), reports rejected files and merges the accepted ones.
The table keeps, in hidden columns, the order of the files that last and first
wrote each row.  A batch's rows are compared with these, so the result does not
depend on how files fall into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.checks import rejected_batches
from feedyard.plans.silver import counted
from feedyard.schemas import ROAD_FIELDS, ROAD_FROZEN_FIELDS, ROAD_RECORD, ROAD_VALUE_FIELDS, SILVER_COLUMNS
from feedyard.storage import VersionedTable
from feedyard.streaming.landing import landed_stream, run_available

POLICIES = ("arrival", "partial", "poll_time", "replay")
KEYS = ["report_date", "category", "severity"]


def _split(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    path = f"{out}/rejected/batch={batch_id}"
    rejected_batches(batch, "source_file").write.mode("overwrite").parquet(path)
    # Read back, so that the checks run once.
    rejected = batch.sparkSession.read.schema("source_file string").parquet(path)
    return batch.join(rejected, "source_file", "left_anti")


#: Order of the file that last wrote a row, and of the one that first did; null for rows of the starting table.
HIDDEN = ["_last", "_first"]


def _initial(current: DataFrame, policy: str) -> DataFrame:
    """The starting table: any file comes after it, or by poll time any file polled later."""
    order = "struct<at:timestamp_ntz,source_file:string>"
    held = F.struct(F.col("extracted_at").alias("at"), F.lit(None).cast("string").alias("source_file"))
    last = held if policy == "poll_time" else F.lit(None).cast(order)
    return current.select(*SILVER_COLUMNS, last.alias("_last"), F.lit(None).cast(order).alias("_first"))


def merged_rows(base: DataFrame, accepted: DataFrame, policy: str) -> DataFrame:
    """Rows of ``base`` after the accepted files, in one pass over both.

    Adds ``_changed``, true for rows that the files insert or change, and
    ``_old``, the row of ``base`` that one of these replaces, if any.
    """
    if policy not in POLICIES:
        raise ValueError(f"unknown policy {policy}")
    order = F.struct(F.col("snapshot_ts" if policy in ("poll_time", "replay") else "landed_at").alias("at"), "source_file")
    frozen = ROAD_FROZEN_FIELDS if policy == "partial" else []
    batch = accepted.groupBy("id").agg(
        F.max(F.struct(order.alias("order"), "snapshot_ts", *ROAD_VALUE_FIELDS)).alias("new"),
        F.min(F.struct(order.alias("order"), *frozen)).alias("start"),
    )
    both = batch.join(base.select("id", F.struct(*base.columns).alias("old")), "id", "full")
    known, last, new = F.col("old").isNotNull(), F.col("old._last"), F.col("new.order")
    # A starting row names no file; an equal poll time does not replace it.
    tie = (new["at"] == last["at"]) & last["source_file"].isNotNull() & (new["source_file"] > last["source_file"])
    untimed = last["at"].isNull() & new["at"].isNotNull()
    touched = F.col("new").isNotNull()
    later = touched & (last.isNull() | untimed | F.coalesce((new["at"] > last["at"]) | tie, F.lit(False)))
    newest = lambda c, source: F.when(later, source).otherwise(F.col(f"old.{c}")).alias(c)
    # Null, so not earlier, for rows of the starting table.
    earlier = touched & (~known | (F.col("start.order") < F.col("old._first")))
    first = lambda c, source: F.when(earlier, source).otherwise(F.col(f"old.{c}")).alias(c)
    values = [first(c, F.col(f"start.{c}")) if c in frozen else newest(c, F.col(f"new.{c}")) for c in ROAD_VALUE_FIELDS]
    began = first("_first", F.col("start.order"))
    changed = later | F.coalesce(earlier, F.lit(False))
    rows = both.select(
        "id", *values, newest("extracted_at", F.col("new.snapshot_ts")), newest("_last", new), began,
        changed.alias("_changed"), F.when(changed, F.col("old")).alias("_old"),
    )
    return rows.select(*SILVER_COLUMNS, *HIDDEN, "_changed", "_old")


def apply_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, out: str, policy: str, current: DataFrame
) -> None:
    """Apply one micro-batch of landed rows to ``<out>/table`` as version ``batch_id``.

    The batch reads the newest version below its own, or the starting table
    for the first batch, so a replayed batch produces the same version.
    """
    table = VersionedTable(spark, f"{out}/table")
    batch = batch.persist()
    try:
        accepted = _split(batch, out, batch_id)
        base = table.read_or(_initial(current, policy), before=batch_id)
        table.write(merged_rows(base, accepted, policy).select(*SILVER_COLUMNS, *HIDDEN), batch_id)
    finally:
        batch.unpersist()


def road_stream(
    spark: SparkSession,
    landing: str,
    current: DataFrame,
    out: str,
    policy: str = "arrival",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run the stream over everything landed in ``landing`` and return the table.

    ``out`` holds the table versions, the checkpoint and the rejected-file
    reports; calling again with more landed files continues from the
    checkpoint.
    """
    table = VersionedTable(spark, f"{out}/table")
    stream = landed_stream(spark, landing, ROAD_RECORD, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, i: apply_batch(spark, df, i, out, policy, current))
    run_available(writer, f"{out}/checkpoint")
    return table.read_or(_initial(current, policy)).select(*SILVER_COLUMNS)


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    c = counted(rows)
    return c.groupBy(*KEYS).agg(
        (F.count(F.lit(1)) * sign).alias("n"),
        (F.sum(F.col("micros").cast("decimal(38,0)")) * sign).alias("sum_us"),
    )


def summary_state(silver: DataFrame) -> DataFrame:
    """Exact per-group counts and microsecond sums of the daily summary."""
    return _contributions(silver, 1)


def summary_view(state: DataFrame) -> DataFrame:
    """The daily summary from its state: counts and mean hours."""
    return state.where(F.col("n") > 0).select(
        *KEYS,
        F.col("n").cast("int").alias("total_disruptions"),
        (F.col("sum_us").cast("double") / F.col("n") / F.lit(3.6e9)).alias("avg_duration_hours"),
    )


def apply_batch_with_summary(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, current: DataFrame) -> None:
    """Full upsert of a batch plus an incremental update of the daily summary.

    Only ids touched by the batch change the summary: their previous rows
    are subtracted and their new rows added, group by group, and groups that
    reach zero disappear.  The summary is replaced whole as a new version.
    """
    table = VersionedTable(spark, f"{out}/table")
    summary = VersionedTable(spark, f"{out}/summary")
    batch = batch.persist()
    try:
        accepted = _split(batch, out, batch_id)
        base = table.read_or(_initial(current, "arrival"), before=batch_id)
        rows = merged_rows(base, accepted, "arrival").persist()
        changed = rows.where("_changed")
        before = changed.where("_old is not null").select("_old.*")
        delta = _contributions(before, -1).unionByName(_contributions(changed, 1))
        state = summary.read_or(summary_state(current), before=batch_id).unionByName(delta).groupBy(*KEYS).agg(
            F.sum("n").alias("n"), F.sum("sum_us").alias("sum_us")
        ).where(F.col("n") != 0)
        table.write(rows.select(*SILVER_COLUMNS, *HIDDEN), batch_id)
        summary.write(state, batch_id)
        rows.unpersist()
    finally:
        batch.unpersist()


def daily_stats_stream(
    spark: SparkSession,
    landing: str,
    current: DataFrame,
    out: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream road files into the current-state table, keeping the daily summary current."""
    summary = VersionedTable(spark, f"{out}/summary")
    stream = landed_stream(spark, landing, ROAD_RECORD, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, i: apply_batch_with_summary(spark, df, i, out, current))
    run_available(writer, f"{out}/checkpoint")
    return summary_view(summary.read_or(summary_state(current)))


REASONS = [
    "null_id",
    "dup_id",
    "null_category",
    "null_severity",
    "too_long",
    "bad_start",
    "bad_end",
    "end_before_start",
    "bad_point",
]


def fault_reasons(rows: DataFrame) -> DataFrame:
    """Add ``reasons``: the faults of each row, in a fixed order."""
    from feedyard.functions import strict_point_ok, text_length, wall_clock
    from feedyard.schemas import SILVER_LIMITS

    counts = rows.where(F.col("id").isNotNull()).groupBy("source_file", "id").agg(F.count(F.lit(1)).alias("_n"))
    j = rows.join(counts, ["source_file", "id"], "left")
    s, e = wall_clock("startDateTime"), wall_clock("endDateTime")
    long = F.lit(False)
    for c, n in SILVER_LIMITS.items():
        long = long | F.coalesce(text_length(c) > n, F.lit(False))
    checks = [
        F.col("id").isNull(),
        F.coalesce(F.col("_n") > 1, F.lit(False)),
        F.col("category").isNull(),
        F.col("severity").isNull(),
        long,
        s.isNull(),
        e.isNull(),
        F.coalesce(e < s, F.lit(False)),
        F.coalesce(~strict_point_ok("point"), F.lit(False)),
    ]
    reasons = F.array_compact(F.array(*[F.when(c, F.lit(r)) for c, r in zip(checks, REASONS)]))
    return j.withColumn("reasons", reasons).drop("_n")


def quarantine_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Split one batch into clean rows and quarantined rows with reasons."""
    checked = fault_reasons(batch.select("source_file", *ROAD_FIELDS)).persist()
    try:
        checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(
            f"{out}/clean/batch={batch_id}"
        )
        checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out}/quarantine/batch={batch_id}")
    finally:
        checked.unpersist()


def quarantine_stream(
    spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream road files into a clean table and a quarantine; return the quarantine."""
    stream = landed_stream(spark, landing, ROAD_RECORD, files_per_batch)
    writer = stream.writeStream.foreachBatch(lambda df, i: quarantine_batch(df, i, out))
    run_available(writer, f"{out}/checkpoint")
    schema = "source_file string, " + ", ".join(f"{c} string" for c in ROAD_FIELDS) + ", reasons array<string>, batch int"
    return spark.read.schema(schema).parquet(f"{out}/quarantine").drop("batch")
