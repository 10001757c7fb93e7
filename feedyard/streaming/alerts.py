"""Alerts for disruptions that turn serious while road snapshots stream in.

Each batch adds the files that it read and the serious disruptions in them, a
small part of the rows.  The alerts follow from these two lists alone, so it
doesn't matter how files fall into batches, and a batch that runs again after
a restart replaces what it wrote before.

Files count in order of arrival.  One that was polled no later than a file
before it tells nothing new and is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedyard.operators.ordering import number_files, stays
from feedyard.plans.silver import SERIOUS
from feedyard.schemas import ROAD_RECORD
from feedyard.storage import VersionedTable
from feedyard.streaming.landing import LANDED_AT, landed_stream, run_available

_FILES = "source_file string, snapshot_ts timestamp_ntz, landed_at timestamp_ntz"
_SIGHTINGS = "source_file string, id string, severe boolean"


def note_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Write the files of a batch and the serious disruptions in each."""
    kept = batch.select("source_file", "snapshot_ts", LANDED_AT, "id", "severity").persist()
    try:
        serious = kept.where(F.col("severity").isin(SERIOUS) & F.col("id").isNotNull())
        sightings = serious.groupBy("source_file", "id").agg(F.max(F.col("severity") == "Severe").alias("severe"))
        sightings.write.mode("overwrite").parquet(f"{out}/serious/batch={batch_id}")
        files = kept.groupBy("source_file", "snapshot_ts").agg(F.min(LANDED_AT).alias(LANDED_AT))
        files.write.mode("overwrite").parquet(f"{out}/files/batch={batch_id}")
    finally:
        kept.unpersist()


def with_newest_before(files: DataFrame) -> DataFrame:
    """Add ``newest``, the latest poll time among files that arrived earlier (ties: lesser name).

    Found within each day of arrival and then across days, so that no task
    holds all files.
    """
    earlier = (Window.unboundedPreceding, -1)
    dated = files.withColumn("_day", F.to_date(LANDED_AT))
    per_day = dated.groupBy("_day").agg(F.max("snapshot_ts").alias("_max"))
    per_day = per_day.select("_day", F.max("_max").over(Window.orderBy("_day").rowsBetween(*earlier)).alias("_before"))
    in_day = F.max("snapshot_ts").over(Window.partitionBy("_day").orderBy(LANDED_AT, "source_file").rowsBetween(*earlier))
    return dated.withColumn("_in_day", in_day).join(per_day, "_day").select(*files.columns, F.greatest("_in_day", "_before").alias("newest"))


def alerts(sightings: DataFrame, files: DataFrame) -> DataFrame:
    """One row per alert: a run of consecutive files in which a disruption is serious."""
    return stays(
        sightings, number_files(files), "id", F.count("*").alias("snapshots"), F.max("severe").alias("severe")
    ).select(
        "id",
        F.col("first_seen").alias("opened_at"),
        F.col("gone_by").alias("closed_at"),
        "snapshots",
        F.when(F.col("severe"), "Severe").otherwise("Serious").alias("worst"),
    )


def alert_stream(spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Read everything that has landed in ``landing`` and return all alerts so far.

    Ignored files are reported in the table ``<out>/ignored``.  Calling it
    again continues from the checkpoint in ``out``.
    """
    stream = landed_stream(spark, landing, ROAD_RECORD, files_per_batch)
    run_available(stream.writeStream.foreachBatch(lambda df, i: note_batch(df, i, out)), f"{out}/checkpoint")
    files = with_newest_before(spark.read.schema(_FILES).parquet(f"{out}/files").select("source_file", "snapshot_ts", LANDED_AT))
    news = F.coalesce(F.col("snapshot_ts") > F.coalesce("newest", F.lit("0001-01-01").cast("timestamp_ntz")), F.lit(False))
    VersionedTable(spark, f"{out}/ignored").write(files.where(~news))
    sightings = spark.read.schema(_SIGHTINGS).parquet(f"{out}/serious").select("source_file", "id", "severe")
    return alerts(sightings, files.where(news).select("source_file", "snapshot_ts"))
