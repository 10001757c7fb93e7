"""Landing of road responses and a load of the landed files that logs what each snapshot did.

A usable response lands once, as a JSONL and a CSV file named by its poll time.
A stream loads the JSONL files into a copy of the current-state table, in order
of their poll times however late they arrive.  Each row of the table remembers
the snapshot that first brought its id, so the log follows from the table as it
is: a snapshot inserted the ids that it was first to bring and updated its
others.  A late file that brings an id earlier takes the insert over.

Below the output folder are ``landing/jsonl`` and ``landing/csv``, the list
``landed`` of what landed, the ``table`` in versions, ``rejected`` snapshots
with their faults and the ``files`` of each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.operators.shape import fan_out
from feedyard.plans.ingest import named
from feedyard.schemas import ROAD_FIELDS, ROAD_RECORD
from feedyard.session import read_table, run_dir
from feedyard.sources import files, payloads
from feedyard.storage import VersionedTable
from feedyard.streaming.landing import POLL_DATE, folders_of_days, land, landed_stream, run_available, with_poll_date
from feedyard.streaming.road import apply_batch

PREFIX = "road_"
_FILES = "source_file string, snapshot_ts timestamp_ntz, records long"


def land_new(spark: SparkSession, responses: DataFrame, out: str) -> None:
    """Land the usable road responses that have not landed yet; earlier files stay as they are.

    Usable is a response with status 200 and a JSON array of one or more
    objects and nothing else.  Only the lists of this run's poll dates are read
    to tell what has landed.
    """
    road = responses.where((F.col("endpoint") == payloads.ROAD_ENDPOINT) & (F.col("http_status") == 200))
    day = F.to_date("requested_at")
    known = folders_of_days(spark, f"{out}/landed", *road.agg(F.min(day), F.max(day)).first())
    if known:
        road = road.join(spark.read.parquet(*known).select("response_id"), "response_id", "left_anti")
    rows = with_poll_date(named(payloads.records(road, ROAD_FIELDS, only_objects=True), PREFIX))
    csv_file = F.regexp_replace("source_file", "[.]jsonl$", ".csv").alias("csv_file")
    # The list comes last: after a stop in between, the same files land again in their places.
    fan_out(
        rows,
        [
            lambda b: files.write_csv(b.select(POLL_DATE, csv_file, *ROAD_FIELDS), f"{out}/landing/csv", per=[POLL_DATE, "csv_file"]),
            lambda b: land(b.select("source_file", F.col("requested_at").alias("landed_at"), *ROAD_FIELDS), f"{out}/landing/jsonl"),
            lambda b: b.select(POLL_DATE, "response_id").distinct().write.mode("append").partitionBy(POLL_DATE).parquet(f"{out}/landed"),
        ],
    )


def _load_batch(spark: SparkSession, batch: DataFrame, batch_id: int, out: str, current: DataFrame) -> None:
    batch = batch.persist()
    try:
        seen = batch.groupBy("source_file", "snapshot_ts").agg(F.count("*").alias("records"))
        seen.write.mode("overwrite").parquet(f"{out}/files/batch={batch_id}")
        apply_batch(spark, batch, batch_id, out, "replay", current)
    finally:
        batch.unpersist()


def load_log(spark: SparkSession, out: str) -> DataFrame:
    """One row per landed snapshot that has been loaded or rejected.

    Columns: ``response_id, snapshot_ts, source_file, records, accepted,
    inserted, updated``; a rejected snapshot inserted and updated nothing.
    """
    loaded = spark.read.schema(_FILES).parquet(f"{out}/files").distinct()
    rejected = spark.read.schema("source_file string").parquet(f"{out}/rejected").distinct().withColumn("rejected", F.lit(True))
    brought = VersionedTable(spark, f"{out}/table").read().where("_first is not null")
    inserts = brought.groupBy(F.col("_first.source_file").alias("source_file")).agg(F.count("*").alias("n"))
    accepted = F.col("rejected").isNull()
    inserted = F.when(accepted, F.coalesce("n", F.lit(0))).otherwise(0).cast("long")
    log = loaded.join(rejected, "source_file", "left").join(inserts, "source_file", "left").withColumn("inserted", inserted)
    return log.select(
        F.regexp_extract("source_file", f"^{PREFIX}(-?[0-9]+)_", 1).cast("long").alias("response_id"),
        "snapshot_ts",
        "source_file",
        "records",
        accepted.alias("accepted"),
        "inserted",
        F.when(accepted, F.col("records") - F.col("inserted")).otherwise(0).cast("long").alias("updated"),
    )


def landing_load(spark: SparkSession, responses: DataFrame, current: DataFrame, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Land new responses below ``out``, load what has landed into a table that starts as ``current``; return the log.

    Calling it again with the same responses lands and loads nothing.
    """
    land_new(spark, responses, out)
    stream = landed_stream(spark, f"{out}/landing/jsonl", ROAD_RECORD, files_per_batch)
    run_available(stream.writeStream.foreachBatch(lambda df, i: _load_batch(spark, df, i, out, current)), f"{out}/checkpoint")
    if not VersionedTable(spark, f"{out}/table").exists():
        return spark.createDataFrame([], LOG_SCHEMA)
    return load_log(spark, out)


LOG_SCHEMA = (
    "response_id long, snapshot_ts timestamp_ntz, source_file string, records long, accepted boolean, inserted long, updated long"
)


def run_landing_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses, current = (read_table(spark, tables_dir, t) for t in ("feed_responses", "disruptions_current"))
    return landing_load(spark, responses, current, run_dir(spark, "landing_load"))


_KEYS = ", ".join(f"json_extract_string(e, '$.{f}') AS {f}" for f in ("id", "category", "severity"))
LANDING_LOAD_SQL = f"""
WITH r AS (SELECT response_id, requested_at, body, CAST(json_array_length(body) AS BIGINT) AS records FROM feed_responses
           WHERE endpoint = 'road/disruption' AND http_status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT response_id, requested_at, records, json_extract(body, '$[' || i || ']') AS e FROM r, range(records) t(i)),
s AS (SELECT response_id, date_trunc('second', requested_at) AS polled, records, {_KEYS} FROM e
      WHERE response_id NOT IN (SELECT response_id FROM e WHERE json_type(e) <> 'OBJECT')),
f AS (SELECT response_id, polled, records,
             count(id) = count(*) AND count(id) = count(DISTINCT id) AND coalesce(max(length(rtrim(id))), 0) <= 100
             AND coalesce(max(length(rtrim(category))), 0) <= 100 AND coalesce(max(length(rtrim(severity))), 0) <= 100 AS accepted
      FROM s GROUP BY ALL),
b AS (SELECT arg_min(response_id, (polled, response_id)) AS response_id FROM s
      WHERE response_id IN (SELECT response_id FROM f WHERE accepted) AND id NOT IN (SELECT id FROM disruptions_current) GROUP BY id),
n AS (SELECT response_id, count(*) AS inserted FROM b GROUP BY 1)
SELECT response_id, polled, 'road_' || lpad(CAST(response_id AS VARCHAR), 19, '0') || '_' || strftime(polled, '%Y%m%d_%H%M%S') || '.jsonl',
       records, accepted, coalesce(inserted, 0), CASE WHEN accepted THEN records - coalesce(inserted, 0) ELSE 0 END
FROM f LEFT JOIN n USING (response_id)
"""
