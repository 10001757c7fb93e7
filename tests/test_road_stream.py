"""Merging landed road files into the current-state table."""

import datetime as dt

from pyspark.sql import functions as F

from feedyard.schemas import ROAD_VALUE_FIELDS, SILVER_COLUMNS
from feedyard.streaming import road

AT = dt.datetime(2030, 1, 1)


def test_a_batch_and_the_table_move_once(spark):
    values = [F.lit("old").alias(c) for c in ROAD_VALUE_FIELDS]
    current = spark.range(2).select(F.col("id").cast("string").alias("id"), *values, F.lit(AT).cast("timestamp_ntz").alias("extracted_at"))
    stamps = [F.lit(AT).cast("timestamp_ntz").alias(c) for c in ("landed_at", "snapshot_ts")]
    new = [F.lit("new").alias(c) for c in ROAD_VALUE_FIELDS]
    files = spark.range(1, 3).select(F.col("id").cast("string").alias("id"), *new, *stamps, F.lit("a.jsonl").alias("source_file"))
    for policy, category in (("arrival", "new"), ("partial", "new"), ("replay", "new"), ("poll_time", "old")):
        rows = road.merged_rows(road._initial(current, policy), files, policy)
        table = rows.select(*SILVER_COLUMNS)
        assert {r["id"]: r["category"] for r in table.collect()} == {"0": "old", "1": category, "2": "new"}
        assert {r["id"] for r in rows.where("_changed").collect()} == ({"2"} if policy == "poll_time" else {"1", "2"})
        assert table._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 2
