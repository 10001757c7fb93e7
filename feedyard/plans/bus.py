"""Reports over landed bus arrival predictions (``bus_arrivals``).

The bus table is the largest, and one line carries about a tenth of all
rows.  Every report therefore groups or partitions by keys that include the
snapshot file, stop or vehicle, never by line alone, and aggregates with
partial aggregation so the hot line is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedyard.functions import duration_micros, snapshot_ts
from feedyard.plans import sqlbits as q
from feedyard.schemas import BUS_FIELDS
from feedyard.session import read_table

TRIPLE = ["vehicleId", "stationName", "lineId"]


def predicted(bus: DataFrame, *required: str) -> DataFrame:
    """Rows usable as predictions: required keys set, ``timeToStation >= 0``."""
    cond = F.col("timeToStation").isNotNull() & (F.col("timeToStation") >= 0)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return bus.where(cond)


def plus_seconds(ts: Column, secs: Column) -> Column:
    """Wall clock plus whole seconds, without the session zone."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs.cast("decimal(18,6)"))


def bus_stop_headways(bus: DataFrame) -> DataFrame:
    """Predicted gaps between consecutive vehicles at each stop of each snapshot."""
    keys = ["source_file", "lineId", "direction", "stationName"]
    t = (
        predicted(bus, "vehicleId", "stationName", "lineId", "direction")
        .groupBy(*keys, "vehicleId")
        .agg(F.min("timeToStation").alias("t"))
    )
    w = Window.partitionBy(*keys).orderBy("t", "vehicleId")
    out = t.select(
        *keys,
        F.row_number().over(w).alias("position"),
        "vehicleId",
        F.lag("vehicleId").over(w).alias("previous_vehicle"),
        (F.col("t") - F.lag("t").over(w)).alias("gap_seconds"),
    )
    return out.where(F.col("position") > 1).select(
        *keys, F.col("position").cast("int"), "vehicleId", "previous_vehicle", F.col("gap_seconds").cast("bigint")
    )


def bus_next_stop(bus: DataFrame) -> DataFrame:
    """Each vehicle's soonest predicted stop in each snapshot.

    The least struct (time, stop, line, direction) breaks ties in binary
    order with nulls first, as one aggregation per (file, vehicle).
    """
    best = F.min(F.struct("timeToStation", "stationName", "lineId", "direction"))
    g = predicted(bus, "vehicleId").groupBy("source_file", "vehicleId").agg(best.alias("b"))
    return g.select("source_file", "vehicleId", "b.stationName", "b.lineId", "b.direction", "b.timeToStation")


def bus_line_snapshot_summary(bus: DataFrame) -> DataFrame:
    """Per snapshot, line and direction: predictions, vehicles, stops, time range."""
    no_dest = F.col("towards").isNull() | (F.lower(F.trim("towards")) == "null")
    return bus.groupBy("source_file", "lineId", "direction").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_distinct("vehicleId").alias("vehicles"),
        F.count_distinct("stationName").alias("stations"),
        F.min("timeToStation").alias("min_time"),
        F.max("timeToStation").alias("max_time"),
        F.count(F.when(no_dest, 1)).alias("no_destination"),
    ).select(
        "source_file",
        "lineId",
        "direction",
        snapshot_ts("source_file").alias("snapshot_ts"),
        "predictions",
        "vehicles",
        "stations",
        "min_time",
        "max_time",
        "no_destination",
    )


def bus_latest_predictions(bus: DataFrame) -> DataFrame:
    """Arrivals board: the latest prediction per vehicle, stop and line.

    Latest file by poll time (ties: greatest name), then the smallest time in
    it: the greatest struct (poll time, file, -time) in one aggregation.
    """
    rows = predicted(bus, *TRIPLE).select(
        *TRIPLE,
        F.struct(
            snapshot_ts("source_file").alias("ts"),
            F.col("source_file").alias("f"),
            (-F.col("timeToStation")).alias("neg"),
        ).alias("k"),
    )
    g = rows.groupBy(*TRIPLE).agg(F.max("k").alias("k"))
    tts = (-F.col("k.neg")).cast("bigint")
    return g.select(
        *TRIPLE,
        F.col("k.ts").alias("snapshot_ts"),
        tts.alias("timeToStation"),
        plus_seconds(F.col("k.ts"), tts).alias("expected_arrival"),
    )


def bus_prediction_spread(bus: DataFrame) -> DataFrame:
    """Spread of predicted arrival times per vehicle, stop and line across snapshots."""
    per_file = (
        predicted(bus, *TRIPLE)
        .groupBy(*TRIPLE, "source_file")
        .agg(F.min("timeToStation").alias("t"))
        .withColumn("ts", snapshot_ts("source_file"))
        .withColumn("pred", plus_seconds(F.col("ts"), F.col("t")))
    )
    seen = F.struct("ts", "source_file", "pred")
    g = per_file.groupBy(*TRIPLE).agg(
        F.count(F.lit(1)).alias("files"),
        F.min(seen).alias("first"),
        F.max(seen).alias("last"),
        F.min("pred").alias("lo"),
        F.max("pred").alias("hi"),
    )
    return g.where(F.col("files") >= 2).select(
        *TRIPLE,
        "files",
        F.col("first.pred").alias("first_prediction"),
        F.col("last.pred").alias("last_prediction"),
        (duration_micros("lo", "hi") / 1_000_000).cast("bigint").alias("spread_seconds"),
    )


SHIFT_LIMIT_SECONDS = 120


def bus_stop_reliability(bus: DataFrame, limit_seconds: int = SHIFT_LIMIT_SECONDS) -> DataFrame:
    """How often predicted arrivals at a stop jump between consecutive snapshots.

    For each vehicle, stop and line the earliest prediction of every file is
    compared with the one of the previous file predicting it (poll order,
    ties by name).  Per stop and line: vehicles followed over at least two
    files, pairs compared, unstable pairs (the arrival moved by more than
    ``limit_seconds``), their share and the mean absolute shift.  The window
    is partitioned by vehicle, stop and line, so it grows with the number
    of snapshots only.
    """
    per_file = (
        predicted(bus, *TRIPLE)
        .groupBy(*TRIPLE, "source_file")
        .agg(F.min("timeToStation").alias("t"))
        .withColumn("ts", snapshot_ts("source_file"))
        .withColumn("pred", plus_seconds(F.col("ts"), F.col("t")))
    )
    w = Window.partitionBy(*TRIPLE).orderBy("ts", "source_file")
    shifts = per_file.select(
        *TRIPLE,
        (duration_micros(F.lag("pred").over(w), F.col("pred")) / 1_000_000).alias("shift"),
    ).where(F.col("shift").isNotNull())
    g = shifts.groupBy("stationName", "lineId").agg(
        F.count_distinct("vehicleId").alias("vehicles"),
        F.count(F.lit(1)).alias("pairs"),
        F.count(F.when(F.abs("shift") > limit_seconds, 1)).alias("unstable"),
        F.avg(F.abs("shift")).alias("mean_abs_shift_seconds"),
    )
    return g.select(
        "stationName", "lineId", "vehicles", "pairs", "unstable",
        (F.col("unstable") / F.col("pairs")).alias("unstable_share"), "mean_abs_shift_seconds",
    )


def run_bus_stop_reliability(spark, tables_dir):
    return bus_stop_reliability(_bus(spark, tables_dir))


def vehicles_per_line_approx(bus: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact predictions and a HyperLogLog++ estimate of distinct vehicles per line."""
    return bus.groupBy("lineId").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.approx_count_distinct("vehicleId", rsd).cast("double").alias("vehicles"),
    )


def validate_bus_records(bus: DataFrame) -> DataFrame:
    """Rows breaking the feed's rules, with the reasons, repeated rows kept.

    Rows are first counted per distinct content (copies of a hot row collapse
    map-side); the reasons depend only on the content and whether it repeats,
    so each faulty content is then expanded back into its copies.
    """
    cols = ["source_file", "landed_at", *BUS_FIELDS]
    g = bus.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    towards = F.lower(F.trim("towards"))
    reasons = F.array_compact(
        F.array(
            F.when(F.col("vehicleId").isNull() | F.col("stationName").isNull() | F.col("lineId").isNull(), F.lit("missing_field")),
            F.when(~F.coalesce(F.col("direction").isin("inbound", "outbound"), F.lit(False)), F.lit("bad_direction")),
            F.when(F.col("timeToStation").isNull() | (F.col("timeToStation") < 0), F.lit("bad_time")),
            F.when(F.coalesce(towards == "null", F.lit(False)), F.lit("literal_null")),
            F.when(F.col("towards").isNull(), F.lit("null_towards")),
            F.when(F.col("_n") > 1, F.lit("repeated")),
        )
    )
    bad = g.withColumn("reasons", reasons).where(F.size("reasons") > 0)
    return expand_copies(bad.select(*cols, "reasons", "_n"), "_n")


COPIES_PER_TASK = 100_000


def expand_copies(df: DataFrame, count: str, chunk: int = COPIES_PER_TASK) -> DataFrame:
    """Repeat each row ``count`` times without giving one task a hot row's copies.

    Rows repeated at most ``chunk`` times expand where they are.  Rows
    repeated more are cut into chunks of at most ``chunk`` copies; those
    chunk rows (few and small) are spread round-robin over the shuffle
    partitions and only then expanded, so a row repeated millions of times
    is expanded by many tasks.
    """
    n = F.col(count).cast("long")
    small = df.where(n <= chunk).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), n)))
    last_chunk = F.floor((n - 1) / F.lit(chunk)).cast("long")
    chunks = df.where(n > chunk).withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
    sized = chunks.withColumn("_size", F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * chunk))
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    big = sized.repartition(parts).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
    cols = [c for c in df.columns if c != count]
    return small.select(*cols).unionByName(big.select(*cols))


def _bus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bus_arrivals")


def run_bus_stop_headways(spark, tables_dir):
    return bus_stop_headways(_bus(spark, tables_dir))


def run_bus_next_stop(spark, tables_dir):
    return bus_next_stop(_bus(spark, tables_dir))


def run_bus_line_snapshot_summary(spark, tables_dir):
    return bus_line_snapshot_summary(_bus(spark, tables_dir))


def run_bus_latest_predictions(spark, tables_dir):
    return bus_latest_predictions(_bus(spark, tables_dir))


def run_bus_prediction_spread(spark, tables_dir):
    return bus_prediction_spread(_bus(spark, tables_dir))


def run_vehicles_per_line_approx(spark, tables_dir):
    return vehicles_per_line_approx(_bus(spark, tables_dir))


def run_validate_bus_records(spark, tables_dir):
    return validate_bus_records(_bus(spark, tables_dir))


_OK = "timeToStation IS NOT NULL AND timeToStation >= 0"

BUS_STOP_HEADWAYS_SQL = f"""
WITH t AS (SELECT source_file, lineId, direction, stationName, vehicleId, min(timeToStation) AS t
           FROM bus_arrivals
           WHERE vehicleId IS NOT NULL AND stationName IS NOT NULL AND lineId IS NOT NULL
             AND direction IS NOT NULL AND {_OK}
           GROUP BY ALL),
o AS (SELECT *, row_number() OVER w AS position, lag(vehicleId) OVER w AS previous_vehicle,
             t - lag(t) OVER w AS gap_seconds
      FROM t WINDOW w AS (PARTITION BY source_file, lineId, direction, stationName ORDER BY t, vehicleId))
SELECT source_file, lineId, direction, stationName, CAST(position AS INTEGER) AS position, vehicleId,
       previous_vehicle, gap_seconds
FROM o WHERE position > 1
"""

BUS_NEXT_STOP_SQL = f"""
SELECT source_file, vehicleId, stationName, lineId, direction, timeToStation FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, vehicleId
           ORDER BY timeToStation, stationName NULLS FIRST, lineId NULLS FIRST, direction NULLS FIRST) AS k
  FROM bus_arrivals WHERE vehicleId IS NOT NULL AND {_OK})
WHERE k = 1
"""

BUS_LINE_SNAPSHOT_SUMMARY_SQL = f"""
SELECT source_file, lineId, direction, {q.stamp('source_file')} AS snapshot_ts, count(*) AS predictions,
       count(DISTINCT vehicleId) AS vehicles, count(DISTINCT stationName) AS stations,
       min(timeToStation) AS min_time, max(timeToStation) AS max_time,
       count(*) FILTER (WHERE towards IS NULL OR lower(trim(towards)) = 'null') AS no_destination
FROM bus_arrivals GROUP BY 1, 2, 3
"""

BUS_LATEST_PREDICTIONS_SQL = f"""
SELECT vehicleId, stationName, lineId, ts AS snapshot_ts, timeToStation,
       ts + to_seconds(timeToStation) AS expected_arrival
FROM (SELECT *, {q.stamp('source_file')} AS ts,
             row_number() OVER (PARTITION BY vehicleId, stationName, lineId
                                ORDER BY {q.stamp('source_file')} DESC, source_file DESC, timeToStation) AS k
      FROM bus_arrivals
      WHERE vehicleId IS NOT NULL AND stationName IS NOT NULL AND lineId IS NOT NULL AND {_OK})
WHERE k = 1
"""

BUS_PREDICTION_SPREAD_SQL = f"""
WITH p AS (SELECT vehicleId, stationName, lineId, source_file, {q.stamp('source_file')} AS ts,
                  {q.stamp('source_file')} + to_seconds(min(timeToStation)) AS pred
           FROM bus_arrivals
           WHERE vehicleId IS NOT NULL AND stationName IS NOT NULL AND lineId IS NOT NULL AND {_OK}
           GROUP BY vehicleId, stationName, lineId, source_file)
SELECT vehicleId, stationName, lineId, count(*) AS files,
       arg_min(pred, (ts, source_file)) AS first_prediction, arg_max(pred, (ts, source_file)) AS last_prediction,
       CAST(epoch(max(pred)) - epoch(min(pred)) AS BIGINT) AS spread_seconds
FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

VALIDATE_BUS_RECORDS_SQL = """
SELECT source_file, landed_at, vehicleId, stationName, lineId, lineName, direction, timeToStation, towards,
       list_filter([
         CASE WHEN vehicleId IS NULL OR stationName IS NULL OR lineId IS NULL THEN 'missing_field' END,
         CASE WHEN direction IS NULL OR direction NOT IN ('inbound', 'outbound') THEN 'bad_direction' END,
         CASE WHEN timeToStation IS NULL OR timeToStation < 0 THEN 'bad_time' END,
         CASE WHEN lower(trim(towards)) = 'null' THEN 'literal_null' END,
         CASE WHEN towards IS NULL THEN 'null_towards' END,
         CASE WHEN count(*) OVER (PARTITION BY source_file, landed_at, vehicleId, stationName, lineId, lineName,
                                  direction, timeToStation, towards) > 1 THEN 'repeated' END
       ], lambda x: x IS NOT NULL) AS reasons
FROM bus_arrivals
QUALIFY len(reasons) > 0
"""

BUS_STOP_RELIABILITY_SQL = f"""
WITH p AS (SELECT vehicleId, stationName, lineId, source_file, {q.stamp('source_file')} AS ts,
                  epoch({q.stamp('source_file')}) + min(timeToStation) AS pred
           FROM bus_arrivals
           WHERE vehicleId IS NOT NULL AND stationName IS NOT NULL AND lineId IS NOT NULL AND {_OK}
           GROUP BY vehicleId, stationName, lineId, source_file),
s AS (SELECT vehicleId, stationName, lineId,
             pred - lag(pred) OVER (PARTITION BY vehicleId, stationName, lineId ORDER BY ts, source_file) AS shift
      FROM p)
SELECT stationName, lineId, count(DISTINCT vehicleId) AS vehicles, count(*) AS pairs,
       count(*) FILTER (WHERE abs(shift) > 120) AS unstable,
       count(*) FILTER (WHERE abs(shift) > 120) / count(*) AS unstable_share,
       avg(abs(shift)) AS mean_abs_shift_seconds
FROM s WHERE shift IS NOT NULL GROUP BY 1, 2
"""
