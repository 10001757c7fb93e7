"""What bus arrival predictions tell about the network: segments, gaps in coverage and road works met."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedyard.functions import snapshot_ts, wall_clock
from feedyard.functions.text import street_of
from feedyard.operators.ordering import file_catalog, number_files, running_count
from feedyard.plans import sqlbits as q
from feedyard.session import read_table, written


SEGMENT = ["lineId", "direction", "from_station", "to_station"]
TRIP = ["source_file", "lineId", "direction", "vehicleId"]
#: Predictions that one task sorts and groups; more of them make more tasks, not larger ones.
PER_TASK = 250_000


def tasks_for(bus: DataFrame) -> int:
    """How many tasks share the predictions, so that the memory of each stays as it is when the table grows."""
    return max(bus.sparkSession.sparkContext.defaultParallelism, math.ceil(bus.count() / PER_TASK))


def stop_times(bus: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """The earliest time ``t`` at which each vehicle of a file is predicted at a stop, dealt over tasks by ``keys``."""
    rows = bus.where(F.col("timeToStation") >= 0).select(*TRIP, F.trim("stationName").alias("from_station"), "timeToStation")
    return rows.dropna().repartition(tasks, *keys).groupBy(*TRIP, "from_station").agg(F.min("timeToStation").alias("t"))


def to_next_stop(times: DataFrame, *carried: str) -> DataFrame:
    """Add the stop after each one and the ``seconds`` to it, and as ``next_<name>`` what it has in the ``carried`` columns."""
    ahead = Window.partitionBy(*TRIP).orderBy("t", "from_station")
    found = {"to_station": F.lead("from_station").over(ahead), "seconds": F.lead("t").over(ahead) - F.col("t")}
    return times.withColumns(found | {f"next_{c}": F.lead(c).over(ahead) for c in carried}).where("to_station is not null")


def segment_trips(bus: DataFrame) -> DataFrame:
    """Single vehicles' predicted ``seconds`` between stops that they reach one after the other.

    Rows move once, by file and vehicle: finding a stop's earliest time and
    the stop after it both work within a vehicle's predictions of one file.
    """
    return to_next_stop(stop_times(bus, tasks_for(bus), *TRIP))


def bus_segment_times(bus: DataFrame) -> DataFrame:
    """Running times between stops that a vehicle is predicted to reach one after the other."""
    return segment_trips(bus).groupBy("lineId", "direction", "from_station", "to_station").agg(
        F.count("*").alias("trips"),
        F.count_distinct("vehicleId").alias("vehicles"),
        F.median("seconds").alias("median_seconds"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def line_coverage_gaps(bus: DataFrame) -> DataFrame:
    """Stops a line skips in one snapshot although the snapshots before and after have them.

    A gap shows as two sightings of a stop whose positions among the line's
    snapshots are two apart.
    """
    lines = bus.where(F.col("lineId").isNotNull())
    files = number_files(file_catalog(lines, "lineId").where("snapshot_ts is not null"), "lineId")
    served = lines.where(F.col("timeToStation") >= 0).select("lineId", "source_file", F.trim("stationName").alias("stationName"))
    seen = served.dropna().distinct().join(files.select("lineId", "source_file", "file_no"), ["lineId", "source_file"])
    by_stop = Window.partitionBy("lineId", "stationName").orderBy("file_no")
    gaps = seen.withColumn("next_no", F.lead("file_no").over(by_stop)).where("next_no = file_no + 2")
    missed = gaps.select("lineId", "stationName", (F.col("file_no") + 1).alias("file_no"))
    dated = missed.join(files.select("lineId", "file_no", F.to_date("snapshot_ts").alias("poll_date")), ["lineId", "file_no"])
    return dated.groupBy("lineId", "poll_date", "stationName").agg(F.count("*").alias("gaps"))


def streets_of_stop(name: str) -> Column:
    """Streets that a stop may be on, in lower case: its name and the parts of it between slashes."""
    return F.transform(F.array_append(F.split(name, "/"), F.col(name)), lambda part: F.lower(F.trim(part)))


def disrupted_bus_lines(bus: DataFrame, silver: DataFrame) -> DataFrame:
    """Disruptions on a street where a line had a stop while they were active.

    A stop is on a street if its name, or a part of it between slashes, is
    the street's.  A line's rows collapse to one per file and name before they
    meet disruptions, so a disruption meets each file of a line at most once.
    """
    stops = bus.where(F.col("lineId").isNotNull()).select("lineId", "source_file", F.explode(streets_of_stop("stationName")).alias("street"))
    stops = stops.where("street != ''").distinct()
    stops = stops.withColumn("ts", snapshot_ts("source_file"))
    works = silver.select(
        "id", "category", "severity", F.lower(street_of("location")).alias("street"),
        wall_clock("startDateTime").alias("start"), wall_clock("endDateTime").alias("end"),
    )
    met = stops.join(works, "street").where((F.col("ts") >= F.col("start")) & (F.col("ts") < F.col("end")))
    return met.groupBy("lineId", "id", "category", "severity").agg(
        F.count("*").alias("snapshots"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def disrupted_stops(visits: DataFrame, silver: DataFrame) -> DataFrame:
    """The rows of ``visits(ts, stop)`` at whose time a disruption is active on a street of the stop.

    Starts and ends of disruptions and the times asked for are put in order on
    each street; a time is disrupted if more disruptions have started than
    ended.  So no visit is joined with the disruptions of its street, however
    many there are.
    """
    at_streets = visits.select("ts", "stop", F.explode(F.array_distinct(streets_of_stop("stop"))).alias("street")).where("street != ''")
    works = silver.select(
        F.lower(street_of("location")).alias("street"), wall_clock("startDateTime").alias("start"), wall_clock("endDateTime").alias("end")
    ).where("start < end")
    turn = F.explode(F.array(F.struct(F.col("start").alias("ts"), F.lit(1).alias("n")), F.struct(F.col("end").alias("ts"), F.lit(-1).alias("n"))))
    turns = works.select("street", turn.alias("turn")).groupBy("street", "turn.ts").agg(F.sum("turn.n").alias("n"))
    asked = at_streets.select("street", "ts").distinct()
    line = turns.withColumn("asked", F.lit(False)).unionByName(asked.withColumns({"n": F.lit(0).cast("long"), "asked": F.lit(True)}))
    counted = running_count(line, F.col("n"), ["street"], ["ts", "asked"], "active")
    busy = counted.where("asked and active > 0").select("street", "ts")
    return at_streets.join(busy, ["street", "ts"], "left_semi").select("ts", "stop").distinct()


def disruption_bus_delays(bus: DataFrame, silver: DataFrame) -> DataFrame:
    """Mean running times between two stops with and without a disruption on the street of either.

    Only segments with trips of both kinds are listed.  Stops are marked
    before trips are made of them, so trips go straight into the sums of their
    segment, which are few.  Times and marks meet in as many tasks as the
    predictions need.
    """
    names = bus.where(F.col("timeToStation") >= 0).select("source_file", F.trim("stationName").alias("from_station"))
    # Stored, so that the stamp is read from one name of each stop and file and not from every row.
    visits = written(names.dropna().distinct(), "visited_stops").withColumn("ts", snapshot_ts("source_file")).where("ts is not null")
    hit = disrupted_stops(visits.select("ts", F.col("from_station").alias("stop")).distinct(), silver)
    hit = hit.select("ts", F.col("stop").alias("from_station"), F.lit(True).alias("hit"))
    place = ["source_file", "from_station"]
    marks = visits.join(hit, ["ts", "from_station"], "left").select(*place, F.coalesce("hit", F.lit(False)).alias("hit"))
    tasks = tasks_for(bus)
    times = stop_times(bus, tasks, *place).join(marks.repartition(tasks, *place).hint("merge"), place)
    trips = to_next_stop(times.repartition(tasks, *TRIP), "hit")
    disrupted = F.col("hit") | F.col("next_hit")

    def total(value: Column, kind: Column) -> Column:
        return F.sum(F.when(kind, value).otherwise(0))

    one, seconds = F.lit(1), F.col("seconds")
    sums = trips.groupBy(*SEGMENT).agg(
        total(one, disrupted).alias("disrupted_trips"),
        total(one, ~disrupted).alias("clear_trips"),
        total(seconds, disrupted).alias("disrupted_sum"),
        total(seconds, ~disrupted).alias("clear_sum"),
    )
    means = sums.where("disrupted_trips > 0 and clear_trips > 0").withColumns(
        {f"{kind}_seconds": F.col(f"{kind}_sum") / F.col(f"{kind}_trips") for kind in ("disrupted", "clear")}
    )
    return means.select(
        *SEGMENT, "disrupted_trips", "clear_trips", "disrupted_seconds", "clear_seconds",
        (F.col("disrupted_seconds") - F.col("clear_seconds")).alias("delay_seconds"),
    )


def run_bus_segment_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bus_segment_times(read_table(spark, tables_dir, "bus_arrivals"))


def run_line_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_coverage_gaps(read_table(spark, tables_dir, "bus_arrivals"))


def run_disrupted_bus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disrupted_bus_lines(read_table(spark, tables_dir, "bus_arrivals"), read_table(spark, tables_dir, "disruptions_current"))


def run_disruption_bus_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return disruption_bus_delays(read_table(spark, tables_dir, "bus_arrivals"), read_table(spark, tables_dir, "disruptions_current"))


BUS_SEGMENT_TIMES_SQL = """
WITH t AS (SELECT source_file, lineId, direction, vehicleId, trim(stationName) AS stop, min(timeToStation) AS t
           FROM bus_arrivals WHERE timeToStation >= 0 AND vehicleId IS NOT NULL AND stationName IS NOT NULL
             AND lineId IS NOT NULL AND direction IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lead(stop) OVER w AS next_stop, lead(t) OVER w - t AS seconds FROM t
      WINDOW w AS (PARTITION BY source_file, lineId, direction, vehicleId ORDER BY t, stop))
SELECT lineId, direction, stop, next_stop, count(*), count(DISTINCT vehicleId), median(seconds), min(seconds), max(seconds)
FROM l WHERE next_stop IS NOT NULL GROUP BY ALL
"""

LINE_COVERAGE_GAPS_SQL = f"""
WITH f AS (SELECT lineId, source_file, ts, row_number() OVER (PARTITION BY lineId ORDER BY ts, source_file) AS n
           FROM (SELECT DISTINCT lineId, source_file, {q.stamp('source_file')} AS ts FROM bus_arrivals WHERE lineId IS NOT NULL)),
s AS (SELECT DISTINCT lineId, n, trim(stationName) AS stop FROM bus_arrivals JOIN f USING (lineId, source_file)
      WHERE timeToStation >= 0 AND stationName IS NOT NULL)
SELECT f.lineId, CAST(f.ts AS DATE), a.stop, count(*)
FROM f JOIN s a ON a.lineId = f.lineId AND a.n = f.n - 1 JOIN s b ON b.lineId = f.lineId AND b.n = f.n + 1 AND b.stop = a.stop
WHERE NOT EXISTS (SELECT 1 FROM s c WHERE c.lineId = f.lineId AND c.n = f.n AND c.stop = a.stop)
GROUP BY ALL
"""

DISRUPTED_BUS_LINES_SQL = f"""
WITH d AS (SELECT id, category, severity, {q.ts('startDateTime')} AS s, {q.ts('endDateTime')} AS e,
                  lower(trim(string_split(regexp_replace(location, '^\\[[^\\]]*\\]', ''), '(')[1])) AS street
           FROM disruptions_current),
b AS (SELECT DISTINCT lineId, source_file, {q.stamp('source_file')} AS ts,
             lower(trim(unnest(list_append(string_split(stationName, '/'), stationName)))) AS street
      FROM bus_arrivals WHERE lineId IS NOT NULL)
SELECT lineId, id, category, severity, count(DISTINCT source_file), min(ts), max(ts)
FROM b JOIN d USING (street) WHERE street <> '' AND ts >= s AND ts < e GROUP BY ALL
"""

DISRUPTION_BUS_DELAYS_SQL = f"""
WITH t AS (SELECT source_file, lineId, direction, vehicleId, trim(stationName) AS stop, min(timeToStation) AS t
           FROM bus_arrivals WHERE timeToStation >= 0 AND vehicleId IS NOT NULL AND stationName IS NOT NULL
             AND lineId IS NOT NULL AND direction IS NOT NULL GROUP BY ALL),
l AS (SELECT *, {q.stamp('source_file')} AS ts, lead(stop) OVER w AS next_stop, lead(t) OVER w - t AS seconds FROM t
      WINDOW w AS (PARTITION BY source_file, lineId, direction, vehicleId ORDER BY t, stop)),
d AS (SELECT {q.ts('startDateTime')} AS s, {q.ts('endDateTime')} AS e,
             lower(trim(string_split(regexp_replace(location, '^\\[[^\\]]*\\]', ''), '(')[1])) AS street FROM disruptions_current),
p AS (SELECT ts, stop, lower(trim(unnest(list_append(string_split(stop, '/'), stop)))) AS street
      FROM (SELECT ts, stop FROM l UNION SELECT ts, next_stop FROM l)),
h AS (SELECT DISTINCT ts, stop FROM p JOIN d USING (street) WHERE street <> '' AND ts >= s AND ts < e),
k AS (SELECT *, (ts, stop) IN (SELECT (ts, stop) FROM h) OR (ts, next_stop) IN (SELECT (ts, stop) FROM h) AS hit
      FROM l WHERE next_stop IS NOT NULL AND ts IS NOT NULL)
SELECT lineId, direction, stop, next_stop, count(*) FILTER (hit) AS a, count(*) FILTER (NOT hit) AS b, avg(seconds) FILTER (hit),
       avg(seconds) FILTER (NOT hit), avg(seconds) FILTER (hit) - avg(seconds) FILTER (NOT hit)
FROM k GROUP BY ALL HAVING a > 0 AND b > 0
"""
