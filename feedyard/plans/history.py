"""Reports over the landed road snapshot history (``road_records``).

Each landed file is one full poll of the feed.  Files are ordered by the
poll stamp in their name (ties: name), never by name or arrival.  Most
reports walk each disruption's sightings in that order with windows
partitioned by id; an id has at most one sighting per file, so no window
partition grows with the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedyard.functions import corridor_of, duration_hours, snapshot_ts, wall_clock
from feedyard.functions import strict_point_ok, text_length
from feedyard.operators.checks import key_violations as _key_violations
from feedyard.operators.ordering import file_catalog, later_min, newest_file, number_files, stays
from feedyard.plans import sqlbits as q
from feedyard.schemas import ROAD_FIELDS, ROAD_VALUE_FIELDS, SILVER_LIMITS
from feedyard.session import read_table

ORDER = ["snapshot_ts", "source_file"]


def sightings(records: DataFrame) -> DataFrame:
    """One unambiguous sighting per (file, id) with the nine feed values.

    Null ids are dropped and exact copies count once.  When a file holds an
    id with different rows, that file's sighting is dropped: the least and
    greatest value structs per (file, id) differ exactly then.  Rows are
    partitioned by id, which serves this aggregation and the callers' windows
    by id alike, so texts are shuffled once.
    """
    v = F.struct(*ROAD_VALUE_FIELDS)
    g = (
        records.where(F.col("id").isNotNull())
        .select("source_file", *ROAD_FIELDS)
        .repartition("id")
        .groupBy("source_file", "id")
        .agg(F.min(v).alias("lo"), F.max(v).alias("hi"))
    )
    return g.where(F.col("lo").eqNullSafe(F.col("hi"))).select(
        "source_file",
        snapshot_ts("source_file").alias("snapshot_ts"),
        "id",
        *[F.col(f"lo.{c}").alias(c) for c in ROAD_VALUE_FIELDS],
    )


def _by_id() -> Window:
    return Window.partitionBy("id").orderBy(*ORDER)


def change_log(records: DataFrame) -> DataFrame:
    """Every sighting whose feed values differ from the id's previous sighting."""
    w = _by_id()
    s = sightings(records)
    diffs = [F.when(~F.col(c).eqNullSafe(F.lag(c).over(w)), F.lit(c)) for c in ROAD_VALUE_FIELDS]
    out = s.select(
        "id",
        "snapshot_ts",
        F.lag("snapshot_ts").over(w).alias("previous_ts"),
        F.lag("source_file").over(w).alias("_prev_file"),
        F.array_compact(F.array(*diffs)).alias("changed"),
    )
    return out.where(F.col("_prev_file").isNotNull() & (F.size("changed") > 0)).drop("_prev_file")


def disruption_versions(records: DataFrame) -> DataFrame:
    """Versioned history: one row per run of unchanged feed values.

    Both windows share the partitioning and order by id, so the plan has a
    single shuffle and sort.
    """
    w = _by_id()
    s = sightings(records)
    changed = F.lit(False)
    for c in ROAD_VALUE_FIELDS:
        changed = changed | ~F.col(c).eqNullSafe(F.lag(c).over(w))
    starts = s.withColumn("_new", F.lag("source_file").over(w).isNull() | changed).where("_new")
    return starts.select(
        *ROAD_FIELDS,
        F.col("snapshot_ts").alias("valid_from"),
        F.lead("snapshot_ts").over(w).alias("valid_to"),
    )


def severity_transitions(records: DataFrame) -> DataFrame:
    """Counts of severity changes between consecutive sightings, nulls as values."""
    w = _by_id()
    s = sightings(records).select(
        "id",
        F.lag("severity").over(w).alias("from_severity"),
        F.col("severity").alias("to_severity"),
        F.lag("source_file").over(w).alias("_prev"),
    )
    moves = s.where(F.col("_prev").isNotNull() & ~F.col("from_severity").eqNullSafe(F.col("to_severity")))
    return moves.groupBy("from_severity", "to_severity").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("id").alias("ids"),
    )


def end_time_drift(records: DataFrame) -> DataFrame:
    """How far the planned end moved between an id's first and last sighting."""
    w = _by_id()
    s = sightings(records).withColumn(
        "_chg",
        (F.lag("source_file").over(w).isNotNull() & ~F.col("endDateTime").eqNullSafe(F.lag("endDateTime").over(w))).cast("int"),
    )
    seen = F.struct(*ORDER, "endDateTime")
    g = s.groupBy("id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(seen).alias("first"),
        F.max(seen).alias("last"),
        F.sum("_chg").alias("changes"),
    )
    out = g.select(
        "id",
        wall_clock("first.endDateTime").alias("first_end"),
        wall_clock("last.endDateTime").alias("last_end"),
        "n",
        F.col("changes").cast("bigint").alias("changes"),
    ).where((F.col("n") >= 2) & F.col("first_end").isNotNull() & F.col("last_end").isNotNull())
    return out.select(
        "id", "first_end", "last_end", duration_hours("first_end", "last_end").alias("drift_hours"), "changes"
    )


def disruption_lifespans(records: DataFrame) -> DataFrame:
    """First and last sighting, sightings, files spanned and gaps per id."""
    cat = number_files(file_catalog(records))
    seen = records.where(F.col("id").isNotNull()).select("source_file", "id").distinct()
    s = seen.join(cat, "source_file")
    w = Window.partitionBy("id").orderBy("file_no")
    s = s.withColumn("_gap", (F.col("file_no") - F.lag("file_no").over(w) > 1).cast("int"))
    g = s.groupBy("id").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
        (F.max("file_no") - F.min("file_no") + 1).alias("files_spanned"),
        F.coalesce(F.sum("_gap"), F.lit(0)).cast("bigint").alias("gaps"),
        (F.max("file_no") == F.max("file_no_last")).alias("in_newest"),
    )
    return g


def snapshot_deltas(records: DataFrame) -> DataFrame:
    """Per file: ids added, removed, changed and unchanged since the previous file.

    An id's content in a file is the set of its distinct rows, kept as their
    SHA-256 digests.  Each id's contents are compared in file order; an id
    that the next file lacks counts as removed there.
    """
    cat = number_files(file_catalog(records))
    row = F.sha2(F.to_json(F.struct(*ROAD_FIELDS)), 256)
    content = records.where(F.col("id").isNotNull()).select("source_file", "id", row.alias("row"))
    content = content.groupBy("source_file", "id").agg(F.array_sort(F.collect_set("row")).alias("rows"))
    by_id = Window.partitionBy("id").orderBy("file_no")
    seen = content.join(cat.select("source_file", "file_no"), "source_file").select(
        "file_no",
        (F.lag("file_no").over(by_id) == F.col("file_no") - 1).alias("before"),
        (F.lead("file_no").over(by_id) == F.col("file_no") + 1).alias("after"),
        (F.lag("rows").over(by_id) == F.col("rows")).alias("same"),
    )
    here = F.when(F.coalesce("before", F.lit(False)), F.when(F.col("same"), "unchanged").otherwise("changed")).otherwise("added")
    gone = F.when(~F.coalesce("after", F.lit(False)), F.struct((F.col("file_no") + 1).alias("file_no"), F.lit("removed").alias("kind")))
    events = seen.select(F.explode(F.array_compact(F.array(F.struct("file_no", here.alias("kind")), gone))).alias("e")).select("e.*")
    kinds = ["added", "removed", "changed", "unchanged"]
    per_file = events.groupBy("file_no").agg(*[F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in kinds])
    prev = cat.select((F.col("file_no") + 1).alias("file_no"), F.col("source_file").alias("previous_file"))
    out = cat.join(prev, "file_no", "left").join(per_file, "file_no", "left")
    return out.select("source_file", "snapshot_ts", "previous_file", *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds])


def disruption_reopenings(records: DataFrame) -> DataFrame:
    """Disruptions that were missing from at least one snapshot and came back with a later start."""
    files = number_files(file_catalog(records).where("snapshot_ts is not null"))
    starts = records.where(F.col("id").isNotNull()).groupBy("source_file", "id").agg(F.max(wall_clock("startDateTime")).alias("new_start"))
    by_id = Window.partitionBy("id").orderBy("file_no")
    seen = starts.join(files, "source_file").withColumns(
        {
            "left_ts": F.lag("snapshot_ts").over(by_id),
            "missed": F.col("file_no") - F.lag("file_no").over(by_id) - 1,
            "previous_start": F.lag("new_start").over(by_id),
        }
    )
    back = seen.where((F.col("missed") > 0) & (F.col("new_start") > F.col("previous_start")))
    return back.select(
        "id", "source_file", F.col("snapshot_ts").alias("returned_ts"), "left_ts", "missed", "previous_start", "new_start"
    )


def disruption_overruns(records: DataFrame) -> DataFrame:
    """Stays in the feed that lasted beyond the end first published for them.

    A stay is a run of consecutive snapshots that hold the disruption.  Ends
    published later don't move the promise; they show as ``last_end``.
    """
    files = number_files(file_catalog(records).where("snapshot_ts is not null"))
    ends = records.where(F.col("id").isNotNull()).groupBy("source_file", "id").agg(F.max(wall_clock("endDateTime")).alias("end"))
    published = F.when(F.col("end").isNotNull(), F.struct("file_no", "end"))
    found = stays(
        ends, files, "id",
        F.min_by("source_file", "file_no").alias("source_file"),
        F.min(published)["end"].alias("promised_end"),
        F.max(published)["end"].alias("last_end"),
    )
    return found.where(F.col("last_seen") > F.col("promised_end")).select(
        "id", "source_file", "first_seen", "last_seen", "promised_end", "last_end",
        duration_hours("promised_end", "last_seen").alias("overrun_hours"), "gone_by",
    )


def key_violations(records: DataFrame) -> DataFrame:
    """Null or repeated ids within each landed file."""
    return _key_violations(records, ["source_file", "id"], ROAD_FIELDS)


def length_violations(records: DataFrame) -> DataFrame:
    """One row per row and column longer than the current-state table allows.

    A narrow projection and a generator: no shuffle.
    """
    checks = [
        F.when(
            F.coalesce(text_length(c) > n, F.lit(False)),
            F.struct(F.lit(c).alias("column"), text_length(c).alias("length"), F.lit(n).alias("limit")),
        )
        for c, n in SILVER_LIMITS.items()
    ]
    v = records.select("source_file", "id", F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return v.select("source_file", "id", "v.column", "v.length", "v.limit")


def road_file_quality(records: DataFrame) -> DataFrame:
    """Per landed file: rows, faults by kind and whether it passes the load checks."""
    s, e = wall_clock("startDateTime"), wall_clock("endDateTime")
    flags = records.select(
        "source_file",
        "id",
        F.coalesce(F.greatest(*[text_length(c) > n for c, n in SILVER_LIMITS.items()]), F.lit(False)).cast("int").alias("long"),
        s.isNull().cast("int").alias("bad_start"),
        e.isNull().cast("int").alias("bad_end"),
        F.coalesce(e < s, F.lit(False)).cast("int").alias("ebs"),
        F.coalesce(~strict_point_ok("point"), F.lit(False)).cast("int").alias("bad_point"),
    )
    per_key = flags.groupBy("source_file", "id").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(c) for c in ["long", "bad_start", "bad_end", "ebs", "bad_point"]],
    )
    g = per_key.groupBy("source_file").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
        F.sum(F.when(F.col("id").isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("dup_id_rows"),
        F.sum("long").alias("long_values"),
        F.sum("bad_start").alias("bad_start"),
        F.sum("bad_end").alias("bad_end"),
        F.sum("ebs").alias("end_before_start"),
        F.sum("bad_point").alias("bad_points"),
    )
    cols = ["rows", "null_ids", "dup_id_rows", "long_values", "bad_start", "bad_end", "end_before_start", "bad_points"]
    return g.select(
        "source_file",
        *[F.col(c).cast("bigint").alias(c) for c in cols],
        ((F.col("null_ids") == 0) & (F.col("dup_id_rows") == 0) & (F.col("long_values") == 0)).alias("passes"),
    )


def top_corridors(records: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` corridors with most distinct ids over all files (ties: sightings, name).

    The distinct count is a two-level aggregation keyed by (corridor, id),
    so the corridor holding a tenth of all rows is spread over many tasks;
    the final top-k is a bounded ``TakeOrderedAndProject``.
    """
    rows = records.where(F.col("id").isNotNull()).select(corridor_of("location").alias("corridor"), "id")
    rows = rows.where(F.col("corridor").isNotNull())
    per_id = rows.groupBy("corridor", "id").agg(F.count(F.lit(1)).alias("n"))
    g = per_id.groupBy("corridor").agg(F.count(F.lit(1)).alias("ids"), F.sum("n").alias("sightings"))
    top = g.orderBy(F.col("ids").desc(), F.col("sightings").desc(), F.col("corridor").asc()).limit(k)
    w = Window.orderBy(F.col("ids").desc(), F.col("sightings").desc(), F.col("corridor").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "corridor", "ids", F.col("sightings").cast("bigint"))


def approx_distinct_ids_by_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Files per poll date (exact) and an HyperLogLog++ estimate of distinct ids."""
    d = records.select(F.to_date(snapshot_ts("source_file")).alias("poll_date"), "source_file", "id")
    files = d.select("poll_date", "source_file").distinct().groupBy("poll_date").agg(F.count(F.lit(1)).alias("files"))
    ids = d.groupBy("poll_date").agg(F.approx_count_distinct("id", rsd).cast("double").alias("distinct_ids"))
    return files.join(ids, "poll_date")


def stale_silver_ids(records: DataFrame, silver: DataFrame) -> DataFrame:
    """Current-state ids missing from the newest snapshot, with their last sighting."""
    newest, _ = newest_file(records)
    in_newest = records.where(F.col("source_file") == F.lit(newest)).select("id").where(F.col("id").isNotNull()).distinct()
    last_seen = (
        records.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(snapshot_ts("source_file")).alias("last_seen_ts"))
    )
    stale = silver.join(in_newest, "id", "left_anti")
    return stale.join(last_seen, "id", "left").select("id", "category", "severity", "extracted_at", "last_seen_ts")


def _content_digest(cols: list[str]) -> Column:
    """Digest of a group's rows, repeats included and in any order: four sums of 32-bit row hashes."""
    nulls = [F.col(c).isNull() for c in cols]  # hashing skips nulls, so where they are is hashed too
    hashes = [F.xxhash64(F.lit(seed), *cols, *nulls) for seed in (1, 2)]
    parts = [p for h in hashes for p in (h.bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned(h, 32))]
    return F.struct(*[F.sum(p).alias(f"s{i}") for i, p in enumerate(parts)])


def snapshot_catalog(road: DataFrame, bus: DataFrame) -> DataFrame:
    """Every landed road and bus file: poll time, size, lateness and repeats."""
    parts = []
    for feed, df, key, cols in [
        ("road", road, "id", ROAD_FIELDS),
        ("bus", bus, "vehicleId", ["vehicleId", "stationName", "lineId", "lineName", "direction", "timeToStation", "towards"]),
    ]:
        per_file = df.groupBy("source_file").agg(
            F.min("landed_at").alias("landed_at"),
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(key).alias("distinct_ids"),
            _content_digest(cols).alias("content"),
        ).withColumn("snapshot_ts", snapshot_ts("source_file")).withColumn("feed", F.lit(feed))
        cat = number_files(per_file, "feed")
        cat = later_min(cat, "landed_at", "feed", name="_later_landed")
        previous = cat.select((F.col("file_no") + 1).alias("file_no"), F.struct("rows", "content").alias("previous"))
        cat = cat.join(previous, "file_no", "left")
        parts.append(
            cat.select(
                "feed",
                "source_file",
                "snapshot_ts",
                "landed_at",
                "rows",
                "distinct_ids",
                F.coalesce(F.col("_later_landed") < F.col("landed_at"), F.lit(False)).alias("is_late"),
                F.coalesce(F.struct("rows", "content") == F.col("previous"), F.lit(False)).alias("same_as_previous"),
            )
        )
    return parts[0].unionByName(parts[1])


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "road_records")


def run_disruption_reopenings(spark, tables_dir):
    return disruption_reopenings(read_table(spark, tables_dir, "road_history").unionByName(_records(spark, tables_dir)))


def run_disruption_overruns(spark, tables_dir):
    return disruption_overruns(read_table(spark, tables_dir, "road_history").unionByName(_records(spark, tables_dir)))


def run_change_log(spark, tables_dir):
    return change_log(_records(spark, tables_dir))


def run_disruption_versions(spark, tables_dir):
    return disruption_versions(_records(spark, tables_dir))


def run_severity_transitions(spark, tables_dir):
    return severity_transitions(_records(spark, tables_dir))


def run_end_time_drift(spark, tables_dir):
    return end_time_drift(_records(spark, tables_dir))


def run_disruption_lifespans(spark, tables_dir):
    return disruption_lifespans(_records(spark, tables_dir))


def run_snapshot_deltas(spark, tables_dir):
    return snapshot_deltas(_records(spark, tables_dir))


def run_key_violations(spark, tables_dir):
    return key_violations(_records(spark, tables_dir))


def run_length_violations(spark, tables_dir):
    return length_violations(_records(spark, tables_dir))


def run_road_file_quality(spark, tables_dir):
    return road_file_quality(_records(spark, tables_dir))


def run_top_corridors(spark, tables_dir):
    return top_corridors(_records(spark, tables_dir))


def run_approx_distinct_ids_by_day(spark, tables_dir):
    return approx_distinct_ids_by_day(_records(spark, tables_dir))


def run_stale_silver_ids(spark, tables_dir):
    return stale_silver_ids(_records(spark, tables_dir), read_table(spark, tables_dir, "disruptions_current"))


def run_snapshot_catalog(spark, tables_dir):
    return snapshot_catalog(_records(spark, tables_dir), read_table(spark, tables_dir, "bus_arrivals"))


# DuckDB SQL stating the same results; the tests compare each report with it.

_W = "WINDOW w AS (PARTITION BY id ORDER BY snapshot_ts, source_file)"
_CHANGED = ", ".join(
    f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in ROAD_VALUE_FIELDS
)

CHANGE_LOG_SQL = f"""
WITH {q.SIGHTINGS_CTE},
l AS (SELECT id, snapshot_ts, lag(snapshot_ts) OVER w AS previous_ts, lag(source_file) OVER w AS pf,
             list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed FROM s {_W})
SELECT id, snapshot_ts, previous_ts, changed FROM l WHERE pf IS NOT NULL AND len(changed) > 0
"""

DISRUPTION_VERSIONS_SQL = f"""
WITH {q.SIGHTINGS_CTE},
l AS (SELECT *, lag(source_file) OVER w IS NULL OR len(list_filter([{_CHANGED}], lambda x: x IS NOT NULL)) > 0 AS new
      FROM s {_W})
SELECT {q.ROAD}, snapshot_ts AS valid_from,
       lead(snapshot_ts) OVER (PARTITION BY id ORDER BY snapshot_ts, source_file) AS valid_to
FROM l WHERE new
"""

SEVERITY_TRANSITIONS_SQL = f"""
WITH {q.SIGHTINGS_CTE},
l AS (SELECT id, lag(severity) OVER w AS from_severity, severity AS to_severity, lag(source_file) OVER w AS pf
      FROM s {_W})
SELECT from_severity, to_severity, count(*) AS transitions, count(DISTINCT id) AS ids
FROM l WHERE pf IS NOT NULL AND from_severity IS DISTINCT FROM to_severity GROUP BY 1, 2
"""

END_TIME_DRIFT_SQL = f"""
WITH {q.SIGHTINGS_CTE},
l AS (SELECT id, endDateTime,
             row_number() OVER w AS k, count(*) OVER (PARTITION BY id) AS n,
             CASE WHEN lag(source_file) OVER w IS NOT NULL AND endDateTime IS DISTINCT FROM lag(endDateTime) OVER w
                  THEN 1 ELSE 0 END AS chg
      FROM s {_W}),
g AS (SELECT id, max(n) AS n, sum(chg) AS changes,
             max(CASE WHEN k = 1 THEN {q.ts('endDateTime')} END) AS first_end,
             max(CASE WHEN k = n THEN {q.ts('endDateTime')} END) AS last_end
      FROM l GROUP BY id)
SELECT id, first_end, last_end, {q.micros('first_end', 'last_end')} / 3600000000.0 AS drift_hours,
       CAST(changes AS BIGINT) AS changes
FROM g WHERE n >= 2 AND first_end IS NOT NULL AND last_end IS NOT NULL
"""

DISRUPTION_LIFESPANS_SQL = f"""
WITH {q.SIGHTINGS_CTE},
sg AS (SELECT DISTINCT source_file, id FROM r WHERE id IS NOT NULL),
x AS (SELECT sg.id, f.file_no, f.snapshot_ts,
             f.file_no - lag(f.file_no) OVER (PARTITION BY sg.id ORDER BY f.file_no) AS d
      FROM sg JOIN f USING (source_file))
SELECT id, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen, count(*) AS sightings,
       max(file_no) - min(file_no) + 1 AS files_spanned, count(*) FILTER (WHERE d > 1) AS gaps,
       max(file_no) = (SELECT max(file_no) FROM f) AS in_newest
FROM x GROUP BY id
"""

SNAPSHOT_DELTAS_SQL = f"""
WITH {q.SIGHTINGS_CTE},
k AS (SELECT file_no, id, list(rr ORDER BY rr) AS content
      FROM (SELECT DISTINCT f.file_no, r.id, {q.row_json(q.ROAD)} AS rr
            FROM r JOIN f USING (source_file) WHERE r.id IS NOT NULL)
      GROUP BY 1, 2),
j AS (SELECT coalesce(a.file_no, b.file_no + 1) AS file_no,
             CASE WHEN b.id IS NULL THEN 'added' WHEN a.id IS NULL THEN 'removed'
                  WHEN a.content = b.content THEN 'unchanged' ELSE 'changed' END AS kind
      FROM k a FULL JOIN k b ON a.file_no = b.file_no + 1 AND a.id = b.id)
SELECT f.source_file, f.snapshot_ts, p.source_file AS previous_file,
       count(kind) FILTER (WHERE kind = 'added') AS added,
       count(kind) FILTER (WHERE kind = 'removed') AS removed,
       count(kind) FILTER (WHERE kind = 'changed') AS changed,
       count(kind) FILTER (WHERE kind = 'unchanged') AS unchanged
FROM f LEFT JOIN f p ON p.file_no = f.file_no - 1 LEFT JOIN j ON j.file_no = f.file_no
GROUP BY 1, 2, 3
"""

KEY_VIOLATIONS_SQL = f"""
SELECT source_file, id, count(*) AS rows, count(DISTINCT {q.row_json(q.ROAD)}) AS distinct_rows
FROM road_records GROUP BY 1, 2 HAVING id IS NULL OR count(*) > 1
"""

LENGTH_VIOLATIONS_SQL = """
SELECT source_file, id, v.c AS "column", CAST(v.l AS INTEGER) AS length, v.lim AS "limit"
FROM (SELECT source_file, id,
             unnest([{'c': 'id', 'l': length(rtrim(id)), 'lim': 100},
                     {'c': 'category', 'l': length(rtrim(category)), 'lim': 100},
                     {'c': 'severity', 'l': length(rtrim(severity)), 'lim': 100}]) AS v
      FROM road_records)
WHERE v.l > v.lim
"""

_S, _E = q.ts("startDateTime"), q.ts("endDateTime")
ROAD_FILE_QUALITY_SQL = f"""
WITH x AS (
  SELECT source_file, id,
         coalesce(length(rtrim(id)) > 100, false) OR coalesce(length(rtrim(category)) > 100, false)
           OR coalesce(length(rtrim(severity)) > 100, false) AS long,
         {_S} IS NULL AS bad_start, {_E} IS NULL AS bad_end, coalesce({_E} < {_S}, false) AS ebs,
         {q.strict_point_bad('point')} AS bad_point,
         count(*) OVER (PARTITION BY source_file, id) AS n
  FROM road_records)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS null_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS dup_id_rows,
       count(*) FILTER (WHERE long) AS long_values, count(*) FILTER (WHERE bad_start) AS bad_start,
       count(*) FILTER (WHERE bad_end) AS bad_end, count(*) FILTER (WHERE ebs) AS end_before_start,
       count(*) FILTER (WHERE bad_point) AS bad_points,
       count(*) FILTER (WHERE id IS NULL) = 0 AND count(*) FILTER (WHERE id IS NOT NULL AND n > 1) = 0
         AND count(*) FILTER (WHERE long) = 0 AS passes
FROM x GROUP BY 1
"""

TOP_CORRIDORS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ids DESC, sightings DESC, corridor) AS INTEGER) AS rank,
       corridor, ids, sightings
FROM (SELECT corridor, count(DISTINCT id) AS ids, count(*) AS sightings
      FROM (SELECT {q.corridor('location')} AS corridor, id FROM road_records WHERE id IS NOT NULL)
      WHERE corridor IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10
"""

STALE_SILVER_IDS_SQL = f"""
WITH r AS (SELECT *, {q.stamp('source_file')} AS snapshot_ts FROM road_records),
nf AS (SELECT source_file FROM r ORDER BY snapshot_ts DESC, source_file DESC LIMIT 1)
SELECT d.id, d.category, d.severity, d.extracted_at,
       (SELECT max(snapshot_ts) FROM r WHERE r.id = d.id) AS last_seen_ts
FROM disruptions_current d
WHERE d.id NOT IN (SELECT id FROM r WHERE source_file = (SELECT source_file FROM nf) AND id IS NOT NULL)
"""

_BUS = "vehicleId, stationName, lineId, lineName, direction, timeToStation, towards"


def _catalog_sql(feed: str, table: str, key: str, cols: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, source_file, snapshot_ts, landed_at, rows, distinct_ids,
           coalesce(later_landed < landed_at, false) AS is_late,
           coalesce(content = lag(content) OVER (ORDER BY snapshot_ts, source_file), false) AS same_as_previous
    FROM (SELECT source_file, {q.stamp('source_file')} AS snapshot_ts, min(landed_at) AS landed_at,
                 count(*) AS rows, count(DISTINCT {key}) AS distinct_ids,
                 list({q.row_json(cols)} ORDER BY {q.row_json(cols)}) AS content
          FROM {table} GROUP BY 1) a,
         LATERAL (SELECT min(landed_at) AS later_landed FROM {table} b
                  WHERE {q.stamp('b.source_file')} > a.snapshot_ts) l
    """


SNAPSHOT_CATALOG_SQL = (
    _catalog_sql("road", "road_records", "id", q.ROAD)
    + " UNION ALL "
    + _catalog_sql("bus", "bus_arrivals", "vehicleId", _BUS)
)

DISRUPTION_REOPENINGS_SQL = f"""
WITH r AS (SELECT source_file, id, startDateTime, {q.stamp('source_file')} AS ts
           FROM (SELECT * FROM road_history UNION ALL BY NAME SELECT * FROM road_records)),
f AS (SELECT source_file, ts, row_number() OVER (ORDER BY ts, source_file) AS n FROM (SELECT DISTINCT source_file, ts FROM r)),
s AS (SELECT id, source_file, max({q.ts('startDateTime')}) AS start FROM r WHERE id IS NOT NULL GROUP BY 1, 2),
l AS (SELECT id, source_file, ts, lag(ts) OVER w AS left_ts, n - lag(n) OVER w - 1 AS missed, lag(start) OVER w AS before, start
      FROM s JOIN f USING (source_file) WINDOW w AS (PARTITION BY id ORDER BY n))
SELECT * FROM l WHERE missed > 0 AND start > before
"""

DISRUPTION_OVERRUNS_SQL = f"""
WITH r AS (SELECT source_file, id, endDateTime FROM road_history UNION ALL SELECT source_file, id, endDateTime FROM road_records),
f AS (SELECT source_file, ts, row_number() OVER (ORDER BY ts, source_file) AS n
      FROM (SELECT DISTINCT source_file, {q.stamp('source_file')} AS ts FROM r)),
s AS (SELECT id, n, source_file, ts, max({q.ts('endDateTime')}) AS e FROM r JOIN f USING (source_file) WHERE id IS NOT NULL GROUP BY ALL),
b AS (SELECT *, n - lag(n) OVER (PARTITION BY id ORDER BY n) AS step FROM s),
g AS (SELECT *, count(*) FILTER (step IS NULL OR step > 1) OVER (PARTITION BY id ORDER BY n) AS stay FROM b),
t AS (SELECT id, arg_min(source_file, n) AS source_file, min(ts) AS first_seen, max(ts) AS last_seen, max(n) AS last_n,
             arg_min(e, n) FILTER (e IS NOT NULL) AS promised, arg_max(e, n) FILTER (e IS NOT NULL) AS last_end
      FROM g GROUP BY id, stay)
SELECT id, t.source_file, first_seen, last_seen, promised, last_end, {q.micros('promised', 'last_seen')} / 3600000000.0, f.ts
FROM t LEFT JOIN f ON f.n = last_n + 1 WHERE last_seen > promised
"""
