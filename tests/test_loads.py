"""Load policies and jobs over the stored tables, checked against DuckDB SQL,
plus hand-computed cases for the three policies."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedyard.operators import merge
from feedyard.plans import loads
from feedyard.schemas import SILVER
from tests.compare import assert_same, rows_of_spark

CASES = [
    (loads.run_upsert_full, loads.UPSERT_FULL_SQL),
    (loads.run_upsert_partial, loads.UPSERT_PARTIAL_SQL),
    (loads.run_fold_snapshots_full, loads.FOLD_SNAPSHOTS_FULL_SQL),
    (loads.run_fold_snapshots_partial, loads.FOLD_SNAPSHOTS_PARTIAL_SQL),
    (loads.run_refresh_from_latest_snapshot, loads.REFRESH_FROM_LATEST_SNAPSHOT_SQL),
    (loads.run_archive_road_snapshots, loads.ARCHIVE_ROAD_SNAPSHOTS_SQL),
    (loads.run_road_jsonl_to_csv, loads.ROAD_JSONL_TO_CSV_SQL),
    (loads.run_gold_refresh, loads.GOLD_REFRESH_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where, run, sql):
    tables = request.getfixturevalue(where)
    assert_same(run(spark, tables), tables, sql)


# Invented two-snapshot history of five disruptions.
S1 = [
    ("A", "Works", "Minimal", "2030-01-01T00:00:00Z", "2030-01-01T02:00:00Z", "[-0.1,51.5]"),
    ("B", "Works", "Minimal", "2030-01-01T23:30:00Z", "2030-01-02T03:30:00Z", "[0.2,51.6]"),
    ("C", "Breakdowns", "Serious", "2030-01-01T08:00:00Z", "2030-01-01T08:01:30Z", "[-0.25, 51.4]"),
    ("D", "Works", "Minimal", "2030-01-01T09:00:00Z", None, None),
]
S2 = [
    ("A", "Works", "Minimal", "2030-01-01T00:00:00Z", "2030-01-01T06:00:00Z", "[-0.1,51.5]"),
    ("C", "Breakdowns", "Moderate", "2030-01-01T08:00:00Z", "2030-01-01T08:01:30Z", None),
    ("E", "Collisions", "Serious", "2030-01-02T10:00:00Z", "2030-01-02T11:00:00Z", "[0.0,51.5]"),
]


def _snapshot(spark, rows, name):
    full = [(name, r[0], r[1], r[2], "loc", "c", r[3], r[4], None, r[5]) for r in rows]
    return spark.createDataFrame(
        full,
        "source_file string, id string, category string, severity string, location string, comments string,"
        " startDateTime string, endDateTime string, lastModDateTime string, point string",
    )


def _silver(df):
    return {r["id"]: r for r in df.collect()}


def test_policies_on_hand_computed_history(spark):
    t1, t2 = dt.datetime(2030, 1, 1, 12), dt.datetime(2030, 1, 2, 12)
    s1 = _snapshot(spark, S1, "x_20300101_120000.jsonl").drop("source_file")
    s2 = _snapshot(spark, S2, "x_20300102_120000.jsonl").drop("source_file")
    empty = spark.createDataFrame([], SILVER)
    full = merge.upsert_full(merge.upsert_full(empty, s1, t1), s2, t2)
    part = merge.upsert_partial(merge.upsert_partial(empty, s1, t1), s2, t2)
    f, p = _silver(full), _silver(part)
    assert sorted(f) == sorted(p) == ["A", "B", "C", "D", "E"]
    assert f["A"]["endDateTime"] == "2030-01-01T06:00:00Z" and p["A"]["endDateTime"] == "2030-01-01T02:00:00Z"
    assert f["C"]["severity"] == p["C"]["severity"] == "Moderate"
    assert f["C"]["point"] is None and p["C"]["point"] == "[-0.25, 51.4]"
    assert f["B"]["extracted_at"] == t1 and f["A"]["extracted_at"] == t2
    again = merge.upsert_full(full, s2, t2)
    assert rows_of_spark(again) == rows_of_spark(full)
    history = _snapshot(spark, S1, "x_20300101_120000.jsonl").unionByName(_snapshot(spark, S2, "x_20300102_120000.jsonl"))
    folded = loads.fold_snapshots(history.withColumn("landed_at", F.lit(None).cast("timestamp_ntz")))
    assert rows_of_spark(folded.drop("extracted_at")) == rows_of_spark(full.drop("extracted_at"))
    folded_p = loads.fold_snapshots(history, partial=True)
    assert rows_of_spark(folded_p.drop("extracted_at")) == rows_of_spark(part.drop("extracted_at"))


def test_fold_equals_sequential_upserts_on_real_history(spark, sf001):
    records = spark.read.parquet(f"{sf001}/road_records.parquet")
    ok = loads.stamped(records)
    files = [r["source_file"] for r in ok.select("source_file", "snapshot_ts").distinct().orderBy("snapshot_ts", "source_file").collect()][:6]
    part = ok.where(F.col("source_file").isin(files))
    from feedyard.operators.checks import rejected_batches

    bad = {r["source_file"] for r in rejected_batches(part, "source_file").collect()}
    table = spark.createDataFrame([], SILVER)
    for name in files:
        if name in bad:
            continue
        snap = part.where(F.col("source_file") == name)
        ts = snap.select("snapshot_ts").first()["snapshot_ts"]
        table = merge.upsert_full(table, snap.select(*SILVER.fieldNames()[:-1]), ts)
    assert rows_of_spark(table) == rows_of_spark(loads.fold_snapshots(part))


def test_gold_refresh_keeps_one_row_per_key_when_summary_has_copies(spark):
    import datetime as dt

    from feedyard.schemas import GOLD
    from feedyard.session import run_dir

    old = dt.datetime(2029, 1, 1)
    gold = spark.createDataFrame(
        [(dt.date(2029, 1, 1), "Works", "Minimal", 3, 1.5, old)] * 2
        + [(dt.date(2030, 1, 1), "Works", "Minimal", 9, 9.0, old)],
        GOLD,
    )
    silver = spark.createDataFrame(
        [("A", "Works", "Minimal", "l", "c", "2030-01-01T00:00:00Z", "2030-01-01T02:00:00Z", None, None, old),
         ("B", None, "Minimal", "l", "c", "2030-01-01T00:00:00Z", "2030-01-01T02:00:00Z", None, None, old),
         ("C", "Works", "Minimal", "l", "c", "TBC", "2030-01-01T02:00:00Z", None, None, old)],
        SILVER,
    )
    now = dt.datetime(2030, 3, 19)
    out = loads.gold_refresh(spark, silver, run_dir(spark, "test-gold"), now, initial=gold)
    rows = sorted((r["report_date"], r["total_disruptions"], r["avg_duration_hours"], r["last_updated"]) for r in out.collect())
    assert rows == [(dt.date(2029, 1, 1), 3, 1.5, old), (dt.date(2030, 1, 1), 1, 2.0, now)]
    again = loads.gold_refresh(spark, silver, run_dir(spark, "test-gold-2"), now, initial=out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_refresh_skips_a_failing_newest_snapshot_and_reports_it(spark):
    import datetime as dt

    from feedyard.session import run_dir

    cols = "source_file string, landed_at timestamp_ntz, " + ", ".join(
        f"{c} string" for c in ["id", "category", "severity", "location", "comments", "startDateTime",
                                "endDateTime", "lastModDateTime", "point"]
    )
    t = dt.datetime(2030, 1, 1)
    # Invented snapshots: the newest repeats an id, so the older one must win.
    rows = [
        ("landing/road/b_20300101_000000.jsonl", t, "A", "Works", "Minimal", None, None, None, None, None, None),
        ("landing/road/a_20300102_000000.jsonl", t, "B", "Works", "Minimal", None, None, None, None, None, None),
        ("landing/road/a_20300102_000000.jsonl", t, "B", "Works", "Serious", None, None, None, None, None, None),
    ]
    out = run_dir(spark, "test-refresh")
    got = loads.refresh_from_latest_snapshot(spark, spark.createDataFrame(rows, cols), out, now=dt.datetime(2030, 3, 19))
    assert [(r["id"], r["extracted_at"]) for r in got.collect()] == [("A", dt.datetime(2030, 3, 19))]
    rejected = [r["source_file"] for r in spark.read.parquet(f"{out}/_rejected").collect()]
    assert rejected == ["landing/road/a_20300102_000000.jsonl"]
