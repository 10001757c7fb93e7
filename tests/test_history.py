"""Snapshot history reports, checked against DuckDB SQL."""

import datetime as dt

import pytest

from feedyard.plans import history
from tests.compare import assert_same, duck

CASES = [
    (history.run_change_log, history.CHANGE_LOG_SQL),
    (history.run_disruption_versions, history.DISRUPTION_VERSIONS_SQL),
    (history.run_severity_transitions, history.SEVERITY_TRANSITIONS_SQL),
    (history.run_end_time_drift, history.END_TIME_DRIFT_SQL),
    (history.run_disruption_lifespans, history.DISRUPTION_LIFESPANS_SQL),
    (history.run_snapshot_deltas, history.SNAPSHOT_DELTAS_SQL),
    (history.run_key_violations, history.KEY_VIOLATIONS_SQL),
    (history.run_length_violations, history.LENGTH_VIOLATIONS_SQL),
    (history.run_road_file_quality, history.ROAD_FILE_QUALITY_SQL),
    (history.run_top_corridors, history.TOP_CORRIDORS_SQL),
    (history.run_stale_silver_ids, history.STALE_SILVER_IDS_SQL),
    (history.run_snapshot_catalog, history.SNAPSHOT_CATALOG_SQL),
    (history.run_disruption_reopenings, history.DISRUPTION_REOPENINGS_SQL),
    (history.run_disruption_overruns, history.DISRUPTION_OVERRUNS_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where, run, sql):
    tables = request.getfixturevalue(where)
    assert_same(run(spark, tables), tables, sql)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_approx_distinct_ids_within_five_percent(spark, request, where):
    tables = request.getfixturevalue(where)
    got = {r["poll_date"]: (r["files"], r["distinct_ids"]) for r in history.run_approx_distinct_ids_by_day(spark, tables).collect()}
    con = duck(tables)
    exact = con.execute(
        "SELECT CAST(strptime(regexp_extract(source_file, '(\\d{8}_\\d{6})\\D*$', 1), '%Y%m%d_%H%M%S') AS DATE) d,"
        " count(DISTINCT source_file), count(DISTINCT id) FROM road_records GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for d, files, ids in exact:
        assert got[d][0] == files
        assert abs(got[d][1] - ids) <= 0.05 * ids


def test_overruns_count_from_the_first_published_end(spark):
    # Sightings made up for the test: the end is published late, then moved; the disruption leaves and comes back on time.
    rows = [
        ("s_20300101_000000", "a", None), ("s_20300102_000000", "a", "2030-01-02T12:00:00Z"),
        ("s_20300103_000000", "a", "2030-01-09T00:00:00+01:00"), ("s_20300103_000000", "a", "2030-01-08T00:00:00Z"),
        ("s_20300104_000000", "b", "TBC"), ("s_20300105_000000", "a", "2030-01-06T00:00:00Z"), ("undated", "a", None),
    ]
    got = history.disruption_overruns(spark.createDataFrame(rows, "source_file string, id string, endDateTime string")).collect()
    day = lambda d, h=0: dt.datetime(2030, 1, d, h)
    assert [tuple(r) for r in got] == [("a", "s_20300101_000000", day(1), day(3), day(2, 12), day(9), 12.0, day(4))]
