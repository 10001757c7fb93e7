"""Bus arrival reports, checked against DuckDB SQL."""

import pytest

from feedyard.plans import bus
from tests.compare import assert_same, duck

CASES = [
    (bus.run_bus_stop_headways, bus.BUS_STOP_HEADWAYS_SQL),
    (bus.run_bus_next_stop, bus.BUS_NEXT_STOP_SQL),
    (bus.run_bus_line_snapshot_summary, bus.BUS_LINE_SNAPSHOT_SUMMARY_SQL),
    (bus.run_bus_latest_predictions, bus.BUS_LATEST_PREDICTIONS_SQL),
    (bus.run_bus_prediction_spread, bus.BUS_PREDICTION_SPREAD_SQL),
    (bus.run_validate_bus_records, bus.VALIDATE_BUS_RECORDS_SQL),
    (bus.run_bus_stop_reliability, bus.BUS_STOP_RELIABILITY_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where, run, sql):
    tables = request.getfixturevalue(where)
    assert_same(run(spark, tables), tables, sql)


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_vehicles_per_line_within_five_percent(spark, request, where):
    tables = request.getfixturevalue(where)
    got = {r["lineId"]: (r["predictions"], r["vehicles"]) for r in bus.run_vehicles_per_line_approx(spark, tables).collect()}
    exact = duck(tables).execute(
        "SELECT lineId, count(*), count(DISTINCT vehicleId) FROM bus_arrivals GROUP BY 1"
    ).fetchall()
    assert len(got) == len(exact)
    for line, n, v in exact:
        assert got[line][0] == n
        assert abs(got[line][1] - v) <= 0.05 * v


def test_expand_copies_repeats_each_row_exactly(spark):
    df = spark.createDataFrame([("a", 1), ("b", 7), ("c", 250_001)], "k string, n long")
    out = bus.expand_copies(df, "n", chunk=100_000)
    got = {r["k"]: r["c"] for r in out.groupBy("k").count().withColumnRenamed("count", "c").collect()}
    assert got == {"a": 1, "b": 7, "c": 250_001}
    assert out.columns == ["k"]
