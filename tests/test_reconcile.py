"""Reconciliation of responses with landed lines, against SQL and by hand."""

import json

import pytest
from pyspark.sql import functions as F

from feedyard.plans import reconcile
from feedyard.session import run_dir
from tests.compare import assert_same


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where):
    tables = request.getfixturevalue(where)
    assert_same(reconcile.run_landing_reconciliation(spark, tables), tables, reconcile.LANDING_RECONCILIATION_SQL)


def test_lost_repeated_and_altered_records(spark):
    # Responses and lines made up for the test.
    road = '[{"id":"a","point":[1, 2],"extra":1}, {"point":"[3,4]","id":"b"}, {"id":"c"}, {"id":"c"}, {"id":"c"}, 5]'
    bus = '[{"vehicleId":"v","timeToStation":60,"id":"x"}]'
    sent = [(1, "road/disruption", 200, road), (2, "line/1/arrivals", 200, bus), (3, "road/disruption", 503, road), (4, "road/disruption", 200, "[]")]
    responses = spark.createDataFrame(sent, "response_id long, endpoint string, http_status int, body string")
    responses = responses.withColumn("requested_at", F.lit("2030-01-01").cast("timestamp_ntz"))
    landed = [
        (1, "f1", {"id": "a", "category": None, "point": "[1,2]"}), (1, "f1", {"id": "b", "point": "[3,5]"}), (1, "f1", {"id": "c"}),
        (1, "f2", {"id": "a", "point": "[1, 2]"}), (1, "f2", '{"id":"c"'), (1, "f2", "[]"), (1, "f2", None),
        (2, "f3", {"timeToStation": 60, "vehicleId": "v"}), (9, "f4", {"id": "a"}),
    ]
    rows = [(i, f, line if line is None or isinstance(line, str) else json.dumps(line)) for i, f, line in landed]
    lines = spark.createDataFrame(rows, "response_id long, source_file string, line string")
    lines = lines.withColumn("landed_at", F.when(F.col("source_file") == "f1", F.lit("2030-01-02")).otherwise(F.lit("2030-01-03")).cast("timestamp_ntz"))
    out = run_dir(spark, "test-reconcile")
    got = {r["response_id"]: tuple(r)[1:] for r in reconcile.landing_reconciliation(responses, lines, out).collect()}
    assert got == {
        1: ("road/disruption", 5, 7, 3, 5, 2), 2: ("line/1/arrivals", 1, 1, 0, 0, 1),
        3: ("road/disruption", 0, 0, 0, 0, 0), 4: ("road/disruption", 0, 0, 0, 0, 0), 9: (None, 0, 1, 0, 1, 1),
    }
    missing = sorted(json.loads(r["line"])["id"] for r in spark.read.parquet(f"{out}/missing").collect())
    assert missing == ["b", "c", "c"]
    surplus = spark.read.parquet(f"{out}/surplus").where("response_id = 1")
    assert sorted((r["source_file"], r["line"] or "") for r in surplus.collect()) == [
        ("f1", '{"id": "b", "point": "[3,5]"}'), ("f2", ""), ("f2", "[]"), ("f2", '{"id": "a", "point": "[1, 2]"}'), ("f2", '{"id":"c"')
    ]
