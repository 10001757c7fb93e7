"""Raw response reports: DuckDB SQL where it can state them, a plain Python
JSON walk for the leaf-level ones."""

import json
import os

import pytest
from pyspark.sql import functions as F
from feedyard.sources import payloads
from tests.compare import close, norm


def _kind(v):
    if isinstance(v, bool):
        return "boolean"
    if v is None:
        return "null"
    if isinstance(v, str):
        return "string"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, list):
        return "list"
    return "object"


def _walk(obj, prefix=None):
    for k, v in obj.items():
        path = k if prefix is None else f"{prefix}.{k}"
        if isinstance(v, dict) and v:
            yield from _walk(v, path)
        else:
            yield path, _kind(v), v if isinstance(v, str) else None


def _brute_force_leaves(spark, tables):
    rows = spark.read.parquet(os.path.join(tables, "feed_responses.parquet")).collect()
    out = []
    for r in rows:
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(doc, list):
            continue
        for i, el in enumerate(doc, start=1):
            if isinstance(el, dict):
                for path, kind, text in _walk(el):
                    out.append((r["response_id"], r["endpoint"], r["requested_at"], i, path, kind, text))
    return out


def test_repeated_keys_deep_leaves_and_large_bodies_are_read(spark):
    import json

    deep = {"leaf": "end"}
    for _ in range(70):
        deep = {"a": deep}
    many = json.dumps([{"id": str(i % 9_999)} for i in range(10_000)])
    bodies = ['[{"id": "x", "id": "y"}]', json.dumps([deep]), many]
    rows = [(i, "road/disruption", 200, b) for i, b in enumerate(bodies)]
    made_up = spark.createDataFrame(rows, "response_id long, endpoint string, http_status int, body string")
    responses = made_up.selectExpr("*", "timestamp_ntz'2030-03-04 00:00:00' AS requested_at")
    health = {r["response_id"]: r for r in payloads.health(responses).withColumn("again", payloads.repeated_ids("elements")).collect()}
    assert [health[i]["outcome"] for i in range(3)] == ["ok"] * 3
    assert health[2]["again"] == 1
    records = payloads.records(responses, ["id"]).where("response_id = 0").collect()
    assert [r["id"] for r in records] == ["y"]
    found = payloads.leaves(payloads.object_records(responses.where("response_id = 1")), ["response_id"]).collect()
    assert [r["text_value"] for r in found] == ["end"]


def test_numbers_in_fields_stay_as_sent(spark):
    # Bodies made up for the test; the second has a very long text full of escapes.
    point = '{"lon":-0.000596, "lat":51.50,"list":[1E5,7,"1.50 \\" 2.5"]}'
    bodies = ['[{"id":1.10,"point":' + point + '}]', '[{"comments":"' + '\\"1.5' * 300_000 + '","point":[0.0001,2]}]']
    rows = [(i, "road/disruption", 200, b) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "response_id long, endpoint string, http_status int, body string")
    responses = responses.withColumn("requested_at", F.lit("2030-01-01").cast("timestamp_ntz"))
    first, second = payloads.records(responses, ["id", "comments", "point"], text="sent").orderBy("response_id").collect()
    assert (first["id"], first["point"].replace(" ", "")) == ("1.10", point.replace(" ", ""))
    assert (second["comments"], second["point"]) == ('"1.5' * 300_000, "[0.0001,2]")
    assert '"id":1.10' in first["sent"]
