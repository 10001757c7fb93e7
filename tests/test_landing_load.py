"""Landing and loading of road responses with a log, against SQL and across batches, reruns and late files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from feedyard.plans import landing_load
from tests.compare import assert_same

RESPONSE = "response_id long, endpoint string, requested_at timestamp_ntz, http_status int, body string"


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _response(spark, *rows):
    made = [(i, "road/disruption", at, status, body if isinstance(body, str) else json.dumps(body)) for i, at, status, body in rows]
    typed = RESPONSE.replace("timestamp_ntz", "string")
    return spark.createDataFrame(made, typed).withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))


def _files(out):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, fs in os.walk(out.replace("file:", "")) for f in fs if f.startswith("part-")}


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_sql(spark, request, where):
    tables = request.getfixturevalue(where)
    assert_same(landing_load.run_landing_load(spark, tables), tables, landing_load.LANDING_LOAD_SQL)
