"""The daily summary rebuilt from landed history, against SQL that replays every night and by hand."""

import datetime as dt

import pytest

from feedyard.plans import backfill
from feedyard.schemas import ROAD_FIELDS
from feedyard.session import run_dir
from tests.compare import assert_same


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_matches_a_replay_of_every_night(spark, request, where):
    tables = request.getfixturevalue(where)
    assert_same(backfill.run_gold_backfill(spark, tables), tables, backfill.GOLD_BACKFILL_SQL)


def test_groups_keep_their_last_night(spark):
    # Snapshots made up for the test: "a" turns Serious at noon and again at midnight sharp, "b" only in a faulty file.
    def row(file, i, severity, end="2030-01-01T02:00:00Z"):
        return (f"road_{file}.jsonl", i, "Works", severity, None, None, "2030-01-01T00:00:00Z", end, None, None)

    rows = [
        row("20300101_100000", "a", "Minimal"),
        row("20300101_120000", "a", "Moderate"),
        row("20300104_000000", "a", "Serious", "2030-01-01T04:00:00Z"),
        row("20300105_000000", "b", "Severe"), row("20300105_000000", None, "Severe"),
        row("undated", "c", "Severe"),
    ]
    records = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ["source_file", *ROAD_FIELDS]))
    out = run_dir(spark, "test-backfill")
    got = {r["severity"]: tuple(r)[3:] for r in backfill.gold_backfill(records, out).collect()}
    assert got == {"Moderate": (1, 2.0, dt.datetime(2030, 1, 4)), "Serious": (1, 4.0, dt.datetime(2030, 1, 5))}
    skipped = {r["source_file"]: (r["null_ids"], r["undated"]) for r in spark.read.parquet(f"{out}/skipped").collect()}
    assert skipped == {"road_20300105_000000.jsonl": (1, None), "road_undated.jsonl": (None, True)}


def test_no_sound_snapshot_gives_an_empty_summary(spark):
    none = spark.createDataFrame([], ", ".join(f"{c} string" for c in ["source_file", *ROAD_FIELDS]))
    assert backfill.gold_backfill(none, run_dir(spark, "test-backfill")).count() == 0
