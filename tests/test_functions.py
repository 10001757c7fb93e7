"""Column functions on hand-made values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from feedyard.functions import (
    area_of,
    corridor_of,
    duration_hours,
    instant,
    postcodes_of,
    snapshot_ts,
    text_length,
    wall_clock,
)

TIMES = [
    ("2030-03-12T07:00:00Z", dt.datetime(2030, 3, 12, 7, 0)),
    ("2030-03-12T07:00:00.5Z", dt.datetime(2030, 3, 12, 7, 0, 0, 500000)),
    ("2030-03-12T07:00:00+01:00", dt.datetime(2030, 3, 12, 7, 0)),
    ("2030-03-12T07:00:00-05:30", dt.datetime(2030, 3, 12, 7, 0)),
    ("2030-02-30T07:00:00Z", None),
    ("2030-03-12T24:00:00Z", None),
    ("2030-03-12 07:00:00Z", None),
    ("2030-03-12T07:00:00", None),
    ("2030-03-12T07:00:00Z\n", None),
    ("12/03/2030 07:00", None),
    ("TBC", None),
    ("", None),
    (None, None),
]


def test_wall_clock_accepts_only_feed_times(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r[0] for r in df.select(wall_clock("t")).collect()]
    assert got == [w for _, w in TIMES]


def test_instant_honours_the_offset(spark):
    df = spark.createDataFrame([("2030-03-12T07:00:00+01:00",), ("2030-03-12T07:00:00Z",), ("TBC",)], "t string")
    got = [r[0] for r in df.select(F.unix_micros(instant("t"))).collect()]
    base = int(dt.datetime(2030, 3, 12, 7, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    assert got == [base - 3_600_000_000, base, None]


def test_durations_ignore_daylight_saving(spark):
    # The test session runs in America/New_York, which changes clocks on 2030-03-10.
    df = spark.createDataFrame([("2030-03-09T12:00:00Z", "2030-03-10T12:00:00Z"), ("2030-03-10T12:00:00Z", "2030-03-09T12:00:00Z")], "s string, e string")
    got = [r[0] for r in df.select(duration_hours(wall_clock("s"), wall_clock("e"))).collect()]
    assert got == [24.0, -24.0]


def test_location_pieces(spark):
    locs = ["[A406] NORTH CIRCULAR (N11 ,N13 ) (Enfield)", "HIGH ROAD (E1 ) (Tower Hamlets)", "[ B1 ] X (Y)",
            "NO GROUPS", "LINE\nBREAK (P1, P2,) (Area\nTwo)", None]
    df = spark.createDataFrame([(x,) for x in locs], "l string")
    rows = df.select(corridor_of("l"), area_of("l"), postcodes_of("l")).collect()
    assert [r[0] for r in rows] == ["A406", None, "B1", None, None, None]
    assert [r[1] for r in rows] == ["Enfield", "Tower Hamlets", "Y", None, "Area\nTwo", None]
    assert [r[2] for r in rows] == [["N11", "N13"], ["E1"], [], [], ["P1", "P2"], []]


def test_text_length_ignores_trailing_blanks_only(spark):
    df = spark.createDataFrame([("ab  ",), ("  ab",), ("é",), (None,)], "t string")
    assert [r[0] for r in df.select(text_length("t")).collect()] == [2, 4, 1, None]


def test_snapshot_stamp_from_any_prefix(spark):
    names = ["landing/road/disruptions_20300304_112941.jsonl", "landing/road/road_data_20300305_000505.jsonl",
             "landing/bus/arrivals_20300304_052813.jsonl", "landing/road/nostamp.jsonl"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(snapshot_ts("n")).collect()]
    assert got == [dt.datetime(2030, 3, 4, 11, 29, 41), dt.datetime(2030, 3, 5, 0, 5, 5),
                   dt.datetime(2030, 3, 4, 5, 28, 13), None]
