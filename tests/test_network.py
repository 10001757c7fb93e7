"""Reports on the bus network, feed outages and fact activity, checked against DuckDB SQL."""

import re

import pytest

from feedyard.plans import  network


def test_delays_compare_trips_during_works_with_others(spark):
    # Predictions and works made up for the test; two works overlap, one ends as the third snapshot is taken.
    def trip(hour, seconds):
        at = f"bus_20300101_{hour:02}0000.jsonl"
        return [(at, "v", "1", "inbound", "High Street / Market", 10), (at, "v", "1", "inbound", "Station", 10 + seconds)]

    bus = spark.createDataFrame(
        trip(8, 60) + trip(10, 100) * 2 + trip(12, 80),
        "source_file string, vehicleId string, lineId string, direction string, stationName string, timeToStation long",
    )
    works = [("[A1] HIGH STREET (AB1)", "2030-01-01T09:00:00Z", "2030-01-01T12:00:00Z"), ("High Street", "2030-01-01T10:00:00Z", "2030-01-01T11:00:00Z")]
    works += [("Station", "2030-01-01T13:00:00Z", "2030-01-01T07:00:00Z"), (None, "2030-01-01T00:00:00Z", "2030-01-02T00:00:00Z")]
    silver = spark.createDataFrame(works, "location string, startDateTime string, endDateTime string")
    got = [tuple(r) for r in network.disruption_bus_delays(bus, silver).collect()]
    assert got == [("1", "inbound", "High Street / Market", "Station", 1, 2, 100.0, 70.0, 30.0)]


def test_more_predictions_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(network, "PER_TASK", 10)
    # Predictions made up for the test: 100 vehicles with four stops each.
    rows = [("bus_20300101_080000.jsonl", str(i % 100), "1", "inbound", str(i), i) for i in range(400)]
    bus = spark.createDataFrame(rows, "source_file string, vehicleId string, lineId string, direction string, stationName string, timeToStation long")
    trips = network.segment_trips(bus)
    assert trips.rdd.getNumPartitions() == 40
    assert trips.count() == 300


def test_delays_deal_predictions_over_as_many_tasks_as_they_need(spark, monkeypatch):
    monkeypatch.setattr(network, "PER_TASK", 10)
    # Predictions made up for the test: 100 vehicles with four stops each.
    rows = [("bus_20300101_080000.jsonl", str(i % 100), "1", "inbound", str(i), i) for i in range(400)]
    bus = spark.createDataFrame(rows, "source_file string, vehicleId string, lineId string, direction string, stationName string, timeToStation long")
    silver = spark.createDataFrame([], "location string, startDateTime string, endDateTime string")
    plan = network.disruption_bus_delays(bus, silver)._jdf.queryExecution().executedPlan().toString()
    # Times of stops, their marks, and both together by vehicle.
    assert re.findall(r"hashpartitioning\(source_file.*, (\d+)\), REPARTITION_BY_NUM", plan) == ["40"] * 3
