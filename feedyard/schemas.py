"""Column lists and schemas of the feeds and of the tables the jobs keep."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a road disruption record, in feed order.
ROAD_FIELDS = [
    "id",
    "category",
    "severity",
    "location",
    "comments",
    "startDateTime",
    "endDateTime",
    "lastModDateTime",
    "point",
]

# Fields a full upsert overwrites for a known id (all but the key).
ROAD_VALUE_FIELDS = ROAD_FIELDS[1:]

# Fields a partial upsert refreshes for a known id.
ROAD_DESCRIPTIVE_FIELDS = ["category", "severity", "location", "comments"]

# Fields a partial upsert keeps from the first load of an id.
ROAD_FROZEN_FIELDS = ["startDateTime", "endDateTime", "lastModDateTime", "point"]

# The wanted bus arrival fields, in landing order.
BUS_FIELDS = [
    "vehicleId",
    "stationName",
    "lineId",
    "lineName",
    "direction",
    "timeToStation",
    "towards",
]

# Text limits of the current-state table (characters, trailing blanks not counted).
SILVER_LIMITS = {"id": 100, "category": 100, "severity": 100}

# Text limits of the fact table.
FACT_LIMITS = {"category": 50, "severity_level": 50, "corridor_name": 255}

ROAD_RECORD = T.StructType([T.StructField(c, T.StringType()) for c in ROAD_FIELDS])

BUS_RECORD = T.StructType(
    [
        T.StructField(c, T.LongType() if c == "timeToStation" else T.StringType())
        for c in BUS_FIELDS
    ]
)

SILVER = T.StructType(
    list(ROAD_RECORD.fields) + [T.StructField("extracted_at", T.TimestampNTZType())]
)

GOLD = T.StructType(
    [
        T.StructField("report_date", T.DateType()),
        T.StructField("category", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("total_disruptions", T.IntegerType()),
        T.StructField("avg_duration_hours", T.DoubleType()),
        T.StructField("last_updated", T.TimestampNTZType()),
    ]
)

GEOM = T.StructType(
    [
        T.StructField("lon", T.DoubleType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("srid", T.IntegerType()),
    ]
)

FACT = T.StructType(
    [
        T.StructField("surrogate_key", T.LongType()),
        T.StructField("disruption_id", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("severity_level", T.StringType()),
        T.StructField("severity_score", T.IntegerType()),
        T.StructField("location_name", T.StringType()),
        T.StructField("corridor_name", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("latitude", T.DecimalType(9, 6)),
        T.StructField("longitude", T.DecimalType(9, 6)),
        T.StructField("geom", GEOM),
        T.StructField("start_at", T.TimestampType()),
        T.StructField("end_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
        T.StructField("inserted_at", T.TimestampType()),
        T.StructField("is_active", T.BooleanType()),
    ]
)

FACT_COLUMNS = [f.name for f in FACT.fields]
SILVER_COLUMNS = [f.name for f in SILVER.fields]
GOLD_COLUMNS = [f.name for f in GOLD.fields]
