"""Column expressions built only from Spark's built-in functions.

They stay inside whole-stage code generation; no Python runs per row.
"""
from feedyard.functions.stamps import snapshot_ts
from feedyard.functions.text import (
    area_of,
    corridor_of,
    postcodes_of,
    text_length,
)
from feedyard.functions.times import (
    duration_hours,
    duration_micros,
    duration_minutes,
    instant,
    is_valid_time,
    utc_date,
    wall_clock,
)

__all__ = [
    "area_of",
    "corridor_of",
    "duration_hours",
    "duration_micros",
    "duration_minutes",
    "instant",
    "is_valid_time",
    "postcodes_of",
    "snapshot_ts",
    "text_length",
    "utc_date",
    "wall_clock",
]
