"""Feed time text to Spark times.

A feed time is valid when it is ``yyyy-MM-ddTHH:mm:ss``, optionally with a
fraction of a second, then ``Z`` or ``+hh:mm``/``-hh:mm``, on a real calendar
date.  Analysis uses the wall clock as written (zone ignored, as
``timestamp_ntz``); the fact table keeps instants that honour the zone.
Nothing here depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedyard.functions._cols import as_col

# ISO-8601 date-time with seconds, optional fraction, then Z or a +hh:mm offset.
ISO_TIME = r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?)(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def wall_clock(text) -> Column:
    """The wall-clock time written in ``text``, or null unless it is valid."""
    return F.regexp_extract(as_col(text), ISO_TIME, 1).try_cast("timestamp_ntz")


def is_valid_time(text) -> Column:
    """True when ``text`` is a valid feed time (false for null)."""
    return F.coalesce(wall_clock(text).isNotNull(), F.lit(False))


def instant(text) -> Column:
    """The instant written in ``text`` (its zone honoured), or null unless valid."""
    c = as_col(text)
    return F.when(wall_clock(c).isNotNull(), c.try_cast("timestamp"))


def duration_micros(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end`` (both ``timestamp_ntz``).

    Subtracting two wall clocks gives a day-time interval that ignores the
    session zone (``timestampdiff`` would count a daylight-saving change);
    its fields are summed exactly as microseconds.
    """
    iv = as_col(end) - as_col(start)

    def part(unit: str) -> Column:
        return F.extract(F.lit(unit), iv)

    return (
        part("DAY").cast("bigint") * F.lit(MICROS_PER_DAY)
        + part("HOUR").cast("bigint") * F.lit(MICROS_PER_HOUR)
        + part("MINUTE").cast("bigint") * F.lit(MICROS_PER_MINUTE)
        + (part("SECOND") * F.lit(1_000_000)).cast("bigint")
    )


def duration_minutes(start, end) -> Column:
    """Fractional, signed minutes from ``start`` to ``end``."""
    return duration_micros(start, end) / F.lit(float(MICROS_PER_MINUTE))


def duration_hours(start, end) -> Column:
    """Fractional, signed hours from ``start`` to ``end``."""
    return duration_micros(start, end) / F.lit(float(MICROS_PER_HOUR))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(as_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def wall_clock_literal(value) -> Column:
    """A load time as a ``timestamp_ntz`` literal, independent of the session zone.

    Accepts a Column (returned as is), a naive ``datetime`` or ISO text.
    """
    if isinstance(value, Column):
        return value
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def instant_literal(value) -> Column:
    """An instant literal; naive datetimes are read as UTC."""
    if isinstance(value, Column):
        return value
    if hasattr(value, "tzinfo") and value.tzinfo is None:
        return F.lit(value.isoformat() + "Z").cast("timestamp")
    text = value.isoformat() if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp")
