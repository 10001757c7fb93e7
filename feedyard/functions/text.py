"""Pieces of the ``location`` text and length rules.

A location reads ``[road code] STREET (postcodes) (area)``; the road code is
missing on some rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedyard.functions._cols import as_col

LEADING_CODE = r"^\[([^\]]*)\]"
LAST_GROUP = r"(?s)^.*\(([^()]*)\)[^()]*$"
SECOND_LAST_GROUP = r"(?s)^.*\(([^()]*)\)[^()]*\(([^()]*)\)[^()]*$"


def corridor_of(location) -> Column:
    """Text inside a leading ``[..]`` of the location, blanks trimmed; else null."""
    loc = as_col(location)
    return F.when(loc.rlike(LEADING_CODE), F.trim(F.regexp_extract(loc, LEADING_CODE, 1)))


def street_of(location) -> Column:
    """Text after a leading ``[..]`` up to the first parenthesis, blanks trimmed."""
    return F.trim(F.substring_index(F.regexp_replace(as_col(location), LEADING_CODE, ""), "(", 1))


def area_of(location) -> Column:
    """Text inside the last pair of parentheses, blanks trimmed; else null."""
    loc = as_col(location)
    return F.when(loc.rlike(LAST_GROUP), F.trim(F.regexp_extract(loc, LAST_GROUP, 1)))


def postcodes_of(location) -> Column:
    """Postcodes listed in the second-to-last parentheses, trimmed, empties dropped.

    Returns an empty array when the location has fewer than two groups.
    """
    loc = as_col(location)
    listed = F.when(
        loc.rlike(SECOND_LAST_GROUP),
        F.split(F.regexp_extract(loc, SECOND_LAST_GROUP, 1), ","),
    ).otherwise(F.array().cast("array<string>"))
    return F.filter(F.transform(listed, lambda x: F.trim(x)), lambda x: x != "")


def text_length(text) -> Column:
    """Characters after removing trailing blanks; leading and inner blanks count."""
    return F.char_length(F.rtrim(as_col(text)))
