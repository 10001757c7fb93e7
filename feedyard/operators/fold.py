"""Fold a history of snapshots into the table repeated upserts would leave.

Loading snapshots one by one in order with a full upsert leaves each id with
its latest sighting; with a partial upsert the descriptive columns come from
the latest sighting and the frozen ones from the first.  Both are a single
aggregation per id over structs led by the order columns (``max`` for the
latest, ``min`` for the first), so the whole history folds in one shuffle
with partial aggregation instead of one merge per snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.schemas import ROAD_DESCRIPTIVE_FIELDS, ROAD_FROZEN_FIELDS, ROAD_VALUE_FIELDS


def _lead(order: list[str], stamp_col: str) -> list[str]:
    return order if stamp_col in order else [*order, stamp_col]


def fold_full(history: DataFrame, order: list[str], stamp_col: str, key: str = "id") -> DataFrame:
    """Latest sighting per key; ``extracted_at`` is that sighting's ``stamp_col``."""
    latest = F.max(F.struct(*_lead(order, stamp_col), *ROAD_VALUE_FIELDS)).alias("l")
    g = history.groupBy(key).agg(latest)
    return g.select(key, *[F.col(f"l.{c}").alias(c) for c in ROAD_VALUE_FIELDS], F.col(f"l.{stamp_col}").alias("extracted_at"))


def fold_partial(history: DataFrame, order: list[str], stamp_col: str, key: str = "id") -> DataFrame:
    """Descriptive columns and stamp from the latest sighting, the rest from the first."""
    g = history.groupBy(key).agg(
        F.max(F.struct(*_lead(order, stamp_col), *ROAD_DESCRIPTIVE_FIELDS)).alias("l"),
        F.min(F.struct(*order, *ROAD_FROZEN_FIELDS)).alias("f"),
    )
    return g.select(
        key,
        *[F.col(f"l.{c}").alias(c) for c in ROAD_DESCRIPTIVE_FIELDS],
        *[F.col(f"f.{c}").alias(c) for c in ROAD_FROZEN_FIELDS],
        F.col(f"l.{stamp_col}").alias("extracted_at"),
    )
