"""Load policies for a keyed table: full upsert, partial upsert, aggregate merge.

All are an anti-join plus union on the key.  The batch (one snapshot) is
usually far smaller than the target; when adaptive execution finds it small
enough to broadcast, the target is not shuffled.  A partial upsert first cuts
the target to the batch's keys.  Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions.times import wall_clock_literal
from feedyard.schemas import ROAD_DESCRIPTIVE_FIELDS


def _stamp(now) -> Column:
    """A load time given as a Column, a naive datetime or text."""
    return wall_clock_literal(now)


def upsert_full(target: DataFrame, batch: DataFrame, now, keys=("id",), stamp: str = "extracted_at") -> DataFrame:
    """New keys are inserted; known keys take every batch column, nulls included."""
    keys = list(keys)
    cols = target.columns
    incoming = batch.withColumn(stamp, _stamp(now))
    kept = target.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*cols))


def upsert_partial(
    target: DataFrame,
    batch: DataFrame,
    now,
    keys=("id",),
    update_cols=ROAD_DESCRIPTIVE_FIELDS,
    stamp: str = "extracted_at",
) -> DataFrame:
    """New keys are inserted whole; known keys take only ``update_cols`` and the stamp.

    Other columns keep the target's values, so times and position stay as
    first loaded.  An incoming null still overwrites an updated column.
    """
    keys = list(keys)
    cols = target.columns
    frozen = [c for c in cols if c not in keys and c not in update_cols and c != stamp]
    now_col = _stamp(now)
    touched = target.join(batch.select(*keys), keys, "left_semi")
    old = touched.select(*keys, *[F.col(c).alias(f"_old_{c}") for c in frozen], F.lit(True).alias("_known"))
    j = batch.join(old, keys, "left")
    incoming = j.select(
        *keys,
        *[F.col(c) for c in update_cols],
        *[F.when(F.col("_known"), F.col(f"_old_{c}")).otherwise(F.col(c)).alias(c) for c in frozen],
        now_col.alias(stamp),
    )
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*cols))


def upsert_aggregate(gold: DataFrame, stats: DataFrame, now, keys=("report_date", "category", "severity")) -> DataFrame:
    """Recomputed groups replace or add their rows with ``last_updated = now``;
    groups no longer produced stay as they were."""
    return upsert_full(gold, stats, now, keys=keys, stamp="last_updated")
