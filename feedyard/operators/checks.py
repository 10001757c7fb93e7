"""Load checks of a snapshot batch: keys and text limits.

A snapshot is rejected whole when it holds a null id, an id twice, or an id,
category or severity over 100 characters (trailing blanks not counted).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.functions import text_length
from feedyard.schemas import SILVER_LIMITS


def too_long(limits: dict[str, int] = SILVER_LIMITS) -> Column:
    """True when any limited column is longer than allowed (nulls never are)."""
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(text_length(c) > n, F.lit(False))
    return cond


def key_violations(records: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """Null or repeated keys within each group of ``keys[:-1]``.

    The last key column is the checked key; the others name the batch (for
    example ``["source_file", "id"]``).  ``rows`` counts rows with that key,
    ``distinct_rows`` the different rows among them, nulls equal.  Keys are
    counted first; only rows of the keys reported are compared.
    """
    counts = records.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    faulty = counts.where(F.col(keys[-1]).isNull() | (F.col("rows") > 1)).withColumnsRenamed({k: f"_{k}" for k in keys})
    found = records.join(faulty, [records[k].eqNullSafe(faulty[f"_{k}"]) for k in keys])
    return found.groupBy(*keys, "rows").agg(F.count_distinct(F.struct(*value_cols)).alias("distinct_rows"))


def rejected_batches(records: DataFrame, batch: str, key: str = "id") -> DataFrame:
    """One row per batch that fails the load checks, with the reasons counted."""
    per_key = records.groupBy(batch, key).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(too_long().cast("int")).alias("long"),
    )
    per_batch = per_key.groupBy(batch).agg(
        F.sum(F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
        F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias(
            "dup_id_rows"
        ),
        F.sum("long").alias("long_keys"),
    )
    return per_batch.where(
        (F.col("null_ids") > 0) | (F.col("dup_id_rows") > 0) | (F.col("long_keys") > 0)
    )


def accepted_rows(records: DataFrame, batch: str, key: str = "id") -> DataFrame:
    """Rows of batches that pass the load checks."""
    bad = rejected_batches(records, batch, key).select(batch)
    return records.join(bad, batch, "left_anti")
