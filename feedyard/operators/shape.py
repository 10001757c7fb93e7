"""Shaping records of unknown or drifting schema into a declared one.

Feeds add, drop and nest keys over time.  These operators turn whatever was
read into the declared columns with single projections, so they cost no
shuffle and Catalyst prunes what is not needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def flatten_columns(df: DataFrame, sep: str = ".") -> DataFrame:
    """Nested struct fields become top-level columns named ``a.b``; lists stay whole.

    The row count is unchanged.
    """
    cols = []

    def walk(dtype: T.DataType, path: list[str]) -> None:
        if isinstance(dtype, T.StructType) and dtype.fields:
            for f in dtype.fields:
                walk(f.dataType, path + [f.name])
        else:
            ref = F.col(".".join(_quote(p) for p in path))
            cols.append(ref.alias(sep.join(path)))

    for f in df.schema.fields:
        walk(f.dataType, [f.name])
    return df.select(*cols)


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the declared columns in declared order; missing ones are null, extras dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(_quote(f.name)).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def select_present(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """The wanted columns that exist, in the input's order, without padding."""
    wanted = set(names)
    return df.select(*[F.col(_quote(c)) for c in df.columns if c in wanted])


def nested_to_json(df: DataFrame, name: str) -> DataFrame:
    """Serialise a list or struct column to JSON text; strings and nulls pass through."""
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
        return df.withColumn(name, F.to_json(F.col(_quote(name))))
    return df


def fan_out(batch: DataFrame, targets: Iterable[Callable[[DataFrame], object]]) -> list:
    """Deliver one batch to several targets (for example two load policies).

    The batch is kept in memory and on disk while the targets run, so it is
    computed once; each target may fail on its own after the others ran.
    """
    kept = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return [target(kept) for target in targets]
    finally:
        kept.unpersist()
