"""Laws of the load policies on random invented snapshot histories."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from feedyard.operators import merge
from feedyard.plans import loads
from feedyard.schemas import ROAD_FIELDS, SILVER
from tests.compare import rows_of_spark

# Invented values: a few ids and short texts, nulls included.
VALUE = st.one_of(st.none(), st.sampled_from(["a", "b", "c ", "Works"]))
RECORD = st.tuples(st.sampled_from(["X1", "X2", "X3", "X4"]), *[VALUE] * 8)
SNAPSHOT = st.lists(RECORD, min_size=0, max_size=4, unique_by=lambda r: r[0])


def _frame(spark, rows, name=None):
    schema = ("source_file string, " if name else "") + ", ".join(f"{c} string" for c in ROAD_FIELDS)
    return spark.createDataFrame([((name,) if name else ()) + r for r in rows], schema)


@settings(max_examples=4, deadline=None)
@given(st.lists(SNAPSHOT, min_size=1, max_size=3))
def test_fold_equals_loading_one_by_one_and_reloading_changes_nothing(spark, history):
    full = partial = spark.createDataFrame([], SILVER)
    files = []
    for k, snap in enumerate(history):
        name = f"landing/road/x_2030010{k + 1}_000000.jsonl"
        files.append(_frame(spark, snap, name))
        stamp = dt.datetime(2030, 1, k + 1)
        batch = _frame(spark, snap)
        full = merge.upsert_full(full, batch, stamp)
        partial = merge.upsert_partial(partial, batch, stamp)
        if k == len(history) - 1:
            assert rows_of_spark(merge.upsert_full(full, batch, stamp)) == rows_of_spark(full)
            assert rows_of_spark(merge.upsert_partial(partial, batch, stamp)) == rows_of_spark(partial)
    records = files[0]
    for f in files[1:]:
        records = records.unionByName(f)
    assert rows_of_spark(loads.fold_snapshots(records)) == rows_of_spark(full)
    assert rows_of_spark(loads.fold_snapshots(records, partial=True)) == rows_of_spark(partial)
