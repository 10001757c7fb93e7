"""Shaping operators and the CSV round trip on invented odd text."""

import string
from hypothesis import strategies as st
from pyspark.sql import types as T

from feedyard.operators import shape


def test_flatten_conform_and_select(spark):
    df = spark.createDataFrame(
        [(1, ("Partial", (True,)), [1, 2], "x")],
        "id int, closure struct<type:string, signed:struct<diversion:boolean>>, streets array<int>, extra string",
    )
    flat = shape.flatten_columns(df)
    assert flat.columns == ["id", "closure.type", "closure.signed.diversion", "streets", "extra"]
    assert flat.count() == 1
    conformed = shape.conform_columns(flat, T.StructType([T.StructField("id", T.StringType()), T.StructField("missing", T.LongType())]))
    assert conformed.columns == ["id", "missing"] and conformed.first()["missing"] is None
    assert shape.select_present(flat, ["extra", "id", "nope"]).columns == ["id", "extra"]
    js = shape.nested_to_json(flat, "streets")
    assert js.first()["streets"] == "[1,2]"
    assert shape.nested_to_json(flat, "extra").first()["extra"] == "x"


def test_fan_out_delivers_the_same_batch(spark):
    df = spark.range(5)
    counts = shape.fan_out(df, [lambda d: d.count(), lambda d: d.where("id > 1").count()])
    assert counts == [5, 3]


# Invented text with delimiters, quotes, line breaks, edge blanks and non-ASCII letters.
TEXT = st.one_of(
    st.none(),
    st.text(alphabet=string.ascii_letters + ' ,"\n\r\t;éß日', max_size=12).filter(lambda s: s != ""),
)
