"""Raw API responses to records.

A response row carries the HTTP status and the body exactly as received.
Bodies are parsed into Spark's VARIANT type with ``try_parse_json``, which is
strict: truncated text, trailing junk and error objects are told apart from
arrays.  Objects may repeat a key; the last value counts.  A body beyond the
size that VARIANT can hold stops the job instead of passing for invalid.  Field text is read with ``from_json`` against a declared
schema of string fields, which unescapes strings and keeps nested lists and
objects as their JSON text in the order received, numbers written as sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedyard.session import spread

ROAD_ENDPOINT = "road/disruption"
#: Bytes of the largest VARIANT value.
VARIANT_BYTES = 128 << 20
REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

#: Stands on both sides of a number while JSON text is taken apart (a character of the private use area).
_MARK = "\ue000"
#: What comes before the next number with a fraction or exponent, strings taken whole, and that number.
_NEXT_FRACTION = r'(?s)\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?+[0-9]++(?![.eE]))*+)(-?+[0-9]++[.eE][-+.0-9eE]*+)'


def feed_of(endpoint) -> Column:
    """``road``, ``bus`` or null for an endpoint path."""
    e = F.col(endpoint) if isinstance(endpoint, str) else endpoint
    return F.when(e == ROAD_ENDPOINT, "road").when(e.startswith("line/") & e.endswith("/arrivals"), "bus")


def _parsed(responses: DataFrame, body: Column) -> DataFrame:
    """Add ``doc``, the parsed ``body``, with repeated keys allowed whatever the session says."""
    conf = responses.sparkSession.conf
    before = conf.get(REPEATED_KEYS)
    conf.set(REPEATED_KEYS, "true")  # read when the expression is resolved, here and now
    try:
        return responses.withColumn("doc", F.try_parse_json(body))
    finally:
        conf.set(REPEATED_KEYS, before)


def with_document(responses: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body, null unless a 200 response with valid JSON)
    and ``elements`` (its array of elements, null unless it is an array)."""
    ok = (F.col("http_status") == 200) & F.col("body").isNotNull()
    too_large = ok & F.col("doc").isNull() & (F.octet_length("body") >= VARIANT_BYTES)
    doc = F.when(too_large, F.raise_error(F.lit("a response body is too large to parse"))).otherwise(F.col("doc"))
    return _parsed(spread(responses), F.when(ok, F.col("body"))).withColumn("doc", doc).withColumn(
        "elements", F.try_variant_get(F.col("doc"), "$", "array<variant>")
    )


def _numbers_marked(json) -> Column:
    """JSON text with its fractions as marked strings, since ``from_json`` would write 0.0005 as 5.0E-4."""
    return F.regexp_replace(json, _NEXT_FRACTION, f'$1"{_MARK}$2{_MARK}"')


def _as_sent(text) -> Column:
    """Text taken out of marked JSON, with its numbers as they were."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.contains(_MARK), F.regexp_replace(c, f'"?{_MARK}([-+.0-9eE]+){_MARK}"?', "$1")).otherwise(c)


def variant_kind(v) -> Column:
    """JSON kind of a variant value: string, number, boolean, null, list or object."""
    t = F.schema_of_variant(F.col(v) if isinstance(v, str) else v)
    return (
        F.when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("ARRAY"), "list")
        .when(t.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def records(
    responses: DataFrame, fields: list[str], types: dict[str, str] | None = None, only_objects: bool = False, text: str | None = None
) -> DataFrame:
    """One row per array element that is an object, for usable responses.

    With ``only_objects``, responses that hold an element of another kind give no rows.

    Columns: ``response_id``, ``requested_at``, ``endpoint``, ``record_no``
    (position in the array from 1) and the requested top-level fields
    (string unless ``types`` says otherwise).  Other keys are dropped; a
    missing key or JSON null gives null.  ``text`` names a column for the
    record's JSON as sent.
    """
    types = types or {}
    schema = ", ".join(f"`{f}`: {types.get(f, 'string')}" for f in fields)
    d = with_document(responses).where(F.col("elements").isNotNull())
    texts = F.from_json(_numbers_marked("body"), "array<string>")
    is_object = lambda x: F.try_variant_get(x, "$", "map<string,variant>").isNotNull()
    is_obj = F.transform(F.col("elements"), is_object)
    if only_objects:
        d = d.where(F.forall("elements", is_object))
    z = d.select(
        "response_id",
        "requested_at",
        "endpoint",
        F.posexplode(F.arrays_zip(is_obj.alias("obj"), texts.alias("text"))).alias("pos", "e"),
    ).where(F.col("e.obj"))
    parsed = F.from_json(F.col("e.text"), f"struct<{schema}>")
    return z.select(
        "response_id",
        "requested_at",
        "endpoint",
        (F.col("pos") + 1).cast("int").alias("record_no"),
        parsed.alias("r"),
        *([_as_sent("e.text").alias(text)] if text else []),
    ).select(
        "response_id", "requested_at", "endpoint", "record_no",
        *[(F.col(f"r.`{f}`") if f in types else _as_sent(f"r.`{f}`")).alias(f) for f in fields],
        *([text] if text else []),
    )


def line_records(lines: DataFrame, line: str, fields: list[str]) -> DataFrame:
    """Add the top-level ``fields`` of each line of JSON as text, and ``is_record``, false unless the line is an object."""
    schema = ", ".join(f"`{f}`: string" for f in fields)
    is_object = F.try_variant_get("doc", "$", "map<string,variant>").isNotNull()
    parsed = _parsed(lines, F.col(line)).withColumns({"is_record": is_object, "r": F.from_json(_numbers_marked(line), f"struct<{schema}>")})
    return parsed.select(*lines.columns, "is_record", *[F.when(F.col("is_record"), _as_sent(f"r.`{f}`")).alias(f) for f in fields])


def object_records(responses: DataFrame) -> DataFrame:
    """Object elements of usable responses as variants: (response_id, requested_at, endpoint, record_no, value)."""
    d = with_document(responses).where(F.col("elements").isNotNull())
    e = d.select("response_id", "requested_at", "endpoint", F.posexplode("elements").alias("pos", "value"))
    return e.where(F.try_variant_get(F.col("value"), "$", "map<string,variant>").isNotNull()).select(
        "response_id", "requested_at", "endpoint", (F.col("pos") + 1).cast("int").alias("record_no"), "value"
    )


def nesting(value) -> Column:
    """How deep the objects of a variant value are nested; an object without others counts 1.

    Read off its type, so lists of objects count too.  Key names that could be
    taken for a type stand in back-quotes and are removed first.
    """
    plain = F.regexp_replace(F.schema_of_variant(value), "`(?:[^`]|``)*+`", "")
    marks = F.regexp_extract_all(plain, F.lit("(OBJECT|ARRAY)?[<>]"), F.lit(0))
    start = F.struct(F.lit(0).alias("now"), F.lit(0).alias("most"))

    def step(seen: Column, mark: Column) -> Column:
        now = seen["now"] + F.when(mark == ">", -1).otherwise(1)
        return F.struct(now.alias("now"), F.greatest(seen["most"], now).alias("most"))

    return F.aggregate(marks, start, step, lambda seen: seen["most"])


def _members(value: Column, path: Column | None = None) -> Column:
    """The members of an object as an array of ``path, v``; null for other values."""
    named = lambda key: key if path is None else F.concat_ws(".", path, key)
    entries = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    return F.transform(entries, lambda m: F.struct(named(m["key"]).alias("path"), m["value"].alias("v")))


def _opened(entry: Column) -> Column:
    """The members of an entry, or the entry itself if it has none."""
    below = _members(entry["v"], entry["path"])
    return F.when(F.size(below) > 0, below).otherwise(F.array(entry))


def with_leaves(objects: DataFrame) -> DataFrame:
    """Replace ``value`` by ``leaves``, an array of ``path, kind, text_value`` for each record.

    Leaves are strings, numbers, booleans, nulls, lists (not entered) and
    empty objects; paths join keys with '.'.  ``objects`` should be stored
    rows: their greatest nesting is found first, then one pass over them opens
    all levels.
    """
    types = objects.groupBy(F.schema_of_variant("value")).agg(F.first("value").alias("value"))
    depth = types.agg(F.max(nesting(F.col("value")))).first()[0] or 1
    found = objects.withColumn("leaves", _members(F.col("value"))).drop("value")
    for _ in range(depth - 1):
        found = found.withColumn("leaves", F.flatten(F.transform("leaves", _opened)))
    text = lambda v: F.when(variant_kind(v) == "string", F.try_variant_get(v, "$", "string"))
    shown = lambda e: F.struct(e["path"].alias("path"), variant_kind(e["v"]).alias("kind"), text(e["v"]).alias("text_value"))
    return found.withColumn("leaves", F.transform("leaves", shown))


def leaves(objects: DataFrame, keys: list[str]) -> DataFrame:
    """One row per leaf of each record: (keys..., path, kind, text_value)."""
    return with_leaves(objects.select(*keys, "value")).select(*keys, F.inline("leaves"))


def repeated_ids(elements: Column) -> Column:
    """Within one array: distinct ids occurring in more than one element, plus one
    when more than one element has no id (or a null id).

    Computed inside the row by sorting the ids, so no shuffle is needed.
    """
    ids = F.transform(elements, lambda x: F.try_variant_get(x, "$.id", "string"))
    present = F.array_sort(F.filter(ids, lambda x: x.isNotNull()))
    same = F.zip_with(present, F.slice(present, 2, F.greatest(F.size(present), F.lit(1))), lambda x, y: F.when(x == y, x))
    repeats = F.array_compact(same)
    missing = F.size(F.filter(ids, lambda x: x.isNull()))
    return (F.size(F.array_distinct(repeats)) + F.when(missing > 1, 1).otherwise(0)).cast("int")


def health(responses: DataFrame) -> DataFrame:
    """Classify each response: failed, invalid, not_array, empty or ok."""
    d = with_document(responses)
    outcome = (
        F.when((F.col("http_status") != 200) | F.col("body").isNull(), "failed")
        .when(F.col("doc").isNull(), "invalid")
        .when(F.col("elements").isNull(), "not_array")
        .when(F.size("elements") == 0, "empty")
        .otherwise("ok")
    )
    return d.withColumn("outcome", outcome).select(
        "response_id",
        "endpoint",
        "requested_at",
        "http_status",
        "outcome",
        F.when(F.col("outcome").isin("ok", "empty"), F.size("elements")).cast("int").alias("records"),
        F.octet_length("body").cast("bigint").alias("bytes"),
        "elements",
    )
