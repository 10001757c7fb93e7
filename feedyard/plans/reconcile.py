"""Reconciliation of API responses with the lines landed from them.

Within a response, equal records pair off with equal lines.  What stays alone
was lost, landed again or altered on the way: sent records without a line are
written out to be landed again, lines without a record go to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from feedyard.operators.shape import fan_out
from feedyard.schemas import BUS_FIELDS, ROAD_FIELDS
from feedyard.session import read_table, run_dir
from feedyard.sources import payloads

FIELDS = [*ROAD_FIELDS, *BUS_FIELDS]


def record_digest(endpoint: Column) -> Column:
    """Digest of the fields that count for the endpoint's feed; a missing field equals a null one."""
    road = [F.replace("point", F.lit(" "), F.lit("")).alias(f) if f == "point" else F.col(f) for f in ROAD_FIELDS]
    text = F.when(endpoint == payloads.ROAD_ENDPOINT, F.to_json(F.struct(*road))).otherwise(F.to_json(F.struct(*BUS_FIELDS)))
    return F.sha2(text, 256)


def unpaired(responses: DataFrame, lines: DataFrame) -> DataFrame:
    """Sent records and landed lines, equal ones as one row with their number ``n`` and how many are ``alone``.

    ``source_file`` is null for sent records.  Of equal lines, those that
    landed first find a partner.  Rows are counted before they meet, so many
    copies of one record make few rows.
    """
    sent = payloads.records(responses, FIELDS, text="line").select(
        "response_id", record_digest(F.col("endpoint")).alias("digest"), "line", F.lit(True).alias("sent"),
        F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp_ntz").alias("landed_at"),
    )
    read = payloads.line_records(lines.select("response_id", "source_file", "landed_at", "line"), "line", FIELDS)
    known = read.join(responses.select("response_id", "endpoint"), "response_id", "left")
    # A line that is no record gets a digest that no record has.
    digest = F.when(F.col("is_record"), record_digest(F.col("endpoint"))).otherwise(F.concat(F.lit("!"), F.sha2(F.coalesce("line", F.lit("")), 256)))
    landed = known.select("response_id", digest.alias("digest"), "line", F.lit(False).alias("sent"), "source_file", "landed_at")
    rows = sent.unionByName(landed)
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    equal = Window.partitionBy("response_id", "digest")
    on_side = Window.partitionBy("response_id", "digest", "sent").orderBy("landed_at", "source_file", "line")
    in_all = F.sum("n").over(equal)
    sent_in_all = F.sum(F.when(F.col("sent"), F.col("n")).otherwise(0)).over(equal)
    beyond = F.sum("n").over(on_side.rowsBetween(Window.unboundedPreceding, 0)) - F.least("_sent", F.col("_all") - F.col("_sent"))
    totals = counted.withColumns({"_all": in_all, "_sent": sent_in_all})
    return totals.withColumn("alone", F.greatest(F.lit(0), F.least("n", beyond))).drop("_all", "_sent")


def _report(pairs: DataFrame, responses: DataFrame) -> DataFrame:
    def total(value: str, sent: bool) -> Column:
        return F.sum(F.when(F.col("sent") == sent, F.col(value)).otherwise(0))

    sums = pairs.groupBy("response_id").agg(
        total("n", True).alias("sent"), total("n", False).alias("landed"),
        total("alone", True).alias("missing"), total("alone", False).alias("surplus"),
        F.count_distinct("source_file").alias("files"),
    )
    numbers = ["sent", "landed", "missing", "surplus", "files"]
    joined = responses.select("response_id", "endpoint").join(sums, "response_id", "full")
    return joined.select("response_id", "endpoint", *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers])


def landing_reconciliation(responses: DataFrame, lines: DataFrame, out: str) -> DataFrame:
    """One row per response, with the numbers of records sent, landed, missing and surplus.

    Below ``out``, ``missing`` holds each lost record as sent, with its
    response's endpoint and poll time; ``surplus`` holds the lines to take out
    of each file, equal ones once with their number ``copies``.
    """
    polls = responses.select("response_id", "endpoint", "requested_at")
    each = F.explode(F.sequence(F.lit(1).cast("long"), "alone"))
    fan_out(
        unpaired(responses, lines),
        [
            lambda p: p.where("sent and alone > 0").select("response_id", "line", each.alias("_copy")).drop("_copy")
            .join(polls, "response_id").write.mode("overwrite").parquet(f"{out}/missing"),
            lambda p: p.where("not sent and alone > 0").select("response_id", "source_file", "landed_at", "line", F.col("alone").alias("copies"))
            .write.mode("overwrite").parquet(f"{out}/surplus"),
            lambda p: _report(p, responses).write.mode("overwrite").parquet(f"{out}/report"),
        ],
    )
    return responses.sparkSession.read.parquet(f"{out}/report")


def run_landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses, lines = (read_table(spark, tables_dir, t) for t in ("feed_responses", "landed_lines"))
    return landing_reconciliation(responses, lines, run_dir(spark, "landing_reconciliation"))


def _values(fields: list[str]) -> str:
    text = "CASE json_type(e, '$.{f}') WHEN 'VARCHAR' THEN json_extract_string(e, '$.{f}') WHEN 'NULL' THEN NULL ELSE CAST(json_extract(e, '$.{f}') AS VARCHAR) END"
    each = [text.format(f=f) for f in fields]
    return "[" + ", ".join(f"replace({v}, ' ', '')" if f == "point" else v for f, v in zip(fields, each)) + "]"


_KEY = f"CASE WHEN endpoint = 'road/disruption' THEN {_values(ROAD_FIELDS)} ELSE {_values(BUS_FIELDS)} END AS k"
LANDING_RECONCILIATION_SQL = f"""
WITH b AS (SELECT response_id, endpoint, body FROM feed_responses WHERE http_status = 200 AND json_valid(body)),
s AS (SELECT response_id, {_KEY} FROM (SELECT response_id, endpoint, unnest(json_extract(body, '$[*]')) AS e FROM b WHERE json_type(body) = 'ARRAY')
      WHERE json_type(e) = 'OBJECT'),
l AS (SELECT response_id, {_KEY} FROM (SELECT response_id, endpoint, line AS e FROM landed_lines LEFT JOIN feed_responses USING (response_id) WHERE json_valid(line))
      WHERE json_type(e) = 'OBJECT'),
m AS (SELECT response_id, count(*) AS missing FROM (FROM s EXCEPT ALL FROM l) GROUP BY 1),
n AS (SELECT response_id, count(*) AS sent FROM s GROUP BY 1),
f AS (SELECT response_id, count(*) AS landed, count(DISTINCT source_file) AS files FROM landed_lines GROUP BY 1)
SELECT response_id, endpoint, coalesce(sent, 0), coalesce(landed, 0), coalesce(missing, 0),
       coalesce(landed, 0) - coalesce(sent, 0) + coalesce(missing, 0), coalesce(files, 0)
FROM (SELECT response_id, endpoint FROM feed_responses) FULL JOIN f USING (response_id) LEFT JOIN n USING (response_id) LEFT JOIN m USING (response_id)
"""
