"""Streaming landing of bus arrival files.

Bus files land as CSV (with header) and in a typed Parquet table partitioned
by poll date.  Both use Spark's file sinks, whose metadata logs commit each
micro-batch exactly once; readers of the sink folders see committed files
only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.schemas import BUS_FIELDS, BUS_RECORD
from feedyard.sources.files import CSV_WRITE
from feedyard.streaming.landing import landed_stream, run_available


def bus_stream_landing(
    spark: SparkSession,
    landing: str,
    out: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Land arriving bus files into ``<out>/csv`` and ``<out>/table``; return the table."""
    stream = landed_stream(spark, landing, BUS_RECORD, files_per_batch).select(
        "source_file", "snapshot_ts", *BUS_FIELDS
    )
    typed = stream.withColumn("poll_date", F.to_date("snapshot_ts"))
    run_available(
        typed.writeStream.format("parquet").partitionBy("poll_date").option("path", f"{out}/table"),
        f"{out}/checkpoint/table",
    )
    run_available(
        stream.writeStream.format("csv").options(**CSV_WRITE).option("path", f"{out}/csv"),
        f"{out}/checkpoint/csv",
    )
    return spark.read.parquet(f"{out}/table").drop("poll_date")


def read_landed_csv(spark: SparkSession, out: str) -> DataFrame:
    """The committed CSV files of the landing, read back with their types."""
    from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

    from feedyard.sources.files import CSV_READ

    schema = StructType(
        [StructField("source_file", StringType()), StructField("snapshot_ts", TimestampNTZType())] + list(BUS_RECORD.fields)
    )
    return spark.read.schema(schema).options(**CSV_READ).csv(f"{out}/csv")
