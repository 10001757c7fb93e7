"""Session helpers: where tables live and where a run may write.

Jobs never pick a machine-local folder on a cluster.  Work that must be
written (new table versions, landed files, reports) goes below the shared
folder named by ``spark.checkpoint.dir``.  Only a local-mode session without
that setting falls back to a fresh temporary folder, which is what tests and
laptops need.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def table_path(tables_dir: str, name: str) -> str:
    """Path of a Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table; projections and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="feedyard-")
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/feedyard/{job}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least the cluster's parallelism before heavy per-row work.

    A table stored as a few large row groups scans as a few tasks; when rows
    carry expensive work (parsing whole JSON bodies) a round-robin
    repartition lets every core take part.  Inputs that already scan as
    enough partitions are returned unchanged, so at scale this costs nothing.
    """
    n = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n) if df.rdd.getNumPartitions() < n else df


@contextmanager
def many_folders(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark lists folders in a few tasks per core.

    It otherwise starts up to 10,000 tasks, one for each folder, and where a
    folder holds one small file the start takes far longer than the look into it.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared folder, cutting lineage for later steps.

    The SparkContext's checkpoint folder is taken from ``spark.checkpoint.dir``
    when it has none yet.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/checkpoints")
    # Checkpointing computes its input once for the action and once more to
    # write it; keeping the rows for that moment avoids the second pass.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return cached.checkpoint()
    finally:
        cached.unpersist()


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written as Parquet into a new folder of ``job`` and read back.

    Cuts lineage like a checkpoint but takes far less disk; for large tables
    that later steps read more than once.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
