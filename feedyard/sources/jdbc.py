"""Bulk load into a relational database with the target's key and limits.

The load is all or nothing without funnelling the data through one task:
executors write the batch in parallel into a staging table, then one
transaction on the driver's connection replaces the target's contents from
the staging table.  The database enforces the target's primary key and
``varchar`` limits during that statement; a violation rolls the transaction
back and the previous contents stay.  The batch is also checked in Spark
first, so a bad batch fails before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.functions import text_length

# Target DDL of the current-state table in a relational database.
SILVER_DDL = (
    "id VARCHAR(100) PRIMARY KEY, category VARCHAR(100), severity VARCHAR(100), location TEXT, "
    "comments TEXT, startDateTime TEXT, endDateTime TEXT, lastModDateTime TEXT, point TEXT, "
    "extracted_at TIMESTAMP"
)


def check_batch(df: DataFrame, key: str, limits: dict[str, int]) -> None:
    """Raise when the key is null or repeated or a text exceeds its limit."""
    bad_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNull() | (F.col("n") > 1))
    if not bad_key.isEmpty():
        raise ValueError(f"null or repeated {key}")
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(text_length(c) > n, F.lit(False))
    if not df.where(cond).isEmpty():
        raise ValueError("a value exceeds its length limit")


def spark_type(column: str) -> str:
    """A column of the target's definition as Spark's type parser takes it for the staging table."""
    return column.strip().split(" PRIMARY KEY")[0].replace(" TEXT", " STRING")


def replace_table(df: DataFrame, url: str, table: str, ddl: str, properties: dict[str, str],
                  key: str = "id", limits: dict[str, int] | None = None) -> None:
    """Replace the contents of ``table`` with ``df`` in one transaction."""
    spark = df.sparkSession
    check_batch(df, key, limits or {})
    staging = f"{table}_staging"
    (
        df.write.mode("overwrite")
        .option("createTableColumnTypes", ", ".join(
            spark_type(p) for p in ddl.split(",")
        ))
        .jdbc(url, staging, properties=properties)
    )
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        meta = conn.getMetaData()
        exists = meta.getTables(None, None, table.upper(), None).next() or meta.getTables(None, None, table, None).next()
        if not exists:
            stmt.executeUpdate(f"CREATE TABLE {table} ({ddl})")
        stmt.executeUpdate(f"DELETE FROM {table}")
        stmt.executeUpdate(f"INSERT INTO {table} SELECT * FROM {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
