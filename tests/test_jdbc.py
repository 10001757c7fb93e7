"""Column types of the bulk load, as Spark's parser reads them; no database is started."""

from pyspark.sql.types import StructType

from feedyard.sources.jdbc import SILVER_DDL, spark_type


def test_staging_types_parse(spark):
    parsed = StructType.fromDDL(", ".join(spark_type(c) for c in SILVER_DDL.split(",")))
    assert parsed.fieldNames()[0] == "id"
