"""Planned-duration forecast for road disruptions.

A Spark ML pipeline predicts a disruption's planned duration from its
category, severity, corridor, area and start month.  Training examples are
the latest known version of every disruption: the newest sighting in the
landed history, else its current-state row.  Only rows with valid start and
end and a positive duration train the model; the target is
``log1p(hours)`` because durations span minutes to years.  A fixed,
hash-derived fifth of the ids is held out to measure accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions import area_of, corridor_of, wall_clock
from feedyard.functions.times import MICROS_PER_HOUR, duration_micros
from feedyard.operators.fold import fold_full
from feedyard.plans.loads import stamped
from feedyard.schemas import SILVER_COLUMNS
from feedyard.session import read_table, reliable_checkpoint

FEATURES = ["category", "severity", "corridor", "area", "start_month"]
HOLDOUT_SHARE = 0.2
#: Columns that the features' values are hashed to, so any number of corridors and areas fits.
HASHED = 1024


def examples(silver: DataFrame, records: DataFrame) -> DataFrame:
    """Latest version per id (history first, then current state) with features and label."""
    latest = fold_full(stamped(records.where(F.col("id").isNotNull())), ["snapshot_ts", "source_file"], "snapshot_ts")
    rest = silver.join(latest.select("id"), "id", "left_anti")
    rows = latest.select(*SILVER_COLUMNS).unionByName(rest.select(*SILVER_COLUMNS))
    s, e = wall_clock("startDateTime"), wall_clock("endDateTime")
    hours = duration_micros(s, e) / F.lit(float(MICROS_PER_HOUR))
    u = F.abs(F.xxhash64("id").cast("double")) / F.lit(float(2**63))
    return rows.select(
        "id",
        F.coalesce(F.col("category"), F.lit("(none)")).alias("category"),
        F.coalesce(F.col("severity"), F.lit("(none)")).alias("severity"),
        F.coalesce(corridor_of("location"), F.lit("(none)")).alias("corridor"),
        F.coalesce(area_of("location"), F.lit("(none)")).alias("area"),
        F.coalesce(F.month(s).cast("string"), F.lit("(none)")).alias("start_month"),
        F.when(hours > 0, hours).alias("actual_hours"),
        F.when(u < HOLDOUT_SHARE, "holdout").otherwise("train").alias("split"),
    )


def fit(silver: DataFrame, records: DataFrame):
    """Fit the pipeline on the training examples; returns ``(model, examples)``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import FeatureHasher
    from pyspark.ml.regression import LinearRegression

    ex = reliable_checkpoint(examples(silver, records))
    pipe = Pipeline(
        stages=[
            FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=HASHED),
            # Not standardised, so that the penalty draws values with few examples towards the mean.
            LinearRegression(featuresCol="features", labelCol="label", regParam=0.02, standardization=False),
        ]
    )
    train = ex.where((F.col("split") == "train") & F.col("actual_hours").isNotNull()).withColumn(
        "label", F.log1p("actual_hours")
    )
    return pipe.fit(train), ex


def holdout_errors(silver: DataFrame, records: DataFrame) -> dict[str, float]:
    """Mean squared error in log hours on held-out ids: the model and the training mean."""
    model, ex = fit(silver, records)
    mean = ex.where((F.col("split") == "train") & F.col("actual_hours").isNotNull()).agg(
        F.avg(F.log1p("actual_hours"))
    ).first()[0]
    hold = model.transform(ex.where((F.col("split") == "holdout") & F.col("actual_hours").isNotNull()))
    y = F.log1p("actual_hours")
    row = hold.agg(
        F.avg(F.pow(y - F.col("prediction"), 2)).alias("model"),
        F.avg(F.pow(y - F.lit(mean), 2)).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return {"model": row["model"], "mean": row["mean"], "n": row["n"]}


def duration_forecast(silver: DataFrame, records: DataFrame) -> DataFrame:
    """Predicted hours for every current disruption, with the actual value where known."""
    model, ex = fit(silver, records)
    current = ex.join(silver.select("id"), "id", "left_semi")
    scored = model.transform(current)
    return scored.select(
        "id",
        *FEATURES,
        "actual_hours",
        F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_hours"),
        F.when(F.col("actual_hours").isNull(), "unlabelled").otherwise(F.col("split")).alias("split"),
    )


def run_duration_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duration_forecast(
        read_table(spark, tables_dir, "disruptions_current"), read_table(spark, tables_dir, "road_records")
    )
