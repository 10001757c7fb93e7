"""The duration forecast beats the training mean on held-out disruptions."""

from feedyard.plans import forecast


def test_forecast_covers_every_current_disruption(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/disruptions_current.parquet")
    out = forecast.run_duration_forecast(spark, sf001)
    assert out.count() == silver.count()
    assert out.where("predicted_hours IS NULL").count() == 0


def test_forecast_beats_mean_on_holdout(spark, sf001):
    silver = spark.read.parquet(f"{sf001}/disruptions_current.parquet")
    records = spark.read.parquet(f"{sf001}/road_records.parquet")
    err = forecast.holdout_errors(silver, records)
    assert err["n"] > 50
    assert err["model"] < err["mean"]
