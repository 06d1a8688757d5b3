"""The monthly forecast beats the flat historical mean on a held-out final year."""

from __future__ import annotations

from pyspark.sql import functions as F

from nilometer.operators import forecast, warehouse as wh


def test_monthly_forecast_beats_flat_mean(spark, sf001):
    silver = wh.silver_weather(spark.read.parquet(f"{sf001}/bronze_weather.parquet"),
                               "2025-04-01 00:00:00")
    silver = silver.where(F.col("temperature_2m_mean").between(-30, 60))
    train = silver.where(F.year("date") < 2023)
    test = (silver.where(F.year("date") == 2023)
            .groupBy("governorate", F.month("date").alias("m"))
            .agg(F.avg("temperature_2m_mean").alias("actual")))
    pred = (forecast.monthly_forecast(train, until_year=2023)
            .where(F.year("period_start") == 2023)
            .select("governorate", F.month("period_start").alias("m"),
                    "predicted_temperature"))
    flat = train.groupBy("governorate").agg(F.avg("temperature_2m_mean").alias("flat"))
    scored = test.join(pred, ["governorate", "m"]).join(flat, "governorate")
    errs = scored.agg(F.avg(F.abs(F.col("actual") - F.col("predicted_temperature"))).alias("f"),
                      F.avg(F.abs(F.col("actual") - F.col("flat"))).alias("n"),
                      F.count(F.lit(1)).alias("c")).first()
    assert errs["c"] > 20
    assert errs["f"] < errs["n"]


def test_hourly_forecast_has_next_hours(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    out = forecast.hourly_forecast(readings, hours=6)
    last = readings.groupBy("governorate").agg(F.max("timestamp").alias("t"))
    rows = out.join(last, "governorate").where(
        F.col("period_start").cast("timestamp") <= F.col("t")).count()
    assert rows == 0
    assert out.count() > 0


def test_backtest_scores_held_out_year(spark, sf001):
    silver = wh.silver_weather(spark.read.parquet(f"{sf001}/bronze_weather.parquet"),
                               "2025-04-01 00:00:00")
    out = forecast.monthly_backtest(silver, 2023).collect()
    assert out and all(r["last_training_year"] < 2023 and r["months_scored"] >= 1 for r in out)
