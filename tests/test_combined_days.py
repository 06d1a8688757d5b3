"""Laws of the jobs that put the three facts, later loads and live readings together."""

from __future__ import annotations

from pyspark.sql import functions as F

from nilometer.plans import warehouse


def test_daily_environment_keeps_every_hour(spark, sf001):
    days = warehouse.daily_environment(spark, sf001)
    total = days.agg(F.sum("air_hours"), F.sum("solar_hours"), F.count("*"),
                     F.count_distinct("governorate_name", "date")).first()
    assert total[0] == warehouse.fact_air_pollution(spark, sf001).count()
    assert total[1] == warehouse.fact_solar_energy(spark, sf001).count()
    assert total[2] == total[3]


def test_rejects_are_rows_of_new_towns(spark, sf001):
    rejects = warehouse.fact_rejects(spark, sf001)
    known = warehouse.dim_governorate(spark, sf001)
    names = {r[0] for r in rejects.select("governorate").distinct().collect()}
    assert names and not names & {r.governorate_name for r in known.collect()}


def test_anomalies_of_made_up_readings(spark):
    from nilometer.operators.climate import live_climate_anomaly
    history = spark.createDataFrame(
        [("FAYOUM", "2020-07-01", 30.0), ("FAYOUM", "2021-07-05", 34.0),
         ("FAYOUM", "2021-08-05", 50.0), ("FAYOUM", "2021-07-06", -999.0)],
        "governorate string, date string, temperature_2m_mean double").withColumn(
        "date", F.to_date("date"))
    live = spark.createDataFrame(
        [(" Faiyum", "2025-07-01 10:00:00", 35.0), ("faiyum", "2025-07-01 12:00:00", 37.0),
         ("Helwan", "2025-07-01 12:00:00", 20.0)],
        "governorate string, timestamp string, main_temp double").withColumn(
        "timestamp", F.to_timestamp("timestamp"))
    got = {r.governorate: tuple(r)[2:] for r in live_climate_anomaly(history, live).collect()}
    assert got == {"FAYOUM": (36.0, 2, 32.0, 4.0, True), "HELWAN": (20.0, 0, None, None, None)}
