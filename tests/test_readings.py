"""Readings analytics on made-up readings: thresholds, single readings, empty ranges,
latest values per metric."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from nilometer.operators import readings as R
from nilometer.schemas import READINGS

T = datetime.datetime(2026, 1, 1, 0, 0)


def _readings(spark, rows):
    cols = "governorate string, timestamp timestamp, recorded_at timestamp, main_temp double, " \
           "wind_speed double, weather_main string, main_humidity int, main_pressure int, id long"
    df = spark.createDataFrame(rows, cols)
    base = spark.createDataFrame([], READINGS)
    return base.unionByName(df, allowMissingColumns=True)


def test_thresholds_raise_no_alert(spark):
    rows = [("Cairo", T, T, 40.0, 1.0, "Clear", 50, 1010, 1),
            ("Cairo", T + datetime.timedelta(minutes=5), T, 5.0, 15.0, "Clouds", 50, 1010, 2),
            ("Giza", T, T, 40.1, None, None, None, None, 3),
            ("Giza", T + datetime.timedelta(minutes=5), T, None, None, "Snow", None, None, 4),
            ("Giza", T + datetime.timedelta(minutes=10), T, None, None, None, None, None, 5)]
    df = _readings(spark, rows)
    got = R.extreme_alerts(df, T, T, ".*").collect()
    assert {(r["governorate"], r["temperature"], r["weather_main"]) for r in got} == {
        ("Giza", 40.1, None), ("Giza", None, "Snow")}


def test_single_reading_and_empty_range(spark):
    df = _readings(spark, [("Aswan", T, T, 21.0, 2.0, "Clear", 10, 1012, 1)])
    stats = R.governorate_temperature_stats(df).first()
    assert stats["total_readings"] == 1 and stats["temp_stddev"] is None
    late = T + datetime.timedelta(days=1)
    assert R.condition_distribution(df, late, late, ".*").count() == 0
    assert R.current_value(df, late, late, ".*", "main_temp").count() == 0
    assert R.freshness(df, late).first()["recent_rows"] == 0


def test_latest_values_per_metric(spark):
    t1, t2 = T, T + datetime.timedelta(minutes=5)
    df = _readings(spark, [("Qena", t1, t1, 20.0, 3.0, "Clear", 40, 1011, 1),
                           ("Qena", t2, t2, None, 4.0, "Clear", None, 1012, 2)])
    wide = R.current_conditions_wide(df, t1, t2, ".*").first()
    assert (wide["temperature"], wide["humidity"], wide["pressure"], wide["wind_speed"]) == (
        20.0, 40, 1012, 4.0)
    summary = R.series_summary(df, t1, t2, ".*").first()
    assert summary["last"] is None and summary["last_non_null"] == 20.0 and summary["points"] == 2
    bands = R.dashboard_bands(df).first()
    assert bands["temperature_band"] is None and bands["pressure_band"] == 1
    assert R.latest_weather(df).select(F.col("timestamp")).first()[0] == t2
