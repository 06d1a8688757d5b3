"""Every data test finds the violation seeded for it, and only that one."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from nilometer.operators import quality, warehouse as wh


def _tables(spark):
    d = datetime.date
    dim_gov = spark.createDataFrame(
        [(1, "ASWAN", "Upper Egypt"), (2, "CAIRO", "Greater Cairo"), (2, "CAIRO", None)],
        "governorate_key int, governorate_name string, region string")
    dim_date = wh.dim_date(spark, "2025-04-01 00:00:00")
    weather = spark.createDataFrame(
        [("k1", 1, 20200101, d(2020, 1, 1)), ("k1", 2, 20200102, d(2020, 1, 2)),
         ("k2", 9, None, d(1980, 6, 1)), ("k3", None, 20200103, d(2020, 1, 3))],
        "weather_key string, governorate_key int, date_key int, date date")
    ts = datetime.datetime(2020, 1, 1, 5)
    air = spark.createDataFrame([("a1", 1, 20200101, ts), ("a2", 1, 19000101, ts)],
                                "air_pollution_key string, governorate_key int, date_key int, "
                                "datetime timestamp_ntz")
    solar = spark.createDataFrame([("s1", 2, 20200101, None)],
                                  "solar_energy_key string, governorate_key int, date_key int, "
                                  "datetime timestamp_ntz")
    return {"dim_governorate": dim_gov, "dim_date": dim_date, "fact_weather": weather,
            "fact_air_pollution": air, "fact_solar_energy": solar}


def test_report_finds_each_seeded_violation(spark):
    report = {(r["table_name"], r["column_name"], r["test"]): r["failures"]
              for r in quality.quality_report(_tables(spark)).collect()}
    assert len(report) == 32
    failing = {k: v for k, v in report.items() if v}
    assert failing == {
        ("dim_governorate", "governorate_key", "unique"): 1,
        ("dim_governorate", "governorate_name", "unique"): 1,
        ("dim_governorate", "region", "not_null"): 1,
        ("fact_weather", "weather_key", "unique"): 1,
        ("fact_weather", "governorate_key", "not_null"): 1,
        ("fact_weather", "date_key", "not_null"): 1,
        ("fact_weather", "governorate_key", "relationships"): 1,
        ("fact_air_pollution", "date_key", "relationships"): 1,
        ("fact_solar_energy", "datetime", "not_null"): 1,
    }


def test_failing_rows_are_the_seeded_rows(spark):
    rows = quality.failing_rows(_tables(spark))
    assert rows["fact_weather.weather_key.unique"].count() == 2
    assert [r["weather_key"] for r in rows["fact_weather.governorate_key.relationships"]
            .collect()] == ["k2"]
    assert rows["fact_air_pollution.date_key.relationships"].select("air_pollution_key") \
        .first()[0] == "a2"
    assert rows["dim_date.date_key.unique"].count() == 0


def test_unique_reports_values(spark):
    got = quality.check_unique(_tables(spark)).where(F.col("table_name") == "fact_weather")
    assert [(r["value"], r["occurrences"]) for r in got.collect()] == [("k1", 2)]
