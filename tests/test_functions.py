"""Boundary cases of the classifiers, name cleaning, bands, rounding and selectors."""

from __future__ import annotations

from pyspark.sql import functions as F

from nilometer.functions import (aqi_category, full_match, humidity_category, in_int_list,
                                 is_weekend, kelvin_to_celsius, normalize_governorate,
                                 precipitation_category, region_of, round_half_up, season_of,
                                 surrogate_key, temperature_category, threshold_band,
                                 timestamp_from_parts, uv_category)


def _one(spark, values, fn, typ="double"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_aqi_boundaries(spark):
    assert _one(spark, [0.0, 1.0, 1.5, 2.0, 3.0, 4.0, 5.0, 5.1, None], aqi_category) == [
        "Good", "Good", "Fair", "Fair", "Moderate", "Poor", "Very Poor", "Unknown", "Unknown"]


def test_uv_boundaries(spark):
    assert _one(spark, [-999.0, 2.0, 5.0, 7.0, 10.0, 10.1, None], uv_category) == [
        "Low", "Low", "Moderate", "High", "Very High", "Extreme", "Unknown"]


def test_temperature_humidity_rain(spark):
    assert _one(spark, [9.99, 10.0, 20.0, 30.0, -999.0, None], temperature_category) == [
        "Cold", "Mild", "Warm", "Hot", "Cold", "Unknown"]
    assert _one(spark, [29.9, 30.0, 60.0, None], humidity_category) == [
        "Dry", "Comfortable", "Humid", "Unknown"]
    assert _one(spark, [-1.0, 0.0, 2.5, 10.0, -999.0, None], precipitation_category) == [
        "Light Rain", "No Rain", "Moderate Rain", "Heavy Rain", "Light Rain", "Unknown"]


def test_aliases_differ_by_dataset(spark):
    raw = ["  Siwah ", "alex", "Sharkia", "Gulf of Suez", "\tCairo", "", None,
           "Sharm _Al-Shaykh", "El Wadi El Gedid", "القاهرة"]
    weather = _one(spark, raw, lambda c: normalize_governorate(c, "weather"), "string")
    air = _one(spark, raw, lambda c: normalize_governorate(c, "air_pollution"), "string")
    solar = _one(spark, raw, lambda c: normalize_governorate(c, "solar_energy"), "string")
    assert weather == ["MATROUH", "ALEXANDRIA", "SHARQIA", None, "\tCAIRO", "", None,
                       "SOUTH SINAI", "NEW VALLEY", "القاهرة"]
    assert air[:4] == ["MATROUH", "ALEX", "SHARKIA", "GULF OF SUEZ"]
    assert solar[:4] == ["MATROUH", "ALEXANDRIA", "SHARKIA", "GULF OF SUEZ"]


def test_regions(spark):
    assert _one(spark, ["CAIRO", "FAYOUM", "SHARQIA", "NEW VALLEY", "ALEX", "Cairo"],
                region_of, "string") == [
        "Greater Cairo", "Upper Egypt", "Delta and Canal", "Frontier Governorates", "Other",
        "Other"]


def test_calendar_parts(spark):
    df = spark.createDataFrame([("2021-01-03",), ("2024-02-29",), ("2024-03-02",)], "d string") \
        .select(F.to_date("d").alias("d"))
    rows = df.select(season_of("d"), is_weekend("d"), F.weekofyear("d")).collect()
    # 2021-01-03 is a Sunday in ISO week 53; 2024-03-02 is a Saturday.
    assert [tuple(r) for r in rows] == [("Winter", False, 53), ("Winter", False, 9),
                                        ("Spring", True, 9)]


def test_solar_time_parts(spark):
    df = spark.createDataFrame([(2020, 1, 1, 0), (2020, 1, 1, 23), (2020, 1, 1, 24),
                                (2021, 2, 30, 1), (None, 1, 1, 1)], "y int, m int, d int, h int")
    got = [r[0] for r in df.select(timestamp_from_parts("y", "m", "d", "h").cast("string"))
           .collect()]
    assert got == ["2020-01-01 00:00:00", "2020-01-01 23:00:00", None, None, None]


def test_surrogate_key_text(spark):
    df = spark.createDataFrame([("2021-05-06 07:00:00", "CAIRO")], "t string, g string") \
        .select(F.col("t").cast("timestamp_ntz").alias("t"), "g")
    got = df.select(surrogate_key(("t", "timestamp"), ("g", "text"))).first()[0]
    import hashlib
    assert got == hashlib.md5(b"2021-05-06 07:00:00.000-CAIRO").hexdigest()


def test_bands(spark):
    got = _one(spark, [14.9, 15.0, 25.0, 35.0, 99.0, None],
               lambda c: threshold_band(c, (15, 25, 35)))
    assert got == [0, 1, 2, 3, 3, None]


def test_rounding_and_kelvin(spark):
    assert _one(spark, [20.05, 1.005, -20.05], lambda c: round_half_up(c, 1)) == [
        20.1, 1.0, -20.1]
    assert _one(spark, [301.48, None], kelvin_to_celsius) == [28.33, None]


def test_selectors(spark):
    names = ["Cairo", "cairo", "Cairo ", "Giza", "New Cairo"]
    assert _one(spark, names, lambda c: full_match(c, "Cairo|Giza"), "string") == [
        True, False, False, True, False]
    assert all(_one(spark, names, lambda c: full_match(c, "All"), "string"))
    parts = _one(spark, [0, 1, 2, None], lambda c: in_int_list(c, " 0, 2"), "int")
    assert parts == [True, False, True, False]


def test_calendar_and_out_of_range_fact(spark):
    import datetime

    from nilometer.operators import warehouse as wh
    cal = wh.dim_date(spark, "2025-04-01 00:00:00")
    assert cal.count() == 18262
    leap = cal.where(F.col("date_value") == F.lit("2024-02-29").cast("date")).first()
    assert (leap["date_key"], leap["day_name"], leap["season"]) == (20240229, "Thu", "Winter")
    assert cal.where("is_weekend").count() == 2609
    silver = spark.createDataFrame(
        [("CAIRO", datetime.date(1980, 6, 1)), ("CAIRO", datetime.date(2020, 6, 1))],
        "governorate string, date date")
    keyed = wh.lookup_date(silver, cal, "date")
    got = {r["date"].year: r["date_key"] for r in keyed.collect()}
    assert got == {1980: None, 2020: 20200601}
