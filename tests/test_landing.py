"""Landing decisions on a made-up listing: what uploads, what the inventory counts,
which loads read which file, and the failure when nothing has landed."""

from __future__ import annotations

import datetime

import pytest

from nilometer.sources.landing import file_inventory, file_routing, new_files, upload_summary

T0 = datetime.datetime(2025, 1, 1)


def _listing(spark, rows):
    return spark.createDataFrame(
        [(i + 1, store, path, path.rsplit("/", 1)[1], size, T0)
         for i, (store, path, size) in enumerate(rows)],
        "file_id long, store string, path string, file_name string, size_bytes long, "
        "modified_at timestamp")


ROWS = [
    ("incoming", "/in/b/weather_s1_20200101_20200130.csv", 5),
    ("incoming", "/in/a/weather_s1_20200101_20200130.csv", 7),
    ("incoming", "/in/a/WEATHER_s2_20200101_20200130.CSV", 3),
    ("incoming", "/in/a/solar_energy_s3_20200101_20200130.csv.gz", 4),
    ("incoming", "/in/a/air_pollution_s4_20200101_20200130.csv", 0),
    ("landed", "blob://zone/raw/air_pollution/air_pollution_s4_20200101_20200130.csv", 9),
    ("landed", "blob://zone/raw/air_pollution_weather_merge_s5_20200101.csv", 1),
    ("landed", "blob://zone/raw/WEATHER/WEATHER_s6_20200101_20200130.csv", 1),
    ("landed", "blob://zone/raw/solar_energy/solar_energy_s7.CSV", 1),
]


def test_new_files(spark):
    got = [tuple(r) for r in new_files(_listing(spark, ROWS)).collect()]
    assert got == [("weather_s1_20200101_20200130.csv", "/in/a/weather_s1_20200101_20200130.csv",
                    7, "bronze/weather_s1_20200101_20200130.csv")]
    summary = upload_summary(_listing(spark, ROWS)).first()
    assert (summary["found"], summary["uploaded"], summary["skipped"]) == (2, 1, 1)


def test_inventory_and_routing(spark):
    inv = {r["dataset"]: r["file_count"] for r in file_inventory(_listing(spark, ROWS)).collect()}
    assert inv == {"air_pollution": 2, "solar_energy": 0, "weather": 1, "total": 3}
    routes = sorted((r["file_id"], r["dataset"]) for r in file_routing(_listing(spark, ROWS))
                    .collect())
    assert routes == [(6, "air_pollution"), (7, "air_pollution"), (7, "weather")]


def test_inventory_fails_without_landed_csv(spark):
    with pytest.raises(Exception, match="no CSV file in the landing store"):
        file_inventory(_listing(spark, ROWS[:5])).collect()
