"""Incremental loads equal one full build; reruns change nothing; new columns evolve."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from nilometer.operators import incremental as inc, warehouse as wh
from nilometer.plans.refresh import Warehouse, refresh
from nilometer.session import shared_dir

KEY = ["governorate", "date"]
COLS = ["governorate", "date", "temperature_2m_mean", "relative_humidity_2m", "load_timestamp"]


def _collect(df):
    return sorted(tuple(r) for r in df.select(*COLS).collect())


def _unique_newest(bronze):
    # Keys whose newest load has a single candidate: the measures are fixed there.
    clean = bronze.select(wh.normalize_governorate("city", "weather").alias("governorate"),
                          "date", "load_timestamp")
    newest = clean.groupBy(*KEY).agg(F.max("load_timestamp").alias("m"))
    tied = (clean.join(newest, KEY).where(F.col("load_timestamp") == F.col("m"))
            .groupBy(*KEY).count().where("count = 1").select(*KEY))
    return tied


def test_loads_in_order_equal_full_build(spark, sf001):
    bronze = spark.read.parquet(f"{sf001}/bronze_weather.parquet")
    stamps = [r[0] for r in bronze.select("load_timestamp").distinct()
              .orderBy("load_timestamp").collect()]
    table = None
    for s in stamps:
        mark = inc.high_water_mark(table, "load_timestamp")
        delta_src = inc.rows_after_high_water(bronze, "load_timestamp", mark)
        delta_src = delta_src.where(F.col("load_timestamp") <= F.lit(s))
        delta = wh.silver_weather(delta_src, "2025-04-01 00:00:00")
        table = inc.upsert(table, delta, KEY).cache()
    full = wh.silver_weather(bronze, "2025-04-01 00:00:00")
    fixed = _unique_newest(bronze)
    a = table.join(fixed, KEY, "left_semi")
    b = full.join(fixed, KEY, "left_semi")
    assert _collect(a) == _collect(b)
    assert table.count() == full.count()
    assert table.select(*KEY).distinct().count() == table.count()


def test_upsert_adds_new_columns_as_null(spark):
    old = spark.createDataFrame([("A", 1, 1.0), ("B", 1, 2.0)], "g string, k int, v double")
    new = spark.createDataFrame([("B", 1, 3.0, 9.0), ("C", 1, 4.0, 8.0)],
                                "g string, k int, v double, w double")
    got = sorted(tuple(r) for r in inc.upsert(old, new, ["g", "k"])
                 .select("g", "k", "v", "w").collect())
    assert got == [("A", 1, 1.0, None), ("B", 1, 3.0, 9.0), ("C", 1, 4.0, 8.0)]


def test_refresh_rerun_changes_nothing(spark, sf001):
    folder = f"{shared_dir(spark)}/nilometer-test-{uuid.uuid4().hex[:8]}"
    bronze = {d: spark.read.parquet(f"{sf001}/bronze_{d}.parquet")
              for d in ("weather", "air_pollution", "solar_energy")}
    listing = spark.read.parquet(f"{sf001}/landing_files.parquet")
    lines = spark.read.parquet(f"{sf001}/raw_csv_lines.parquet")
    first = {r[0]: r[1] for r in refresh(spark, folder, bronze, listing, lines,
                                         "2025-04-01 00:00:00").collect()}
    w = Warehouse(spark, folder)
    before = sorted(tuple(r) for r in w.read("gold", "fact_weather")
                    .drop("created_at").collect())
    second = {r[0]: r[1] for r in refresh(spark, folder, bronze, listing, lines,
                                          "2025-04-02 00:00:00").collect()}
    after = sorted(tuple(r) for r in w.read("gold", "fact_weather").drop("created_at").collect())
    assert first == second
    assert before == after
    report = w.read("tests", "report")
    assert report.count() == 32
    # A full rebuild gives the same rows apart from stamps.
    full = {r[0]: r[1] for r in refresh(spark, folder, bronze, listing, lines,
                                        "2025-04-03 00:00:00", full=True).collect()}
    assert full == first
    assert os.path.basename(folder).startswith("nilometer-test-")


def test_rollup_refresh_upsert_equals_full_rollup(spark, sf001):
    from nilometer.operators import rollups as U
    readings = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    path = f"{shared_dir(spark)}/nilometer-test-rollup-{uuid.uuid4().hex[:8]}"
    old = readings.where(F.col("timestamp") < F.lit("2025-12-31 21:00:00").cast("timestamp"))
    U.upsert_rollup(spark, path, U.weather_hourly(old))
    U.upsert_rollup(spark, path, U.refresh_hourly_rollup(readings, "2026-01-01 00:00:00"))
    stored = spark.read.parquet(path).drop(inc.PART)
    want = U.weather_hourly(readings.where(
        F.col("timestamp") < F.lit("2025-12-31 23:00:00").cast("timestamp")))
    assert sorted(tuple(r) for r in stored.collect()) == \
        sorted(tuple(r) for r in want.select(*stored.columns).collect())


def test_copy_files_never_overwrites(spark, tmp_path):
    from nilometer.sources.landing import copy_files
    src = tmp_path / "incoming"
    src.mkdir()
    (src / "weather_a.csv").write_text("a\n1\n")
    dest = tmp_path / "landed"
    (dest / "bronze").mkdir(parents=True)
    (dest / "bronze" / "weather_b.csv").write_text("keep\n")
    (src / "weather_b.csv").write_text("new\n")
    plan = spark.createDataFrame(
        [("weather_a.csv", str(src / "weather_a.csv"), "bronze/weather_a.csv"),
         ("weather_b.csv", str(src / "weather_b.csv"), "bronze/weather_b.csv")],
        "file_name string, path string, target_name string")
    status = {r[0]: r[1] for r in copy_files(plan, str(dest)).collect()}
    assert status == {"weather_a.csv": "copied", "weather_b.csv": "exists"}
    assert (dest / "bronze" / "weather_a.csv").read_text() == "a\n1\n"
    assert (dest / "bronze" / "weather_b.csv").read_text() == "keep\n"
