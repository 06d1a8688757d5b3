"""Physical plans: filters reach the scan, columns are pruned, dimensions broadcast,
keep-newest is limited before the shuffle, and no Python evaluation appears."""

from __future__ import annotations

import os
from datetime import timedelta

import pytest

from nilometer.plans import intake, monitoring, warehouse


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_range_filter_pushed_and_columns_pruned(spark, sf001):
    p = plan(monitoring.readings_in_range(spark, sf001))
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThan(timestamp" in p
    assert "ReadSchema: struct<id:bigint,governorate:string,timestamp:timestamp," \
           "main_temp:double>" in p


def test_calendar_broadcast_and_newest_limited(spark, sf001):
    p = plan(warehouse.fact_weather(spark, sf001))
    assert "BroadcastHashJoin" in p
    assert "WindowGroupLimit" in p


def test_latest_is_limited_before_shuffle(spark, sf001):
    p = plan(monitoring.latest_weather(spark, sf001))
    assert p.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("job", [
    warehouse.seasonal_climate, warehouse.quality_report, intake.dedupe_readings,
    intake.csv_rejects, intake.flatten_responses, monitoring.weather_hourly,
    monitoring.current_conditions_wide, monitoring.warmest_governorates])
def test_no_python_evaluation(spark, sf001, job):
    p = plan(job(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_plans_use_data_folder(sf001):
    assert os.path.isdir(sf001)


def test_day_partitions_pruned(spark, sf001, tmp_path):
    from nilometer.operators import readings as R
    from nilometer.streaming.ingest import init_readings_table
    path = str(tmp_path / "readings")
    init_readings_table(spark.read.parquet(f"{sf001}/weather_readings.parquet"), path)
    table = spark.read.parquet(path)
    df = R.readings_in_range(table, "2026-01-01 00:00:00", timedelta(hours=6))
    p = plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in p and "2025-12-31" in p
    assert df.count() == R.readings_in_range(
        spark.read.parquet(f"{sf001}/weather_readings.parquet"), "2026-01-01 00:00:00",
        timedelta(hours=6)).count()
