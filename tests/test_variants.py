"""Jobs with other parameter values equal the reference SQL with the same values."""

from __future__ import annotations

from datetime import timedelta

import pytest

from nilometer.plans import intake, monitoring
from nilometer.plans import oracle as O
from tests.oracle_compare import duck_for, rows_of_duck, rows_of_spark, same_rows

PATTERN = "Cairo|Giza"
SELECTION_JOBS = ["extreme_alerts", "condition_distribution", "partition_message_counts",
                  "series_summary", "metric_series", "temperature_humidity_series",
                  "processing_latency", "latest_conditions", "latest_by_id", "current_value",
                  "current_conditions_wide"]


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_for(sf001)


def _check(df, rel):
    assert df.columns == rel.columns
    got, want = rows_of_spark(df), rows_of_duck(rel)
    assert same_rows(got, want), (len(got), len(want))


@pytest.mark.parametrize("name", SELECTION_JOBS)
def test_pattern(spark, sf001, duck, name):
    sql = O.reference_sql()[name].replace("regexp_full_match(governorate, '.*')",
                                          f"regexp_full_match(governorate, '{PATTERN}')")
    _check(getattr(monitoring, name)(spark, sf001, pattern=PATTERN), duck.sql(sql))


@pytest.mark.parametrize("interval,text", [(timedelta(hours=1), "1 HOUR"),
                                           (timedelta(hours=6), "6 HOUR")])
def test_intervals(spark, sf001, duck, interval, text):
    sql = O.READINGS_IN_RANGE_SQL.replace("30 MINUTE", text)
    _check(monitoring.readings_in_range(spark, sf001, interval=interval), duck.sql(sql))


def test_partition_list(spark, sf001, duck):
    sql = O.READINGS_FOR_PARTITIONS_SQL.replace("IN (0, 2)", "IN (1)")
    _check(monitoring.readings_for_partitions(spark, sf001, partitions=" 1 "), duck.sql(sql))


@pytest.mark.parametrize("pattern", ["All", ".*"])
def test_all_pattern(spark, sf001, duck, pattern):
    sql = "SELECT id, governorate, timestamp FROM weather_readings"
    _check(monitoring.readings_for_pattern(spark, sf001, pattern=pattern), duck.sql(sql))


@pytest.mark.parametrize("metric", ["main_humidity", "wind_speed", "main_pressure",
                                    "visibility", "clouds_all", "wind_deg"])
def test_current_value_metrics(spark, sf001, duck, metric):
    sql = O.CURRENT_VALUE_SQL.replace("'main_temp' AS metric", f"'{metric}' AS metric") \
        .replace("CAST(main_temp AS DOUBLE)", f"CAST({metric} AS DOUBLE)")
    _check(monitoring.current_value(spark, sf001, metric=metric), duck.sql(sql))


def test_gauges(spark, sf001, duck):
    humidity = O.GAUGE_VALUES_SQL.replace("'temperature'", "'humidity'") \
        .replace("CAST(main_temp AS DOUBLE)", "CAST(main_humidity AS DOUBLE)")
    _check(monitoring.gauge_values(spark, sf001, source="humidity"), duck.sql(humidity))
    pressure = """SELECT 'pressure' AS source, governorate, timestamp,
                         CAST(main_pressure AS DOUBLE) AS value FROM weather_readings
                  ORDER BY governorate, timestamp LIMIT 50"""
    _check(monitoring.gauge_values(spark, sf001, source="pressure"), duck.sql(pressure))


def test_freshness_other_time(spark, sf001, duck):
    sql = O.FRESHNESS_SQL.replace("2026-01-01 00:00:00+00", "2025-12-31 12:00:00+00")
    _check(monitoring.freshness(spark, sf001, as_of="2025-12-31 12:00:00"), duck.sql(sql))


def test_liveness_other_time(spark, sf001, duck):
    sql = O.STREAM_LIVENESS_SQL.replace("2025-12-31 22:59:30+00", "2025-12-31 23:59:30+00") \
        .replace("2025-12-31 23:00:00+00", "2026-01-01 00:00:00+00")
    _check(intake.stream_liveness(spark, sf001, as_of="2026-01-01 00:00:00"), duck.sql(sql))


def test_kelvin_unit(spark, sf001, duck):
    sql = O.RECENT_READINGS_SQL.replace(
        "main_temp AS temp_c",
        "CAST(round(CAST(main_temp AS DECIMAL(38, 10)) - CAST(273.15 AS DECIMAL(10, 2)), 2) "
        "AS DOUBLE) AS temp_c")
    _check(monitoring.recent_readings(spark, sf001, unit="kelvin"), duck.sql(sql))


def test_missing_readings_table_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        monitoring.freshness(spark, str(tmp_path))


def test_comparison_for_one_year(spark, sf001, duck):
    from nilometer.plans import warehouse
    sql = O.GOVERNORATE_COMPARISON_SQL \
        .replace("FROM fw GROUP BY 1", "FROM fw WHERE year(date) = 2022 GROUP BY 1") \
        .replace("FROM fa GROUP BY 1", "FROM fa WHERE year(datetime) = 2022 GROUP BY 1") \
        .replace("FROM fs GROUP BY 1", "FROM fs WHERE year(datetime) = 2022 GROUP BY 1")
    _check(warehouse.governorate_comparison(spark, sf001, year=2022), duck.sql(sql))
