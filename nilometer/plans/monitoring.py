"""Monitoring jobs over the stored readings table under ``root``.

Each job reads ``weather_readings`` and applies one operator of
:mod:`nilometer.operators.readings` or :mod:`nilometer.operators.rollups`.
Time parameters default to a fixed review window so reruns are reproducible;
pass other values for live use.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from nilometer.operators import readings as R, rollups as U
from nilometer.session import read_table, table_exists, use_utc

# Default review window of the dashboard jobs (UTC).
REVIEW_START = "2025-12-31 20:00:00"
REVIEW_END = "2026-01-01 02:00:00"
REVIEW_PATTERN = "Cairo|Giza"
# Default reference time of the trailing-interval jobs (UTC).
AS_OF = "2026-01-01 00:00:00"
# Default range of the heat map and of the throughput panel (UTC).
HEATMAP_START, HEATMAP_END = "2025-12-31 00:00:00", "2026-01-01 00:00:00"
THROUGHPUT_START, THROUGHPUT_END = "2025-12-31 18:00:00", "2026-01-01 00:00:00"

READINGS_TABLE = "weather_readings"


def readings(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, READINGS_TABLE)


def require_readings(spark: SparkSession, root: str) -> DataFrame:
    """The readings table; fails when it does not exist."""
    if not table_exists(spark, root, READINGS_TABLE):
        raise FileNotFoundError(f"readings table {READINGS_TABLE!r} not found under {root}")
    return readings(spark, root)


def readings_in_range(spark, root, as_of=AS_OF, interval=timedelta(minutes=30)) -> DataFrame:
    """Readings newer than ``as_of - interval``."""
    return R.readings_in_range(readings(spark, root), as_of, interval)


def readings_for_pattern(spark, root, pattern=REVIEW_PATTERN) -> DataFrame:
    """Readings of the governorates a dashboard pattern selects."""
    return R.readings_for_pattern(readings(spark, root), pattern)


def readings_for_partitions(spark, root, partitions="0,2") -> DataFrame:
    """Readings of the broker partitions in a comma-separated list."""
    return R.readings_for_partitions(readings(spark, root), partitions)


def extreme_alerts(spark, root, start=REVIEW_START, end=REVIEW_END, pattern=".*",
                   limit=50) -> DataFrame:
    """The newest readings with extreme temperature, strong wind or severe weather."""
    return R.extreme_alerts(readings(spark, root), start, end, pattern, limit)


def dashboard_bands(spark, root) -> DataFrame:
    """Colour band of each governorate's latest measures."""
    return R.dashboard_bands(readings(spark, root))


def condition_distribution(spark, root, start=REVIEW_START, end=REVIEW_END,
                           pattern=".*") -> DataFrame:
    """Count and share of readings per weather condition."""
    return R.condition_distribution(readings(spark, root), start, end, pattern)


def partition_throughput(spark, root, start=THROUGHPUT_START, end=THROUGHPUT_END,
                         pattern=".*", partitions="0,1,2") -> DataFrame:
    """Readings processed per minute and broker partition."""
    return R.partition_throughput(readings(spark, root), start, end, pattern, partitions)


def partition_message_counts(spark, root, start=REVIEW_START, end=REVIEW_END,
                             pattern=".*") -> DataFrame:
    """Readings per broker partition in the range."""
    return R.partition_message_counts(readings(spark, root), start, end, pattern)


def governorate_list(spark, root) -> DataFrame:
    """Governorates with readings and the partitions each appears in."""
    return R.governorate_list(readings(spark, root))


def series_summary(spark, root, start=REVIEW_START, end=REVIEW_END, pattern=".*"
                   ) -> DataFrame:
    """Legend figures per temperature series."""
    return R.series_summary(readings(spark, root), start, end, pattern)


def metric_series(spark, root, start=REVIEW_START, end=REVIEW_END, pattern=".*"
                  ) -> DataFrame:
    """Time-ordered temperature points per governorate."""
    return R.metric_series(readings(spark, root), start, end, pattern)


def recent_summary(spark, root, as_of=AS_OF) -> DataFrame:
    """Every reading of the last 30 minutes, ordered by governorate."""
    return R.recent_summary(readings(spark, root), as_of)


def gauge_values(spark, root, source="temperature") -> DataFrame:
    """Up to 50 values for a gauge panel."""
    return R.gauge_values(readings(spark, root), source)


def temperature_humidity_series(spark, root, start=REVIEW_START, end=REVIEW_END,
                                pattern=".*") -> DataFrame:
    """Temperature and humidity as one long series."""
    return R.temperature_humidity_series(readings(spark, root), start, end, pattern)


def processing_latency(spark, root, start=REVIEW_START, end=REVIEW_END, pattern=".*",
                       source_zone="UTC") -> DataFrame:
    """Seconds from recording to processing per reading."""
    return R.processing_latency(readings(spark, root), start, end, pattern, source_zone)


def freshness(spark, root, as_of=AS_OF) -> DataFrame:
    """Rows and newest time of the last hour; fails when the readings table is missing."""
    return R.freshness(require_readings(spark, root), as_of)


def store_metrics(spark, root) -> DataFrame:
    """Whole-table metrics of the readings store."""
    return R.store_metrics(readings(spark, root))


def stream_quality(spark, root, as_of=AS_OF) -> DataFrame:
    """Quality figures and flags over the last six hours."""
    return R.stream_quality(readings(spark, root), as_of)


def latest_weather(spark, root) -> DataFrame:
    """The newest reading of each governorate."""
    return R.latest_weather(readings(spark, root))


def latest_conditions(spark, root, start=REVIEW_START, end=REVIEW_END, pattern=".*"
                      ) -> DataFrame:
    """Latest conditions per governorate in the range, rounded for display."""
    return R.latest_conditions(readings(spark, root), start, end, pattern)


def latest_by_id(spark, root, start=REVIEW_START, end=REVIEW_END, pattern=".*"
                 ) -> DataFrame:
    """The last inserted reading per governorate in the range."""
    return R.latest_by_id(readings(spark, root), start, end, pattern)


def current_value(spark, root, start=REVIEW_START, end=REVIEW_END, pattern=".*",
                  metric="main_temp") -> DataFrame:
    """The single newest value of one metric."""
    return R.current_value(readings(spark, root), start, end, pattern, metric)


def current_conditions_wide(spark, root, start=REVIEW_START, end=REVIEW_END, pattern=".*"
                            ) -> DataFrame:
    """Latest temperature, humidity, pressure and wind per governorate in one row."""
    return R.current_conditions_wide(readings(spark, root), start, end, pattern)


def partition_stats(spark, root) -> DataFrame:
    """Per broker partition: readings, governorates, first and last, mean temperature."""
    return R.partition_stats(readings(spark, root))


def governorate_temperature_stats(spark, root) -> DataFrame:
    """Per governorate temperature statistics."""
    return R.governorate_temperature_stats(readings(spark, root))


def warmest_governorates(spark, root) -> DataFrame:
    """Governorates from warmest to coolest."""
    return R.warmest_governorates(readings(spark, root))


def recent_readings(spark, root, unit="celsius") -> DataFrame:
    """The ten newest readings in Celsius."""
    return R.recent_readings(readings(spark, root), 10, unit)


def readings_celsius(spark, root) -> DataFrame:
    """Readings with Kelvin temperatures converted to Celsius."""
    return R.readings_celsius(readings(spark, root))


def late_readings(spark, root, horizon=timedelta(hours=3)) -> DataFrame:
    """Stored readings processed later than the rollup refresh horizon."""
    return R.late_readings(readings(spark, root), horizon)


def apply_retention(spark, root, as_of=AS_OF, days=90) -> DataFrame:
    """Readings that remain after the 90-day retention."""
    return R.apply_retention(readings(spark, root), as_of, days)


def weather_hourly(spark, root) -> DataFrame:
    """Hourly rollup per governorate."""
    return U.weather_hourly(readings(spark, root))


def weather_daily(spark, root) -> DataFrame:
    """Daily rollup per governorate."""
    return U.weather_daily(readings(spark, root))


def refresh_hourly_rollup(spark, root, as_of=AS_OF) -> DataFrame:
    """Hourly buckets of the refresh window ending one hour before ``as_of``."""
    return U.refresh_hourly_rollup(readings(spark, root), as_of)


def refresh_daily_rollup(spark, root, as_of=AS_OF) -> DataFrame:
    """Daily buckets of the refresh window ending one day before ``as_of``."""
    return U.refresh_daily_rollup(readings(spark, root), as_of)


def minute_trend(spark, root) -> DataFrame:
    """Mean temperature and humidity per minute over all governorates."""
    return U.minute_trend(readings(spark, root))


def temperature_heatmap(spark, root, start=HEATMAP_START, end=HEATMAP_END) -> DataFrame:
    """Governorate by hour grid of mean temperature."""
    return U.temperature_heatmap(readings(spark, root), start, end)


def hourly_history(spark, root, governorate="Cairo") -> DataFrame:
    """The newest 24 hourly buckets of one governorate."""
    return U.hourly_history(readings(spark, root), governorate)
