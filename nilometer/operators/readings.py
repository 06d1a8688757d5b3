"""Analytics over the stored readings table: dashboard selections, latest values,
summaries and monitoring figures.

Readings are keyed by ``(governorate, timestamp)``. Time parameters are UTC
text or timestamps; every range predicate compares a column with a literal so
it is pushed to the Parquet scan (and prunes ``event_date`` partitions when
the table is stored partitioned by day).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, functions as F

from nilometer.functions import (full_match, in_int_list, kelvin_to_celsius, round_half_up,
                                 seconds_between, threshold_band)
from nilometer.functions.numbering import global_number
from nilometer.reference_data import (ALERT_CONDITIONS, ALERT_MAX_TEMPERATURE,
                                      ALERT_MAX_WIND_SPEED, ALERT_MIN_TEMPERATURE,
                                      BAND_STEPS, QUALITY_MAX_MEAN_TEMPERATURE,
                                      QUALITY_MIN_GOVERNORATES, QUALITY_MIN_MEAN_TEMPERATURE,
                                      QUALITY_MIN_RECORDS)


def _ts(value) -> datetime:
    if isinstance(value, datetime):
        return value
    return datetime.fromisoformat(str(value).replace("T", " ").replace("Z", ""))


def ts_lit(value) -> Column:
    """A UTC timestamp literal."""
    return F.lit(_ts(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def ts_minus(value, delta: timedelta) -> Column:
    """Literal ``value - delta``, folded on the driver so the predicate stays a constant."""
    return ts_lit(_ts(value) - delta)


def prune_days(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """On a table partitioned by ``event_date`` (the UTC day of ``timestamp``), add the
    day bounds of a ``timestamp`` range so whole partitions are skipped."""
    if col != "timestamp" or "event_date" not in df.columns:
        return df
    if lo is not None:
        df = df.where(F.col("event_date") >= F.lit(_ts(lo).date()))
    if hi is not None:
        df = df.where(F.col("event_date") <= F.lit(_ts(hi).date()))
    return df


def time_range(df: DataFrame, col: str, start, end) -> DataFrame:
    """Rows with ``start <= col <= end``; NULL times never qualify."""
    df = prune_days(df, col, start, end)
    return df.where(F.col(col).between(ts_lit(start), ts_lit(end)))


def trailing(df: DataFrame, col: str, as_of, interval: timedelta) -> DataFrame:
    """Rows with ``col > as_of - interval``; no upper bound, as the live panels select."""
    df = prune_days(df, col, _ts(as_of) - interval)
    return df.where(F.col(col) > ts_minus(as_of, interval))


def dashboard_selection(df: DataFrame, start, end, pattern: str) -> DataFrame:
    """Readings with ``start <= recorded_at <= end`` whose governorate fully matches ``pattern``."""
    return time_range(df, "recorded_at", start, end).where(full_match("governorate", pattern))


def latest_per(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The first row per key under ``order``.

    ``row_number() == 1`` is planned with a partial window-group limit before
    the shuffle, so each map task forwards one row per key and a hot key does
    not pile up in one reducer.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


# --- selections ----------------------------------------------------------------

def readings_in_range(readings: DataFrame, as_of, interval: timedelta) -> DataFrame:
    return trailing(readings, "timestamp", as_of, interval).select(
        "id", "governorate", "timestamp", "main_temp")


def readings_for_pattern(readings: DataFrame, pattern: str) -> DataFrame:
    return readings.where(full_match("governorate", pattern)).select(
        "id", "governorate", "timestamp")


def readings_for_partitions(readings: DataFrame, partitions: str) -> DataFrame:
    return readings.where(in_int_list("kafka_partition", partitions)).select(
        "id", "governorate", "kafka_partition", "timestamp")


def is_extreme(t: Column, wind: Column, cond: Column) -> Column:
    """Alert rule; the thresholds themselves and NULLs raise no alert."""
    return F.coalesce((t > ALERT_MAX_TEMPERATURE) | (t < ALERT_MIN_TEMPERATURE)
                      | (wind > ALERT_MAX_WIND_SPEED) | cond.isin(list(ALERT_CONDITIONS)),
                      F.lit(False))


def alerting(readings: DataFrame) -> DataFrame:
    """Readings with extreme temperature, strong wind or severe weather.

    Stateless, so it also runs on a stream of parsed readings.
    """
    return readings.where(is_extreme(F.col("main_temp"), F.col("wind_speed"),
                                     F.col("weather_main")))


def extreme_alerts(readings: DataFrame, start, end, pattern: str, limit: int = 50
                   ) -> DataFrame:
    """The newest alerting readings, newest first (a top-k, planned as one ordered take)."""
    alerts = alerting(dashboard_selection(readings, start, end, pattern))
    return (alerts.orderBy(F.desc("recorded_at"), F.desc("timestamp"), F.asc("governorate"))
            .limit(int(limit))
            .select("governorate", F.col("main_temp").alias("temperature"), "wind_speed",
                    "weather_main", "recorded_at"))


# --- latest values ---------------------------------------------------------------

LATEST_COLUMNS = ["governorate", "timestamp", "main_temp", "main_feels_like",
                  "main_humidity", "wind_speed", "weather_main", "weather_description",
                  "clouds_all", "visibility", "recorded_at"]


def latest_weather(readings: DataFrame) -> DataFrame:
    """The newest reading of each governorate with its main conditions."""
    return latest_per(readings, ["governorate"], [F.desc("timestamp")]).select(
        *LATEST_COLUMNS)


BAND_COLUMNS = (("temperature_band", "main_temp"), ("humidity_band", "main_humidity"),
                ("wind_band", "wind_speed"), ("pressure_band", "main_pressure"),
                ("visibility_band", "visibility"), ("cloud_band", "clouds_all"),
                ("wind_direction_band", "wind_deg"))


def dashboard_bands(readings: DataFrame) -> DataFrame:
    """Colour band of each governorate's latest measures."""
    latest = latest_per(readings, ["governorate"], [F.desc("timestamp")])
    return latest.select("governorate", *[
        threshold_band(src, BAND_STEPS[src]).alias(out) for out, src in BAND_COLUMNS])


def latest_conditions(readings: DataFrame, start, end, pattern: str) -> DataFrame:
    """Latest reading per governorate in the range, rounded for display."""
    sel = dashboard_selection(readings, start, end, pattern)
    latest = latest_per(sel, ["governorate"], [F.desc("recorded_at"), F.desc("timestamp")])
    return (latest.select(
        "governorate", round_half_up("main_temp", 1).alias("temperature"),
        F.col("main_humidity").alias("humidity"),
        round_half_up("wind_speed", 2).alias("wind_speed"),
        F.col("main_pressure").alias("pressure"), F.col("weather_main").alias("condition"),
        F.col("recorded_at").alias("last_update"))
        .orderBy("governorate"))


def latest_by_id(readings: DataFrame, start, end, pattern: str) -> DataFrame:
    """The last inserted reading (greatest id) per governorate in the range, for a map."""
    sel = dashboard_selection(readings, start, end, pattern)
    latest = latest_per(sel, ["governorate"], [F.desc("id")])
    return latest.select("governorate", F.col("coord_lat").alias("latitude"),
                         F.col("coord_lon").alias("longitude"),
                         F.col("main_temp").alias("temperature"), "weather_main",
                         "weather_description")


METRICS = ("main_temp", "main_humidity", "wind_speed", "main_pressure", "visibility",
           "clouds_all", "wind_deg")


def current_value(readings: DataFrame, start, end, pattern: str, metric: str) -> DataFrame:
    """The single newest value of one metric across the selection (no fallback to older)."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    sel = dashboard_selection(readings, start, end, pattern)
    return (sel.orderBy(F.desc("recorded_at"), F.desc("timestamp"), F.asc("governorate"))
            .limit(1)
            .select(F.lit(metric).alias("metric"), F.col(metric).cast("double").alias("value"),
                    "governorate", "recorded_at"))


def current_conditions_wide(readings: DataFrame, start, end, pattern: str) -> DataFrame:
    """Latest non-NULL temperature, humidity, pressure and wind per governorate, one row each.

    Each metric takes the value at its own newest non-NULL reading, all in one
    aggregate with partial (map-side) combination.
    """
    sel = dashboard_selection(readings, start, end, pattern)

    def newest(col: str) -> Column:
        return F.max_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("timestamp")))

    return sel.groupBy("governorate").agg(
        newest("main_temp").alias("temperature"), newest("main_humidity").alias("humidity"),
        newest("main_pressure").alias("pressure"), newest("wind_speed").alias("wind_speed"))


# --- distributions and series -------------------------------------------------------

def condition_distribution(readings: DataFrame, start, end, pattern: str) -> DataFrame:
    """Count and share of readings per weather condition, largest first."""
    counts = (dashboard_selection(readings, start, end, pattern)
              .groupBy("weather_main").agg(F.count(F.lit(1)).alias("reading_count")))
    # The grouped result has one row per condition; the total is a window over it.
    total = F.sum("reading_count").over(Window.partitionBy(F.lit(1)))
    return (counts.withColumn("share", F.col("reading_count") / total)
            .orderBy(F.desc("reading_count"), F.asc("weather_main")))


def partition_throughput(readings: DataFrame, start, end, pattern: str, partitions: str
                         ) -> DataFrame:
    """Readings processed per UTC minute and broker partition."""
    sel = (time_range(readings, "processed_at", start, end)
           .where(full_match("governorate", pattern))
           .where(in_int_list("kafka_partition", partitions)))
    return (sel.groupBy(F.date_trunc("minute", "processed_at").alias("minute"),
                        "kafka_partition")
            .agg(F.count(F.lit(1)).alias("reading_count"))
            .orderBy("minute", "kafka_partition"))


def partition_message_counts(readings: DataFrame, start, end, pattern: str) -> DataFrame:
    return (dashboard_selection(readings, start, end, pattern)
            .groupBy("kafka_partition").agg(F.count(F.lit(1)).alias("reading_count"))
            .orderBy("kafka_partition"))


def governorate_list(readings: DataFrame) -> DataFrame:
    """Distinct governorates with the sorted distinct partitions each appears in."""
    pairs = readings.select("governorate", "kafka_partition").distinct()
    return (pairs.groupBy("governorate")
            .agg(F.sort_array(F.collect_list("kafka_partition")).alias("partitions"))
            .select("governorate", F.col("partitions").cast("array<int>"))
            .orderBy("governorate"))


def series_summary(readings: DataFrame, start, end, pattern: str) -> DataFrame:
    """Legend figures per temperature series: last, last non-null, mean, min, max, total."""
    sel = dashboard_selection(readings, start, end, pattern)
    order = F.struct("recorded_at", "timestamp")
    t = F.col("main_temp")
    return sel.groupBy("governorate").agg(
        F.count(F.lit(1)).alias("points"),
        F.max_by(t, order).alias("last"),
        F.max_by(t, F.when(t.isNotNull(), order)).alias("last_non_null"),
        F.avg(t).alias("mean"), F.min(t).alias("min"), F.max(t).alias("max"),
        F.sum(t).alias("total"))


def metric_series(readings: DataFrame, start, end, pattern: str, metric: str = "main_temp"
                  ) -> DataFrame:
    """Time-ordered points of one measure, one series per governorate."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return (dashboard_selection(readings, start, end, pattern)
            .select(F.col("recorded_at").alias("time"), F.col("governorate").alias("metric"),
                    F.col(metric).cast("double").alias("value"))
            .orderBy("time"))


def temperature_humidity_series(readings: DataFrame, start, end, pattern: str) -> DataFrame:
    """Temperature and humidity as one long (time, metric, value) series, one scan."""
    sel = dashboard_selection(readings, start, end, pattern)
    points = F.explode(F.array(
        F.struct(F.lit("Temperature").alias("metric"),
                 F.col("main_temp").cast("double").alias("value")),
        F.struct(F.lit("Humidity").alias("metric"),
                 F.col("main_humidity").cast("double").alias("value"))))
    return (sel.select(F.col("recorded_at").alias("time"), points.alias("p"))
            .select("time", "p.metric", "p.value").orderBy("time"))


def recent_summary(readings: DataFrame, as_of, interval: timedelta = timedelta(minutes=30)
                   ) -> DataFrame:
    return (trailing(readings, "timestamp", as_of, interval)
            .select("governorate", "main_temp", "main_humidity", "main_pressure",
                    "wind_speed", "weather_main", "timestamp")
            .orderBy("governorate", "timestamp"))


GAUGE_SOURCES = {"temperature": "main_temp", "humidity": "main_humidity",
                 "pressure": "main_pressure"}


def gauge_values(readings: DataFrame, source: str, limit: int = 50) -> DataFrame:
    """Up to ``limit`` gauge values: latest temperature or humidity, or raw pressure."""
    col = GAUGE_SOURCES[source]
    if source == "pressure":
        rows, order = readings, [F.asc("governorate"), F.asc("timestamp")]
    else:
        rows = latest_per(readings, ["governorate"], [F.desc("timestamp")])
        order = [F.asc("governorate")]
    return (rows.orderBy(*order).limit(int(limit))
            .select(F.lit(source).alias("source"), "governorate", "timestamp",
                    F.col(col).cast("double").alias("value")))


def processing_latency(readings: DataFrame, start, end, pattern: str,
                       source_zone: str = "UTC") -> DataFrame:
    """Seconds from recording to processing per reading; recorded_at read in ``source_zone``."""
    sel = dashboard_selection(readings, start, end, pattern)
    recorded = F.col("recorded_at")
    if source_zone.upper() != "UTC":
        recorded = F.to_utc_timestamp(recorded, source_zone)
    return (sel.select(F.col("recorded_at").alias("time"), "governorate",
                       seconds_between("processed_at", recorded).alias("latency_seconds"))
            .orderBy("time"))


# --- whole-table figures ------------------------------------------------------------

def freshness(readings: DataFrame, as_of, interval: timedelta = timedelta(hours=1)
              ) -> DataFrame:
    recent = trailing(readings, "timestamp", as_of, interval)
    return recent.agg(F.count(F.lit(1)).alias("recent_rows"),
                      F.max("timestamp").alias("newest_timestamp"))


def store_metrics(readings: DataFrame) -> DataFrame:
    return readings.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("governorate").alias("governorate_count"),
        F.min("timestamp").alias("first_record"), F.max("timestamp").alias("last_record"),
        F.countDistinct("kafka_partition").alias("partition_count"))


def stream_quality(readings: DataFrame, as_of, interval: timedelta = timedelta(hours=6)
                   ) -> DataFrame:
    """Coverage, volume and temperature figures of the last six hours, with flags."""
    recent = trailing(readings, "timestamp", as_of, interval)
    figures = recent.agg(
        F.countDistinct("governorate").alias("governorate_count"),
        F.count(F.lit(1)).alias("total_records"),
        F.avg("main_temp").alias("avg_temp"), F.min("main_temp").alias("min_temp"),
        F.max("main_temp").alias("max_temp"))
    avg = F.col("avg_temp")
    return figures.select(
        "*",
        (F.col("governorate_count") < QUALITY_MIN_GOVERNORATES).alias("low_coverage"),
        (F.col("total_records") < QUALITY_MIN_RECORDS).alias("low_volume"),
        F.coalesce((avg < QUALITY_MIN_MEAN_TEMPERATURE) | (avg > QUALITY_MAX_MEAN_TEMPERATURE),
                   F.lit(False)).alias("suspicious_temperature"))


def partition_stats(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.countDistinct("governorate").alias("governorate_count"),
        F.min("timestamp").alias("first_reading"), F.max("timestamp").alias("last_reading"),
        F.avg("main_temp").alias("avg_temperature"))
        .orderBy("kafka_partition"))


def governorate_temperature_stats(readings: DataFrame) -> DataFrame:
    return readings.groupBy("governorate").agg(
        F.count(F.lit(1)).alias("total_readings"), F.avg("main_temp").alias("avg_temp"),
        F.min("main_temp_min").alias("all_time_min"),
        F.max("main_temp_max").alias("all_time_max"),
        F.stddev_samp("main_temp").alias("temp_stddev"),
        F.min("timestamp").alias("first_reading"), F.max("timestamp").alias("last_reading"))


def warmest_governorates(readings: DataFrame) -> DataFrame:
    """Governorates from warmest to coolest mean temperature; NULL means first."""
    stats = governorate_temperature_stats(readings).select(
        "governorate", "avg_temp", "total_readings")
    ranked = global_number(stats, [F.desc_nulls_first("avg_temp"), F.asc("governorate")],
                           "position")
    return ranked.select(F.col("position").cast("int"), "governorate", "avg_temp", "total_readings")


def recent_readings(readings: DataFrame, n: int = 10, unit: str = "celsius") -> DataFrame:
    """The ``n`` newest readings with temperature in Celsius (converted if Kelvin)."""
    temp = F.col("main_temp") if unit == "celsius" else kelvin_to_celsius("main_temp")
    return (readings.orderBy(F.desc("timestamp"), F.asc("governorate")).limit(int(n))
            .select("governorate", temp.alias("temp_c"), "weather_main", "timestamp"))


def readings_celsius(readings: DataFrame) -> DataFrame:
    """Readings with the four temperatures converted from Kelvin."""
    return readings.select(
        "governorate", "timestamp",
        *[kelvin_to_celsius(c).alias(c) for c in ("main_temp", "main_feels_like",
                                                   "main_temp_min", "main_temp_max")],
        "weather_main", "main_humidity", "recorded_at")


def late_readings(readings: DataFrame, horizon: timedelta = timedelta(hours=3),
                  daily_horizon: timedelta = timedelta(days=3)) -> DataFrame:
    """Stored readings processed later than the rollup refresh horizon."""
    lateness = seconds_between("processed_at", "timestamp")
    return (readings.select("governorate", "timestamp", "processed_at",
                            lateness.alias("lateness_seconds"))
            .where(F.col("lateness_seconds") > horizon.total_seconds())
            .withColumn("beyond_daily",
                        F.col("lateness_seconds") > daily_horizon.total_seconds()))


def apply_retention(readings: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Rows of UTC days that end after ``as_of - days``; expired whole days are left out.

    On a table partitioned by ``event_date`` the predicate prunes whole partitions.
    """
    cutoff = (_ts(as_of) - timedelta(days=int(days))).replace(hour=0, minute=0, second=0,
                                                              microsecond=0)
    return prune_days(readings, "timestamp", cutoff).where(F.col("timestamp") >= ts_lit(cutoff))
