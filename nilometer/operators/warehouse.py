"""Warehouse models: silver tables, the two dimensions and the three facts.

Silver keeps one clean row per place and time; gold is a star schema of a
calendar and a governorate dimension shared by three facts. All models are
lazy plans. The calendar has a fixed size and is broadcast; the governorate
dimension is broadcast by the planner only when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from nilometer.functions import (aqi_category, date_key, humidity_category, is_weekend,
                                 normalize_governorate, precipitation_category, region_of,
                                 season_of, surrogate_key, temperature_category,
                                 timestamp_from_parts, uv_category)
from nilometer.functions.classify import day_number
from nilometer.functions.numbering import global_number
from nilometer.reference_data import CALENDAR_END, CALENDAR_START
from nilometer.schemas import AIR_RENAMES, SOLAR_RENAMES, WEATHER_RENAMES


def as_timestamp_ntz(value) -> Column:
    """A zoneless timestamp literal (or pass a Column through)."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def keep_newest(df: DataFrame, keys: list[str], stamp: str, tie_break: list[str]) -> DataFrame:
    """One row per key: the newest ``stamp``; ties broken by ``tie_break`` descending.

    ``row_number() == 1`` plans a partial window-group limit before the shuffle,
    so repeated rows and old corrections are dropped map-side.
    """
    order = [F.col(stamp).desc()] + [F.col(c).desc_nulls_last() for c in tie_break]
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("__rn", F.row_number().over(w))
            .filter(F.col("__rn") == 1).drop("__rn"))


_NOT_MEASURES = ("city", "date", "datetime", "load_timestamp", "year", "mo", "dy", "hr",
                 "file_id", "line_number", "file_path")


def _clean(bronze: DataFrame, dataset: str, time_col: Column, time_name: str,
           renames: dict[str, str]) -> tuple[DataFrame, list[str]]:
    """Normalized, renamed rows with a governorate and a time (before de-duplication)."""
    extra = [c for c in bronze.columns if c not in renames and c not in _NOT_MEASURES]
    clean = (bronze
             .select(normalize_governorate("city", dataset).alias("governorate"),
                     time_col.alias(time_name),
                     *[F.col(src).alias(dst) for src, dst in renames.items()],
                     *[F.col(c) for c in extra],
                     F.col("load_timestamp").cast("timestamp_ntz").alias("load_timestamp"))
             .dropna(subset=["governorate", time_name]))
    return clean, extra


_SILVER_TIME = {
    "weather": (lambda: F.col("date").cast("date"), "date", WEATHER_RENAMES),
    "air_pollution": (lambda: F.col("datetime").cast("timestamp_ntz"), "datetime",
                      AIR_RENAMES),
    "solar_energy": (lambda: timestamp_from_parts("year", "mo", "dy", "hr"), "datetime",
                     SOLAR_RENAMES),
}


def _silver(bronze: DataFrame, dataset: str, as_of) -> DataFrame:
    time_fn, time_name, renames = _SILVER_TIME[dataset]
    measures = list(renames.values())
    clean, extra = _clean(bronze, dataset, time_fn(), time_name, renames)
    newest = keep_newest(clean, ["governorate", time_name], "load_timestamp",
                         measures + extra)
    return newest.select("governorate", time_name, *measures, *extra, "load_timestamp",
                         as_timestamp_ntz(as_of).alias("transform_timestamp"))


def governorate_names(bronze: DataFrame, dataset: str) -> DataFrame:
    """Distinct governorates the dataset's silver table holds, without building it.

    Silver keeps one row per key of the cleaned rows, so its set of names is the
    set among cleaned rows: a hash aggregate on one column instead of the
    de-duplication shuffle of every measure.
    """
    time_fn, time_name, renames = _SILVER_TIME[dataset]
    clean, _ = _clean(bronze, dataset, time_fn(), time_name, renames)
    return clean.select("governorate").distinct()


def silver_weather(bronze: DataFrame, as_of) -> DataFrame:
    """Clean daily weather: one row per (governorate, date), newest load wins."""
    return _silver(bronze, "weather", as_of)


def silver_air_pollution(bronze: DataFrame, as_of) -> DataFrame:
    """Clean hourly air pollution: one row per (governorate, datetime)."""
    return _silver(bronze, "air_pollution", as_of)


def silver_solar_energy(bronze: DataFrame, as_of) -> DataFrame:
    """Clean hourly solar radiation with its timestamp assembled from year, month, day, hour."""
    return _silver(bronze, "solar_energy", as_of)


def date_spine(spark, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .alias("date_value"))


def dim_date(spark, as_of, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar dimension: key, date and its parts, weekend flag and season."""
    d = F.col("date_value")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMM").alias("month_name"), F.dayofmonth(d).alias("day"),
        day_number(d).cast("int").alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"), F.weekofyear(d).alias("week_of_year"),
        is_weekend(d).alias("is_weekend"), season_of(d).alias("season"),
        as_timestamp_ntz(as_of).alias("created_at"))


def all_governorates(*silver: DataFrame) -> DataFrame:
    """Distinct non-NULL governorate names over the silver tables."""
    names = None
    for df in silver:
        part = df.select("governorate").where(F.col("governorate").isNotNull())
        names = part if names is None else names.unionByName(part)
    return names.distinct()


def dim_governorate(*silver: DataFrame, as_of) -> DataFrame:
    """Governorate dimension: dense key in code-point order of name, region, stamps.

    ``silver`` are the silver tables, or any frames with their ``governorate``
    values (such as :func:`governorate_names`).
    """
    names = all_governorates(*silver).withColumnRenamed("governorate", "governorate_name")
    keyed = global_number(names, [F.col("governorate_name").asc()], "governorate_key")
    stamp = as_timestamp_ntz(as_of)
    return keyed.select(
        F.col("governorate_key").cast("int").alias("governorate_key"), "governorate_name",
        region_of("governorate_name").alias("region"),
        stamp.alias("created_at"), stamp.alias("updated_at"))


def lookup_governorate(df: DataFrame, dim_gov: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Attach ``governorate_key``; returns (matched, rejected rows with no key)."""
    # No hint: the dimension is read from a stored table, so the planner knows its size,
    # broadcasts it below the threshold and keeps a shuffled join beyond it.
    dim = dim_gov.select(F.col("governorate_name").alias("governorate"), "governorate_key")
    matched = df.join(dim, "governorate", "inner")
    rejected = df.join(dim, "governorate", "left_anti")
    return matched, rejected


def lookup_date(df: DataFrame, dim_dt: DataFrame, time_col: str) -> DataFrame:
    """Left join on the calendar date; dates outside the calendar keep a NULL ``date_key``."""
    # The calendar has a fixed size (one row per day of its range).
    dim = F.broadcast(dim_dt.select(F.col("date_value").alias("__cal_date"), "date_key"))
    return (df.withColumn("__cal_date", F.to_date(F.col(time_col)))
            .join(dim, "__cal_date", "left").drop("__cal_date"))


_STAMPS = ["load_timestamp", "transform_timestamp"]


def fact_weather(silver: DataFrame, dim_gov: DataFrame, dim_dt: DataFrame, as_of
                 ) -> tuple[DataFrame, DataFrame]:
    """Daily weather fact and the silver rows rejected for having no governorate key."""
    matched, rejected = lookup_governorate(silver, dim_gov)
    rows = lookup_date(matched, dim_dt, "date")
    measures = list(WEATHER_RENAMES.values())
    fact = rows.select(
        surrogate_key(("date", "date"), ("governorate", "text")).alias("weather_key"),
        F.col("governorate_key").cast("int"), F.col("date_key").cast("int"), "date",
        *measures,
        temperature_category("temperature_2m_mean").alias("temperature_category"),
        humidity_category("relative_humidity_2m").alias("humidity_category"),
        precipitation_category("precipitation_corrected").alias("precipitation_category"),
        *_STAMPS, as_timestamp_ntz(as_of).alias("created_at"))
    return fact, rejected


def fact_air_pollution(silver: DataFrame, dim_gov: DataFrame, dim_dt: DataFrame, as_of
                       ) -> tuple[DataFrame, DataFrame]:
    """Hourly air-pollution fact and its rejected rows."""
    matched, rejected = lookup_governorate(silver, dim_gov)
    rows = lookup_date(matched, dim_dt, "datetime")
    measures = list(AIR_RENAMES.values())
    fact = rows.select(
        surrogate_key(("datetime", "timestamp"), ("governorate", "text"))
        .alias("air_pollution_key"),
        F.col("governorate_key").cast("int"), F.col("date_key").cast("int"), "datetime",
        F.hour("datetime").alias("hour_of_day"), *measures,
        aqi_category("air_quality_index").alias("air_quality_category"),
        *_STAMPS, as_timestamp_ntz(as_of).alias("created_at"))
    return fact, rejected


def fact_solar_energy(silver: DataFrame, dim_gov: DataFrame, dim_dt: DataFrame, as_of
                      ) -> tuple[DataFrame, DataFrame]:
    """Hourly solar fact and its rejected rows."""
    matched, rejected = lookup_governorate(silver, dim_gov)
    rows = lookup_date(matched, dim_dt, "datetime")
    measures = list(SOLAR_RENAMES.values())
    fact = rows.select(
        surrogate_key(("datetime", "timestamp"), ("governorate", "text"))
        .alias("solar_energy_key"),
        F.col("governorate_key").cast("int"), F.col("date_key").cast("int"), "datetime",
        F.hour("datetime").alias("hour_of_day"), *measures,
        uv_category("all_sky_surface_uv_index").alias("uv_index_category"),
        *_STAMPS, as_timestamp_ntz(as_of).alias("created_at"))
    return fact, rejected


def name_mapping(bronze: DataFrame, dataset: str) -> DataFrame:
    """How each distinct raw city of one bronze table maps to a governorate, with row counts."""
    return (bronze.where(F.col("city").isNotNull())
            .groupBy(F.col("city").alias("raw_city")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(dataset).alias("dataset"), "raw_city",
                    normalize_governorate("raw_city", dataset).alias("governorate"),
                    "row_count"))
