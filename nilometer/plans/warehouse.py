"""Batch warehouse jobs: each reads the bronze tables under ``root`` and returns a result.

These jobs build the silver and gold models as one lazy plan per result, so
Catalyst prunes the columns each result needs and pushes filters to the scans.
The stored, incremental form of the same models is :mod:`nilometer.plans.refresh`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from nilometer.operators import (climate, decision, forecast, incremental, quality,
                                 warehouse as wh)
from nilometer.session import read_table, store, use_utc

# Stamp written as the run time of the warehouse jobs unless a caller passes one.
DEFAULT_AS_OF = "2025-04-01 00:00:00"


@dataclass
class Gold:
    """Lazy silver and gold models of one bronze snapshot."""
    silver_weather: DataFrame
    silver_air_pollution: DataFrame
    silver_solar_energy: DataFrame
    dim_date: DataFrame
    dim_governorate: DataFrame
    fact_weather: DataFrame
    fact_air_pollution: DataFrame
    fact_solar_energy: DataFrame
    rejected_weather: DataFrame
    rejected_air_pollution: DataFrame
    rejected_solar_energy: DataFrame


def bronze(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, f"bronze_{name}")
            for name in ("weather", "air_pollution", "solar_energy")}


def build_gold(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> Gold:
    use_utc(spark)
    b = bronze(spark, root)
    sw = wh.silver_weather(b["weather"], as_of)
    sa = wh.silver_air_pollution(b["air_pollution"], as_of)
    ss = wh.silver_solar_energy(b["solar_energy"], as_of)
    dd = wh.dim_date(spark, as_of)
    names = [wh.governorate_names(b[d], d) for d in ("weather", "air_pollution", "solar_energy")]
    # Small and read by all three facts and their reject sets: materialize once.
    dg = store(wh.dim_governorate(*names, as_of=as_of), "dim-governorate")
    fw, rw = wh.fact_weather(sw, dg, dd, as_of)
    fa, ra = wh.fact_air_pollution(sa, dg, dd, as_of)
    fs, rs = wh.fact_solar_energy(ss, dg, dd, as_of)
    return Gold(sw, sa, ss, dd, dg, fw, fa, fs, rw, ra, rs)


# --- silver and gold tables ---------------------------------------------------

def silver_weather(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean daily weather, one row per governorate and date."""
    use_utc(spark)
    return wh.silver_weather(read_table(spark, root, "bronze_weather"), as_of)


def silver_air_pollution(spark: SparkSession, root: str,
                         as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean hourly air pollution, one row per governorate and hour."""
    use_utc(spark)
    return wh.silver_air_pollution(read_table(spark, root, "bronze_air_pollution"), as_of)


def silver_solar_energy(spark: SparkSession, root: str,
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Clean hourly solar radiation, one row per governorate and hour."""
    use_utc(spark)
    return wh.silver_solar_energy(read_table(spark, root, "bronze_solar_energy"), as_of)


def normalize_governorate_names(spark: SparkSession, root: str) -> DataFrame:
    """Each raw city spelling of each dataset with its clean governorate and row count."""
    use_utc(spark)
    b = bronze(spark, root)
    out = None
    for dataset, df in b.items():
        part = wh.name_mapping(df, dataset)
        out = part if out is None else out.unionByName(part)
    return out


def dim_governorate(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Governorate dimension from every name seen in the three silver tables."""
    return build_gold(spark, root, as_of).dim_governorate


def dim_date(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Calendar dimension 1981-2030."""
    use_utc(spark)
    return wh.dim_date(spark, as_of)


def fact_weather(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Daily weather fact."""
    return build_gold(spark, root, as_of).fact_weather


def fact_air_pollution(spark: SparkSession, root: str,
                       as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly air-pollution fact."""
    return build_gold(spark, root, as_of).fact_air_pollution


def fact_solar_energy(spark: SparkSession, root: str,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Hourly solar fact."""
    return build_gold(spark, root, as_of).fact_solar_energy


# --- analyses ----------------------------------------------------------------

def seasonal_climate(spark: SparkSession, root: str) -> DataFrame:
    """How warm each region is in each season."""
    g = build_gold(spark, root)
    return climate.seasonal_climate(g.fact_weather, g.dim_governorate, g.dim_date)


def year_over_year(spark: SparkSession, root: str) -> DataFrame:
    """Annual mean temperature per governorate and its change from the year before."""
    g = build_gold(spark, root)
    return climate.year_over_year(g.fact_weather, g.dim_governorate)


def climate_trend(spark: SparkSession, root: str) -> DataFrame:
    """Linear trend of annual mean temperature per governorate."""
    g = build_gold(spark, root)
    return climate.climate_trend(g.fact_weather, g.dim_governorate)


def air_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Hours per AQI category and mean pollutants per governorate."""
    g = build_gold(spark, root)
    return climate.air_quality_profile(g.fact_air_pollution, g.dim_governorate)


def solar_potential(spark: SparkSession, root: str) -> DataFrame:
    """Mean daily irradiance and peak UV per governorate."""
    g = build_gold(spark, root)
    return climate.solar_potential(g.fact_solar_energy, g.dim_governorate)


def governorate_comparison(spark: SparkSession, root: str, year: int | None = None
                           ) -> DataFrame:
    """Governorates compared on temperature, air quality and UV, with ranks."""
    g = build_gold(spark, root)
    return climate.governorate_comparison(g.fact_weather, g.fact_air_pollution,
                                          g.fact_solar_energy, g.dim_governorate, year)


def daily_environment(spark: SparkSession, root: str) -> DataFrame:
    """Weather, air quality and sunshine per governorate and day."""
    g = build_gold(spark, root)
    return climate.daily_environment(g.fact_weather, g.fact_air_pollution, g.fact_solar_energy,
                                     g.dim_governorate)


def location_decision(spark: SparkSession, root: str, purpose: str = "living") -> DataFrame:
    """Governorates ranked by how well they suit a purpose (a key of ``decision.PURPOSES``)."""
    g = build_gold(spark, root)
    return decision.rank_places(
        decision.place_profiles(g.fact_weather, g.fact_air_pollution, g.fact_solar_energy,
                                g.dim_governorate), decision.PURPOSES[purpose])


def live_climate_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each day of live readings against the long-term temperature of its place and month."""
    return climate.live_climate_anomaly(silver_weather(spark, root),
                                        read_table(spark, root, "weather_readings"))


def fact_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of later loads whose governorate the dimension, built before, lacks."""
    known = build_gold(spark, root).dim_governorate.select(
        F.col("governorate_name").alias("governorate"))
    out = None
    for name, model, time_col in (("weather", wh.silver_weather, "date"),
                                  ("air_pollution", wh.silver_air_pollution, "datetime"),
                                  ("solar_energy", wh.silver_solar_energy, "datetime")):
        loads = read_table(spark, root, f"bronze_{name}").unionByName(
            read_table(spark, root, f"later_{name}"))
        part = (model(loads, DEFAULT_AS_OF).join(known, "governorate", "left_anti")
                .select(F.lit(f"fact_{name}").alias("fact_name"), "governorate",
                        F.col(time_col).cast("timestamp_ntz").alias("observed_at"),
                        "load_timestamp"))
        out = part if out is None else out.unionByName(part)
    return out


# --- data tests ----------------------------------------------------------------

def _gold_tables(g: Gold) -> dict[str, DataFrame]:
    """The gold tables for the data tests. Each fact is read by several tests, so only
    its tested columns are stored once instead of rebuilding the fact per test."""
    facts = {"fact_weather": (g.fact_weather, "weather_key", "date"),
             "fact_air_pollution": (g.fact_air_pollution, "air_pollution_key", "datetime"),
             "fact_solar_energy": (g.fact_solar_energy, "solar_energy_key", "datetime")}
    tables = {"dim_governorate": g.dim_governorate, "dim_date": g.dim_date}
    for name, (df, key, time_col) in facts.items():
        tables[name] = store(df.select(key, "governorate_key", "date_key", time_col), name)
    return tables


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Values occurring more than once in columns declared unique."""
    return quality.check_unique(_gold_tables(build_gold(spark, root)))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of columns declared not-NULL."""
    return quality.check_not_null(_gold_tables(build_gold(spark, root)))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Orphan counts of fact keys against their dimensions."""
    return quality.check_relationships(_gold_tables(build_gold(spark, root)))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 32 declared data tests with their failure counts."""
    return quality.quality_report(_gold_tables(build_gold(spark, root)))


# --- bronze probes --------------------------------------------------------------

def daily_load_counts(spark: SparkSession, root: str, year: int = 2020, n: int = 10
                      ) -> DataFrame:
    """Rows per observation day of one year in bronze weather, newest ``n`` days."""
    use_utc(spark)
    df = read_table(spark, root, "bronze_weather")
    start = F.make_date(F.lit(int(year)), F.lit(1), F.lit(1))
    end = F.make_date(F.lit(int(year) + 1), F.lit(1), F.lit(1))
    return (df.where((F.col("date") >= start) & (F.col("date") < end))
            .groupBy("date").agg(F.count(F.lit(1)).alias("row_count"))
            .orderBy(F.desc("date")).limit(int(n)))


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each bronze table in one labelled result (0 for an empty table)."""
    use_utc(spark)
    out = None
    for name in ("bronze_air_pollution", "bronze_solar_energy", "bronze_weather"):
        part = read_table(spark, root, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        out = part if out is None else out.unionByName(part)
    return out


def table_probe(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table count, newest date and load, and mean temperature of bronze weather."""
    use_utc(spark)
    df = read_table(spark, root, "bronze_weather")
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.max("date").alias("latest_date"),
                  F.max("load_timestamp").cast("timestamp_ntz").alias("latest_load"),
                  F.avg("t2m").alias("avg_t2m"))


# --- incremental views and forecast ------------------------------------------------

# Default mark of the high-water example: the silver table holds loads up to here.
DELTA_MARK = "2025-02-03 02:00:00"
# Default stamp before which loads form the silver table the new column is added to.
EVOLVE_BEFORE = "2025-03-31 02:00:00"


def high_water_delta(spark: SparkSession, root: str, mark: str = DELTA_MARK) -> DataFrame:
    """Bronze weather rows a silver refresh must read after loads up to ``mark`` are in."""
    use_utc(spark)
    src = read_table(spark, root, "bronze_weather")
    target = wh.silver_weather(src.where(F.col("load_timestamp") <= F.lit(mark)
                                         .cast("timestamp_ntz")), DEFAULT_AS_OF)
    hw = incremental.high_water_mark(target, "load_timestamp")
    return incremental.rows_after_high_water(src, "load_timestamp", hw)


def evolve_schema(spark: SparkSession, root: str, before: str = EVOLVE_BEFORE) -> DataFrame:
    """Silver weather after a final load that carries a new column (wind direction).

    The earlier loads form the table; the final load's rows gain
    ``wind_direction_10m`` and are upserted, so old rows read NULL there.
    """
    use_utc(spark)
    src = read_table(spark, root, "bronze_weather")
    cut = F.lit(before).cast("timestamp_ntz")
    old = wh.silver_weather(src.where(F.col("load_timestamp") < cut), DEFAULT_AS_OF)
    new_load = (src.where(F.col("load_timestamp") >= cut)
                .withColumn("wind_direction_10m", F.col("rh2m") * F.lit(3.6)))
    delta = wh.silver_weather(new_load, DEFAULT_AS_OF)
    merged = incremental.upsert(old, delta, ["governorate", "date"])
    return merged.select("governorate", "date", "temperature_2m_mean", "wind_direction_10m",
                         "load_timestamp")


def temperature_forecast(spark: SparkSession, root: str, months: int = 12, hours: int = 24
                         ) -> DataFrame:
    """Monthly temperature forecasts from the warehouse history and hourly ones from the
    live readings, per governorate."""
    use_utc(spark)
    silver = wh.silver_weather(read_table(spark, root, "bronze_weather"), DEFAULT_AS_OF)
    readings = read_table(spark, root, "weather_readings")
    return forecast.temperature_forecast(silver, readings, months, hours)


def forecast_backtest(spark: SparkSession, root: str, holdout_year: int = 2023) -> DataFrame:
    """Held-out accuracy of the monthly temperature forecast per governorate."""
    use_utc(spark)
    silver = wh.silver_weather(read_table(spark, root, "bronze_weather"), DEFAULT_AS_OF)
    return forecast.monthly_backtest(silver, holdout_year)
