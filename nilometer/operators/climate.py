"""Climate analyses over the gold star schema: seasons, years, trends, air, sun, ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from nilometer.functions.numbering import global_number
from nilometer.session import cut_lineage

HOT_DAY_CELSIUS = 30.0


def _with_governorate(fact: DataFrame, dim_gov: DataFrame, *cols: str) -> DataFrame:
    return fact.join(dim_gov.select("governorate_key", *cols), "governorate_key")


def seasonal_climate(fact_weather: DataFrame, dim_gov: DataFrame,
                     dim_date: DataFrame) -> DataFrame:
    """Per region and season: days, mean / min / max daily temperature and hot days."""
    t = F.col("temperature_2m_mean")
    rows = (_with_governorate(fact_weather.where(F.col("date_key").isNotNull()),
                              dim_gov, "region")
            .join(F.broadcast(dim_date.select("date_key", "season")), "date_key"))
    return rows.groupBy("region", "season").agg(
        F.count(F.lit(1)).alias("day_count"),
        F.avg(t).alias("avg_temperature"), F.min(t).alias("min_temperature"),
        F.max(t).alias("max_temperature"),
        F.count_if(t >= HOT_DAY_CELSIUS).alias("hot_days"))


def annual_means(fact_weather: DataFrame, dim_gov: DataFrame) -> DataFrame:
    """Per governorate and calendar year: day count and mean daily temperature."""
    return (_with_governorate(fact_weather, dim_gov, "governorate_name")
            .groupBy("governorate_name", F.year("date").alias("year"))
            .agg(F.count(F.lit(1)).alias("day_count"),
                 F.avg("temperature_2m_mean").alias("avg_temperature")))


def year_over_year(fact_weather: DataFrame, dim_gov: DataFrame) -> DataFrame:
    """Annual mean per governorate and its change from the previous calendar year.

    The previous row of the governorate's years is used only when it is exactly
    ``year - 1``, so a gap year gives NULL instead of bridging to an older one. The
    window holds one governorate's annual rows (bounded by the number of years).
    """
    annual = annual_means(fact_weather, dim_gov)
    w = Window.partitionBy("governorate_name").orderBy("year")
    prev_year, prev_mean = F.lag("year").over(w), F.lag("avg_temperature").over(w)
    return annual.select(
        "governorate_name", F.col("year").cast("int"), "day_count", "avg_temperature",
        F.when(prev_year == F.col("year") - 1, F.col("avg_temperature") - prev_mean)
        .alias("change"))


def climate_trend(fact_weather: DataFrame, dim_gov: DataFrame) -> DataFrame:
    """Least-squares slope and intercept of annual mean temperature on year."""
    points = annual_means(fact_weather, dim_gov).where(F.col("avg_temperature").isNotNull())
    y, x = F.col("avg_temperature"), F.col("year").cast("double")
    return points.groupBy("governorate_name").agg(
        F.count(F.lit(1)).alias("year_count"),
        F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"))


AQI_BUCKETS = (("good_hours", "Good"), ("fair_hours", "Fair"),
               ("moderate_hours", "Moderate"), ("poor_hours", "Poor"),
               ("very_poor_hours", "Very Poor"), ("unknown_hours", "Unknown"))


def air_quality_profile(fact_air: DataFrame, dim_gov: DataFrame) -> DataFrame:
    """Hours per AQI category and mean pollutant levels per governorate."""
    cat = F.col("air_quality_category")
    return (_with_governorate(fact_air, dim_gov, "governorate_name")
            .groupBy("governorate_name").agg(
                F.count(F.lit(1)).alias("hours"),
                *[F.count_if(cat == label).alias(name) for name, label in AQI_BUCKETS],
                F.avg("air_quality_index").alias("avg_aqi"),
                F.avg("particulate_matter_2_5").alias("avg_pm2_5"),
                F.avg("particulate_matter_10").alias("avg_pm10"),
                F.avg("nitrogen_dioxide").alias("avg_no2"),
                F.avg("ozone").alias("avg_o3")))


def solar_potential(fact_solar: DataFrame, dim_gov: DataFrame) -> DataFrame:
    """Mean daily irradiance (sum of hourly W/m2 per day) and peak UV per governorate."""
    daily = (fact_solar.groupBy("governorate_key", F.to_date("datetime").alias("day"))
             .agg(F.sum("all_sky_surface_shortwave_downward").alias("daily_irradiance"),
                  F.max("all_sky_surface_uv_index").alias("day_peak_uv"),
                  F.count(F.lit(1)).alias("day_hours")))
    return (_with_governorate(daily, dim_gov, "governorate_name")
            .groupBy("governorate_name").agg(
                F.count(F.lit(1)).alias("day_count"),
                F.sum("day_hours").cast("bigint").alias("hours"),
                F.avg("daily_irradiance").alias("avg_daily_irradiance"),
                F.max("day_peak_uv").alias("peak_uv_index")))


def _rank_nullable(df: DataFrame, key: str, col: str, out: str, descending: bool
                   ) -> DataFrame:
    """``(key, out)``: SQL ``rank()`` over ``col`` (ties share the smallest rank) for
    non-NULL values; rows with NULL get no rank. ``df`` must be materialized."""
    order = F.col(col).desc() if descending else F.col(col).asc()
    ranked = global_number(df.select(key, col).where(F.col(col).isNotNull()), [order], out,
                           method="rank", materialize=False)
    return ranked.select(key, F.col(out).cast("int").alias(out))


def governorate_comparison(fact_weather: DataFrame, fact_air: DataFrame,
                           fact_solar: DataFrame, dim_gov: DataFrame,
                           year: int | None = None) -> DataFrame:
    """Mean temperature, AQI and UV per governorate with ranks, optionally for one year."""
    def per_key(fact, time_col, measure, out):
        if year is not None:
            fact = fact.where(F.year(time_col) == F.lit(int(year)))
        return fact.groupBy("governorate_key").agg(F.avg(measure).alias(out))

    weather = per_key(fact_weather, "date", "temperature_2m_mean", "avg_temperature")
    air = per_key(fact_air, "datetime", "air_quality_index", "avg_aqi")
    solar = per_key(fact_solar, "datetime", "all_sky_surface_uv_index", "avg_uv_index")
    joined = (weather.join(air, "governorate_key", "full_outer")
              .join(solar, "governorate_key", "full_outer"))
    # One row per governorate, read by the three rankings: materialize once.
    named = cut_lineage(_with_governorate(joined, dim_gov, "governorate_name")
                        .drop("governorate_key"))
    key = "governorate_name"
    out = named
    for col, rank, desc in (("avg_temperature", "temperature_rank", True),
                            ("avg_aqi", "aqi_rank", False),
                            ("avg_uv_index", "uv_rank", True)):
        out = out.join(_rank_nullable(named, key, col, rank, desc), key, "left")
    return out.select("governorate_name", "avg_temperature", "avg_aqi", "avg_uv_index",
                      "temperature_rank", "aqi_rank", "uv_rank")



# Measures at or below this are fill values for missing ones.
FILL_VALUE = -900.0


def measured(name: str) -> Column:
    """A measure, NULL where it holds a fill value."""
    return F.when(F.col(name) > FILL_VALUE, F.col(name))


def daily_environment(fact_weather: DataFrame, fact_air: DataFrame, fact_solar: DataFrame,
                      dim_gov: DataFrame) -> DataFrame:
    """Weather, air quality and sunshine of each governorate and day side by side.

    A day is listed if any fact has it; one without hours in a fact has 0 hours there.
    """
    key = ["governorate_key", "date"]
    weather = fact_weather.select(
        *key, measured("temperature_2m_mean").alias("temperature"),
        measured("precipitation_corrected").alias("precipitation"),
        measured("wind_speed_10m_mean").alias("wind_speed"))
    air = fact_air.groupBy("governorate_key", F.to_date("datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("air_hours"), F.avg(measured("air_quality_index")).alias("avg_aqi"),
        F.avg(measured("particulate_matter_2_5")).alias("avg_pm2_5"))
    solar = fact_solar.groupBy("governorate_key", F.to_date("datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("solar_hours"),
        F.sum(measured("all_sky_surface_shortwave_downward")).alias("irradiance"),
        F.max(measured("all_sky_surface_uv_index")).alias("peak_uv_index"))
    days = weather.join(air, key, "full_outer").join(solar, key, "full_outer")
    names = dim_gov.select("governorate_key", "governorate_name")
    return days.join(names, "governorate_key").select(
        "governorate_name", "date", "temperature", "precipitation", "wind_speed",
        F.coalesce("air_hours", F.lit(0)).cast("bigint").alias("air_hours"), "avg_aqi", "avg_pm2_5",
        F.coalesce("solar_hours", F.lit(0)).cast("bigint").alias("solar_hours"), "irradiance",
        "peak_uv_index")


# Names of the live side that the warehouse spells otherwise.
LIVE_NAMES = {"FAIYUM": "FAYOUM", "MATRUH": "MATROUH"}


def live_climate_anomaly(silver_weather: DataFrame, readings: DataFrame) -> DataFrame:
    """How each day of live readings compares with all history of its place and month."""
    name = F.upper(F.trim(F.col("governorate")))
    for live, stored in LIVE_NAMES.items():
        name = F.when(name == live, stored).otherwise(name)
    days = (readings.where(F.col("main_temp").isNotNull())
            .groupBy(name.alias("governorate"), F.to_date("timestamp").alias("day"))
            .agg(F.avg("main_temp").alias("live_temperature")))
    past = silver_weather.select("governorate", F.month("date").alias("month"),
                                 measured("temperature_2m_mean").alias("t")).dropna()
    normal = past.groupBy("governorate", "month").agg(
        F.count(F.lit(1)).alias("history_days"), F.avg("t").alias("normal_temperature"),
        F.min("t").alias("lowest"), F.max("t").alias("highest"))
    live = F.col("live_temperature")
    return days.withColumn("month", F.month("day")).join(
        normal, ["governorate", "month"], "left").select(
        "governorate", "day", "live_temperature",
        F.coalesce("history_days", F.lit(0)).cast("bigint").alias("history_days"),
        "normal_temperature", (live - F.col("normal_temperature")).alias("anomaly"),
        ((live > F.col("highest")) | (live < F.col("lowest"))).alias("unprecedented"))
