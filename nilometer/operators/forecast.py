"""Temperature forecasts per governorate from the history, built from aggregates only.

Two horizons:

* **monthly**, from the daily warehouse history: a per-governorate monthly
  climatology plus a linear trend of the anomalies (least squares per
  governorate), projected over the next months after the last observed one;
* **hourly**, from the live readings: the governorate's mean temperature per
  UTC hour of day, shifted by how far its last day ran above or below that
  profile, projected over the next hours after its newest reading.

Every step is a grouped aggregate or an equi-join on (governorate, month) or
(governorate, hour), so the work is partitioned by governorate and month/hour;
nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Air temperatures (°C) that occur on Earth. Others are fill values or faults.
PLAUSIBLE = (-90.0, 60.0)
# Days after which a reading counts a third (1/e) of a new one in the hourly profile.
PROFILE_DAYS = 30

OUTPUT = ["governorate", "source", "period_start", "granularity", "predicted_temperature",
          "history_points"]


def monthly_forecast(silver_weather: DataFrame, months: int = 12,
                     until_year: int | None = None) -> DataFrame:
    """Next ``months`` monthly mean temperatures per governorate, or, with
    ``until_year``, every month after the governorate's last one up to that year's end."""
    daily = silver_weather.where(F.col("temperature_2m_mean").between(*PLAUSIBLE))
    monthly = (daily.groupBy("governorate", F.year("date").alias("y"),
                             F.month("date").alias("m"))
               .agg(F.avg("temperature_2m_mean").alias("t")))
    clim = monthly.groupBy("governorate", "m").agg(F.avg("t").alias("clim"))
    t_frac = F.col("y") + (F.col("m") - F.lit(0.5)) / 12.0
    anomalies = (monthly.join(clim, ["governorate", "m"])
                 .select("governorate", t_frac.alias("tf"), (F.col("t") - F.col("clim"))
                         .alias("a"), "y", "m"))
    trend = anomalies.groupBy("governorate").agg(
        F.coalesce(F.regr_slope("a", "tf"), F.lit(0.0)).alias("beta"),
        F.coalesce(F.regr_intercept("a", "tf"), F.lit(0.0)).alias("alpha"),
        F.max(F.col("y") * 12 + F.col("m") - 1).alias("last_index"),
        F.count(F.lit(1)).alias("history_points"))
    n = (F.lit(int(months)) if until_year is None
         else F.lit(int(until_year) * 12 + 11) - F.col("last_index"))
    seq = F.when(n >= 1, F.sequence(F.lit(1), n.cast("int"))).otherwise(
        F.array().cast("array<int>"))
    steps = trend.select("*", F.explode(seq).alias("step"))
    idx = F.col("last_index") + F.col("step")
    future = steps.select("governorate", "alpha", "beta", "history_points",
                          F.floor(idx / 12).cast("int").alias("y"),
                          (idx % 12 + 1).cast("int").alias("m"))
    pred = future.join(clim, ["governorate", "m"], "left")
    tf = F.col("y") + (F.col("m") - F.lit(0.5)) / 12.0
    # A month never observed for a governorate has no climatology and no forecast.
    return pred.where(F.col("clim").isNotNull()).select(
        "governorate", F.lit("daily_history").alias("source"),
        F.make_timestamp(F.col("y"), F.col("m"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        .alias("period_start"),
        F.lit("month").alias("granularity"),
        (F.col("clim") + F.col("alpha") + F.col("beta") * tf).alias("predicted_temperature"),
        F.col("history_points").cast("bigint"))


def hourly_forecast(readings: DataFrame, hours: int = 24, profile_days: int = PROFILE_DAYS
                    ) -> DataFrame:
    """Next ``hours`` hourly temperatures per governorate from the live readings."""
    rows = readings.where(F.col("main_temp").between(*PLAUSIBLE)).select(
        "governorate", "timestamp", "main_temp", F.hour("timestamp").alias("h"))
    newest = rows.groupBy("governorate").agg(F.max("timestamp").alias("last_ts"),
                                             F.count(F.lit(1)).alias("history_points"))
    # All readings count, the less the older they are.
    age_days = (F.unix_seconds("last_ts") - F.unix_seconds("timestamp")) / 86400.0
    age = F.least(age_days / profile_days, F.lit(600.0))
    recent = rows.join(newest, "governorate").withColumn("w", F.exp(-age))
    profile = recent.groupBy("governorate", "h").agg(
        (F.sum(F.col("main_temp") * F.col("w")) / F.sum("w")).alias("p"))
    last_day = (recent.where(F.col("timestamp") > F.col("last_ts") - F.expr("INTERVAL 1 DAY"))
                .join(profile, ["governorate", "h"])
                .groupBy("governorate").agg(F.avg(F.col("main_temp") - F.col("p"))
                                            .alias("offset")))
    base = newest.join(last_day, "governorate", "left").select(
        "governorate", "history_points", F.coalesce("offset", F.lit(0.0)).alias("offset"),
        F.date_trunc("hour", "last_ts").alias("last_hour"))
    steps = base.select("*", F.explode(F.sequence(F.lit(1), F.lit(int(hours)))).alias("k"))
    future = steps.select("governorate", "history_points", "offset",
                          (F.col("last_hour") + F.make_dt_interval(hours=F.col("k")))
                          .alias("period_start"))
    pred = (future.withColumn("h", F.hour("period_start"))
            .join(profile, ["governorate", "h"], "left"))
    return pred.where(F.col("p").isNotNull()).select(
        "governorate", F.lit("live_readings").alias("source"),
        F.col("period_start").cast("timestamp_ntz").alias("period_start"),
        F.lit("hour").alias("granularity"),
        (F.col("p") + F.col("offset")).alias("predicted_temperature"),
        F.col("history_points").cast("bigint"))


def temperature_forecast(silver_weather: DataFrame, readings: DataFrame,
                         months: int = 12, hours: int = 24) -> DataFrame:
    """Monthly forecasts from the warehouse history and hourly ones from live readings."""
    monthly = monthly_forecast(silver_weather, months).withColumn(
        "period_start", F.col("period_start").cast("timestamp_ntz"))
    return monthly.unionByName(hourly_forecast(readings, hours)).select(*OUTPUT)


def monthly_backtest(silver_weather: DataFrame, holdout_year: int) -> DataFrame:
    """Held-out accuracy of the monthly forecast per governorate.

    The model is fitted on the years before ``holdout_year`` and scored on that
    year's monthly means, next to the flat mean of the training years as a
    baseline: months scored, mean absolute error of each, and whether the
    forecast beat the baseline.
    """
    daily = silver_weather.where(F.col("temperature_2m_mean").between(*PLAUSIBLE))
    train = daily.where(F.year("date") < int(holdout_year))
    actual = (daily.where(F.year("date") == int(holdout_year))
              .groupBy("governorate", F.month("date").alias("m"))
              .agg(F.avg("temperature_2m_mean").alias("actual")))
    last_train = train.groupBy("governorate").agg(F.max(F.year("date")).alias("last_year"))
    pred = (monthly_forecast(train, until_year=int(holdout_year))
            .where(F.year("period_start") == int(holdout_year))
            .select("governorate", F.month("period_start").alias("m"),
                    "predicted_temperature"))
    flat = train.groupBy("governorate").agg(F.avg("temperature_2m_mean").alias("flat"))
    scored = (actual.join(pred, ["governorate", "m"]).join(flat, "governorate")
              .join(last_train, "governorate"))
    return scored.groupBy("governorate").agg(
        F.count(F.lit(1)).alias("months_scored"),
        F.avg(F.abs(F.col("actual") - F.col("predicted_temperature"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("actual") - F.col("flat"))).alias("baseline_mae"),
        F.max("last_year").alias("last_training_year")).withColumn(
        "beats_baseline", F.col("forecast_mae") < F.col("baseline_mae"))
