"""Hourly and daily rollups of readings, their windowed refresh and mergeable partials.

A rollup row is finalized from *partials* (count, sums and counts of non-NULL
values, minima, maxima). Partials of disjoint reading sets merge by adding
sums and counts and taking min / max, which lets a stream extend a rollup
built in batch without re-reading old readings.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, functions as F

from nilometer.operators.readings import _ts, prune_days, ts_lit

# (output, source column, aggregate) of each rollup; "mean" aggregates ignore NULLs.
HOURLY = (("avg_temperature", "main_temp", "mean"),
          ("min_temperature", "main_temp_min", "min"),
          ("max_temperature", "main_temp_max", "max"),
          ("avg_humidity", "main_humidity", "mean"),
          ("avg_wind_speed", "wind_speed", "mean"),
          ("avg_pressure", "main_pressure", "mean"),
          ("avg_visibility", "visibility", "mean"))
DAILY = (("avg_temperature", "main_temp", "mean"),
         ("min_temperature", "main_temp_min", "min"),
         ("max_temperature", "main_temp_max", "max"),
         ("avg_humidity", "main_humidity", "mean"),
         ("avg_wind_speed", "wind_speed", "mean"),
         ("avg_pressure", "main_pressure", "mean"),
         ("max_cloudiness", "clouds_all", "max"))

WIDTHS = {"hour": ("1 hour", HOURLY), "day": ("1 day", DAILY)}
KEYS = ["bucket", "governorate"]


def bucket_of(ts: Column | str, width: str) -> Column:
    """Start of the UTC time bucket of ``width`` ('1 minute', '1 hour', '1 day')."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.window(col, width).start


def partial_aggs(spec) -> list[Column]:
    """Aggregates of the mergeable partial state of one rollup."""
    aggs = [F.count(F.lit(1)).alias("reading_count")]
    for out, src, kind in spec:
        if kind == "mean":
            aggs += [F.sum(F.col(src).cast("double")).alias(f"{out}__sum"),
                     F.count(src).alias(f"{out}__n")]
        elif kind == "min":
            aggs.append(F.min(src).alias(out))
        else:
            aggs.append(F.max(src).alias(out))
    return aggs


def merge_aggs(spec) -> list[Column]:
    """Aggregates that merge partial rows of the same key."""
    aggs = [F.sum("reading_count").cast("bigint").alias("reading_count")]
    for out, _, kind in spec:
        if kind == "mean":
            aggs += [F.sum(f"{out}__sum").alias(f"{out}__sum"),
                     F.sum(f"{out}__n").cast("bigint").alias(f"{out}__n")]
        elif kind == "min":
            aggs.append(F.min(out).alias(out))
        else:
            aggs.append(F.max(out).alias(out))
    return aggs


def finalize(partials: DataFrame, spec) -> DataFrame:
    """Partial state -> rollup columns (means are sum / count, NULL for no values)."""
    cols = [F.col("bucket"), F.col("governorate"),
            F.col("reading_count").cast("bigint").alias("reading_count")]
    for out, src, kind in spec:
        if kind == "mean":
            n = F.col(f"{out}__n")
            cols.append(F.when(n > 0, F.col(f"{out}__sum") / n).alias(out))
        else:
            cols.append(F.col(out))
    return partials.select(*cols)


def rollup_partials(readings: DataFrame, granularity: str) -> DataFrame:
    width, spec = WIDTHS[granularity]
    return (readings.groupBy(bucket_of("timestamp", width).alias("bucket"), "governorate")
            .agg(*partial_aggs(spec)))


def merge_partials(*parts: DataFrame, granularity: str) -> DataFrame:
    """Merge partial rows per key."""
    _, spec = WIDTHS[granularity]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*KEYS).agg(*merge_aggs(spec))


def weather_hourly(readings: DataFrame) -> DataFrame:
    """Per UTC hour and governorate: count, means, minimum and maximum temperature."""
    return finalize(rollup_partials(readings, "hour"), HOURLY)


def weather_daily(readings: DataFrame) -> DataFrame:
    """Per UTC day and governorate: count, means, extremes and greatest cloudiness."""
    return finalize(rollup_partials(readings, "day"), DAILY)


def refresh_window(as_of, start: timedelta, end: timedelta):
    """``[as_of - start, as_of - end)`` as two datetimes."""
    t = _ts(as_of)
    return t - start, t - end


def refresh_rollup(readings: DataFrame, granularity: str, as_of,
                   start: timedelta, end: timedelta) -> DataFrame:
    """Recompute the buckets lying wholly inside ``[as_of - start, as_of - end)``.

    Only readings inside the window are scanned (a pushed-down range); buckets
    cut by a window edge are left out.
    """
    lo, hi = refresh_window(as_of, start, end)
    width = timedelta(hours=1) if granularity == "hour" else timedelta(days=1)
    rows = prune_days(readings, "timestamp", lo, hi).where(
        (F.col("timestamp") >= ts_lit(lo)) & (F.col("timestamp") < ts_lit(hi)))
    _, spec = WIDTHS[granularity]
    out = finalize(rollup_partials(rows, granularity), spec)
    return out.where((F.col("bucket") >= ts_lit(lo))
                     & (F.col("bucket") <= ts_lit(hi - width)))


def refresh_hourly_rollup(readings: DataFrame, as_of) -> DataFrame:
    return refresh_rollup(readings, "hour", as_of, timedelta(hours=3), timedelta(hours=1))


def refresh_daily_rollup(readings: DataFrame, as_of) -> DataFrame:
    return refresh_rollup(readings, "day", as_of, timedelta(days=3), timedelta(days=1))


def minute_trend(readings: DataFrame) -> DataFrame:
    """Mean temperature and humidity per UTC minute over all governorates together."""
    return (readings.groupBy(bucket_of("timestamp", "1 minute").alias("minute"))
            .agg(F.count(F.lit(1)).alias("reading_count"),
                 F.avg("main_temp").alias("avg_temperature"),
                 F.avg("main_humidity").alias("avg_humidity"))
            .orderBy("minute"))


def temperature_heatmap(readings: DataFrame, start, end) -> DataFrame:
    """Governorate x UTC hour grid of mean temperature over ``start <= timestamp <= end``."""
    rows = prune_days(readings, "timestamp", start, end).where(
        F.col("timestamp").between(ts_lit(start), ts_lit(end)))
    return (rows.groupBy(bucket_of("timestamp", "1 hour").alias("bucket"), "governorate")
            .agg(F.avg("main_temp").alias("avg_temperature"),
                 F.count(F.lit(1)).alias("reading_count")))


def hourly_history(readings: DataFrame, governorate: str, n: int = 24) -> DataFrame:
    """The newest ``n`` hourly buckets of one governorate (exact name)."""
    one = readings.where(F.col("governorate") == F.lit(governorate))
    return weather_hourly(one).orderBy(F.desc("bucket")).limit(int(n))


def upsert_rollup(spark, path: str, rows: DataFrame) -> None:
    """Replace the recomputed buckets in the stored rollup; other buckets stay as they are."""
    from nilometer.operators import incremental as inc
    inc.upsert_table(spark, path, rows, KEYS, "bucket", sort_cols=["bucket", "governorate"])
