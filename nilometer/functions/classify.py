"""Classifiers: each maps a measure column to a label; the first matching branch wins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F

from nilometer.reference_data import OTHER_REGION, REGIONS, WEEKEND_DAYS

UNKNOWN = "Unknown"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def aqi_category(aqi: Column | str) -> Column:
    """Air-quality index (1-5 scale): Good, Fair, Moderate, Poor, Very Poor; else Unknown."""
    x = _c(aqi)
    return (F.when(x <= 1, "Good").when(x <= 2, "Fair").when(x <= 3, "Moderate")
            .when(x <= 4, "Poor").when(x <= 5, "Very Poor").otherwise(UNKNOWN))


def uv_category(uv: Column | str) -> Column:
    """UV index: Low (<=2), Moderate (<=5), High (<=7), Very High (<=10), Extreme."""
    x = _c(uv)
    return (F.when(x.isNull(), UNKNOWN).when(x <= 2, "Low").when(x <= 5, "Moderate")
            .when(x <= 7, "High").when(x <= 10, "Very High").otherwise("Extreme"))


def temperature_category(t: Column | str) -> Column:
    """Mean daily temperature: Cold (<10), Mild (<20), Warm (<30), Hot."""
    x = _c(t)
    return (F.when(x.isNull(), UNKNOWN).when(x < 10, "Cold").when(x < 20, "Mild")
            .when(x < 30, "Warm").otherwise("Hot"))


def humidity_category(rh: Column | str) -> Column:
    """Relative humidity: Dry (<30), Comfortable (<60), Humid."""
    x = _c(rh)
    return (F.when(x.isNull(), UNKNOWN).when(x < 30, "Dry").when(x < 60, "Comfortable")
            .otherwise("Humid"))


def precipitation_category(mm: Column | str) -> Column:
    """Daily rain: No Rain (=0), Light (<2.5, negatives included), Moderate (<10), Heavy."""
    x = _c(mm)
    return (F.when(x.isNull(), UNKNOWN).when(x == 0, "No Rain").when(x < 2.5, "Light Rain")
            .when(x < 10, "Moderate Rain").otherwise("Heavy Rain"))


def region_of(name: Column | str, regions: dict[str, Sequence[str]] | None = None) -> Column:
    """Region of a clean governorate name by exact match; anything else is Other."""
    x = _c(name)
    expr = None
    for region, members in (REGIONS if regions is None else regions).items():
        cond = x.isin(list(members))
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return expr.otherwise(OTHER_REGION)


def season_of(d: Column | str) -> Column:
    """Meteorological season of a date: Winter (Dec-Feb), Spring, Summer, Autumn."""
    m = F.month(_c(d))
    return (F.when(m.isin(12, 1, 2), "Winter").when(m.isin(3, 4, 5), "Spring")
            .when(m.isin(6, 7, 8), "Summer").otherwise("Autumn"))


def day_number(d: Column | str) -> Column:
    """Day of week numbered 0 = Sunday ... 6 = Saturday."""
    return F.dayofweek(_c(d)) - 1


def is_weekend(d: Column | str, days: Sequence[int] = WEEKEND_DAYS) -> Column:
    """Whether the day number (0 = Sunday) is one of ``days``; by default Saturday only."""
    return day_number(d).isin(list(days))


def threshold_band(value: Column | str, steps: Sequence[float]) -> Column:
    """How many ascending ``steps`` are <= the value (0 below the first); NULL stays NULL."""
    x = _c(value)
    total = None
    for s in steps:
        term = F.when(x >= F.lit(s), 1).otherwise(0)
        total = term if total is None else total + term
    return F.when(x.isNull(), F.lit(None).cast("int")).otherwise(total.cast("int"))
