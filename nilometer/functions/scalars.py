"""Scalar helpers: time assembly, keys, rounding, units and dashboard selectors."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def timestamp_from_parts(year, month, day, hour) -> Column:
    """On-the-hour zoneless timestamp; NULL when a part is NULL or the instant is not real."""
    return F.try_make_timestamp_ntz(_c(year), _c(month), _c(day), _c(hour),
                                    F.lit(0), F.lit(0))


def date_key(d: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    return F.date_format(_c(d), "yyyyMMdd").cast("int")


# Text written for a NULL part of a surrogate key (the sentinel of the widely used
# surrogate-key macro, so keys stay comparable with warehouses built with it).
KEY_NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def key_text(col: Column, kind: str) -> Column:
    """Text form of a key part: dates ``yyyy-MM-dd``, times ``yyyy-MM-dd HH:mm:ss.SSS``."""
    if kind == "date":
        text = F.date_format(col, "yyyy-MM-dd")
    elif kind == "timestamp":
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss.SSS")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(KEY_NULL_SENTINEL))


def surrogate_key(*parts: tuple[Column | str, str]) -> Column:
    """Lower-case hex MD5 of the parts' text joined by '-'.

    Each part is ``(column, kind)`` with kind ``date``, ``timestamp`` or ``text``.
    """
    return F.md5(F.concat_ws("-", *[key_text(_c(c), k) for c, k in parts]))


def round_half_up(x: Column | str, places: int) -> Column:
    """Round half away from zero in decimal arithmetic (20.05 -> 20.1, 1.005 -> 1.01)."""
    return F.round(_c(x).cast("decimal(38,10)"), places).cast("double")


def kelvin_to_celsius(k: Column | str) -> Column:
    """Kelvin -> Celsius rounded half-up to 2 places (301.48 -> 28.33)."""
    return F.round(_c(k).cast("decimal(38,10)") - F.lit(273.15).cast("decimal(10,2)"),
                   2).cast("double")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds with microsecond fractions; NULL if either is NULL."""
    return (F.unix_micros(_c(later).cast("timestamp"))
            - F.unix_micros(_c(earlier).cast("timestamp"))) / F.lit(1_000_000.0)


def full_match(col: Column | str, pattern: str) -> Column:
    """Dashboard selector: regex matching the whole text, case-sensitive; 'All' is '.*'."""
    if pattern in (None, "All", "$__all"):
        return _c(col).isNotNull()
    return _c(col).rlike(rf"(?s)\A(?:{pattern})\z")


def in_int_list(col: Column | str, items: str) -> Column:
    """Whether an integer column equals an item of a comma-separated list; NULL never does."""
    values = [int(v.strip()) for v in str(items).split(",") if v.strip()]
    return _c(col).isNotNull() & _c(col).isin(values)


def register_sql_functions(spark) -> None:
    """Expose the unit conversion to SQL users as ``kelvin_to_celsius(k)``."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION kelvin_to_celsius(k DOUBLE) "
              "RETURNS DOUBLE RETURN CAST(ROUND(CAST(k AS DECIMAL(38, 10)) - 273.15, 2) "
              "AS DOUBLE)")
