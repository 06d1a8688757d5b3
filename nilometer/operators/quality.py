"""Data tests on the gold tables: unique, not-NULL and relationship checks.

The tests are declared as data (``TESTS``). Each check returns its findings as
rows; nothing is raised, so a caller decides what a failure means. Not-NULL
counts of one table are taken in a single scan; orphan searches are anti joins
against the (small) dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# Declared data tests of the gold tables: (table, column, test[, parent table]).
TESTS: tuple[tuple[str, ...], ...] = (
    ("dim_governorate", "governorate_key", "unique"),
    ("dim_governorate", "governorate_key", "not_null"),
    ("dim_governorate", "governorate_name", "unique"),
    ("dim_governorate", "governorate_name", "not_null"),
    ("dim_governorate", "region", "not_null"),
    ("dim_date", "date_key", "unique"),
    ("dim_date", "date_key", "not_null"),
    ("dim_date", "date_value", "unique"),
    ("dim_date", "date_value", "not_null"),
    ("dim_date", "year", "not_null"),
    ("dim_date", "season", "not_null"),
    ("fact_air_pollution", "air_pollution_key", "unique"),
    ("fact_air_pollution", "air_pollution_key", "not_null"),
    ("fact_air_pollution", "governorate_key", "not_null"),
    ("fact_air_pollution", "governorate_key", "relationships", "dim_governorate"),
    ("fact_air_pollution", "date_key", "not_null"),
    ("fact_air_pollution", "date_key", "relationships", "dim_date"),
    ("fact_air_pollution", "datetime", "not_null"),
    ("fact_solar_energy", "solar_energy_key", "unique"),
    ("fact_solar_energy", "solar_energy_key", "not_null"),
    ("fact_solar_energy", "governorate_key", "not_null"),
    ("fact_solar_energy", "governorate_key", "relationships", "dim_governorate"),
    ("fact_solar_energy", "date_key", "not_null"),
    ("fact_solar_energy", "date_key", "relationships", "dim_date"),
    ("fact_solar_energy", "datetime", "not_null"),
    ("fact_weather", "weather_key", "unique"),
    ("fact_weather", "weather_key", "not_null"),
    ("fact_weather", "governorate_key", "not_null"),
    ("fact_weather", "governorate_key", "relationships", "dim_governorate"),
    ("fact_weather", "date_key", "not_null"),
    ("fact_weather", "date_key", "relationships", "dim_date"),
    ("fact_weather", "date", "not_null"),
)


def _tests(kind: str):
    return [t for t in TESTS if t[2] == kind]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_values(df: DataFrame, table: str, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring in two or more rows."""
    return (df.select(F.col(column).cast("string").alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                    "value", "occurrences"))


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column, value) that breaks a declared uniqueness test."""
    return _union([duplicate_values(tables[t], t, c) for t, c, _ in _tests("unique")])


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every declared not-NULL column; one scan per table, always 19 rows."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for t, c, _ in _tests("not_null"):
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        counts = tables[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
            for c in cols])).alias("s"))
        parts.append(stacked.select(F.lit(t).alias("table_name"), "s.column_name",
                                    F.col("s.null_count").cast("bigint").alias("null_count")))
    return _union(parts)


_PARENT_KEY = {"dim_governorate": "governorate_key", "dim_date": "date_key"}


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(parent_key).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_relationships(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan count of each declared relationship; always six rows."""
    parts = []
    for t, c, _, parent in _tests("relationships"):
        found = orphans(tables[t], c, tables[parent], _PARENT_KEY[parent])
        parts.append(found.agg(F.count(F.lit(1)).alias("orphan_count")).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
            F.lit(parent).alias("parent"), "orphan_count"))
    return _union(parts)


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """All declared tests: failures per test and whether it passed; always 32 rows."""
    unique = _union([
        duplicate_values(tables[t], t, c).agg(F.count(F.lit(1)).alias("failures"))
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.lit("unique").alias("test"), "failures")
        for t, c, _ in _tests("unique")])
    not_null = check_not_null(tables).select(
        "table_name", "column_name", F.lit("not_null").alias("test"),
        F.col("null_count").alias("failures"))
    rel = check_relationships(tables).select(
        "table_name", "column_name", F.lit("relationships").alias("test"),
        F.col("orphan_count").alias("failures"))
    return (unique.unionByName(not_null).unionByName(rel)
            .withColumn("failures", F.col("failures").cast("bigint"))
            .withColumn("passed", F.col("failures") == 0))


def failing_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The rows behind each failing test, keyed ``table.column.test``, for storage."""
    out = {}
    for spec in TESTS:
        t, c, kind = spec[:3]
        df = tables[t]
        if kind == "unique":
            dup = duplicate_values(df, t, c).select(F.col("value").alias("__v"))
            rows = df.join(dup, df[c].cast("string") == dup["__v"], "left_semi")
        elif kind == "not_null":
            rows = df.where(F.col(c).isNull())
        else:
            parent = spec[3]
            rows = orphans(df, c, tables[parent], _PARENT_KEY[parent])
        out[f"{t}.{c}.{kind}"] = rows
    return out
