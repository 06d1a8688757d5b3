"""Order-insensitive comparison of a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for f in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(f)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return float(f"{v:.9g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def rows_of_duck(rel):
    return sorted((tuple(norm(x) for x in r) for r in rel.fetchall()), key=_key)


def close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-7):
                return False
        elif x != y:
            return False
    return True


def same_rows(spark_rows, duck_rows) -> bool:
    return len(spark_rows) == len(duck_rows) and all(
        close(a, b) for a, b in zip(spark_rows, duck_rows))


# Spark type -> DuckDB type of the same values.
DUCK_TYPES = {"IntegerType()": "INTEGER", "LongType()": "BIGINT", "DoubleType()": "DOUBLE",
              "StringType()": "VARCHAR", "DateType()": "DATE", "BooleanType()": "BOOLEAN",
              "TimestampType()": "TIMESTAMP WITH TIME ZONE", "TimestampNTZType()": "TIMESTAMP",
              "ArrayType(IntegerType(), True)": "INTEGER[]"}


def type_mismatches(df, rel):
    return [(f.name, repr(f.dataType), str(t)) for f, t in zip(df.schema.fields, rel.types)
            if DUCK_TYPES.get(repr(f.dataType)) != str(t)]
