"""Intermediate tables, and expressions over texts that several operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from nilometer.session import new_work_dir

#: The characters that separate words: space and the five ASCII controls tab to carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder of the session and read it back.

    For results that several later jobs read: each reads only the columns it needs, and
    a lost executor costs a new read, not the work before it. The table stays in the
    folder, since the returned DataFrame reads it lazily; whoever owns the folder clears it.
    ``options`` are those of the Parquet writer.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, after limiting how many of its session's rows Python workers get at a time.

    The default of 10,000 suits numbers. With texts it would hold a whole file in memory
    several times. A limit that was set to anything else stays.
    """
    name, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", df.sparkSession.conf
    if conf.get(name) == "10000":
        conf.set(name, "500")
    return df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than white space; none for NULL."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return (F.when(F.length(trimmed) > 0, F.split(trimmed, f"[{WHITE_SPACE}]+"))
            .otherwise(F.array().cast("array<string>")))


def number_list(values: list[float]) -> Column:
    """A constant array, parsed from one literal (the optimizer folds it into a value)."""
    return F.split(F.lit(",".join(f"{v:.6g}" for v in values)), ",").cast("array<double>")
