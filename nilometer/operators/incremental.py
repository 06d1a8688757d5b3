"""Incremental tables on plain Parquet: high-water marks, keyed upserts, schema evolution.

A table is a folder of Parquet files partitioned by a function of its key (the
year of its time column), so replacing a key never moves it across partitions.
An upsert rewrites only the partitions its delta touches, through dynamic
partition overwrite. The high-water mark of a table is stored beside it, in
``_high_water`` (ignored by readers of the table), and only after the data
write succeeded; a failed run therefore leaves the mark where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nilometer.session import cut_lineage

EPOCH = "1970-01-01 00:00:00"
PART = "part_year"
LOAD = "load_no"
MARK_DIR = "_high_water"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def high_water_mark(target: DataFrame | None, col: str) -> str:
    """Greatest ``col`` of the target, or the epoch when the target is empty or absent.

    One aggregate; only this single value reaches the driver.
    """
    if target is None:
        return EPOCH
    value = target.agg(F.max(col).cast("string").alias("m")).first()["m"]
    return value if value is not None else EPOCH


def rows_after_high_water(source: DataFrame, col: str, mark: str) -> DataFrame:
    """Rows with ``col`` strictly above ``mark``; a literal bound, pushed to the scan."""
    return source.where(F.col(col) > F.lit(mark).cast("timestamp_ntz"))


def upsert(target: DataFrame | None, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key is not in ``delta``, plus all of ``delta``.

    Never deletes a key. New columns of ``delta`` are NULL on old rows and old
    columns missing from ``delta`` are NULL on new rows, none is dropped.
    """
    if target is None:
        return delta
    kept = target.join(delta.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(delta, allowMissingColumns=True)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table (all partitions, merged schema) or None when absent."""
    if not path_exists(spark, path):
        return None
    return spark.read.option("mergeSchema", "true").parquet(path)


def stored_mark(spark: SparkSession, path: str) -> str:
    """The stored high-water mark of a table, or the epoch."""
    mark_path = f"{path}/{MARK_DIR}"
    if not path_exists(spark, mark_path):
        return EPOCH
    row = spark.read.parquet(mark_path).first()
    return row["mark"] if row and row["mark"] else EPOCH


def store_mark(spark: SparkSession, path: str, mark: str) -> None:
    """Record the high-water mark of a table after its data write succeeded."""
    (spark.createDataFrame([(str(mark),)], "mark string")
     .coalesce(1).write.mode("overwrite").parquet(f"{path}/{MARK_DIR}"))


def upsert_table(spark: SparkSession, path: str, delta: DataFrame, keys: list[str],
                 time_col: str, sort_cols: list[str] | None = None) -> None:
    """Merge ``delta`` into the table at ``path``, rewriting only touched year partitions.

    The merged partitions are checkpointed before the write, so the overwrite
    never reads files it is replacing.
    """
    delta = delta.withColumn(PART, F.year(time_col))
    stored = read_stored(spark, path)
    if stored is None:
        merged = delta
    else:
        years = delta.select(PART).distinct()
        touched = stored.join(years, PART, "left_semi")
        merged = upsert(touched, delta, keys)
    merged = cut_lineage(merged)
    # Large years are split over several tasks, small ones share a task.
    writer = merged.hint("rebalance", PART)
    if sort_cols:
        writer = writer.sortWithinPartitions(*sort_cols)
    (writer.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(PART).parquet(path))


def replace_table(df: DataFrame, path: str, sort_cols: list[str] | None = None) -> None:
    """Replace a whole (small) table, such as a dimension."""
    out = df.sortWithinPartitions(*sort_cols) if sort_cols else df
    out.write.mode("overwrite").parquet(path)


def write_load(df: DataFrame, path: str, number: int) -> None:
    """Add the rows of one load, kept apart by its number: repeating a load replaces it."""
    df.write.mode("overwrite").parquet(f"{path}/{LOAD}={int(number)}")


def append_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
