"""Upload of export files into the landing store, in two steps.

First each new file is written to a staging folder and moved to its place, which it takes at
once and as a whole. Then it is read back, and only if it has all its bytes it is recorded as
landed. A run that stops in between leaves files that aren't recorded: the next run finds them
complete, or tries them again.
"""

from __future__ import annotations

import re
from hashlib import md5

from pyspark.sql import DataFrame, SparkSession, functions as F

from nilometer.operators.incremental import path_exists
from nilometer.session import new_work_dir, store
from nilometer.sources.landing import incoming_csv

RECORDS = "file_name string, byte_count bigint, md5 string"


def landed_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """The files recorded in a landing store, with their size and MD5 hash."""
    path = f"{landing_root}/_landed"
    if not path_exists(spark, path):
        return spark.createDataFrame([], RECORDS)
    return spark.read.schema(RECORDS).parquet(path)


def _write_staged(files: DataFrame, lines: DataFrame, folder: str) -> None:
    """One text file for each file id, below a folder of its own."""
    content = lines.select("file_id", "line_number", "line").distinct().join(
        files.select("file_id"), "file_id", "left_semi")
    # All lines of a file go to one task, which writes them in order without holding them.
    (content.repartition("file_id").sortWithinPartitions("file_id", "line_number")
     .select("file_id", "line").write.partitionBy("file_id").text(folder))


def _move_staged(spark: SparkSession, names: dict[int, str], folder: str, target: str) -> list[str]:
    """Move staged files to their names in the store; names that are taken stay as they are.

    Returns the names of files that are empty there, since Spark reads none of those. These are operations on names alone, as a commit of Spark's own writers does them.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(path(target))
    empty = []
    for file_id, name in names.items():
        goal, staged = path(target, name), path(f"{folder}/file_id={file_id}")
        if not fs.exists(goal):
            parts = [s.getPath() for s in fs.listStatus(staged)] if fs.exists(staged) else []
            if parts:
                fs.rename(parts[0], goal)
            else:  # no lines make an empty file
                fs.create(goal, False).close()
        if fs.getFileStatus(goal).getLen() == 0:
            empty.append(name)
    return empty


def upload_files(listing: DataFrame, lines: DataFrame, landing_root: str) -> DataFrame:
    """Bring each new incoming CSV name into ``landing_root/bronze``: file_name, status,
    byte_count and md5.

    ``listing`` says which files are incoming and which have landed elsewhere; ``lines`` holds
    their text by ``file_id`` and ``line_number``. Of incoming files with one name the first
    path counts. The status is uploaded, skipped (landed before) or failed: the store holds
    another file of that name, or an incomplete one. Failed files aren't recorded.
    """
    spark, target = listing.sparkSession, f"{landing_root.rstrip('/')}/bronze"
    incoming = incoming_csv(listing).groupBy("file_name").agg(
        F.min_by("file_id", F.struct("path", "file_id")).alias("file_id"))
    landed = listing.where("store = 'landed'").select("file_name").union(
        landed_files(spark, landing_root).select("file_name")).distinct()
    known = store(incoming.join(landed.withColumn("landed", F.lit(True)), "file_name", "left"),
                  "incoming-files")
    new = known.where("landed IS NULL").select("file_id", "file_name")
    names = {row.file_id: row.file_name for row in new.toLocalIterator()}
    skipped = known.where("landed").select(
        "file_name", F.lit("skipped").alias("status"), F.lit(None).cast("bigint").alias("byte_count"),
        F.lit(None).cast("string").alias("md5"))
    if not names:
        return skipped
    folder = new_work_dir(spark, "staged-files")
    _write_staged(new, lines, folder)
    empty = _move_staged(spark, names, folder, target)
    # The size that each file should have, against what the store gives back.
    sizes = lines.select("file_id", "line_number", "line").distinct().groupBy("file_id").agg(
        F.sum(F.octet_length("line") + 1).alias("size"))
    # Only the new files are read; signs that stand for others in path patterns are escaped.
    paths = [f"{target}/{re.sub(r'([*?{}\[\]\\])', r'\\\1', name)}" for name in names.values()]
    copies = spark.read.format("binaryFile").load(paths).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), F.length("content").cast("bigint").alias("byte_count"),
        F.md5("content").alias("md5")).union(spark.createDataFrame(
            [(name, 0, md5().hexdigest()) for name in empty], RECORDS))
    whole = F.coalesce(F.col("byte_count") == F.coalesce("size", F.lit(0)), F.lit(False))
    checked = store(new.join(sizes, "file_id", "left").join(copies, "file_name", "left").select(
        "file_name", F.when(whole, "uploaded").otherwise("failed").alias("status"),
        "byte_count", "md5"), "uploaded-files")
    (checked.where("status = 'uploaded'").select("file_name", "byte_count", "md5")
     .write.mode("append").parquet(f"{landing_root}/_landed"))
    return skipped.union(checked)
