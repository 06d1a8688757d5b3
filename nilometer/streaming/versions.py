"""Tables of a stream that a stop at any moment leaves whole.

Every state of such a table is written to a new folder. An empty file, made after the data is
complete, puts the folder in force; readers pass over folders without it. So a job that stops
while writing leaves the earlier state as it was, and the repeated batch writes a new folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from nilometer.operators.incremental import _fs

IN_FORCE = "_in_force"


class Versions:
    """Numbered folders of Parquet files below ``path``."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self.made: list[tuple[int, str]] = []

    def folders(self, spark: SparkSession) -> dict[int, str]:
        """The folders in force by number."""
        fs, pattern = _fs(spark, f"{self.path}/*/{IN_FORCE}")
        found = [str(mark.getPath().getParent().toString()) for mark in fs.globStatus(pattern) or ()]
        return {int(folder.rsplit("/", 1)[1].split("-")[0]): folder for folder in sorted(found)}

    def write(self, df: DataFrame, number: int) -> None:
        folder = f"{self.path}/{int(number):012d}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(folder)
        self.put_in_force(df.sparkSession, folder)
        self.made.append((number, folder))

    def put_in_force(self, spark: SparkSession, folder: str) -> None:
        fs, mark = _fs(spark, f"{folder}/{IN_FORCE}")
        fs.create(mark, False).close()

    def forget(self, spark: SparkSession, before: int) -> None:
        """Remove the folders with smaller numbers that this object wrote."""
        for number, folder in self.made:
            if number < before:
                fs, path = _fs(spark, folder)
                fs.delete(path, True)
        self.made = [(number, folder) for number, folder in self.made if number >= before]
