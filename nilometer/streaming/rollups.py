"""Hourly and daily rollups kept current as readings stream in.

The rollup is stored as mergeable partials (:mod:`nilometer.operators.rollups`): one table that
starts with the readings stored before the stream, and a small one for each micro-batch that
appended readings. Reading the rollup merges them; now and then the maintainer writes the merged
partials as the new whole table. So a batch costs what it adds, however old its readings are.

Readings in buckets already closed are left out: a bucket is closed when its end is at or before
the event-time watermark ``W = greatest event time of earlier batches - horizon``. All tables are
kept by batch number (:mod:`nilometer.streaming.versions`), so a repeated batch counts once.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from nilometer.operators import rollups as U
from nilometer.schemas import READINGS
from nilometer.streaming.versions import Versions


class RollupMaintainer:
    """Keeps one rollup (hourly or daily) of the readings table current.

    The partials of up to ``merge_every`` batches wait for the next merge.
    """

    def __init__(self, path: str, granularity: str, horizon: timedelta, merge_every: int = 50):
        path = path.rstrip("/")
        self.granularity = granularity
        self.horizon = horizon
        self.merge_every = merge_every
        self.width, self.spec = U.WIDTHS[granularity]
        # Batches below its number are in a whole table; the newest event time has the number
        # of the batch that comes next.
        self.whole = Versions(f"{path}/whole")
        self.batches = Versions(f"{path}/batches")
        self.newest = Versions(f"{path}/newest")

    def seed(self, readings: DataFrame) -> None:
        """Build the rollup partials of the readings stored before the stream."""
        self._write_whole(U.rollup_partials(readings, self.granularity), 0)
        # Stored readings always count; the watermark starts with the first batch.
        self._store_newest(readings.sparkSession, None, 0)

    def _write_whole(self, partials: DataFrame, number: int) -> None:
        self.whole.write(partials.repartitionByRange(*U.KEYS).sortWithinPartitions(*U.KEYS), number)

    def _store_newest(self, spark: SparkSession, newest: str | None, number: int) -> None:
        self.newest.write(spark.createDataFrame([(newest,)], "newest string").coalesce(1), number)

    def _schema(self, spark: SparkSession) -> StructType:
        return U.rollup_partials(spark.createDataFrame([], READINGS), self.granularity).schema

    def partials(self, spark: SparkSession) -> DataFrame:
        """The merged partials, one row for each bucket and governorate."""
        start, whole = max(self.whole.folders(spark).items())
        since = [folder for number, folder in self.batches.folders(spark).items()
                 if number >= start]
        stored = spark.read.schema(self._schema(spark)).parquet(whole, *since)
        return U.merge_partials(stored, granularity=self.granularity)

    def apply(self, spark: SparkSession, appended: DataFrame | None, batch_newest: str | None,
              batch_id: int) -> None:
        """Add the rows one batch appended (None when it appended none).

        ``batch_newest`` is the batch's greatest event time as ``yyyy-MM-dd HH:mm:ss.SSSSSS``
        UTC text; it moves the watermark of later batches.
        """
        number, folder = max(self.newest.folders(spark).items())
        if batch_id < number:
            return
        newest = spark.read.parquet(folder).first()["newest"]
        if appended is not None and batch_id not in self.batches.folders(spark):
            rows = appended
            if newest is not None:
                watermark = (F.lit(newest).cast("timestamp")
                             - F.make_dt_interval(secs=F.lit(self.horizon.total_seconds())))
                end = U.bucket_of("timestamp", self.width) + F.expr(f"INTERVAL {self.width}")
                rows = rows.where(end > watermark)
            self.batches.write(U.rollup_partials(rows, self.granularity), batch_id)
        times = [time for time in (newest, batch_newest) if time is not None]
        self._store_newest(spark, max(times, default=None), batch_id + 1)
        self.newest.forget(spark, batch_id)
        start = max(self.whole.folders(spark))
        if sum(number >= start for number in self.batches.folders(spark)) >= self.merge_every:
            self._write_whole(self.partials(spark), batch_id + 1)
            # Running readers may still use what the table before this one was merged from.
            self.batches.forget(spark, start)
            self.whole.forget(spark, start)

    def rollup(self, spark: SparkSession) -> DataFrame:
        """The current rollup rows."""
        return U.finalize(self.partials(spark), self.spec)


def hourly_maintainer(path: str, horizon: timedelta = timedelta(hours=3)) -> RollupMaintainer:
    return RollupMaintainer(path, "hour", horizon)


def daily_maintainer(path: str, horizon: timedelta = timedelta(days=3)) -> RollupMaintainer:
    return RollupMaintainer(path, "day", horizon)


def windowed_rollup(readings: DataFrame, granularity: str, horizon: timedelta) -> DataFrame:
    """Streaming form of a rollup over a stream of clean readings (event time
    ``timestamp``): a watermark of ``horizon``, tumbling windows per governorate, and
    the rollup columns. In update mode each trigger emits the buckets it changed,
    with their full aggregate so far; readings of buckets the watermark has closed
    are dropped by the engine.
    """
    width, spec = U.WIDTHS[granularity]
    delay = f"{int(horizon.total_seconds())} seconds"
    parts = (readings.withWatermark("timestamp", delay)
             .groupBy(F.window("timestamp", width).alias("__w"), "governorate")
             .agg(*U.partial_aggs(spec))
             .withColumn("bucket", F.col("__w.start")).drop("__w"))
    return U.finalize(parts, spec)


class BucketUpsert:
    """``foreachBatch`` upsert of emitted buckets into a stored rollup table."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, buckets: DataFrame, batch_id: int) -> None:
        U.upsert_rollup(buckets.sparkSession, self.path, buckets)


def start_windowed_rollup(readings_stream: DataFrame, rollup_path: str, checkpoint: str,
                          granularity: str = "hour", horizon: timedelta = timedelta(hours=3),
                          available_now: bool = False, trigger_seconds: int = 30):
    """Keep a stored rollup current from a stream of clean readings, such as the
    readings table read as a file stream while the ingest appends to it."""
    writer = (windowed_rollup(readings_stream, granularity, horizon).writeStream
              .outputMode("update").foreachBatch(BucketUpsert(rollup_path))
              .option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{int(trigger_seconds)} seconds"))
    return writer.start()
