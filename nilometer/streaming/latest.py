"""The latest reading of every governorate, kept current by a streaming aggregation.

The stream's valid readings, minus keys the readings table already held when
the stream started (a stream-static anti join: the stored row wins), are
grouped by governorate with ``max_by`` over ``(timestamp, earliest broker
position)``; the state is one row per governorate. In update mode every
micro-batch emits the governorates it changed, and ``foreachBatch`` merges
them into the stored latest table, where an older reading never replaces a
newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nilometer.operators.readings import LATEST_COLUMNS, latest_weather
from nilometer.sources.messages import KEY, valid_readings
from nilometer.streaming.versions import Versions

_VALUES = [c for c in LATEST_COLUMNS if c != "governorate"]


def latest_updates(records: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Streaming aggregate: newest new reading per governorate (earliest copy of a key)."""
    fresh = valid_readings(records).join(stored_keys.select(*KEY), KEY, "left_anti")
    order = F.struct(F.col("timestamp"),
                     (-F.unix_micros("broker_timestamp")).alias("b"),
                     (-F.col("partition")).alias("p"), (-F.col("offset")).alias("o"))
    return (fresh.groupBy("governorate")
            .agg(F.max_by(F.struct(*_VALUES), order).alias("r"))
            .select("governorate", "r.*"))


class LatestMerge:
    """``foreachBatch`` merge of updated governorates into the latest table.

    Each merge is a new version of the table; a few earlier ones stay for running readers.
    """

    KEPT = 5

    def __init__(self, path: str):
        self.versions = Versions(path)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        number = max(self.versions.folders(spark)) + 1
        both = read_latest(spark, self.versions.path).unionByName(updates.select(*LATEST_COLUMNS))
        self.versions.write(latest_weather(both), number)
        self.versions.forget(spark, number - self.KEPT)


def seed_latest(readings: DataFrame, path: str) -> None:
    """The latest table of the readings stored before the stream starts."""
    versions = Versions(path)
    versions.write(latest_weather(readings),
                   max(versions.folders(readings.sparkSession), default=-1) + 1)


def start_latest(records: DataFrame, stored: DataFrame, path: str, checkpoint: str,
                 available_now: bool = False, trigger_seconds: int = 30):
    """Start the streaming latest-per-governorate query."""
    writer = (latest_updates(records, stored).writeStream.outputMode("update")
              .foreachBatch(LatestMerge(path)).option("checkpointLocation", checkpoint))
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=f"{int(trigger_seconds)} seconds"))
    return writer.start()


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the latest table."""
    folder = max(Versions(path).folders(spark).items())[1]
    return spark.read.parquet(folder).select(*LATEST_COLUMNS)
