"""Jobs on a stored readings table: upkeep, and the way from polled responses into the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from nilometer.session import read_table, use_utc
from nilometer.sources import responses
from nilometer.streaming.store import ReadingsStore

AS_OF = "2026-01-01 00:00:00"


def _store(spark: SparkSession, root: str) -> ReadingsStore:
    use_utc(spark)
    return ReadingsStore(read_table(spark, root, "weather_readings"))


def readings_upkeep(spark: SparkSession, root: str, as_of=AS_OF, days: int = 90) -> DataFrame:
    """Complete the rollups of the stored readings, then remove expired days: a row for each day."""
    return _store(spark, root).upkeep(as_of, days)


def polled_records(polled: DataFrame) -> DataFrame:
    """API responses as broker records; the offset is the id of the response."""
    published, _ = responses.envelopes(responses.flatten_responses(polled))
    return published.where("response_id IS NOT NULL").select(
        "partition", F.col("response_id").alias("offset"), F.col("received_at").alias("timestamp"),
        F.col("value").cast("binary").alias("value"))


def poll_to_store(spark: SparkSession, root: str) -> DataFrame:
    """Publish polled API responses as messages and add their new readings to the stored ones.

    Returns the readings that were added, with the response that each came from.
    """
    added = _store(spark, root).add(polled_records(read_table(spark, root, "api_responses")))
    return added.select(F.col("offset").alias("response_id"), "governorate", "timestamp",
                        "kafka_partition", "main_temp", "main_humidity", "wind_speed",
                        "weather_main")
