"""A stored readings table together with its hourly and daily rollups.

Readings expire after some time, their rollups stay. So rollups are completed before readings go,
and a day's rollup is only ever replaced by one that counts at least as many readings.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from nilometer.operators import incremental as inc, rollups as U
from nilometer.operators.readings import _ts
from nilometer.session import cut_lineage, new_work_dir, store
from nilometer.sources import messages
from nilometer.streaming import ingest as ING

DAY = ING.EVENT_DATE
ROLLUPS = {"hour": U.weather_hourly, "day": U.weather_daily}


class ReadingsStore:
    """A readings table made from existing readings in a new folder of its own.

    Only such a store may remove day partitions: all its files were made by this object.
    """

    def __init__(self, readings: DataFrame):
        self.spark: SparkSession = readings.sparkSession
        folder = new_work_dir(self.spark, "readings-store")
        self.table, self.quarantine = f"{folder}/readings", f"{folder}/quarantine"
        self.rollups = {name: f"{folder}/rollup-{name}" for name in ROLLUPS}
        ING.init_readings_table(readings, self.table)

    def readings(self) -> DataFrame:
        return ING.read_readings(self.spark, self.table)

    def rollup(self, granularity: str) -> DataFrame:
        """The stored rollup, with the day of each bucket; call ``complete_rollups`` first."""
        return self.spark.read.parquet(self.rollups[granularity])

    def complete_rollups(self, days: DataFrame | None = None) -> None:
        """Bring both rollups up to date for the given days (``event_date``), or for all."""
        readings = self.readings()
        if days is not None:
            readings = readings.join(F.broadcast(days.select(DAY).distinct()), DAY, "left_semi")
        for granularity, path in self.rollups.items():
            fresh = ROLLUPS[granularity](readings).withColumn(DAY, F.to_date("bucket"))
            if inc.path_exists(self.spark, path):
                # Days of which readings have expired since keep the fuller rollup.
                counted = self.rollup(granularity).groupBy(DAY).agg(
                    F.sum("reading_count").alias("before"))
                whole = fresh.groupBy(DAY).agg(F.sum("reading_count").alias("now")).join(
                    counted, DAY, "left").where("before IS NULL OR now >= before")
                fresh = cut_lineage(fresh.join(whole.select(DAY), DAY, "left_semi"))
            (fresh.repartition(DAY).sortWithinPartitions("governorate", "bucket")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(DAY).parquet(path))

    def remove_expired(self, as_of, days: int = 90) -> None:
        """Remove the partitions of UTC days that end at or before ``as_of`` less ``days``."""
        last = (_ts(as_of) - timedelta(days=int(days))).date() - timedelta(days=1)
        expired = self.readings().where(F.col(DAY) <= F.lit(last)).select(DAY).distinct()
        for row in expired.collect():  # one row for each day
            fs, path = inc._fs(self.spark, f"{self.table}/{DAY}={row[DAY]}")
            fs.delete(path, True)
        self.spark.catalog.refreshByPath(self.table)

    def upkeep(self, as_of, days: int = 90) -> DataFrame:
        """Complete the rollups, then remove expired days; one row for each day with readings.

        Returns day, expired, readings_before, readings_after, hourly_buckets and daily_buckets
        (the day's rows in the rollups).
        """
        def rows_by_day(table: DataFrame, name: str) -> DataFrame:
            return table.groupBy(F.col(DAY).alias("day")).agg(F.count(F.lit(1)).alias(name))

        before = store(rows_by_day(self.readings(), "readings_before"), "days-before")
        self.complete_rollups()
        self.remove_expired(as_of, days)
        report = before
        for table, name in ((self.readings(), "readings_after"),
                            (self.rollup("hour"), "hourly_buckets"),
                            (self.rollup("day"), "daily_buckets")):
            report = report.join(rows_by_day(table, name), "day", "left")
        cutoff = F.lit(str(_ts(as_of) - timedelta(days=int(days)))).cast("timestamp")
        return store(report.na.fill(0).select(
            "day", (F.date_add("day", 1).cast("timestamp") <= cutoff).alias("expired"),
            "readings_before", "readings_after", "hourly_buckets", "daily_buckets"), "upkeep")

    def add(self, records: DataFrame) -> DataFrame:
        """Append the new readings of broker records and bring their days' rollups up to date.

        Of several records with one governorate and time the earliest counts, and none whose
        key is stored. Returns the added readings with the record's ``offset``. Records that
        can't be read are set aside in the store's quarantine. Adding records again adds nothing.
        """
        chosen = messages.first_per_key(messages.valid_readings(records))
        added = store(messages.not_stored(chosen, self.readings()), "added-readings")
        newest, base = self.readings().agg(F.max("id")).first()[0], ING.id_base(self.spark, self.table)
        batch = 0 if newest is None or newest <= base else (newest - base - 1) // ING.SPAN + 1
        ING.IngestBatch(self.table, self.quarantine)(records, batch)
        self.complete_rollups(added.select(F.to_date("timestamp").alias(DAY)))
        return added
