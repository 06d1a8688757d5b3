"""Continuous ingest of broker messages into the readings table.

``start_ingest`` runs a Structured Streaming query over any source of broker
records (``partition``, ``offset``, ``timestamp``, ``value``): the broker
itself (:func:`nilometer.sources.messages.broker_source_options`) or files.
Each micro-batch goes through :class:`IngestBatch`:

1. decode and validate every record; invalid ones go to the quarantine,
   stored under their batch id (a replay overwrites, never duplicates);
2. keep the earliest valid record per ``(governorate, timestamp)`` and drop
   keys already stored, reading only the table partitions of the batch's days;
3. number the new rows in broker order; ids are ``base + batch_id * SPAN +
   position``, so a replayed batch gets the same ids;
4. append them partitioned by ``event_date`` (the UTC day);
5. hand the batch's stored rows to rollup maintainers and record metrics.

The checkpoint records source offsets; steps 1-5 are idempotent per batch id,
so a restart after a crash (before or after the commit) repeats and loses
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from nilometer.functions.numbering import global_number
from nilometer.operators import incremental as inc
from nilometer.schemas import READING_COLUMNS, READINGS
from nilometer.sources.messages import checked_messages, first_per_key, not_stored

# Id span reserved for each micro-batch.
SPAN = 1 << 36
EVENT_DATE = "event_date"
STATE_DIR = "_ingest"


def init_readings_table(readings: DataFrame, path: str) -> None:
    """Create the readings table from existing readings, partitioned by UTC day, and
    record the id base that new rows are numbered above."""
    spark = readings.sparkSession
    (readings.select(*READING_COLUMNS).withColumn(EVENT_DATE, F.to_date("timestamp"))
     .hint("rebalance", EVENT_DATE).sortWithinPartitions("governorate", "timestamp")
     .write.mode("errorifexists").partitionBy(EVENT_DATE).parquet(path))
    base = readings.agg(F.coalesce(F.max("id"), F.lit(0)).alias("b")).first()["b"]
    inc.store_mark(spark, f"{path}/{STATE_DIR}", str(int(base)))


def id_base(spark: SparkSession, path: str) -> int:
    return int(inc.stored_mark(spark, f"{path}/{STATE_DIR}"))


STORED = T.StructType(READINGS.fields + [T.StructField(EVENT_DATE, T.DateType())])


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """The stored readings (with ``event_date``), read with the declared schema so an
    empty table reads as empty."""
    return spark.read.schema(STORED).parquet(path)


#: What identifies a broker record.
RECORD = ["partition", "offset"]
QUARANTINE = ("partition int, offset bigint, broker_timestamp timestamp, value binary, "
              "reason string, batch_id bigint")


def read_quarantine(spark: SparkSession, path: str) -> DataFrame | None:
    """The records that the ingest set aside, or None before its first batch."""
    if not inc.path_exists(spark, path):
        return None
    return spark.read.schema(QUARANTINE).parquet(path)


class IngestBatch:
    """The ``foreachBatch`` function of the ingest query."""

    def __init__(self, table_path: str, quarantine_path: str, metrics_path: str | None = None,
                 maintainers=(), sample_rows: int = 5):
        self.table_path = table_path.rstrip("/")
        self.quarantine_path = quarantine_path.rstrip("/")
        self.metrics_path = metrics_path
        self.maintainers = list(maintainers)
        self.sample_rows = sample_rows
        self._base = None

    def batch_rows(self, spark: SparkSession, batch_id: int, days: list) -> DataFrame:
        """Stored rows this batch appended (by its id range), pruned to its days."""
        first = self._base + 1 + batch_id * SPAN
        return (read_readings(spark, self.table_path)
                .where(F.col(EVENT_DATE).isin(days))
                .where((F.col("id") >= F.lit(first)) & (F.col("id") < F.lit(first + SPAN))))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        if self._base is None:
            self._base = id_base(spark, self.table_path)
        checked = checked_messages(batch).persist()
        cached = [checked]
        try:
            self._quarantine(checked, batch_id)
            valid = checked.where(F.col("reason").isNull()).drop("value", "__ok", "reason")
            ok_day = F.when(F.col("reason").isNull(), F.to_date("timestamp"))
            # Days of the valid rows (for pruning) and the greatest event time of every parsed
            # record, which moves the rollups' watermark. A record can't be newer than its
            # arrival: a time in the future would close the buckets of all others.
            event_time = F.when(F.col("timestamp").isNotNull(),
                                F.least("timestamp", "broker_timestamp"))
            span = checked.agg(F.collect_set(ok_day).alias("days"),
                               F.date_format(F.max(event_time), "yyyy-MM-dd HH:mm:ss.SSSSSS")
                               .alias("newest")).first()
            if not span["days"]:
                for m in self.maintainers:
                    m.apply(spark, None, span["newest"], batch_id)
                return
            stored = (read_readings(spark, self.table_path)
                      .where(F.col(EVENT_DATE).isin(span["days"])))
            # Read three times by the numbering (range sample, counts, rows).
            fresh = not_stored(first_per_key(valid), stored).persist()
            cached.append(fresh)
            numbered = global_number(fresh, [F.col("broker_timestamp"), F.col("partition"),
                                             F.col("offset")], "__pos",
                                     materialize=False)
            first_id = self._base + 1 + batch_id * SPAN
            rows = numbered.select(
                (F.lit(first_id) + F.col("__pos") - 1).cast("bigint").alias("id"),
                *[c for c in READING_COLUMNS if c not in ("id", "processed_at")],
                F.current_timestamp().alias("processed_at"),
                F.to_date("timestamp").alias(EVENT_DATE))
            rows.write.mode("append").partitionBy(EVENT_DATE).parquet(self.table_path)
            appended = self.batch_rows(spark, batch_id, span["days"])
            for m in self.maintainers:
                m.apply(spark, appended, span["newest"], batch_id)
            self._metrics(appended, batch_id)
        finally:
            for df in cached:
                df.unpersist()

    def _quarantine(self, checked: DataFrame, batch_id: int) -> None:
        """Keep the bad records as they came. Copies of a record, also of one that an earlier
        batch set aside, are left out; a repeated batch replaces its own rows."""
        bad = checked.where(F.col("reason").isNotNull()).dropDuplicates(RECORD)
        earlier = read_quarantine(checked.sparkSession, self.quarantine_path)
        if earlier is not None:
            bad = bad.join(earlier.where(F.col("batch_id") != int(batch_id)).select(*RECORD),
                           RECORD, "left_anti")
        bad = bad.select(*RECORD, "broker_timestamp", "value", "reason",
                         F.lit(int(batch_id)).cast("bigint").alias("batch_id"))
        (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.quarantine_path))

    def _metrics(self, appended: DataFrame, batch_id: int) -> None:
        if not self.metrics_path:
            return
        sample = (appended.orderBy("id").limit(self.sample_rows)
                  .select(F.to_json(F.struct("id", "governorate", "timestamp", "main_temp",
                                             "weather_main")).alias("j")))
        figures = appended.agg(F.count(F.lit(1)).alias("row_count"),
                               F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        samples = sample.agg(F.collect_list("j").alias("sample"))
        metrics = figures.unionByName(samples, allowMissingColumns=True).agg(
            *[F.max(c).alias(c) for c in ("row_count", "first_id", "last_id")],
            F.max("sample").alias("sample"))
        (metrics.withColumn("batch_id", F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.metrics_path))


def start_ingest(records: DataFrame, table_path: str, checkpoint: str,
                 quarantine_path: str, metrics_path: str | None = None, maintainers=(),
                 trigger_seconds: int | None = 30, available_now: bool = False):
    """Start the ingest query; returns the ``StreamingQuery``."""
    writer = (records.writeStream
              .foreachBatch(IngestBatch(table_path, quarantine_path, metrics_path,
                                        maintainers))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()


def batch_metrics(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Row count, id range and sample of every ingest micro-batch."""
    return spark.read.parquet(metrics_path).select(
        "batch_id", "row_count", "first_id", "last_id",
        F.array_join(F.col("sample"), "\n").alias("sample"))


def compact_days(spark: SparkSession, path: str, first_day, last_day) -> None:
    """Rewrite the day partitions ``first_day..last_day`` of the readings table as few
    sorted files per day (the ingest appends small files per micro-batch).

    The days are checkpointed before the dynamic-partition overwrite, so the rewrite
    never reads the files it replaces. Run it between ingest batches, not alongside.
    """
    from nilometer.session import cut_lineage
    days = read_readings(spark, path).where(
        F.col(EVENT_DATE).between(F.lit(first_day), F.lit(last_day)))
    rows = cut_lineage(days)
    (rows.hint("rebalance", EVENT_DATE).sortWithinPartitions("governorate", "timestamp")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(EVENT_DATE).parquet(path))
