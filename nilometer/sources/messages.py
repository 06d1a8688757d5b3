"""Broker messages: decoding envelopes into readings, constraint checks, de-duplication,
and the broker source / sink options.

The same functions run on a batch table of records or on a streaming
DataFrame with a binary ``value`` column (file or broker source).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from nilometer.reference_data import TEXT_LIMITS
from nilometer.schemas import ENVELOPE, OBSERVATION_FIELDS, OBSERVATION_NAMES
from nilometer.session import evaluate_once

# Measures rounded half-up to 2 places when a message becomes a reading.
ROUNDED = ("main_temp", "main_feels_like", "main_temp_min", "main_temp_max", "wind_speed")
RENAMED = {"id": "location_id", "name": "location_name"}
TEXT_FIELDS = tuple(name for name, kind in OBSERVATION_FIELDS
                    if kind.simpleString() == "string")
READING_FIELDS = tuple(RENAMED.get(n, n) for n in OBSERVATION_NAMES)


# Seconds since 1970 of the years 1 to 9999; a time outside them is no timestamp.
EPOCH_SECONDS = (-62135596800, 253402300799)


def json_document(text: Column) -> Column:
    """The JSON value that a text holds, in a list with the text's hash behind it; NULL if the
    text isn't valid UTF-8 and JSON.

    The parser stops at the end of a list and ignores what follows. So a text that closes the
    list itself, or holds several values, has no such hash in second place.
    """
    return F.when(F.is_valid_utf8(text), F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), F.xxhash64(text), F.lit('"]'))))


def holds_one_object(document: Column, text: Column) -> Column:
    """Whether the :func:`json_document` of a text is a single JSON object.

    An object with a repeated key isn't one: which of its values counts would be left open.
    """
    second = F.try_variant_get(document, "$[1]", "string")
    return F.coalesce((second == F.xxhash64(text).cast("string"))
                      & text.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def is_json_object(text: Column) -> Column:
    """True when the text is valid UTF-8 and JSON holding one object and nothing else."""
    return holds_one_object(json_document(text), text)


def only_text(value: Column) -> Column:
    """A JSON value if it is a text; NULL for numbers and other values."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_text(document: Column, path: str) -> Column:
    """The text at a path of the object; NULL for numbers and other values."""
    return only_text(F.try_variant_get(document, f"$[0].{path}", "variant"))


def _typed_texts(fields: StructType, names: tuple[str, ...]) -> StructType:
    """The fields with those named read as any JSON value, so that their type can be told."""
    return StructType([StructField(f.name, VariantType() if f.name in names else f.dataType)
                       for f in fields])


_DATA = _typed_texts(ENVELOPE["data"].dataType, TEXT_FIELDS)
_READ_AS = StructType([StructField(f.name, _DATA if f.name == "data" else f.dataType)
                       for f in _typed_texts(ENVELOPE, ("governorate",))])


def decode(records: DataFrame) -> DataFrame:
    """Add ``__ok`` (the UTF-8 value parses as one object) and ``__env`` (the envelope)."""
    text = F.col("value").cast("string")
    return evaluate_once(records, __ok=is_json_object(text), __env=F.from_json(text, _READ_AS))


def reading_columns(env: Column) -> list[Column]:
    """Envelope struct -> typed reading columns (without id and processed_at)."""
    data, seconds = env["data"], env["timestamp"]
    cols = [only_text(env["governorate"]).alias("governorate"),
            env["partition"].alias("kafka_partition"),
            F.timestamp_seconds(F.when(seconds.between(*EPOCH_SECONDS), seconds))
            .alias("timestamp")]
    for name in OBSERVATION_NAMES:
        value = only_text(data[name]) if name in TEXT_FIELDS else data[name]
        if name in ROUNDED:
            value = F.round(value, 2)
        cols.append(value.alias(RENAMED.get(name, name)))
    cols.append(F.try_to_timestamp(data["recorded_at"], F.lit("yyyy-MM-dd HH:mm:ss"))
                .alias("recorded_at"))
    return cols


def parse_messages(records: DataFrame) -> DataFrame:
    """One typed reading row per record whose value parses, with its partition and offset."""
    decoded = decode(records).where(F.col("__ok"))
    return decoded.select("partition", "offset", *reading_columns(F.col("__env")))


def violation(df: DataFrame) -> Column:
    """First broken constraint of a parsed reading, or NULL when it is valid."""
    too_long = F.lit(False)
    for col, limit in TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.length(col) > limit, F.lit(False))
    return (F.when(F.col("governorate").isNull(), F.lit("missing_governorate"))
            .when(F.col("timestamp").isNull(), F.lit("missing_timestamp"))
            .when(too_long, F.lit("too_long")))


def checked_messages(records: DataFrame) -> DataFrame:
    """Every record with its broker position, parsed columns and ``reason`` (NULL if valid)."""
    base = records.select("partition", "offset",
                          F.col("timestamp").alias("broker_timestamp"), "value")
    parsed = decode(base).select("partition", "offset", "broker_timestamp", "value", "__ok",
                                 *reading_columns(F.col("__env")))
    return parsed.withColumn(
        "reason", F.when(~F.col("__ok"), F.lit("malformed")).otherwise(violation(parsed)))


def reading_constraints(records: DataFrame) -> DataFrame:
    """Records that would break the readings table's constraints, with a reason."""
    return (checked_messages(records).where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason"))


def valid_readings(records: DataFrame) -> DataFrame:
    """Parsed readings that satisfy the constraints, with their broker position."""
    return (checked_messages(records).where(F.col("reason").isNull())
            .drop("value", "__ok", "reason"))


KEY = ["governorate", "timestamp"]


def first_per_key(candidates: DataFrame) -> DataFrame:
    """The earliest candidate per key by broker timestamp, partition, then offset."""
    w = Window.partitionBy(*KEY).orderBy("broker_timestamp", "partition", "offset")
    return (candidates.withColumn("__rn", F.row_number().over(w))
            .where("__rn = 1").drop("__rn"))


def not_stored(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """The candidates whose key isn't among the stored readings.

    Stored keys grow without bound but compress so well that the planner takes them for a small
    table. The hint keeps it from broadcasting them, which would pass all through the driver.
    """
    return candidates.join(stored.select(*KEY).hint("merge"), KEY, "left_anti")


def dedupe_readings(records: DataFrame, stored: DataFrame) -> DataFrame:
    """New readings to append: one per key, never one whose key is already stored."""
    fresh = not_stored(first_per_key(valid_readings(records)), stored)
    return fresh.select("governorate", "kafka_partition", "timestamp",
                        *READING_FIELDS, "recorded_at")


def broker_source_options(servers: str, topic: str, starting: str = "latest",
                          max_offsets: int | None = 100) -> dict[str, str]:
    """Options of a broker stream subscription that tolerates lost data."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting, "failOnDataLoss": "false"}
    if max_offsets:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets))
    return opts


def broker_sink_options(servers: str, topic: str) -> dict[str, str]:
    """Producer options: all replicas acknowledge, gzip, five retries."""
    return {"kafka.bootstrap.servers": servers, "topic": topic, "kafka.acks": "all",
            "kafka.compression.type": "gzip", "kafka.retries": "5"}


def broker_stream(spark, servers: str, topic: str, starting: str = "latest",
                  max_offsets: int | None = 100):
    """Subscribe to the broker topic as a stream of records (needs the Kafka connector)."""
    return (spark.readStream.format("kafka")
            .options(**broker_source_options(servers, topic, starting, max_offsets)).load())


class JdbcAppend:
    """``foreachBatch`` sink appending each non-empty micro-batch to a database table."""

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None):
        self.url, self.table, self.properties = url, table, dict(properties or {})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.write.mode("append").jdbc(self.url, self.table, properties=self.properties)
