"""Intake jobs: landing listings, CSV loads, the polling catalog, API responses and
broker messages, each read from the tables under ``root``."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from nilometer.operators import readings as R
from nilometer.reference_data import EXPECTED_PARTITIONS
from nilometer.session import new_work_dir, read_table, use_utc
from nilometer.sources import catalog, csv_lines, landing, messages, responses, upload

# Load stamp written by the CSV load jobs unless a caller passes one.
LOAD_AS_OF = "2025-04-01 00:00:00"
# Reference time of the liveness and health jobs (UTC).
HEALTH_AS_OF = "2025-12-31 23:00:00"
LIVENESS_WINDOW = timedelta(seconds=30)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


# --- landing files -------------------------------------------------------------

def land_new_files(spark, root) -> DataFrame:
    """Incoming CSV exports whose base name is not yet in the landing store."""
    return landing.new_files(_table(spark, root, "landing_files"))


def upload_export_files(spark, root, landing_root: str | None = None) -> DataFrame:
    """Copy new CSV exports into the landing store, each recorded once its copy is complete.

    The store is a new folder in the shared one unless ``landing_root`` names another. Files
    consist of the lines in ``raw_csv_lines``.
    """
    return upload.upload_files(_table(spark, root, "landing_files"),
                               _table(spark, root, "raw_csv_lines"),
                               landing_root or new_work_dir(spark, "landing"))


def file_inventory(spark, root) -> DataFrame:
    """Landed CSV files per dataset; fails when the landing store holds none."""
    return landing.file_inventory(_table(spark, root, "landing_files"))


def file_routing(spark, root) -> DataFrame:
    """Which dataset loads read each landed file."""
    return landing.file_routing(_table(spark, root, "landing_files"))


# --- CSV loads -----------------------------------------------------------------

def _load(spark, root, dataset, as_of):
    good, _ = csv_lines.load_bronze(_table(spark, root, "raw_csv_lines"), dataset, as_of)
    return good


def load_bronze_weather(spark, root, as_of=LOAD_AS_OF) -> DataFrame:
    """Typed bronze weather rows parsed from the incoming CSV lines."""
    return _load(spark, root, "weather", as_of)


def load_bronze_air_pollution(spark, root, as_of=LOAD_AS_OF) -> DataFrame:
    """Typed bronze air-pollution rows parsed from the incoming CSV lines."""
    return _load(spark, root, "air_pollution", as_of)


def load_bronze_solar_energy(spark, root, as_of=LOAD_AS_OF) -> DataFrame:
    """Typed bronze solar rows parsed from the incoming CSV lines."""
    return _load(spark, root, "solar_energy", as_of)


def csv_rejects(spark, root) -> DataFrame:
    """Every incoming CSV data line a bronze load rejects, with dataset and reason."""
    return csv_lines.csv_rejects(_table(spark, root, "raw_csv_lines"))


# --- live side: catalog, responses, messages ----------------------------------------

def valid_locations(spark, root) -> DataFrame:
    """Complete catalog entries routed to their broker partition."""
    good, _ = catalog.route_locations(_table(spark, root, "locations"))
    return good


def flatten_responses(spark, root) -> DataFrame:
    """Successful API responses flattened into the 29 observation fields."""
    return responses.flatten_responses(_table(spark, root, "api_responses")).drop("received_at")


def publish_observations(spark, root) -> DataFrame:
    """Flattened responses as keyed JSON envelopes routed to broker partitions."""
    flat = responses.flatten_responses(_table(spark, root, "api_responses"))
    out, _ = responses.envelopes(flat)
    return out.drop("received_at")


def ingest_cycle_summary(spark, root) -> DataFrame:
    """Calls, successes, failures and duration of each fetch cycle."""
    return responses.ingest_cycle_summary(_table(spark, root, "api_responses"))


def parse_messages(spark, root) -> DataFrame:
    """Broker messages decoded into typed reading rows."""
    return messages.parse_messages(_table(spark, root, "weather_messages"))


def reading_constraints(spark, root) -> DataFrame:
    """Messages that would break the readings table's constraints."""
    return messages.reading_constraints(_table(spark, root, "weather_messages"))


def dedupe_readings(spark, root) -> DataFrame:
    """New readings to append: one per key and none already stored."""
    return messages.dedupe_readings(_table(spark, root, "weather_messages"),
                                    _table(spark, root, "weather_readings"))


# --- health -------------------------------------------------------------------------

def liveness(records: DataFrame, as_of, window: timedelta = LIVENESS_WINDOW) -> DataFrame:
    """Messages in ``(as_of - window, as_of]`` and partitions seen up to ``as_of``."""
    ts = F.col("timestamp")
    upto = ts <= R.ts_lit(as_of)
    recent = upto & (ts > R.ts_minus(as_of, window))
    figures = records.agg(
        F.count_if(recent).alias("recent_messages"),
        F.countDistinct(F.when(upto, F.col("partition"))).alias("partitions_seen"))
    return figures.withColumn(
        "healthy", (F.col("recent_messages") >= 1)
        & (F.col("partitions_seen") == EXPECTED_PARTITIONS))


def stream_liveness(spark, root, as_of=HEALTH_AS_OF) -> DataFrame:
    """Recent message count and partitions seen."""
    return liveness(_table(spark, root, "weather_messages"), as_of)


def one_row(*parts: DataFrame) -> DataFrame:
    """Merge one-row results with disjoint columns into one row (union, then max per
    column) without joining them."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    return union.agg(*[F.max(c).alias(c) for c in union.columns])


def stream_health_check(spark, root, as_of=HEALTH_AS_OF, findings_path: str | None = None
                        ) -> DataFrame:
    """Messages flowing, partitions present, readings present and fresh, quality flags.

    With ``findings_path`` the row is also appended there, stamped with ``as_of``.
    """
    from nilometer.plans.monitoring import require_readings
    stored = require_readings(spark, root)
    live = liveness(_table(spark, root, "weather_messages"), as_of).drop("healthy")
    fresh = R.freshness(stored, as_of)
    qual = R.stream_quality(stored, as_of).select("low_coverage", "low_volume",
                                                  "suspicious_temperature")
    merged = one_row(live, fresh, qual)
    report = merged.select(
        "recent_messages", "partitions_seen", "recent_rows", "newest_timestamp",
        "low_coverage", "low_volume", "suspicious_temperature",
        ((F.col("recent_messages") >= 1) & (F.col("partitions_seen") == EXPECTED_PARTITIONS)
         & (F.col("recent_rows") >= 1)).alias("healthy"))
    if findings_path:
        report.withColumn("checked_at", R.ts_lit(as_of)).write.mode("append") \
            .parquet(findings_path)
    return report


def routing_summary(spark, root) -> DataFrame:
    """Per broker partition: label, member governorates of the catalog and their count."""
    good, _ = catalog.route_locations(_table(spark, root, "locations"))
    return catalog.routing_summary(good)


def csv_load_summary(spark, root) -> DataFrame:
    """Per dataset and incoming file: data lines, loaded lines and rejects by reason."""
    return csv_lines.load_summary(_table(spark, root, "raw_csv_lines"))
