"""The stored readings with their rollups: upkeep, added responses, and records set aside."""

from __future__ import annotations

import datetime
import json

from pyspark.sql import functions as F

from nilometer.operators import rollups as U
from nilometer.plans import live
from nilometer.sources.messages import dedupe_readings, parse_messages, reading_constraints
from nilometer.streaming import ingest as ING
from nilometer.streaming.store import ReadingsStore

AS_OF = "2026-01-01 00:00:00"


def _rows(df):
    return sorted(map(tuple, df.drop(ING.EVENT_DATE).collect()), key=str)


def test_upkeep_keeps_rollups_of_removed_days(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    store = ReadingsStore(readings)
    report = store.upkeep(AS_OF, days=30).collect()
    assert sum(r.readings_before for r in report) == readings.count()
    for r in report:
        assert r.expired == (r.day < datetime.date(2025, 12, 2))
        assert r.readings_after == (0 if r.expired else r.readings_before)
        assert r.daily_buckets > 0 and r.hourly_buckets >= r.daily_buckets
    assert any(r.expired for r in report)
    hourly, daily = _rows(store.rollup("hour")), _rows(store.rollup("day"))
    assert len(hourly) == U.weather_hourly(readings).count()
    assert len(daily) == U.weather_daily(readings).count()
    again = store.upkeep(AS_OF, days=30).collect()
    assert {r.day for r in again} == {r.day for r in report if not r.expired}
    assert all(r.readings_before == r.readings_after for r in again)
    assert (_rows(store.rollup("hour")), _rows(store.rollup("day"))) == (hourly, daily)


def test_polled_responses_are_added_once(spark, sf001):
    readings = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    polled = spark.read.parquet(f"{sf001}/api_responses.parquet")
    store = ReadingsStore(readings)
    old = readings.count()
    # Two parts, later responses first: the split changes nothing but which copy is first.
    added = sum(store.add(live.polled_records(polled.where(part))).count()
                for part in ("cycle_id % 2 = 1", "cycle_id % 2 = 0"))
    assert added > 0 and store.readings().count() == old + added
    assert store.add(live.polled_records(polled)).count() == 0
    stored = store.readings()
    assert stored.count() == old + added
    assert stored.select("governorate", "timestamp").distinct().count() == old + added
    assert stored.select("id").distinct().count() == old + added
    days = [r[0] for r in store.rollup("day").select(ING.EVENT_DATE).distinct().collect()]
    expected = U.weather_hourly(stored.where(F.col(ING.EVENT_DATE).isin(days)))
    assert store.rollup("hour").agg(F.sum("reading_count")).first() == expected.agg(
        F.sum("reading_count")).first()


def test_adding_broadcasts_neither_messages_nor_stored_keys(spark, sf001):
    polled = spark.read.parquet(f"{sf001}/api_responses.parquet")
    readings = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    records = live.polled_records(polled)
    for df in (records, dedupe_readings(records, readings)):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()


def _records(spark, values):
    # Made-up broker records.
    rows = [(0, i, datetime.datetime(2026, 1, 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, value binary")


def test_only_a_single_object_is_a_message(spark):
    good = json.dumps({"governorate": "Cairo", "timestamp": 1767225600}).encode()
    bad = [good + b"] x", good + b", 1", good + good, b"", b"[" + good + b"]", good + b'] , "1"',
           good[:-1], b"\xff" + good, None]
    records = _records(spark, [good, b" \n" + good + b" ", *bad])
    assert {r.offset for r in parse_messages(records).collect()} == {0, 1}
    assert {r.offset for r in reading_constraints(records).collect()} == set(range(2, len(bad) + 2))


def test_set_aside_records_keep_their_bytes_once(spark, tmp_path):
    table, kept = str(tmp_path / "readings"), str(tmp_path / "quarantine")
    ING.init_readings_table(spark.createDataFrame([], ING.READINGS), table)
    writer = ING.IngestBatch(table, kept)
    records = _records(spark, [b"{", None, b"\xff\x00"])
    writer(records.union(records), 0)
    writer(records.union(records), 0)
    writer(records.where("offset < 2").union(_records(spark, [b""] * 4).where("offset = 3")), 1)
    rows = ING.read_quarantine(spark, kept).collect()
    assert sorted((r.offset, r.batch_id, r.value and bytes(r.value), r.reason) for r in rows) == [
        (0, 0, b"{", "malformed"), (1, 0, None, "malformed"), (2, 0, b"\xff\x00", "malformed"),
        (3, 1, b"", "malformed")]
