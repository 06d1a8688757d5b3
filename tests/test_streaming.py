"""Micro-batch behaviour of the ingest on made-up broker records: replays add nothing,
bad records are quarantined, stored keys win, and closed rollup buckets stay closed."""

from __future__ import annotations

import datetime
import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from nilometer.schemas import READINGS
from nilometer.streaming import ingest as ING, latest as LAT, rollups as ROLL

UTC = datetime.timezone.utc


def _record(partition, offset, gov, ts, temp=20.0, broker=None):
    # Made-up envelope in the broker format.
    env = {"governorate": gov, "timestamp": int(ts.replace(tzinfo=UTC).timestamp()),
           "datetime": ts.isoformat(), "partition": partition,
           "data": {"main_temp": temp, "main_temp_min": temp - 1, "main_temp_max": temp + 1,
                    "main_humidity": 50, "name": "x",
                    "recorded_at": (ts + timedelta(hours=2)).strftime("%Y-%m-%d %H:%M:%S")}}
    return (partition, offset, broker or ts, json.dumps(env).encode())


def _batch(spark, rows):
    return spark.createDataFrame(rows, "partition int, offset long, timestamp timestamp, "
                                       "value binary")


def test_batches_are_idempotent_and_stored_rows_win(spark, tmp_path):
    t0 = datetime.datetime(2026, 1, 1, 10, 0)
    stored = spark.createDataFrame([], READINGS).unionByName(
        spark.createDataFrame([(7, "Cairo", 1, t0)],
                              "id long, governorate string, kafka_partition int, "
                              "timestamp timestamp"), allowMissingColumns=True)
    table = str(tmp_path / "readings")
    ING.init_readings_table(stored, table)
    writer = ING.IngestBatch(table, str(tmp_path / "quarantine"), str(tmp_path / "metrics"))
    rows = [_record(1, 0, "Cairo", t0, 99.0),            # key already stored
            _record(1, 1, "Cairo", t0 + timedelta(minutes=5)),
            _record(1, 2, "Cairo", t0 + timedelta(minutes=5), 30.0),   # later copy of a key
            _record(0, 3, "Giza", t0),
            (2, 4, t0, b'{"governorate": "Aswan", "timestamp": 17'),  # broken JSON
            _record(2, 5, None, t0)]                     # no governorate
    writer(_batch(spark, rows), 0)
    writer(_batch(spark, rows), 0)                       # replay of the same batch
    got = ING.read_readings(spark, table)
    assert got.count() == 3
    by_key = {(r["governorate"], r["timestamp"]): r for r in got.collect()}
    assert by_key[("Cairo", t0)]["id"] == 7              # the stored row is kept
    assert by_key[("Cairo", t0 + timedelta(minutes=5))]["main_temp"] == 20.0
    new_ids = sorted(r["id"] for r in got.collect() if r["id"] != 7)
    assert new_ids[0] > 7 and len(set(new_ids)) == 2
    reasons = sorted(r["reason"] for r in spark.read.parquet(str(tmp_path / "quarantine"))
                     .collect())
    assert reasons == ["malformed", "missing_governorate"]
    writer(_batch(spark, [_record(0, 9, "Giza", t0, 5.0)]), 1)   # duplicate in a later batch
    assert ING.read_readings(spark, table).count() == 3
    before = sorted(tuple(r) for r in ING.read_readings(spark, table).collect())
    ING.compact_days(spark, table, datetime.date(2026, 1, 1), datetime.date(2026, 1, 1))
    assert sorted(tuple(r) for r in ING.read_readings(spark, table).collect()) == before


def test_closed_buckets_stay_closed(spark, tmp_path):
    t0 = datetime.datetime(2026, 1, 1, 12, 0)
    table = str(tmp_path / "readings")
    ING.init_readings_table(spark.createDataFrame([], READINGS), table)
    hourly = ROLL.hourly_maintainer(str(tmp_path / "hourly"))
    hourly.seed(spark.createDataFrame([], READINGS).withColumn("event_date", F.lit(None)))
    writer = ING.IngestBatch(table, str(tmp_path / "q"), maintainers=[hourly])
    writer(_batch(spark, [_record(1, 0, "Cairo", t0)]), 0)
    # Watermark is now 12:00 - 3h = 09:00: the 08:00 bucket (ends 09:00) is closed,
    # the 09:00 bucket (ends 10:00) is open.
    late = [_record(1, 1, "Cairo", datetime.datetime(2026, 1, 1, 8, 30)),
            _record(1, 2, "Cairo", datetime.datetime(2026, 1, 1, 9, 30))]
    writer(_batch(spark, late), 1)
    buckets = {r["bucket"].hour: r["reading_count"] for r in hourly.rollup(spark).collect()}
    assert buckets == {12: 1, 9: 1}
    assert ING.read_readings(spark, table).count() == 3      # the late row is still stored


def test_windowed_rollup_stream_equals_batch(spark, sf001, tmp_path):
    from nilometer.operators import incremental as inc, rollups as U
    stored = spark.read.parquet(f"{sf001}/weather_readings.parquet")
    table = str(tmp_path / "readings")
    ING.init_readings_table(stored, table)
    stream = spark.readStream.schema(ING.STORED).parquet(table)
    out = str(tmp_path / "hourly")
    ROLL.start_windowed_rollup(stream, out, str(tmp_path / "ck"), "hour",
                               available_now=True).awaitTermination()
    got = spark.read.parquet(out).drop(inc.PART)
    want = U.weather_hourly(stored).select(*got.columns)
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


class Stopped(Exception):
    """Stands for a crash."""


def _stop(*args):
    raise Stopped


@pytest.mark.parametrize("stopped_at", ["batches", "newest", "whole"])
def test_rollup_survives_a_stop_at_any_step(spark, tmp_path, monkeypatch, stopped_at):
    t0 = datetime.datetime(2026, 1, 1, 12, 0)
    table = str(tmp_path / "readings")
    ING.init_readings_table(spark.createDataFrame([], READINGS), table)
    hourly = ROLL.RollupMaintainer(str(tmp_path / "hourly"), "hour", timedelta(hours=3), 2)
    hourly.seed(spark.createDataFrame([], READINGS))
    writer = ING.IngestBatch(table, str(tmp_path / "q"), maintainers=[hourly])
    writer(_batch(spark, [_record(0, 1, "Giza", t0)]), 0)
    second = _batch(spark, [_record(1, 0, "Cairo", t0), _record(0, 2, "Giza", t0 + timedelta(minutes=1))])
    with monkeypatch.context() as patch:
        patch.setattr(getattr(hourly, stopped_at), "put_in_force", _stop)
        with pytest.raises(Stopped):
            writer(second, 1)
    writer(second, 1)
    writer(second, 1)
    writer(_batch(spark, [_record(0, 3, "Giza", t0 + timedelta(minutes=2))]), 2)
    counts = {r["governorate"]: r["reading_count"] for r in hourly.rollup(spark).collect()}
    assert counts == {"Cairo": 1, "Giza": 3}


def test_future_times_close_no_bucket(spark, tmp_path):
    t0 = datetime.datetime(2026, 1, 1, 12, 0)
    table = str(tmp_path / "readings")
    ING.init_readings_table(spark.createDataFrame([], READINGS), table)
    hourly = ROLL.hourly_maintainer(str(tmp_path / "hourly"))
    hourly.seed(spark.createDataFrame([], READINGS))
    writer = ING.IngestBatch(table, str(tmp_path / "q"), maintainers=[hourly])
    writer(_batch(spark, [_record(1, 0, "Cairo", t0 + timedelta(days=400), broker=t0)]), 0)
    writer(_batch(spark, [_record(1, 1, "Cairo", t0)]), 1)
    assert hourly.rollup(spark).count() == 2


def test_latest_table_survives_a_stop(spark, tmp_path, monkeypatch):
    def reading(hour, temp):
        return spark.createDataFrame(
            [(hour, "Cairo", datetime.datetime(2026, 1, 1, hour), temp)],
            "id long, governorate string, timestamp timestamp, main_temp double")

    def readings(hour, temp):
        return spark.createDataFrame([], READINGS).unionByName(reading(hour, temp),
                                                               allowMissingColumns=True)

    def current():
        return [r["main_temp"] for r in LAT.read_latest(spark, path).collect()]

    path = str(tmp_path / "latest")
    LAT.seed_latest(readings(1, 10.0), path)
    merge = LAT.LatestMerge(path)
    with monkeypatch.context() as patch:
        patch.setattr(merge.versions, "put_in_force", _stop)
        with pytest.raises(Stopped):
            merge(readings(3, 30.0), 0)
    assert current() == [10.0]
    for batch in range(8):                  # more merges than versions kept
        merge(readings(3, 30.0), batch)
    merge(readings(2, 20.0), 8)             # an older reading changes nothing
    assert current() == [30.0]
