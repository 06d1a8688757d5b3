"""Message decoding, constraint checks and de-duplication against brute-force Python."""

from __future__ import annotations

import datetime
import json
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from nilometer.sources.messages import dedupe_readings, parse_messages, reading_constraints


def _msgs(spark, folder):
    return spark.read.parquet(f"{folder}/weather_messages.parquet")


def _obj(raw):
    if raw is None:
        return None
    try:
        v = json.loads(raw.decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return None
    return v if isinstance(v, dict) else None


def _r2(x):
    if not isinstance(x, (int, float)) or isinstance(x, bool):
        return None
    return float(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_parse_matches_json_module(spark, sf001, odd):
    for folder in (sf001, odd):
        recs = _msgs(spark, folder)
        got = {(r["partition"], r["offset"]): r for r in parse_messages(recs).collect()}
        want = {}
        for r in recs.select("partition", "offset", "value").collect():
            o = _obj(r["value"])
            if o is not None:
                want[(r["partition"], r["offset"])] = o
        assert set(got) == set(want)
        for k, o in list(want.items())[:500]:
            data = o.get("data") if isinstance(o.get("data"), dict) else {}
            assert got[k]["main_temp"] == _r2(data.get("main_temp"))
            gov = o.get("governorate")
            assert got[k]["governorate"] == (gov if isinstance(gov, str) else got[k]["governorate"])


def test_constraints_reasons(spark):
    # Made-up broker records: a valid one, broken JSON, no governorate, no time, a long name.
    good = {"governorate": "Cairo", "timestamp": 1767225600, "partition": 1,
            "data": {"main_temp": 20.0, "name": "x", "recorded_at": "2026-01-01 02:00:00"}}
    rows = [
        (1, 0, json.dumps(good)),
        (1, 1, '{"governorate": "Cairo", "timestamp": 17'),
        (1, 2, json.dumps({**good, "governorate": None})),
        (1, 3, json.dumps({**good, "timestamp": "soon"})),
        (1, 4, json.dumps({**good, "data": {**good["data"], "name": "n" * 101}})),
        (1, 5, json.dumps([1, 2])),
    ]
    df = spark.createDataFrame(
        [(p, o, v.encode(), datetime.datetime(2026, 1, 1)) for p, o, v in rows],
        "partition int, offset long, value binary, timestamp timestamp")
    got = {r["offset"]: r["reason"] for r in reading_constraints(df).collect()}
    assert got == {1: "malformed", 2: "missing_governorate", 3: "missing_timestamp",
                   4: "too_long", 5: "malformed"}


def test_dedupe_matches_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        recs = _msgs(spark, folder)
        stored = spark.read.parquet(f"{folder}/weather_readings.parquet")
        got = dedupe_readings(recs, stored)
        assert got.count() == got.select("governorate", "timestamp").distinct().count()
        stored_keys = {(r[0], r[1]) for r in stored.select("governorate", "timestamp").collect()}
        parsed = recs.select("partition", "offset", F.col("timestamp").alias("bt"), "value")
        best = {}
        for r in parsed.collect():
            o = _obj(r["value"])
            if o is None or not isinstance(o.get("governorate"), str):
                continue
            ts = o.get("timestamp")
            if not isinstance(ts, int) or isinstance(ts, bool):
                continue
            data = o.get("data") if isinstance(o.get("data"), dict) else {}
            limits = {"weather_main": 50, "base": 50, "weather_description": 100,
                      "name": 100, "weather_icon": 10, "sys_country": 2}
            if len(o["governorate"]) > 50 or any(
                    isinstance(data.get(k), str) and len(data[k]) > n for k, n in limits.items()):
                continue
            key = (o["governorate"], ts)
            pos = (r["bt"], r["partition"], r["offset"])
            if key not in best or pos < best[key][0]:
                best[key] = (pos, data)
        stored_epoch = {(g, int(t.replace(tzinfo=datetime.timezone.utc).timestamp()))
                        for g, t in stored_keys}
        want = {k for k in best if k not in stored_epoch}
        rows = got.select("governorate", F.unix_seconds("timestamp").alias("t")).collect()
        assert {(r[0], r[1]) for r in rows} == want
