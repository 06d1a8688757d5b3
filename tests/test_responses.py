"""API responses: flattening against the json module, envelopes round-trip, routing."""

from __future__ import annotations

import json
from nilometer.sources.messages import parse_messages


def _obj(body):
    try:
        v = json.loads(body)
    except (TypeError, ValueError):
        return None
    return v if isinstance(v, dict) else None


def test_routing_summary(spark, sf001):
    from nilometer.plans.intake import routing_summary
    rows = {r["partition"]: r for r in routing_summary(spark, sf001).collect()}
    for part, names in {0: 9, 1: 9, 2: 9}.items():
        assert rows[part]["governorate_count"] == names
        assert rows[part]["members"] == sorted(rows[part]["members"])
    assert rows[None]["governorate_count"] == 27 and rows[1]["label"] == "Central Region"
