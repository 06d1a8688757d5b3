"""Hard negatives of made-up vectors, against a search through all pairs."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from nilometer.llm import hard_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, row string, length int"


def _all_pairs(rows, is_anchor):
    """The same search by scoring every pair."""
    usable = []
    for place, (vec_id, vector, label, *_) in enumerate(rows):
        if vector and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((vec_id, [math.floor(256 * float(np.float32(x))) for x in vector], label, place))
    found = set()
    for a in usable:
        if not is_anchor(a[0]):
            continue
        scored = sorted((-sum(x * y for x, y in zip(a[1], b[1])), b[0], b[3], b[2])
                        for b in usable if b[3] != a[3])
        for p in [s for s in scored if s[3] == a[2]][:5]:
            fitting = [s for s in scored if s[3] != a[2] and -30 * p[0] <= -100 * s[0] <= -90 * p[0]]
            for rank, s in enumerate(fitting[:10], 1):
                found.add((a[0], p[1], rank, s[1], -p[0], -s[0]))
    return found


def _vectors(n, seed, spread):
    rnd = np.random.default_rng(seed)
    centres = rnd.normal(size=(6, 12))
    rows = []
    for i in range(n):
        v = centres[i % 6] * rnd.uniform(0.2, 2) + rnd.normal(size=12) * spread
        rows.append((i, [float(x) for x in v / 3], int(rnd.integers(0, 4)), "x", 1))
    return rows


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_equals_the_search_through_all_pairs(spark, monkeypatch, spread):
    # Small blocks, so that several of them meet.
    for name, value in (("ROWS", 150), ("ANCHORS", 20), ("BUCKET", 32)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = _vectors(500, 5, spread)
    rows += [(600 + i, rows[10][1], i % 3, "x", 1) for i in range(60)]  # one common vector
    rows += [(700, None, 1, None, 1), (800, [math.nan] * 12, 1, "", 1), (900, [1.0] * 12, None, "", 1),
             (1000, [None] + [1.0] * 11, 1, "", 1), (1100, [math.inf] * 12, 2, "", 1),
             (1200, [0.0] * 12, 2, "", 1), (1300, [], 1, "", 1)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = hard_negatives.mine(table, F.col("vec_id") % 10 == 0).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == _all_pairs(rows, lambda i: i % 10 == 0)


def test_ranges_leave_out_rows_but_none_that_counts():
    rnd = np.random.default_rng(2)
    vectors = np.floor(256 * (np.eye(8)[rnd.integers(0, 8, 400)] + rnd.normal(size=(400, 8)) * 0.05))
    bucket = hard_negatives._Bucket(vectors, np.linalg.norm(vectors, axis=1))
    for anchor in vectors[:20]:
        scores = vectors @ anchor
        least = np.sort(scores)[-10]
        found = bucket.candidates(anchor, least)
        assert set(np.flatnonzero(scores >= least)) <= set(found)
        assert len(found) < 120


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives.mine(empty, F.col("vec_id") % 10 == 0).collect() == []
    single = spark.createDataFrame([(0, [1.0], 1, "x", 1)], SCHEMA)
    assert hard_negatives.mine(single, F.lit(True)).collect() == []
    assert hard_negatives.mine(single, F.lit(None).cast("boolean")).collect() == []
