"""Periodic runs of made-up texts, against a search through all places and periods."""

from __future__ import annotations

import random

import numpy as np

from nilometer.llm import periodic_runs


def _all_runs(words):
    """Every run, by trying each period and each stretch of equal words."""
    n, found = len(words), []
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j + q - i
            if j > i and length >= max(6, 4 * q) and not any(
                    all(words[k] == words[k + p] for k in range(i, i + length - p))
                    for p in range(1, q)):
                found.append((i, length, q))
            i = max(j, i + 1)
    return sorted(found)


def _texts():
    rnd = random.Random(8)
    texts = []
    for k in range(500):
        words = rnd.choices("abcdefgh"[:rnd.randint(1, 8)], k=rnd.randint(0, 60))
        for _ in range(rnd.randint(0, 3)):
            unit = rnd.choices("abcxyz", k=rnd.randint(1, 25))
            n = rnd.randint(len(unit), 7 * len(unit))
            words[rnd.randint(0, len(words)):0] = (unit * 8)[:n]
        texts.append(words)
    return texts


def test_equals_the_search_through_all_places():
    texts = _texts()
    found = periodic_runs._of_texts([[w.encode() for w in words] for words in texts])
    for words, runs in zip(texts, found, strict=True):
        assert runs == _all_runs(words)


def test_successors():
    rnd = np.random.default_rng(1)
    for n in (1, 2, 63, 64, 65, 300):
        values = rnd.permutation(n)
        low = rnd.integers(0, n, 200)
        high = np.minimum(n, low + rnd.integers(0, n + 1, 200))
        bound = rnd.integers(0, n, 200)
        got = periodic_runs._WaveletTree(values).successor(low, high, bound)
        for a, b, x, y in zip(low, high, bound, got):
            assert y == min((v for v in values[a:b] if v > x), default=-1)


def test_documents(spark):
    texts = [None, "", " \n", "a", "a a a a a", "a a  a\ta a a b", "x " + "a b " * 4 + "c",
             "é\xa0b " * 7, "w " * 200_000] + [" ".join(words) for words in _texts()[:60]]
    rows = [(i, t, "old", i) for i, t in enumerate(texts)] + [(5, "a", None, 0), (None, "b " * 9, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string, start int")
    found = periodic_runs.periodic_runs(docs)
    assert found.columns == ["doc_id", "text", "start", "runs", "collapsed"]
    got = found.collect()
    assert len(got) == len(rows)
    for row in got:
        words = (row.text or "").encode().split()
        expected = [(0, 200_000, 1)] if row.doc_id == 8 else _all_runs(words)
        assert [tuple(run) for run in row.runs] == expected
        dropped = {i for start, length, q in expected for i in range(start + q, start + length)}
        assert row.collapsed.encode() == b" ".join(w for i, w in enumerate(words) if i not in dropped)
    longest = {r.doc_id: r for r in periodic_runs.digests(found).collect()}
    assert longest[0].n_runs == 0 and longest[0].start is None and longest[0].runs_sha256
    assert (longest[6].start, longest[6].length, longest[6].period, longest[6].exponent_milli) == (
        1, 8, 2, 4000)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, text string")
    assert periodic_runs.digests(periodic_runs.periodic_runs(docs)).collect() == []
