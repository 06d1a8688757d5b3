"""Packing of token pieces on made-up rows, against whole encodings and exhaustive search."""

from __future__ import annotations

import os
import random
from functools import lru_cache

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nilometer.llm import byte_bpe, packing

TEXTS = [None, "", " ", "a", "don't  we'll\n\n 123 x", "é😀中文 x\x1c\x85y　 z", "word " * 3000,
         "<|endoftext|>", "x\xa0\xa0y", " " * 300 + "x", "ab " * 1023, "ab " * 1022 + "ab"]


def _sequences(rows, size):
    """The pieces of each sequence, after a check that they fill it without gaps."""
    found = {}
    for row in rows:
        found.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in found.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= size
    return found


def test_pieces_hold_the_tokens_of_the_library(spark):
    folder = os.environ["TOKENIZER_DIR"]
    own = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    own.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)] + [(None, "b", 0), (3, "a", 0)],
                                 "doc_id int, text string, length int")
    ranks = byte_bpe.load_ranks(spark, os.path.join(folder, "byte_bpe_50k.tiktoken"))
    pieces = packing.token_pieces(docs, ranks)
    rows = packing.pack(pieces).collect()
    _sequences(rows, packing.SIZE)
    assert sum(row.doc_id == 3 for row in rows) == 2
    assert sum(row.doc_id is None for row in rows) == 1
    for i, text in enumerate(TEXTS):
        if i == 3:
            continue
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in mine]).tolist()
        assert ids == own.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        assert [r.piece for r in mine] == list(range(len(mine)))
        assert [r.start for r in mine] == [sum(x.length for x in mine[:k]) for k in range(len(mine))]
        assert all(r.length == packing.SIZE for r in mine[1:])


def test_each_text_is_encoded_once(spark, capsys):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    ranks = byte_bpe.load_ranks(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    packing.token_pieces(docs, ranks).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def _fewest(lengths, size):
    """The least number of sequences, by trying all ways."""
    @lru_cache(None)
    def more(left, gaps):
        if not left:
            return 0
        length, rest = left[0], left[1:]
        best = 1 + more(rest, tuple(sorted((*gaps, size - length))))
        for i, gap in enumerate(gaps):
            if gap >= length:
                best = min(best, more(rest, tuple(sorted((*gaps[:i], gap - length, *gaps[i + 1:])))))
        return best
    return more(tuple(sorted(lengths, reverse=True)), ())


def test_plans_are_close_to_the_best():
    rnd, extra = random.Random(3), 0
    for _ in range(150):
        lengths = [rnd.randint(1, 20) for _ in range(rnd.randint(1, 9))]
        patterns = packing.plan({n: lengths.count(n) for n in lengths}, 20)
        packed = sorted(n for times, inside in patterns for n, k in inside.items()
                        for _ in range(times * k))
        assert packed == sorted(lengths)
        assert all(sum(n * k for n, k in inside.items()) <= 20 for _, inside in patterns)
        worse = sum(times for times, _ in patterns) - _fewest(lengths, 20)
        assert worse in (0, 1)
        extra += worse
    assert extra <= 3


def test_equal_lengths_in_many_partitions(spark):
    pieces = spark.range(5000).repartition(7).select(
        "id", F.when(F.col("id") % 3 == 0, 40).otherwise(F.col("id") % 30 + 1).alias("length"),
        F.lit("x").alias("row"), F.lit(9).alias("offset"))
    rows = packing.pack(pieces, 100).collect()
    assert sorted(r.id for r in rows) == list(range(5000))
    sequences = _sequences(rows, 100)
    # Few gaps: within half a percent of the sequences that the tokens would fill without any.
    assert len(sequences) <= sum(r.length for r in rows) / 100 * 1.005


def test_no_pieces(spark):
    empty = spark.createDataFrame([], "doc_id int, length bigint")
    assert packing.pack(empty).collect() == []
