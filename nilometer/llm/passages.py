"""Removal of long passages that repeat an earlier place of the corpus.

Every window of a given number of words is judged: if its words also start earlier (in a
document with a smaller id, or further up in the same one), its words go. Ids only say which
document is earlier. Rows are told apart by a key of their own, since ids may be missing or
repeated.

To find such windows without a row for each word of the corpus, neighbouring windows are
gathered into spans. Each window has an anchor, the five words in it whose hash is least, and
a span is a run of windows with the anchor at the same place. Equal windows have equal
anchors, so a span whose anchor is found nowhere else holds nothing repeated. Of spans that
are equal as a whole, all but the first go. What is left, first spans that share an anchor
with others, is compared window by window. All comparisons are grouped minima or joins on
hashes, so a passage that a third of the documents share is combined before it moves.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from nilometer.llm.tables import small_batches, stored

WINDOW = 20
ANCHOR = 5
FACTOR = 0x9E3779B97F4A7C15
#: Stands for the id of documents that have none; they come before all others.
NO_ID = -(1 << 63)
#: A place in the corpus; places are compared in this order.
PLACE = ("doc", "row", "start")


@lru_cache(maxsize=2)
def _powers(factor: int, n: int) -> np.ndarray:
    """factor ** 0, factor ** 1, ... modulo 2 ** 64."""
    steps = np.full(n + 1, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


class _Sequence:
    """Hashes of any stretches of a text's words, from sums over all words before a place."""

    def __init__(self, words: list[bytes]):
        self.n = len(words)
        size = 1 << max(10, self.n.bit_length())
        self.inverse = _powers(pow(FACTOR, -1, 1 << 64), size)
        single = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, self.n)
        self.sums = np.concatenate((np.zeros(1, np.uint64),
                                    np.cumsum(single * _powers(FACTOR, size)[:self.n],
                                              dtype=np.uint64)))

    def of(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hashes of the stretches that begin at ``start``; high and low bits are mixed."""
        value = (self.sums[start + length] - self.sums[start]) * self.inverse[start]
        value = (value ^ value >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(32)

    def anchors(self, window: int) -> np.ndarray:
        """For each window, the place of the anchor."""
        grams = self.of(np.arange(self.n - ANCHOR + 1), ANCHOR)
        inside = np.lib.stride_tricks.sliding_window_view(grams, window - ANCHOR + 1)
        return inside.argmin(axis=1) + np.arange(self.n - window + 1)


def _spans(window: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, row, text in zip(batch.doc, batch.row, batch.text, strict=True):
                words = text.encode().split() if text else []
                if len(words) < window:
                    continue
                sequence = _Sequence(words)
                place = sequence.anchors(window)
                start = np.flatnonzero(np.diff(place, prepend=-1))
                n = np.diff(start, append=len(place))
                parts.append((np.full(len(start), doc, np.int64),
                              np.full(len(start), row, np.int64),
                              sequence.of(place[start], ANCHOR).view(np.int64),
                              sequence.of(start, n + window - 1).view(np.int64), start, n))
            if parts:
                yield pd.DataFrame(dict(zip(("doc", "row", "anchor", "span", "start", "n"),
                                            map(np.concatenate, zip(*parts)))))
    return run


def _windows(window: int):
    """Single windows of the spans given by ``starts`` and ``ns`` for each row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc, row, text, starts, ns in zip(batch.doc, batch.row, batch.text, batch.starts,
                                                  batch.ns, strict=True):
                sequence = _Sequence(text.encode().split())
                at = np.concatenate([np.arange(s, s + n) for s, n in zip(starts, ns)])
                parts.append((np.full(len(at), doc, np.int64),
                              np.full(len(at), row, np.int64),
                              sequence.of(sequence.anchors(window)[at], ANCHOR).view(np.int64),
                              sequence.of(at, window).view(np.int64), at))
            if parts:
                yield pd.DataFrame(dict(zip(("doc", "row", "anchor", "span", "start"),
                                            map(np.concatenate, zip(*parts)))))
    return run


def _later(places: DataFrame, firsts: DataFrame) -> DataFrame:
    """The places of repeated spans, but for the first of each."""
    repeated = firsts.where("places > 1").select("anchor", "span", "first")
    return places.join(repeated, ["anchor", "span"]).where(
        F.struct(*PLACE) != F.col("first"))


def _firsts(places: DataFrame) -> DataFrame:
    """The first place of each span, and in how many it is found."""
    return places.groupBy("anchor", "span").agg(
        F.min(F.struct(*PLACE)).alias("first"), F.first("n").alias("n"),
        F.count(F.lit(1)).alias("places"))


def _kept_batch(window: int):
    def run(texts: pd.Series, starts: pd.Series, ns: pd.Series) -> pd.DataFrame:
        rows = []
        for text, start, n in zip(texts, starts, ns, strict=True):
            words = text.encode().split() if text else []
            if start is None or not len(start):
                rows.append((len(words), 0, b" ".join(words).decode()))
                continue
            edges = np.zeros(len(words) + 1, np.int64)
            np.add.at(edges, start, 1)
            np.add.at(edges, np.minimum(start + n + window - 1, len(words)), -1)
            stays = np.cumsum(edges[:-1]) == 0
            rows.append((len(words), int((~stays).sum()),
                         b" ".join(w for w, s in zip(words, stays) if s).decode()))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
    return run


def remove_repeated(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The text of each document without the windows that repeat an earlier place.

    Returns doc_id, n_words, n_removed and kept (the remaining words, joined by spaces), one
    row for each input row. NULL and short texts lose nothing. Documents without an id count
    as the first. Rows that share an id, or have none, are documents of their own, in the order
    in which they are read.
    """
    # Stored, since the keys of the rows may differ when they are made again.
    docs = stored(small_batches(documents).select(
        "doc_id", F.coalesce("doc_id", F.lit(NO_ID)).cast("bigint").alias("doc"),
        F.monotonically_increasing_id().alias("row"), "text"), "keyed-documents",
        compression="zstd")
    spans = docs.select("doc", "row", "text").mapInPandas(
        _spans(window), "doc bigint, row bigint, anchor bigint, span bigint, start int, n int")
    # Stored, so that the join with it can split an anchor that very many documents have.
    shared = stored(spans.groupBy("anchor").agg(F.count(F.lit(1)).alias("places"))
                    .where("places > 1").select("anchor"), "shared-anchors")
    places = stored(spans.join(shared, "anchor"), "shared-spans")
    firsts = stored(_firsts(places), "first-spans")
    whole = _later(places, firsts).select("row", "start", "n")
    # First spans that share their anchor with a different span: some of their windows may
    # still be equal.
    crowded = firsts.groupBy("anchor").agg(F.count(F.lit(1)).alias("spans")).where("spans > 1")
    unclear = (firsts.join(crowded.select("anchor"), "anchor").groupBy("first.row")
               .agg(F.collect_list("first.start").alias("starts"), F.collect_list("n").alias("ns")))
    windows = stored(docs.select("doc", "row", "text").where("text IS NOT NULL")
                     .join(unclear, "row").mapInPandas(
                         _windows(window),
                         "doc bigint, row bigint, anchor bigint, span bigint, start int")
                     .withColumn("n", F.lit(1)), "unclear-windows")
    single = _later(windows, _firsts(windows)).select("row", "start", "n")
    removed = whole.union(single).groupBy("row").agg(
        F.collect_list("start").alias("starts"), F.collect_list("n").alias("ns"))
    kept: Column = F.pandas_udf(
        _kept_batch(window), "n_words bigint, n_removed bigint, kept string")("text", "starts", "ns")
    return docs.join(removed, "row", "left").select("doc_id", kept.alias("k")).select(
        "doc_id", "k.*")
