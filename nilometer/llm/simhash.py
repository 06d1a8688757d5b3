"""Near-duplicate detection by SimHash fingerprints.

A text's fingerprint has 64 bits, each decided by the majority of its hashed shingles.
Texts link if their fingerprints differ in few bits. To find the links, a fingerprint is cut
into blocks: with ``d`` differing bits at most and ``2 * d`` blocks, two linked fingerprints
agree in some half of the blocks. They are joined on every such half and then compared.

Equal fingerprints are merged first, so copies cost nothing. A half shared by very many
different fingerprints is split once more by the same rule, over the bits outside it.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from nilometer.llm.components import components
from nilometer.llm.tables import small_batches, stored

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
#: Different fingerprints that may share a half before it is split.
FULL = 200


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint; 0 for a text without words."""
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    n = max(1, len(tokens) - words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, 1 << 16):
        part = range(start, min(n, start + (1 << 16)))
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(tokens[i:i + words]), 42)
                              for i in part), np.uint64, len(part))
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(texts: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed 64-bit numbers."""
    @F.pandas_udf("bigint")
    def run(batch: pd.Series) -> pd.Series:
        return pd.Series(np.fromiter((fingerprint(t, words) for t in batch), np.uint64,
                                     len(batch)).view(np.int64))
    return run(texts)


def _halves(bits: list[int], distance: int) -> list[int]:
    """Masks over ``bits``, each of half of their blocks, as signed numbers."""
    blocks = [b.tolist() for b in np.array_split(bits, 2 * distance)]
    masks = (sum(1 << bit for block in chosen for bit in block)
             for chosen in combinations(blocks, distance))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _number(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _numbers(values: list[int]) -> Column:
    return F.array(*map(_number, values))


def _masked(rows: DataFrame, masks: Column) -> DataFrame:
    """(fp, mask, key): each fingerprint under each mask; key hashes the bits that it shows."""
    return rows.withColumn("mask", F.explode(masks)).select(
        "fp", "mask", F.xxhash64("mask", F.col("fp").bitwiseAND(F.col("mask"))).alias("key"))


def close_pairs(fingerprints: DataFrame, distance: int = MAX_DISTANCE, full: int = FULL
                ) -> DataFrame:
    """Pairs (a, b), a < b, of the different values of column fp that are within ``distance``."""
    everywhere = _halves(list(range(64)), distance)
    finer = {m: [x | m for x in _halves([i for i in range(64) if not m >> i & 1], distance)]
             for m in everywhere}
    values = fingerprints.select("fp").distinct()
    rows = stored(_masked(values, _numbers(everywhere)), "fingerprint-blocks")
    sizes = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"),
                   "fingerprint-block-sizes")
    found = _compared(rows.join(sizes.where(F.col("n") <= full), "key"), distance)
    by_mask = F.create_map(*[x for m, f in finer.items() for x in (_number(m), _numbers(f))])
    again = _masked(rows.join(sizes.where(F.col("n") > full), "key").select("fp", "mask"),
                    F.element_at(by_mask, F.col("mask")))
    return found.union(_compared(again.distinct(), distance)).distinct()


def _compared(rows: DataFrame, distance: int) -> DataFrame:
    left = rows.select("key", F.col("fp").alias("a"))
    right = rows.select("key", F.col("fp").alias("b"))
    return (left.join(right, "key").where("a < b")
            .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b"))


def _grouped(prints: DataFrame, distance: int) -> DataFrame:
    """(fp, group): the group of each fingerprint that has links, named by its least value."""
    return components(close_pairs(prints, distance)).select(
        F.col("node").alias("fp"), F.col("root").alias("group"))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS,
                    distance: int = MAX_DISTANCE) -> DataFrame:
    """The fingerprint (16 hexadecimal digits) and component of every document.

    component_id is the smallest doc_id that can be reached over links, the document's own
    included. One row for each input row; texts that are NULL or have no words share the
    fingerprint 0 and are linked like others. Rows without an id belong to their component
    but never name it.
    """
    prints = stored(small_batches(documents).select(
        "doc_id", fingerprints(F.col("text"), words).alias("fp")), "fingerprints")
    ids = prints.groupBy("fp").agg(F.min("doc_id").alias("least_id"))
    named = ids.join(_grouped(prints, distance), "fp", "left").withColumn(
        "group", F.coalesce("group", "fp"))
    names = named.groupBy("group").agg(F.min("least_id").alias("component_id"))
    by_print = stored(named.join(names, "group").select("fp", "component_id"), "fingerprint-groups")
    return prints.join(by_print, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS,
                         distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each component, with all columns: the one with the smallest doc_id."""
    keyed = stored(small_batches(documents).select(F.struct("*").alias("row"),
                                    fingerprints(F.col("text"), words).alias("fp")), "printed")
    groups = stored(_grouped(keyed, distance), "fingerprint-groups")
    order = Window.partitionBy(F.coalesce("group", "fp")).orderBy(F.asc_nulls_last("row.doc_id"))
    return (keyed.join(groups, "fp", "left").withColumn("rank", F.row_number().over(order))
            .where("rank = 1").select("row.*"))
