"""Exact de-duplication by polynomial fingerprints and a comparison of the texts behind them.

A text's fingerprint is a polynomial in its bytes, modulo two primes. The fingerprints of
two parts combine into that of the whole by shifting the first by the length of the second,
so a huge text is hashed in chunks side by side. Rows are grouped by fingerprint and length;
each member's text is then compared, chunk by chunk, with the text that represents its
group. Texts that share a fingerprint without being equal are told apart by their SHA-256.

Letters A to Z count as a to z; NULL counts as the empty text.
"""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from nilometer.llm.tables import small_batches, stored

CHUNK = 1 << 16
#: Two primes below 2**31, each with the point at which the polynomial is taken.
MODULI = ((2147483647, 911382323), (2147483629, 972663749))


@cache
def _powers(prime: int, base: int) -> np.ndarray:
    """base ** (CHUNK - 1), ..., base, 1 modulo prime."""
    out = [1] * CHUNK
    for i in range(CHUNK - 2, -1, -1):
        out[i] = out[i + 1] * base % prime
    return np.array(out, np.uint64)


def combine(left: tuple[int, int], right: tuple[int, int], prime: int, base: int
            ) -> tuple[int, int]:
    """(hash, length) of two parts put together."""
    return (left[0] * pow(base, right[1], prime) + right[0]) % prime, left[1] + right[1]


def fingerprint(data: bytes) -> int:
    """62 bits that depend on every byte and its place."""
    values, out = np.frombuffer(data, np.uint8), 0
    whole = len(data) // CHUNK * CHUNK
    for prime, base in MODULI:
        powers, total = _powers(prime, base), (0, 0)
        for start in range(0, whole, 16 * CHUNK):  # sixteen chunks at a time
            block = values[start:min(whole, start + 16 * CHUNK)].reshape(-1, CHUNK)
            for part in (block.astype(np.uint64) @ powers) % np.uint64(prime):
                total = combine(total, (int(part), CHUNK), prime, base)
        if rest := len(data) - whole:
            part = int(values[whole:].astype(np.uint64) @ powers[-rest:]) % prime
            total = combine(total, (part, rest), prime, base)
        out = out << 31 | total[0]
    return out


def normalised(text: str | None) -> bytes:
    return text.encode().lower() if text is not None else b""


def _print_batch(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        data = normalised(text)
        rows.append((fingerprint(data), len(data), hashlib.sha256(data).hexdigest()))
    return pd.DataFrame(rows, columns=["print", "n_bytes", "sha256"])


def text_print(text: str) -> Column:
    """Fingerprint, length and SHA-256 of a column of texts."""
    return F.pandas_udf(_print_batch, "print bigint, n_bytes bigint, sha256 string")(text)


def same_bytes(left: bytes, right: bytes, chunk: int = CHUNK) -> bool:
    """Compares chunk by chunk and stops at the first difference."""
    a, b = memoryview(left), memoryview(right)
    return len(a) == len(b) and all(a[i:i + chunk] == b[i:i + chunk]
                                    for i in range(0, len(a), chunk))


def _same_batch(texts: pd.Series, others: pd.Series) -> pd.Series:
    return pd.Series([same_bytes(normalised(a), normalised(b))
                      for a, b in zip(texts, others, strict=True)], dtype=bool)


def same_text(text: str, other: str) -> Column:
    return F.pandas_udf(_same_batch, "boolean")(text, other)


def _collisions(documents: DataFrame, prints: DataFrame) -> DataFrame:
    """Fingerprints (with length) that texts share without being equal; normally none."""
    groups = stored(prints.groupBy("print", "n_bytes")
                    .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("first_id"))
                    .where("n > 1").drop("n"), "copy-groups")
    keyed = documents.select("doc_id", "text", text_print("text").alias("p")).select(
        "doc_id", "text", "p.print", "p.n_bytes")
    members = stored(keyed.join(groups, ["print", "n_bytes"]), "copy-members")
    firsts = (members.where(F.col("doc_id").eqNullSafe(F.col("first_id")))
              .select("print", "n_bytes", F.col("text").alias("first_text")))
    others = members.where(~F.col("doc_id").eqNullSafe(F.col("first_id"))).drop("first_id")
    return (others.join(firsts, ["print", "n_bytes"])
            .where(~same_text("text", "first_text")).select("print", "n_bytes").distinct())


def _classes(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored fingerprints of all documents, with the class of equal texts that each is in."""
    prints = stored(small_batches(documents).select("doc_id", text_print("text").alias("p"))
                    .select("doc_id", "p.*"), "text-prints")
    collisions = stored(_collisions(documents, prints), "print-collisions")
    return prints, collisions


def _class_key(sha256: Column, collides: Column) -> Column:
    return F.when(collides.isNotNull(), sha256).otherwise(F.lit(""))


def find_copies(documents: DataFrame) -> DataFrame:
    """For each document the row of its group that stays: the one with the largest doc_id.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the normalised text), one
    row for each input row. Rows repeated with their id count in group_size and are all
    marked as kept if their id is. In a group without any id, keep_id is NULL and all stay.
    """
    prints, collisions = _classes(documents)
    keyed = (prints.join(collisions.withColumn("collides", F.lit(1)), ["print", "n_bytes"], "left")
             .withColumn("class", _class_key(F.col("sha256"), F.col("collides"))))
    key = ["print", "n_bytes", "class"]
    groups = stored(keyed.groupBy(*key).agg(F.max("doc_id").alias("keep_id"),
                                            F.count(F.lit(1)).alias("group_size"))
                    .where("group_size > 1"), "copy-classes")
    return keyed.join(groups, key, "left").select(
        "doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id"))
        .otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("sha256").alias("text_sha256"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all columns: the largest doc_id.

    Of rows repeated with their id, one stays. Ranking keeps one row for each text in every
    task before the shuffle, so a text that fills a third of the table moves as a few rows.
    """
    _, collisions = _classes(documents)
    packed = documents.select(F.struct("*").alias("row"), text_print("text").alias("p"))
    keyed = packed.select("row", "p.*").join(
        collisions.withColumn("collides", F.lit(1)), ["print", "n_bytes"], "left")
    order = Window.partitionBy("print", "n_bytes", _class_key(F.col("sha256"), F.col("collides"))
                               ).orderBy(F.desc_nulls_last("row.doc_id"))
    return (keyed.withColumn("rank", F.row_number().over(order)).where("rank = 1")
            .select("row.*"))
