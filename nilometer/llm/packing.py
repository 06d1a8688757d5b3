"""Packing of tokenised documents into sequences of a fixed size, with few gaps.

A sequence is filled greedily, the longest piece that fits first. Then its smallest piece gives
way to two unpacked ones, if they fill the larger gap more tightly, until that helps no more.
Small gaps stay, since filling them all would use up the small pieces too early.

Only the lengths of the pieces matter for this, and there are no more different lengths than
tokens in a sequence. So a plan is made from the number of pieces of each length: each of its
patterns says which lengths share a sequence, and is used as often as the pieces allow. Pieces
of one length are then numbered, and their number says which place of the plan is theirs.
The plan has the same small size for any corpus.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from nilometer.llm.tables import small_batches, stored

SIZE = 1024
#: Follows the last token of every document.
END_ID = 2
#: Gaps that may stay; the best of these is chosen for each corpus.
SMALL_GAPS = (0, 1, 2, 4, 8, 16, 32)
#: How texts are split before merging. Letters come first and nothing is tried twice, which
#: gives the same pieces as the vocabulary's own pattern, in less time.
PATTERN = (r" ?\p{L}++|'(?:[sdmt]|ll|ve|re)| ?\p{N}++| ?[^\s\p{L}\p{N}]++"
           r"|\s++$|\s+(?!\S)|\s")


@lru_cache(maxsize=1)
def _encoding(data: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank)
             for token, rank in map(bytes.split, data.splitlines())}
    # Without any special token the library would look for one at every character.
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                             special_tokens={"<|endoftext|>": max(ranks.values()) + 1})


def token_pieces(documents: DataFrame, ranks: Broadcast, size: int = SIZE,
                 end_id: int = END_ID) -> DataFrame:
    """The token ids of each document and ``end_id`` after them, cut where they exceed ``size``.

    Returns doc_id, piece (from 0), start (tokens of the document before the piece), length and
    ids (unsigned 32-bit numbers, little-endian). All pieces of a document are full but the
    first. NULL and the empty text have the end alone. Each input row is a document of its own.
    """
    @F.pandas_udf("array<binary>")
    def cut(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks.value)
        for batch in texts:
            rows = []
            for text in batch:
                ids = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()),
                                end_id).astype("<u4")
                first = (len(ids) - 1) % size + 1
                rows.append([ids[:first].tobytes(), *(
                    ids[at:at + size].tobytes() for at in range(first, len(ids), size))])
            yield pd.Series(rows, dtype=object)

    length = (F.octet_length("ids") / 4).cast("long")
    first = (F.octet_length(F.get("pieces", F.lit(0))) / 4).cast("long")
    # No document is without pieces. Outer, since Spark would else filter by their number first,
    # and cut every text a second time for that.
    return (small_batches(documents).select("doc_id", cut("text").alias("pieces"))
            .select("doc_id", first.alias("first"),
                    F.posexplode_outer("pieces").alias("piece", "ids"))
            .select("doc_id", "piece",
                    F.when(F.col("piece") == 0, F.lit(0).cast("long")).otherwise(
                        F.col("first") + (F.col("piece") - 1) * size).alias("start"),
                    length.alias("length"), "ids"))


def _best_pair(left: np.ndarray, gap: int) -> tuple[int, int]:
    """The two lengths that are left and fill the gap most tightly; zeros if no two fit.

    Of equally tight pairs the most even one is taken, since small pieces are of use later.
    """
    lengths = np.flatnonzero(left[:gap + 1])
    a = lengths[lengths <= gap // 2][::-1]
    # The longest partner of each; a length is its own only if two pieces have it.
    at = np.searchsorted(lengths, gap - a, "right") - 1
    at -= (lengths[at] == a) & (left[a] < 2)
    a, at = a[at >= 0], at[at >= 0]
    if not a.size:
        return 0, 0
    best = int((a + lengths[at]).argmax())
    return int(a[best]), int(lengths[at[best]])


def _fill(left: np.ndarray, size: int, small_gap: int) -> Counter[int]:
    """The lengths that share the next sequence; they are taken from ``left``."""
    inside: Counter[int] = Counter()
    gap = size
    while (fitting := np.flatnonzero(left[:gap + 1])).size:
        length = int(fitting[-1])
        n = min(int(left[length]), gap // length)
        inside[length] += n
        left[length] -= n
        gap -= n * length
    while gap > small_gap:
        smallest = min(inside)
        a, b = _best_pair(left, gap + smallest)
        if a + b <= smallest:
            break
        for length, n in ((smallest, -1), (a, 1), (b, 1)):
            inside[length] += n
            left[length] -= n
        gap += smallest - a - b
        inside = +inside
    return inside


def _patterns(left: np.ndarray, size: int, small_gap: int) -> list[tuple[int, dict[int, int]]]:
    patterns = []
    while left.any():
        inside = _fill(left, size, small_gap)
        more = min(int(left[length]) // n for length, n in inside.items())
        for length, n in inside.items():
            left[length] -= more * n
        patterns.append((more + 1, dict(inside)))
    return patterns


def plan(counts: dict[int, int], size: int = SIZE) -> list[tuple[int, dict[int, int]]]:
    """How often to use which pattern, given the number of pieces of each length.

    A pattern maps lengths to the number of pieces that have them in one sequence. Each one
    is repeated until a length runs out, so there are hardly more patterns than lengths.
    """
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        if not 0 < length <= size:
            raise ValueError(f"a piece of {length} tokens doesn't fit a sequence of {size}")
        left[length] = n
    return min((_patterns(left.copy(), size, small_gap) for small_gap in SMALL_GAPS),
               key=lambda patterns: sum(times for times, _ in patterns))


def _places(patterns: list[tuple[int, dict[int, int]]]) -> list[tuple]:
    """Which numbers of each length go where: a row for each length of each pattern."""
    rows, sequence, used = [], 0, Counter()
    for times, inside in patterns:
        offset = 0
        for length, n in sorted(inside.items(), reverse=True):
            rows.append((length, used[length], used[length] + times * n, n, sequence, offset))
            used[length] += times * n
            offset += n * length
        sequence += times
    return rows


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Adds the sequence of each piece (``sequence_id``) and its place there (``offset``).

    ``pieces`` needs a column ``length``, from 1 to ``size``; its other columns stay, but for
    older ones with the names of the new. Every row is packed, repeated ones too; without rows
    there are no sequences. The places of a sequence have no gaps between them.
    """
    spark = pieces.sparkSession
    rows = stored(pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"), F.col("length").cast("int").alias("size"),
        F.monotonically_increasing_id().alias("id")), "pieces")
    # The upper bits of the id are the partition in which it was given.
    rows = rows.withColumn("part", F.shiftright("id", 33))
    counts = stored(rows.groupBy("part", "size").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    totals = {row["size"]: row.n  # one row for each length
              for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    places = spark.createDataFrame(
        _places(plan(totals, size)),
        "size int, first bigint, last bigint, per int, sequence bigint, place bigint")
    before = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("part", "size",
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("part", "size").orderBy("id")) - 1
    numbered = rows.withColumn("number", number).join(earlier, ["part", "size"]).withColumn(
        "number", F.col("number") + F.col("earlier"))
    at = F.col("number") - F.col("first")
    return (numbered.join(F.broadcast(places), (numbered["size"] == places["size"])
                          & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("last")))
            .select("row.*", (F.col("sequence") + F.floor(at / F.col("per"))).alias("sequence_id"),
                    (F.col("place") + at % F.col("per") * F.col("row.length")).cast("long")
                    .alias("offset")))
