"""Assigning rows to shards so that few rows move when shards come or go.

Each shard has its own order of preference over the slots of a table, whose size is a prime.
The shards take turns claiming the first free slot in their order, so each gets an equal
part. A row's key is hashed to a slot, whose owner is the row's shard: one look-up in a small
table that all tasks hold.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import Column, DataFrame, functions as F

#: A prime. With up to a hundred shards, their sizes differ by a hundredth at most.
SLOTS = 10_007


def claim_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The owner of each slot, as an index into ``shards``. ``slots`` must be a prime."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError("between one shard and one for each slot are needed, without repeats")
    # Steps of a fixed width meet every slot of a prime-sized table once.
    start = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    width = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 if slots > 1 else 1
             for name in shards]
    owners, left = [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left) if left < len(shards) else len(shards)):
            while owners[start[shard]] >= 0:
                start[shard] = (start[shard] + width[shard]) % slots
            owners[start[shard]] = shard
            left -= 1
    return owners


def place(rows: DataFrame, key: Column, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """Adds ``slot`` and ``shard`` (a name) to each row; columns with these names are replaced.

    Rows with equal keys share a shard. Rows without a key are placed by all their columns,
    so that they don't pile up.
    """
    names = F.array(*map(F.lit, shards))
    owners = F.split(F.lit(",".join(map(str, claim_slots(shards, slots)))), ",").cast("array<int>")
    hashed = F.when(key.isNull(), F.xxhash64(*rows.columns)).otherwise(F.xxhash64(key))
    return (rows.withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
            .withColumn("shard", F.get(names, F.get(owners, F.col("slot")))))


def write_shards(rows: DataFrame, key: Column, shards: Sequence[str], path: str) -> None:
    """Writes one folder for each shard. Large shards are written by several tasks."""
    (place(rows, key, shards).drop("slot").hint("rebalance", F.col("shard"))
     .write.partitionBy("shard").parquet(path))
