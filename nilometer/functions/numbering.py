"""Global numbering (row number or rank) without funnelling rows through one task.

A window with only an ``ORDER BY`` runs in a single task. Instead the rows are
range-partitioned on the order, numbered inside each partition, and shifted by
the row count of all earlier partitions. Equal order values always land in the
same range partition, so ranks with ties stay correct. Only one small row per
partition (its count) is combined globally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from nilometer.session import cut_lineage

_PID = "__range_part"


def global_number(df: DataFrame, order: Sequence[Column], out: str,
                  method: str = "row_number", partitions: int | None = None,
                  materialize: bool = True) -> DataFrame:
    """Add ``out`` = 1-based global ``row_number`` or ``rank`` over ``order``.

    ``order`` are sort expressions (e.g. ``F.desc_nulls_first('x')``); for
    ``row_number`` they must be unique so the numbering is deterministic. Pass
    ``materialize=False`` when ``df`` is already cached or cheap to recompute: sampling the
    range bounds reads it once more. The numbers are bigint.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled anew each time such a plan runs, so the rows are stored with
    # their partition once; numbers and counts both come from there.
    base = cut_lineage(df) if materialize else df
    ranged = cut_lineage(base.repartitionByRange(n, *order)
                         .withColumn(_PID, F.spark_partition_id()))
    local_fn = F.row_number() if method == "row_number" else F.rank()
    local = ranged.withColumn(out, local_fn.over(Window.partitionBy(_PID).orderBy(*order)))
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    # One row per range partition: a bounded table, safe to broadcast.
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID)
                           .rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("__n")).alias("__offset"))
    return (local.join(F.broadcast(offsets), _PID)
            .withColumn(out, F.col(out) + F.col("__offset"))
            .drop(_PID, "__offset"))
