"""Distributed global numbering equals a single-task window, ties included."""

from __future__ import annotations

import random

from pyspark.sql import Window, functions as F

from nilometer.functions.numbering import global_number


def test_row_number_and_rank(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.choice([None, 1.0, 2.0, 2.0, 3.5, -1.0])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v double")
    got = global_number(df, [F.desc_nulls_first("v"), F.asc("id")], "n")
    want = df.withColumn("n", F.row_number().over(
        Window.orderBy(F.desc_nulls_first("v"), F.asc("id"))))
    assert sorted(got.select("id", "n").collect()) == sorted(want.select("id", "n").collect())
    nn = df.where("v IS NOT NULL")
    got_r = global_number(nn, [F.desc("v")], "r", method="rank")
    want_r = nn.withColumn("r", F.rank().over(Window.orderBy(F.desc("v"))))
    assert sorted(got_r.select("id", "r").collect()) == \
        sorted(want_r.select("id", "r").collect())


def test_many_rows_are_numbered_without_gaps(spark):
    rows = spark.range(300_000).select(F.xxhash64("id").alias("k"), F.md5(
        F.col("id").cast("string")).alias("other"))
    got = global_number(rows, [F.asc("k")], "n").agg(
        F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (300_000, 1, 300_000)
