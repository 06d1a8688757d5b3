"""Made-up broken messages, stray quotes and names with line breaks."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from nilometer.functions.scalars import full_match
from nilometer.sources.csv_lines import split_fields
from nilometer.sources.messages import checked_messages

NOW = datetime.datetime(2025, 1, 1)


def test_messages(spark):
    values = [
        (b'{"governorate":"Cairo","timestamp":1700000000,"data":{"name":"x"}}', None),
        (b'{"governorate":"Cairo","timestamp":1700000000000000}', "missing_timestamp"),
        (b'{"governorate":123,"timestamp":1700000000}', "missing_governorate"),
        (b'{"governorate":"a\xff","timestamp":1700000000}', "malformed"),
        (b"{'governorate':'a','timestamp':1700000000}", "malformed"),
        (b'{"governorate":"a","timestamp":1700000000} and more', "malformed"),
        (b'{"governorate":"a"},{"governorate":"b"}', "malformed"),
        (b"[1]", "malformed"), (b"", "malformed"), (None, "malformed")]
    records = spark.createDataFrame(
        [(0, i, NOW, value) for i, (value, _) in enumerate(values)],
        "partition int, offset bigint, timestamp timestamp, value binary")
    got = {r.offset: r for r in checked_messages(records).collect()}
    assert [got[i].reason for i in range(len(values))] == [reason for _, reason in values]
    assert got[0].location_name == "x"


def test_quotes_are_read_from_the_left(spark):
    cases = {'a,"b,c",d': ["a", "b,c", "d"], '2006,1,"Cairo': ["2006", "1", "Cairo"],
             ",a,": [None, "a", None], 'a,"say ""hi""",': ["a", 'say "hi"', None], "a\r": ["a"]}
    rows = spark.createDataFrame([(x,) for x in cases], "line string")
    got = {r.line: r.fields for r in
           rows.select("line", split_fields(F.col("line")).alias("fields")).collect()}
    assert got == cases


def test_patterns_match_whole_names(spark):
    names = spark.createDataFrame([("Cairo",), ("Cairo\n",), ("a\nb",)], "g string")
    assert names.where(full_match("g", "Cairo")).count() == 1
    assert names.where(full_match("g", "All")).count() == 3
    assert names.where(full_match("g", ".*")).count() == 3
