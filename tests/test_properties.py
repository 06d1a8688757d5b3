"""Property tests: CSV field splitting round-trips Python's csv writer, and numbering
with ties matches a single-task rank."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings, strategies as st
from pyspark.sql import Window, functions as F

from nilometer.functions.numbering import global_number
from nilometer.sources.csv_lines import split_fields

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"\tc1.-')), max_size=6)


def _line(fields):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(fields)
    return buf.getvalue()


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=5), min_size=1, max_size=8))
def test_split_round_trips_csv_writer(spark, rows):
    lines = [_line(r) for r in rows]
    df = spark.createDataFrame([(i, ln) for i, ln in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_fields(F.col("line")).alias("f"))
           .collect()}
    for i, fields in enumerate(rows):
        want = [None if f == "" else f for f in next(csv.reader([lines[i]]))]
        assert got[i] == want


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3)), min_size=1, max_size=60))
def test_rank_matches_single_task_window(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    nn = df.where("v IS NOT NULL")
    got = global_number(nn, [F.desc("v")], "r", method="rank", partitions=4)
    want = nn.withColumn("r", F.rank().over(Window.orderBy(F.desc("v"))))
    assert sorted(got.select("id", "r").collect()) == sorted(want.select("id", "r").collect())


ALIAS_TEXT = st.sampled_from(["Siwah", "alex", "Sharkia", "Gulf of Suez", "cairo", "",
                              "Sharm El Sheikh", "el wadi el gedid", "Town", "أسوان"])


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["", " ", "  ", "\t"]), ALIAS_TEXT,
                          st.sampled_from(["", " ", "\t "])), min_size=1, max_size=10),
       st.sampled_from(["weather", "air_pollution", "solar_energy"]))
def test_normalize_matches_rule(spark, parts, dataset):
    from nilometer.functions import normalize_governorate
    from nilometer.reference_data import NAME_ALIASES
    raw = [a + b + c for a, b, c in parts]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raw)], "i int, city string")
    got = {r["i"]: r["g"] for r in df.select(
        "i", normalize_governorate("city", dataset).alias("g")).collect()}
    for i, r in enumerate(raw):
        clean = r.strip(" ").upper()
        want = NAME_ALIASES[dataset].get(clean, clean)
        assert got[i] == want, (r, dataset)
