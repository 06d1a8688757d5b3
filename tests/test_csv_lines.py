"""The positional CSV loads agree with a line-by-line parse by Python's csv module."""

from __future__ import annotations

import csv
import datetime
import re

from pyspark.sql import functions as F

from nilometer.sources.csv_lines import LAYOUTS, csv_rejects, load_bronze, split_fields

DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
INT = re.compile(r"^[+-]?[0-9]+$")


def _ok(kind, v):
    if v == "":
        return True
    if kind == "decimal":
        return bool(DEC.match(v))
    if kind == "integer":
        return bool(INT.match(v)) and -2**31 <= int(v) < 2**31
    if kind == "date":
        try:
            return bool(re.match(r"^\d{4}-\d{2}-\d{2}$", v)) and \
                datetime.date.fromisoformat(v) is not None
        except ValueError:
            return False
    if kind == "time":
        try:
            return bool(re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", v)) and \
                datetime.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") is not None
        except ValueError:
            return False
    return True


def brute_force(rows, dataset):
    layout = LAYOUTS[dataset]
    firsts = {}
    for fid, name, _, _ in rows:
        if dataset in name and name.endswith(".csv"):
            firsts[name] = min(fid, firsts.get(name, fid))
    good, bad = {}, {}
    for fid, name, num, line in rows:
        if firsts.get(name) != fid or num == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        fields = next(csv.reader([text]))
        if len(fields) != layout.width:
            bad[(fid, num)] = "field_count"
        elif not all(_ok(k, v) for (_, k), v in zip(layout.fields, fields)):
            bad[(fid, num)] = "bad_value"
        else:
            good[(fid, num)] = [None if v == "" else v for v in fields]
    return good, bad


def _rows(spark, folder):
    df = spark.read.parquet(f"{folder}/raw_csv_lines.parquet")
    return df, [tuple(r) for r in df.collect()]


def test_loads_match_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        lines, rows = _rows(spark, folder)
        for dataset in LAYOUTS:
            good, bad = load_bronze(lines, dataset, "2025-04-01 00:00:00")
            want_good, want_bad = brute_force(rows, dataset)
            got = {(r["file_id"], r["line_number"]): r for r in good.collect()}
            assert set(got) == set(want_good), dataset
            city = "city"
            for k, fields in want_good.items():
                pos = [n for n, _ in LAYOUTS[dataset].fields].index(city)
                assert got[k][city] == fields[pos]
            got_bad = {(r["file_id"], r["line_number"]): r["reason"] for r in bad.collect()}
            assert got_bad == want_bad, dataset


def test_hand_written_lines(spark):
    # Made-up export lines covering quoting, empty fields and bad values.
    lines = [
        (1, "weather_x.csv", 1, "CITY,DATE,..."),
        (1, "weather_x.csv", 2, '"Port, Said",2020-01-02,1,2,3,4,5,6,7,8,9,10,11,12,13,14\r'),
        (1, "weather_x.csv", 3, 'CAIRO,2020-02-30,1,2,3,4,5,6,7,8,9,10,11,12,13,14'),
        (1, "weather_x.csv", 4, 'CAIRO,2020-02-03,"1,5",2,3,4,5,6,7,8,9,10,11,12,13,14'),
        (1, "weather_x.csv", 5, 'CAIRO,2020-02-03,,,,,,,,,,,,,,'),
        (1, "weather_x.csv", 6, 'CAIRO,2020-02-03,1'),
        (1, "weather_x.csv", 7, ''),
        (1, "weather_x.csv", 8, '"Say ""hi""",2020-02-04,N/A,2,3,4,5,6,7,8,9,10,11,12,13,14'),
        (2, "weather_x.csv", 2, 'COPY,2020-02-03,1,2,3,4,5,6,7,8,9,10,11,12,13,14'),
    ]
    df = spark.createDataFrame(lines, "file_id long, file_name string, line_number int, "
                                      "line string")
    good, bad = load_bronze(df, "weather", "2025-04-01 00:00:00")
    g = {r["line_number"]: r for r in good.collect()}
    assert sorted(g) == [2, 5]
    assert g[2]["city"] == "Port, Said" and g[2]["ws10m_min"] == 14.0
    assert g[5]["t2m"] is None and g[5]["date"] == datetime.date(2020, 2, 3)
    b = {r["line_number"]: r["reason"] for r in bad.collect()}
    assert b == {3: "bad_value", 4: "bad_value", 6: "field_count", 8: "bad_value"}
    rej = csv_rejects(df)
    assert rej.where(F.col("dataset") == "weather").count() == 4


def test_quotes_count_only_at_the_start(spark):
    # Made-up lines with quotes in odd places, split as Python's own reader does.
    lines = ['Ca"i,ro",1', '"a"b,c', '"a""b",c', 'a"",b"', '"",x', '"a,b', '"a"" ,b"c,d', '""""', ',"",', "é, "]
    got = spark.createDataFrame(enumerate(lines), "i int, line string").select(
        "i", split_fields(F.col("line")).alias("f")).collect()
    for row in got:
        assert row.f == [field or None for field in next(csv.reader([lines[row.i]]))]


def test_files_load_once(spark, tmp_path):
    from pyspark.sql import types as T

    from nilometer.schemas import BRONZE_WEATHER
    from nilometer.sources.csv_lines import load_files_once
    incoming = tmp_path / "incoming"
    incoming.mkdir()
    header = "CITY,DATE," + ",".join(f"M{i}" for i in range(14)) + "\n"
    row = ",".join(str(i) for i in range(14))
    # Made-up export files.
    (incoming / "weather_a.csv").write_text(header + f"CAIRO,2020-01-01,{row}\n")
    (incoming / "solar_x.csv").write_text("YEAR\n2020\n")
    schema = T.StructType([f for f in BRONZE_WEATHER.fields if f.name != "load_timestamp"])
    args = dict(dataset="weather", schema=schema, bronze_path=str(tmp_path / "bronze"),
                quarantine_path=str(tmp_path / "quarantine"),
                checkpoint=str(tmp_path / "ck"), as_of="2025-04-01 00:00:00")
    load_files_once(spark, str(incoming), **args)
    (incoming / "weather_b.csv").write_text(header + f"GIZA,2020-01-02,{row}\nGIZA,bad,{row}\n")
    load_files_once(spark, str(incoming), **args)
    load_files_once(spark, str(incoming), **args)
    bronze = spark.read.parquet(str(tmp_path / "bronze"))
    assert sorted(r["city"] for r in bronze.collect()) == ["CAIRO", "GIZA"]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
