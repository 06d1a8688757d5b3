"""A refresh in steps gives the same facts as one full build, whatever the stamps are."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from nilometer.plans.refresh import Warehouse, refresh
from nilometer.session import shared_dir

STAMP = "2025-04-01 00:00:00"


def _facts(w: Warehouse) -> dict[str, list]:
    dim = w.read("gold", "dim_governorate").select("governorate_key", "governorate_name")
    out = {}
    for name in ("fact_weather", "fact_air_pollution", "fact_solar_energy"):
        df = w.read("gold", name).join(dim, "governorate_key")
        time = "date" if name == "fact_weather" else "datetime"
        out[name] = sorted(map(tuple, df.select("governorate_name", time, "date_key").collect()))
    return out


def test_repeated_stamp_and_new_governorate(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    bronze = {d: spark.read.parquet(f"{root}/bronze_{d}.parquet")
              for d in ("weather", "air_pollution", "solar_energy")}
    lines = spark.read.parquet(f"{root}/raw_csv_lines.parquet")
    # A made-up export file with a town that no other table names.
    new = spark.createDataFrame(
        [(9_000_001, "weather_new_20240101_20240101.csv", n, line) for n, line in
         ((1, "header"), (2, "Newtown,2024-01-01," + ",".join(["1.5"] * 14)))],
        "file_id long, file_name string, line_number int, line string").select(*[
            F.col(f.name).cast(f.dataType) for f in lines.schema.fields])
    stepped = Warehouse(spark, f"{shared_dir(spark)}/steps-{uuid.uuid4().hex[:8]}")
    refresh(spark, stepped.path, bronze, None, None, STAMP)
    refresh(spark, stepped.path, bronze, None, lines, STAMP)
    refresh(spark, stepped.path, bronze, None, lines.unionByName(new), STAMP)
    whole = Warehouse(spark, f"{shared_dir(spark)}/whole-{uuid.uuid4().hex[:8]}")
    refresh(spark, whole.path, bronze, None, lines.unionByName(new), STAMP)
    facts = _facts(stepped)
    assert facts == _facts(whole)
    assert any(row[0] == "NEWTOWN" for row in facts["fact_weather"])


def test_repeated_load_replaces_its_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{root}/raw_csv_lines.parquet")
    w = Warehouse(spark, f"{shared_dir(spark)}/load-{uuid.uuid4().hex[:8]}")
    from nilometer.operators import incremental as inc
    from nilometer.sources import csv_lines
    # A load that stopped before it recorded its file names.
    good, _ = csv_lines.load_bronze(lines, "weather", STAMP)
    inc.write_load(good.drop("file_id", "line_number"), w.p("bronze", "weather"), 1)
    w.load_bronze(lines, STAMP)
    assert w.read("bronze", "weather").count() == good.count()
    w.load_bronze(lines, STAMP)
    assert w.read("bronze", "weather").count() == good.count()
