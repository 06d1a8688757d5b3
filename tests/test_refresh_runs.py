"""Two warehouse refreshes, the second with later loads, against one build from all rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from nilometer.plans import refresh as R
from nilometer.session import new_work_dir


def test_later_loads_equal_a_full_build(spark, sf001):
    w, before = R._two_runs(spark, sf001)
    bronze = {d: spark.read.parquet(f"{sf001}/bronze_{d}.parquet").unionByName(
        spark.read.parquet(f"{sf001}/later_{d}.parquet")) for d in R.SILVER}
    folder = new_work_dir(spark, "whole")
    R.refresh(spark, folder, bronze, None, None, R.LATER_RUN_AS_OF)
    whole = R.Warehouse(spark, folder)
    for table, key in (("dim_governorate", "governorate_name"),
                       *((t, k) for t, _, k, _ in R.FACTS.values())):
        # Measures of loads with equal stamps may differ; keys and their governorates may not.
        columns = [key, "governorate_key"]
        mine, other = (x.read("gold", table).select(*columns) for x in (w, whole))
        assert mine.exceptAll(other).isEmpty() and other.exceptAll(mine).isEmpty()

    new = {r.governorate_name: r for r in R.new_governorates(w, before).collect()}
    assert new and all(r.weather_facts + r.air_pollution_facts + r.solar_energy_facts > 0
                       for r in new.values())

    steps = {(r.run, r.table_name): r for r in w.reports().collect()}
    assert len(steps) == 12
    for dataset, (silver, _, keys, _) in R.SILVER.items():
        first, second = steps[1, silver], steps[2, silver]
        assert str(first.mark_before) == "1970-01-01 00:00:00"
        assert second.mark_before == first.mark_after < second.mark_after
        later = spark.read.parquet(f"{sf001}/later_{dataset}.parquet")
        assert second.rows_read == later.count()
        fact = R.FACTS[dataset][0]
        assert steps[2, fact].mark_before == steps[1, fact].mark_after
        assert str(steps[2, fact].mark_after) == R.LATER_RUN_AS_OF
        assert steps[2, fact].rows_read == steps[2, fact].rows_written == second.rows_written

    R.refresh(spark, w.path, {}, None, None, "2025-07-01 00:00:00")
    third = w.reports().where("run = 3")
    assert third.count() == 6
    assert third.where((F.col("rows_read") + F.col("rows_written") > 0)
                       | (F.col("mark_before") != F.col("mark_after"))).isEmpty()
