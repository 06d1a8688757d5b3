"""Every job with a reference query returns exactly what the query states."""

from __future__ import annotations

import pytest

from nilometer.plans import intake, monitoring, warehouse
from nilometer.plans.oracle import reference_sql
from tests.oracle_compare import (duck_for, rows_of_duck, rows_of_spark, same_rows,
                                  type_mismatches)

JOBS = {}
for module in (warehouse, intake, monitoring):
    for name in reference_sql():
        if hasattr(module, name) and name not in JOBS:
            JOBS[name] = getattr(module, name)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    import os
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_for(folder)


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference(spark, folder, duck, name):
    job = JOBS[name]
    df = job(spark, folder)
    rel = duck.sql(reference_sql()[name])
    assert df.columns == rel.columns
    assert type_mismatches(df, rel) == []
    got, want = rows_of_spark(df), rows_of_duck(rel)
    assert same_rows(got, want), (name, len(got), len(want),
                                  [r for r in got if r not in want][:3],
                                  [r for r in want if r not in got][:3])
