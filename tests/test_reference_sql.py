"""Every job that has reference SQL returns exactly what the SQL returns."""

import importlib

import pytest

import frames
from strata.plans import reference_sql

JOBS = {}
for module in ("sales_jobs", "table_jobs", "stream_jobs", "csv_jobs", "medallion", "incremental"):
    mod = importlib.import_module(f"strata.plans.{module}")
    for name in reference_sql.QUERIES:
        if hasattr(mod, name):
            JOBS[name] = getattr(mod, name)


@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_job_matches_reference_sql(spark, small_dir, name):
    df = JOBS[name](spark, small_dir)
    cols, expected = frames.duckdb_rows(small_dir, reference_sql.QUERIES[name])
    assert df.columns == cols
    assert frames.diff(expected, frames.spark_rows(df)) == ""
