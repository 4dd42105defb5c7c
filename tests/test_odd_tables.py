"""Core jobs on the odd copy of the tables (NULLs, repeated rows, repeated keys), when present."""

import importlib
import os

import pytest

import frames
from strata.plans import reference_sql

CORE = [
    "silver_refine_clean", "dropped_duplicate_rows", "duplicate_sale_id_report",
    "silver_quality_gate", "gdpr_erase_requested_customers", "apply_change_feed",
    "suspected_double_sales", "sale_change_history", "medallion_run_with_rejects", "gdpr_purge_history",
]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd tables beside the scale folders")
    return path


def job(name):
    for module in ("sales_jobs", "table_jobs", "medallion"):
        mod = importlib.import_module(f"strata.plans.{module}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", CORE)
def test_odd_tables_match_reference_sql(spark, odd_dir, name):
    cols, expected = frames.duckdb_rows(odd_dir, reference_sql.QUERIES[name])
    df = job(name)(spark, odd_dir)
    assert df.columns == cols
    assert frames.diff(expected, frames.spark_rows(df)) == ""
