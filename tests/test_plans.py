"""Physical plans: pruning, pushdown and no Python on the hot path."""

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from strata.functions import columns, first_of_repeated, utc_date
from strata.operators import aggregates, refine
from strata.plans import table_jobs
from strata.session import small_tasks, stored
from strata.sources import feed
from strata.streaming.replay import DAY
from strata.streaming.sinks import FirstArrivalSink, WatermarkedSalesSink


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_week_scan_prunes_partitions(spark, small_dir):
    text = plan(table_jobs.date_range_pruned_scan(spark, small_dir))
    assert "PartitionFilters: [isnotnull(sale_date" in text


def test_validity_filter_reaches_the_scan(spark, small_dir):
    text = plan(refine.valid_rows(feed.sale_records(spark, small_dir)))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThan(units,0.0)" in pushed[0] and "GreaterThan(total_price,0.0)" in pushed[0]


def test_dedup_limits_before_the_shuffle(spark, small_dir):
    text = plan(refine.refine_clean(feed.sale_records(spark, small_dir)))
    assert "WindowGroupLimit" in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text


def before_shuffle(df, keys: str) -> str:
    """The part of a plan that feeds the shuffle by these keys."""
    text = df._jdf.queryExecution().executedPlan().toString()
    return re.split(rf"Exchange hashpartitioning\({keys}", text)[-1]


def test_dedup_sorts_no_whole_file(spark, small_dir):
    text = before_shuffle(refine.refine_clean(feed.sale_records(spark, small_dir)), "sale_id")
    assert "Scan parquet" in text and "Sort" not in text


def test_each_group_has_one_sketch(spark, small_dir):
    silver = refine.refine_clean(feed.sale_records(spark, small_dir))
    text = aggregates.approx_distinct_customers(silver)._jdf.queryExecution().executedPlan().toString()
    assert "approx_count_distinct" in text.split("Exchange")[0]
    assert "approx_count_distinct" not in "".join(text.split("Exchange")[1:])


def test_more_row_rules_add_no_scans(spark, small_dir):
    from strata.operators import quality
    from strata.operators.quality import Rule

    rows = refine.normalize_dates(feed.sale_records(spark, small_dir))
    few = [Rule("A", "not_null", "sale_id"), Rule("B", "between", "units", min_value=1.0)]
    many = few + [Rule("C", "in_set", "channel", value_set=("STORE",)), Rule("D", "not_null", "product"),
                  Rule("E", "between", "total_price", min_value=0.01, max_value=1e6)]
    scans = [len(re.findall(r"^\(\d+\) Scan parquet", plan(quality.validate(rows, rules)), re.M))
             for rules in (few, many)]
    assert scans[0] == scans[1] == 1


def test_dedup_shuffles_only_repeated_ids(spark, table_root):
    # Made up for the test: 5,000 sales, of which 10 were delivered twice and 2 lack an id.
    sales = spark.range(5000).selectExpr("id AS sale_id", "1 AS delivery", "uuid() AS product")
    again = spark.range(10).selectExpr("id AS sale_id", "0 AS delivery", "uuid() AS product")
    unnamed = spark.range(2).selectExpr("CAST(NULL AS BIGINT) AS sale_id", "CAST(id AS INT) AS delivery", "uuid() AS product")
    sales.unionByName(again).unionByName(unnamed).write.parquet(table_root)
    first = first_of_repeated(spark.read.parquet(table_root), ["sale_id"], [F.col("delivery")])
    rows = first.collect()
    assert len(rows) == 5001 and len({r["sale_id"] for r in rows}) == 5001
    assert {r["sale_id"] for r in rows if r["delivery"] == 0} == {*range(10), None}
    # A row that occurs once reaches the result by a branch without a shuffle.
    alone = first._jdf.queryExecution().optimizedPlan().toString().split("\n+- ")[0]
    assert alone.startswith("Union") and "LeftAnti" in alone and "Repartition" not in alone and "Window" not in alone


def test_a_task_counts_a_bounded_number_of_ids(spark, table_root, monkeypatch):
    # Made up for the test: 1,000 sales, each delivered once.
    spark.range(1000).selectExpr("id AS sale_id", "1 AS delivery").write.parquet(table_root)
    parts = []
    monkeypatch.setattr(columns, "KEYS_PER_TASK", 50)
    monkeypatch.setattr(columns, "stored", lambda df, name: parts.append(df.rdd.getNumPartitions()) or stored(df, name))
    assert first_of_repeated(spark.read.parquet(table_root), ["sale_id"], [F.col("delivery")]).count() == 1000
    assert parts == [21]


@pytest.mark.parametrize("sink, table", [(FirstArrivalSink, "silver_clean"), (WatermarkedSalesSink, "accepted")])
def test_streams_shuffle_only_repeated_ids(spark, small_dir, table_root, monkeypatch, sink, table):
    written = {}
    monkeypatch.setattr(sink, "append_once", lambda self, name, batch_id, rows, partition_by=(): written.update({name: rows}))
    batch = feed.sale_records(spark, small_dir).withColumn(DAY, utc_date("ingested_at"))
    sink(spark, table_root).process(batch, 0)
    alone = written[table]._jdf.queryExecution().optimizedPlan().toString().split("\n+- ")[0]
    assert alone.startswith("Union") and "LeftAnti" in alone and "Repartition" not in alone and "Window" not in alone


def test_writing_tasks_stay_small_whatever_the_session_says(spark):
    session = spark.newSession()
    scanned, shuffled = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    session.conf.set(scanned, "1gb")
    with small_tasks(session):
        assert (session.conf.get(scanned), session.conf.get(shuffled)) == ("16m", "32m")
    assert session.conf.get(scanned) == "1gb" and session.conf.get(shuffled, None) is None
    session.conf.set(scanned, "4194304")
    with small_tasks(session):
        assert session.conf.get(scanned) == "4194304"
