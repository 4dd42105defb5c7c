"""A flow or stream stopped after any of its writes ends, once restarted, as if never stopped."""

import datetime as dt

import pytest

import frames
from strata.operators.quality import Rule
from strata.plans.medallion import FLOW_TABLES, run_daily_flow, version_inventory
from strata.sources.feed import FEED_COLUMNS
from strata.sources.tables import VersionedTable
from strata.streaming import sinks
from strata.streaming.replay import DAY

FEED_TYPES = (
    "sale_id LONG, sale_date STRING, store_id STRING, channel STRING, customer_id STRING, product STRING, units DOUBLE, "
    "unit_price DOUBLE, total_price DOUBLE, promo_code STRING, source_file STRING, batch_id LONG, ingested_at TIMESTAMP"
)


class Stopped(Exception):
    pass


@pytest.fixture()
def stop_after(monkeypatch):
    """Let the process die right after its n-th table version is written."""
    commit = VersionedTable._commit

    def arm(n):
        left = [n]

        def write(self, *args, **kwargs):
            version = commit(self, *args, **kwargs)
            left[0] -= 1
            if left[0] == 0:
                raise Stopped
            return version

        monkeypatch.setattr(VersionedTable, "_commit", write)

    yield arm
    monkeypatch.undo()


def feed(spark, days=1):
    loaded = dt.datetime(2024, 11, 2, 6)
    rows = [
        (i, f"2024-11-0{1 + i % 2}", "S1", "STORE", f"C{i}", "COAT", float(i - 1), 5.0, 5.0 * i, None, "f", 1, loaded)
        for i in range(1, 7)
    ]
    return spark.createDataFrame(rows, FEED_TYPES).select(*FEED_COLUMNS)


def test_flow_restarted_after_each_write(spark, tmp_path, stop_after):
    requests = spark.createDataFrame([("C3",)], "customer_id STRING")
    rules = [Rule("R1", "not_null", "sale_id")]
    run = lambda root: run_daily_flow(spark, feed(spark), rules, requests, root, run_id="r").collect()
    expected = run(str(tmp_path / "whole"))
    versions = frames.spark_rows(version_inventory(spark, str(tmp_path / "whole")))
    for n in range(1, 7):  # bronze, silver clean, quarantine, results, gold, erasure
        root = str(tmp_path / f"stopped{n}")
        stop_after(n)
        with pytest.raises(Stopped):
            run(root)
        assert run(root) == expected
        assert frames.diff(versions, frames.spark_rows(version_inventory(spark, root))) == ""
        assert len(VersionedTable(spark, f"{root}/quality_results").versions()) == 1
    assert len(versions) == len(FLOW_TABLES) + 1


def batch(spark):
    from pyspark.sql import functions as F

    return feed(spark).withColumn(DAY, F.to_date(F.lit("2024-11-02")))


@pytest.mark.parametrize("make, tables", [
    (lambda spark, root: sinks.AppendSink(spark, root, "bronze"), ["bronze"]),
    (lambda spark, root: sinks.WatermarkedSalesSink(spark, root), ["late_rows", "accepted", "day_max"]),
])
def test_batch_repeated_after_each_write(spark, tmp_path, stop_after, make, tables):
    make(spark, str(tmp_path / "whole"))(batch(spark), 0)
    for n in range(1, len(tables) + 1):
        root = str(tmp_path / f"stopped{n}")
        stop_after(n)
        with pytest.raises(Stopped):
            make(spark, root)(batch(spark), 0)
        make(spark, root)(batch(spark), 0)
        for name in tables:
            once, again = (VersionedTable(spark, f"{r}/{name}") for r in (str(tmp_path / "whole"), root))
            assert len(again.versions()) == len(once.versions()) == 1
            assert frames.diff(frames.spark_rows(once.read()), frames.spark_rows(again.read())) == ""
