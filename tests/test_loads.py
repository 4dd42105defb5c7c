"""Withdrawn loads, compaction, revisions, baskets and prices, on rows made up for the tests."""

import datetime as dt

from strata.operators import aggregates, pricing, refine, withdrawal
from strata.functions import utc_date
from strata.sources import tables
from strata.sources.tables import VersionedTable
from test_incremental import FEED, sale


def published(spark, root, feed):
    """Bronze and quarantine in daily batches, silver clean and gold by sale date."""
    dated = feed.withColumn("load_date", utc_date("ingested_at"))
    layers = {name: VersionedTable(spark, f"{root}/{name}", new=True) for name in ("bronze", "quarantine", "silver", "gold")}
    layers["bronze"].append_batches(dated, "load_date")
    layers["quarantine"].append_batches(refine.refine_quarantine(dated), "load_date")
    layers["silver"].overwrite(refine.refine_clean(feed), partition_by=["sale_date"])
    layers["gold"].overwrite(aggregates.daily_store_sales(layers["silver"].read()), partition_by=["sale_date"])
    return layers


def test_withdrawn_sales_fall_back_to_other_loads(spark, tmp_path):
    rows = [
        sale(1, 1, 2, 10.0), sale(1, 1, 3, 5.0), sale(1, 2, 4, 3.0),  # the copy of day 3 is chosen, then that of day 2
        sale(2, 5, 3, 7.0), sale(3, 6, 4, 8.0),  # sale 2 has no other copy
        sale(4, 3, 3, 2.0), sale(4, 7, 4, 9.0),  # falls back to a copy with another date
        sale(None, 1, 3, 1.0), sale(None, 1, 4, 1.0),
    ]
    feed = spark.createDataFrame(rows, FEED)
    layers = published(spark, tmp_path, feed)
    before = {name: (t.current().version, sorted(t.read().collect(), key=str)) for name, t in layers.items()}
    withdrawal.withdraw_load(*layers.values(), day="2024-11-03")
    left = feed.where(utc_date("ingested_at") != dt.date(2024, 11, 3))
    expected = {"bronze": left, "quarantine": refine.refine_quarantine(left), "silver": refine.refine_clean(left)}
    expected["gold"] = aggregates.daily_store_sales(expected["silver"])
    for name, table in layers.items():
        version, old = before[name]
        assert sorted(table.read().collect(), key=str) == sorted(expected[name].collect(), key=str), name
        assert table.current().version == version + 1
        assert sorted(table.read(version).collect(), key=str) == old
    assert layers["gold"].current().rewritten == ["2024-11-01", "2024-11-03", "2024-11-05", "2024-11-07"]


def test_compaction_splits_only_large_dates(spark, tmp_path, monkeypatch):
    rows = [sale(i, 1, 2 + i % 3, float(i)) for i in range(3000)] + [sale(-i, 2, 2 + i % 3, 1.0) for i in range(1, 4)]
    feed = refine.normalize_dates(spark.createDataFrame(rows + [(-9, "soon", *sale(0, 1, 3, 1.0)[2:])], FEED))
    table = VersionedTable(spark, f"{tmp_path}/silver", new=True)
    table.append_batches(feed.withColumn("load_date", utc_date("ingested_at")), "load_date", upsert_key="sale_id")
    held = sorted(table.read().collect(), key=str)
    files = lambda: sorted(f.split("sale_date=")[1].split("/")[0] for f in table.read().inputFiles())
    table.compact(partition_by=["sale_date"])
    assert files() == ["2024-11-01", "2024-11-02", tables.NULL_PARTITION]
    assert sorted(table.read().collect(), key=str) == held
    assert table.current().operation == "OPTIMIZE"
    monkeypatch.setattr(tables, "FILE_BYTES", 4000)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # it would join parts as small as these
    try:
        table.compact()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert files().count("2024-11-01") > 1 and len(set(files())) == 3 and files().count("2024-11-02") == 1
    assert sorted(table.read().collect(), key=str) == held


def test_revisions_show_every_change_of_a_figure(spark):
    rows = [
        sale(1, 1, 2, 10.0), sale(1, 1, 3, 12.0),  # a dearer copy changes nothing
        sale(1, 1, 4, 4.0), sale(2, 1, 4, 6.0),  # replaced by a cheaper copy, but another sale makes up for it
        sale(2, 1, 5, 5.0), sale(3, 2, 3, 1.0), sale(3, 1, 6, 1.0),  # sale 3 leaves the second day
    ]
    found = aggregates.revenue_revisions(refine.choices_by_load(spark.createDataFrame(rows, FEED)))
    number = lambda x: None if x is None else float(x)
    got = sorted((r["sale_date"].day, r["load_date"].day, number(r["revenue"]), number(r["previous_revenue"])) for r in found.collect())
    assert got == [(1, 2, 10.0, None), (1, 5, 9.0, 10.0), (1, 6, 10.0, 9.0), (2, 3, 1.0, None), (2, 6, None, 1.0)]


def test_baskets_hold_each_product_once(spark):
    rows = [("c1 ", 1, "b"), ("C1", 1, "a"), ("C1", 1, "a"), ("C1", 2, "a"), ("C2", 1, "B"), ("C2", 1, "a"), ("C2", 1, "b"), (" ", 1, "a"), (None, 1, "b"), ("C3", None, "b"), ("C3", 1, None)]
    silver = spark.createDataFrame([(c, d and dt.date(2024, 11, d), p) for c, d, p in rows], "customer_id STRING, sale_date DATE, product STRING")
    found = sorted(map(tuple, aggregates.bought_together(silver).collect()))
    assert found == [("B", "a", 1, 1, 3, 1.0), ("B", "b", 1, 1, 2, 1.5), ("a", "b", 2, 3, 2, 1.0)]
    assert aggregates.bought_together(silver.limit(0)).count() == 0


def test_one_cent_off_is_no_fault(spark):
    inf, nan = float("inf"), float("nan")
    prices = [(3.0, 0.1, 0.31), (3.0, 0.1, 0.29), (3.0, 0.1, 0.3100001), (1.1, 1.1, 1.2), (1.1, 1.1, 1.22), (1.0, 1e300, 1.0), (1e200, 1e200, 1.0),
              (nan, 1.0, 5.0), (1.0, inf, 5.0), (1.0, 1.0, inf), (None, 1.0, 5.0), (1.0, None, 5.0), (70.0, 1.15, 80.51), (70.0, 1.15, 80.511)]
    rows = [(i, None, "S1", "STORE", "HAT", *p) for i, p in enumerate(prices)]
    sales = spark.createDataFrame(rows, "sale_id BIGINT, sale_date DATE, store_id STRING, channel STRING, product STRING, units DOUBLE, unit_price DOUBLE, total_price DOUBLE")
    assert sorted(r["sale_id"] for r in pricing.mispriced(sales).collect()) == [2, 5, 6, 13]
