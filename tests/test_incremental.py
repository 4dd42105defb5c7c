"""The incremental flow, forecasts and periods of sales, on rows made up for the tests."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from strata.operators import aggregates, changes, forecast, quality
from strata.plans.incremental import run_new_loads
from strata.sources.feed import FEED_COLUMNS
from strata.sources.tables import VersionedTable

RULES = [quality.Rule("R1", "not_null", "sale_id", "s"), quality.Rule("R2", "unique", "sale_id", "s"),
         quality.Rule("R5", "in_set", "channel", "s", value_set=("STORE",))]
FEED = ("sale_id BIGINT, sale_date STRING, store_id STRING, channel STRING, customer_id STRING, product STRING, units DOUBLE, "
        "unit_price DOUBLE, total_price DOUBLE, promo_code STRING, source_file STRING, batch_id BIGINT, ingested_at TIMESTAMP")


def sale(sale_id, sold, day, price, channel="STORE", units=1.0):
    at = dt.datetime(2024, 11, day, 12, tzinfo=dt.timezone.utc)
    return sale_id, f"2024-11-{sold:02}", "S1", channel, "C1", "HAT", units, price, price, None, "f", day, at


def test_one_load_at_a_time_equals_all_at_once(spark, tmp_path):
    loads = [
        [sale(1, 1, 2, 10.0), sale(2, 1, 2, 20.0), sale(None, 1, 2, 5.0), sale(3, 2, 2, 7.0, "PHONE")],
        # Sale 1 moves to another date, which leaves its old one to sale 2; a faulty copy of sale 2 changes nothing.
        [sale(1, 3, 4, 11.0), sale(2, 1, 4, 99.0, "PHONE"), sale(2, 1, 4, -1.0)],
        # Sale 2 moves too: nothing is left on the first.
        [sale(2, 3, 5, 21.0), sale(4, 5, 5, 1.0, units=None)],
    ]
    frames = [spark.createDataFrame(rows, FEED) for rows in loads]
    assert frames[0].columns == FEED_COLUMNS
    for load in range(3):
        seen = frames[0] if load == 0 else seen.unionByName(frames[load])
        run_new_loads(spark, seen, RULES, str(tmp_path / "daily"))
    gold = run_new_loads(spark, seen, RULES, str(tmp_path / "once"))
    names = {"bronze": 3, "silver_clean": 3, "gold": 3, "silver_rejected": 2, "silver_quarantine": 2}
    for name, versions in names.items():
        daily, once = (VersionedTable(spark, f"{tmp_path}/{root}/{name}") for root in ("daily", "once"))
        assert len(daily.versions()) == len(once.versions()) == versions
        for v in range(versions):
            assert sorted(daily.read(v).collect(), key=str) == sorted(once.read(v).collect(), key=str)
    days = [[(r["sale_date"].day, float(r["revenue"])) for r in gold.read(v).orderBy("sale_date").collect()] for v in range(3)]
    assert days == [[(1, 30.0)], [(1, 20.0), (3, 11.0)], [(3, 32.0)]]
    assert gold.versions()[2].rewritten == ["2024-11-01", "2024-11-03"]


def test_periods_end_with_the_next_message(spark):
    sales = spark.createDataFrame([sale(1, 1, 2, 10.0), sale(2, 1, 2, 20.0)], FEED).withColumn("sale_date", F.to_date("sale_date"))
    at = lambda hour: dt.datetime(2024, 12, 1, hour, tzinfo=dt.timezone.utc)
    message = lambda i, s, op, hour, price: (i, s, op, at(hour), "2024-11-09", "S1", "STORE", "C1", "HAT", 1.0, price, price, None)
    feed = [message(1, 1, "UPSERT", 1, 11.0), message(1, 1, "UPSERT", 1, 11.0), message(2, 1, "UPSERT", 1, 12.0),
            message(3, 1, "DELETE", 2, None), message(4, 1, "UPSERT", 3, 13.0), message(5, None, "DELETE", 3, None)]
    corrections = spark.createDataFrame(feed, "correction_id BIGINT, sale_id BIGINT, op STRING, changed_at TIMESTAMP, sale_date STRING, store_id STRING, "
                                              "channel STRING, customer_id STRING, product STRING, units DOUBLE, unit_price DOUBLE, total_price DOUBLE, reason STRING")
    states = changes.state_periods(sales, corrections).selectExpr("sale_id", "hour(valid_from)", "hour(valid_to)", "total_price", "is_current").collect()
    assert sorted(map(tuple, states), key=str) == [(1, 1, 2, 12.0, False), (1, 3, None, 13.0, True), (1, None, 1, 10.0, False), (2, None, None, 20.0, True)]


def test_forecast_learns_level_and_weekdays():
    week = np.array([1.0, 1, 1, 1, 1, 5, 4]) * 100
    ahead = forecast.forecast_week(np.tile(week, 12))
    assert np.abs(ahead - week).sum() < np.abs(week.mean() - week).sum() / 2
    assert (forecast.forecast_week(np.zeros(84)) == 0).all()


def test_forecasts_use_only_days_before_their_week(spark):
    start = dt.date(2024, 10, 1)
    rows = [("S1", start + dt.timedelta(days=i), float(i % 7 + 1)) for i in range(60)] + [("S2", start + dt.timedelta(days=50), 3.0), (None, start, 1.0)]
    gold = spark.createDataFrame(rows, "store_id STRING, sale_date DATE, revenue DOUBLE").selectExpr("store_id", "sale_date", "decimal(revenue) AS revenue")
    found = {(r["store_id"], r["sale_date"]): r for r in forecast.weekly_forecasts(gold).collect()}
    assert len(found) == 28 + 7
    last_week = max(r["week_start"] for r in found.values())
    changed = gold.selectExpr("store_id", "sale_date", f"IF(sale_date >= '{last_week}', 9 * revenue, revenue) AS revenue")
    again = {(r["store_id"], r["sale_date"]): r for r in forecast.weekly_forecasts(changed).collect()}
    assert all(again[k]["predicted_revenue"] == r["predicted_revenue"] for k, r in found.items())


def test_doubles_compare_null_and_nan_as_equal(spark):
    same = [sale(i, 1, 2, float("nan")) for i in (5, 3)] + [sale(7, 1, 2, 1.0)]
    found = aggregates.suspected_doubles(spark.createDataFrame(same, FEED)).collect()
    assert [(r["first_sale_id"], r["sale_ids"], r["sale_count"]) for r in found] == [(3, [3, 5], 2)]
