"""Routing and deduplication on hand-built rows, checked against plain Python."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from strata.operators import aggregates, refine
from strata.sources.feed import FEED_COLUMNS

SCHEMA = (
    "sale_id BIGINT, sale_date STRING, store_id STRING, channel STRING, customer_id STRING, product STRING, "
    "units DOUBLE, unit_price DOUBLE, total_price DOUBLE, promo_code STRING, source_file STRING, batch_id BIGINT, "
    "ingested_at TIMESTAMP"
)
T0 = dt.datetime(2024, 11, 26, 2, 0, tzinfo=dt.timezone.utc)
NAN = float("nan")


def row(sale_id, date="2024-11-25", store="STORE_000001", channel="STORE", customer="C0000000009",
        product="FALDA", units=1.0, price=10.0, total=10.0, promo=None, source="f.csv", batch=1, at=T0):
    return (sale_id, date, store, channel, customer, product, units, price, total, promo, source, batch, at)


# Sale rows made up for the test, one odd case per line.
ROWS = [
    row(1),
    row(1),                                   # exact copy
    row(1, date="2024-11-24", total=12.0),    # conflicting version, earlier date wins
    row(2, units=0.0),                        # quarantine
    row(None, total=5.0),                     # quarantine, NULL id
    row(None, total=5.0),                     # its copy
    row(3, units=None),                       # undecided
    row(4, units=None, total=0.0),            # quarantine despite NULL units
    row(5, total=NAN),                        # valid: NaN is above every number
    row(6, units=0.5, total=0.005),           # valid, rule breaker
    row(7, channel=None, store=None),         # valid, NULL group keys
    row(8, date="nope"),                      # valid, NULL date
    row(9, units=-1.0),                       # quarantine
    row(9, units=2.0, total=20.0),            # valid copy of a quarantined id
    row(10, customer=" c0000000009 "),        # padded, lower-cased id
    row(11, date="2024-11-25", product=None, at=T0 + dt.timedelta(days=1)),
    row(11, date="2024-11-25", product="A", at=T0),  # product NULL sorts last, so "A" wins
]


def frame(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def gt(a, b):
    return a is not None and b is not None and (math.isnan(a) or a > b)


def le(a, b):
    return a is not None and b is not None and not math.isnan(a) and a <= b


def test_routing_partitions_every_row(spark):
    parsed = refine.normalize_dates(frame(spark))
    valid = {r["sale_id"] for r in refine.valid_rows(parsed).collect()}
    quarantined = Counter(r["sale_id"] for r in refine.quarantine_rows(parsed).collect())
    undecided = [r["sale_id"] for r in refine.undecided_rows(parsed).collect()]
    exp_valid = {r[0] for r in ROWS if r[0] is not None and gt(r[6], 0) and gt(r[8], 0)}
    exp_quarantine = Counter(r[0] for r in ROWS if r[0] is None or le(r[6], 0) or le(r[8], 0))
    assert valid == exp_valid
    assert quarantined == exp_quarantine
    assert undecided == [3]
    assert refine.valid_rows(parsed).count() + sum(quarantined.values()) + len(undecided) == len(ROWS)


def test_dedup_keeps_first_in_column_order(spark):
    clean = {r["sale_id"]: r for r in refine.refine_clean(frame(spark)).collect()}
    assert clean[1]["sale_date"] == dt.date(2024, 11, 24)
    assert clean[9]["units"] == 2.0
    assert clean[11]["product"] == "A"
    assert clean[8]["sale_date"] is None
    assert math.isnan(clean[5]["total_price"])
    assert len(clean) == len({r[0] for r in ROWS if r[0] is not None and gt(r[6], 0) and gt(r[8], 0)})


def test_dropped_duplicates_law(spark):
    valid = refine.valid_rows(refine.normalize_dates(frame(spark)))
    clean = refine.dedup_by_key(valid)
    dropped = refine.dropped_duplicates(valid, clean)
    assert valid.count() == clean.count() + dropped.count()
    assert Counter(r["sale_id"] for r in dropped.collect()) == Counter({1: 2, 11: 1})


def test_gold_sums_exact_cents_and_skips_nan(spark):
    clean = refine.refine_clean(frame(spark))
    gold = aggregates.daily_store_sales(clean)
    assert gold.schema["revenue"].dataType.simpleString() == "decimal(28,2)"
    rows = {(r["sale_date"], r["store_id"], r["channel"]): r for r in gold.collect()}
    null_group = rows[(dt.date(2024, 11, 25), None, None)]
    assert str(null_group["revenue"]) == "10.00"
    total = sum(r["revenue"] for r in rows.values() if r["revenue"] is not None)
    exp = clean.select(F.sum(F.col("total_price").try_cast("decimal(18,2)"))).collect()[0][0]
    assert total == exp


def test_half_up_cents(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (2.675,), (0.004,), (NAN,)], "total_price DOUBLE")
    got = [r[0] for r in df.select(F.col("total_price").try_cast("decimal(18,2)")).collect()]
    assert [None if g is None else str(g) for g in got] == ["0.13", "1.01", "2.68", "0.00", None]


def test_reason_breakdown_sums_to_quarantine(spark):
    q = refine.refine_quarantine(frame(spark))
    counts = refine.quarantine_reason_breakdown(q).collect()
    assert sum(r["row_count"] for r in counts) == q.count()
    assert all(r["null_sale_id"] or r["units_not_positive"] or r["total_not_positive"] for r in counts)


def test_duplicate_report_counts_versions(spark):
    report = {r["sale_id"]: r for r in refine.duplicate_sale_id_report(frame(spark)).collect()}
    assert report[1]["row_count"] == 3 and report[1]["versions"] == 2 and report[1]["conflicting"]
    assert report[9]["valid_count"] == 1
    assert None not in report


def test_row_accounting_balances(spark):
    acc = refine.row_accounting(frame(spark), refine.refine_clean(frame(spark))).collect()[0]
    assert acc["balanced"] and acc["input_rows"] == len(ROWS)
    assert acc["dropped_duplicates"] == 3
    assert FEED_COLUMNS[0] == "sale_id"
