"""Job-level laws on the small tables: streams equal batches, flows balance, estimates hold."""

import math

import pytest
from pyspark.sql import functions as F

import frames
from strata.plans import csv_jobs, medallion, sales_jobs, stream_jobs, table_jobs


def same(a, b):
    return frames.diff(frames.spark_rows(a), frames.spark_rows(b)) == ""


def test_first_arrival_stream_equals_batch_rule(spark, small_dir):
    from strata.operators import refine
    from strata.sources import feed
    from strata.streaming.sinks import earliest_delivery_order

    valid = refine.valid_rows(refine.normalize_dates(feed.sale_records(spark, small_dir)))
    expected = refine.dedup_by_key(valid, order=earliest_delivery_order())
    assert same(stream_jobs.stream_silver_first_arrival(spark, small_dir), expected)


def test_restart_loses_and_doubles_nothing(spark, small_dir):
    got = stream_jobs.stream_restart_exactly_once(spark, small_dir)
    expected = spark.read.parquet(f"{small_dir}/sale_records.parquet").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"))
    assert same(got, expected)


def test_incremental_upsert_keeps_latest_delivery(spark, small_dir):
    from strata.operators import refine
    from strata.sources import feed

    valid = refine.valid_rows(refine.normalize_dates(feed.sale_records(spark, small_dir)))
    expected = refine.dedup_by_key(valid, order=refine.later_delivery_order())
    assert same(table_jobs.incremental_silver_upsert(spark, small_dir), expected)


def test_watermark_keeps_or_lists_every_dated_row(spark, small_dir):
    late = stream_jobs.stream_late_rows_dropped(spark, small_dir)
    assert late.where(F.col("sale_date") >= F.col("watermark")).count() == 0


def test_daily_flow_balances_and_restart_matches(spark, small_dir):
    one = {r["layer"]: r for r in medallion.medallion_daily_run(spark, small_dir).collect()}
    assert one["bronze"]["row_count"] == (
        one["silver_quarantine"]["row_count"] + one["undecided"]["row_count"]
        + one["duplicates_dropped"]["row_count"] + one["silver_clean"]["row_count"])
    restarted = medallion.medallion_restart_after_stop(spark, small_dir)
    assert same(restarted, medallion.medallion_daily_run(spark, small_dir))


def test_rerun_repeats_versions(spark, small_dir):
    inv = medallion.medallion_rerun_idempotent(spark, small_dir).collect()
    by_table = {}
    for r in inv:
        by_table.setdefault(r["table_name"], []).append((r["version"], r["operation"], r["row_count"]))
    for versions in by_table.values():
        versions.sort()
        half = len(versions) // 2
        assert [v[1:] for v in versions[:half]] == [v[1:] for v in versions[half:]]


def test_csv_flow_balances(spark, small_dir):
    rows = {r["layer"]: r["row_count"] for r in csv_jobs.medallion_run_from_csv_drops(spark, small_dir).collect()}
    assert rows["bronze"] == rows["silver_quarantine"] + rows["undecided"] + rows["duplicates_dropped"] + rows["silver_clean"]
    assert rows["malformed_lines"] == csv_jobs.csv_malformed_lines(spark, small_dir).count()


def test_approximations_within_bounds(spark, small_dir):
    clean = sales_jobs.silver_clean(spark, small_dir)
    exact = {(r[0], r[1]): r[2] for r in clean.groupBy("sale_date", "store_id").agg(
        F.countDistinct("customer_id")).collect()}
    for r in sales_jobs.approx_distinct_customers_daily(spark, small_dir).collect():
        e = exact[(r["sale_date"], r["store_id"])]
        assert abs(r["approx_customers"] - e) <= 0.1 * e
    feed = spark.read.parquet(f"{small_dir}/sale_records.parquet")
    distinct = feed.where("sale_id IS NOT NULL").select("sale_id").distinct().count()
    est = sales_jobs.approx_sale_id_distinct(spark, small_dir).collect()[0]
    assert abs(est["approx_distinct"] - distinct) <= 0.02 * distinct
    for r in sales_jobs.approx_total_price_quantiles(spark, small_dir).collect():
        values = sorted(x[0] for x in clean.where(F.col("channel").eqNullSafe(r["channel"])).select("total_price").collect()
                        if x[0] is not None and not math.isnan(x[0]))
        for q, v in ((0.01, r["p01"]), (0.5, r["p50"]), (0.99, r["p99"])):
            rank = values.index(v) + 1
            assert abs(rank - math.ceil(q * len(values))) <= max(1, 0.01 * len(values)) + values.count(v)


def test_history_sequence(spark, small_dir):
    hist = table_jobs.table_history(spark, small_dir).collect()
    assert [r["operation"] for r in hist] == ["MERGE", "UPDATE", "RESTORE", "DELETE", "DELETE", "WRITE"]
    assert hist[-1]["operationParameters"]["mode"] == "Overwrite"


@pytest.mark.parametrize("name", ["schema_evolution_writes", "bronze_append_daily_loads", "gdpr_erase_all_layers"])
def test_jobs_run(spark, small_dir, name):
    assert table_jobs.__dict__[name](spark, small_dir).count() > 0


def _order_key(values):
    out = []
    for v in values:
        if v is None:
            out.append((1, 0, 0))
        elif isinstance(v, float) and math.isnan(v):
            out.append((0, 1, 0))
        else:
            out.append((0, 0, v))
    return tuple(out)


def test_watermark_against_day_by_day_replay(spark, small_dir):
    """Replays the feed one delivery day at a time in plain Python."""
    import datetime as dt
    from decimal import ROUND_HALF_UP, Decimal

    import pyarrow.parquet as pq

    from strata.sources.feed import FEED_COLUMNS

    table = pq.read_table(f"{small_dir}/sale_records.parquet", columns=FEED_COLUMNS).to_pylist()

    def parse(text):
        try:
            d = dt.date.fromisoformat(text) if text and len(text) == 10 and text[4] == "-" and text[7] == "-" else None
        except ValueError:
            return None
        return d if d is not None and d.isoformat() == text and text.isascii() else None

    days = {}
    for r in table:
        r = dict(r, sale_date=parse(r["sale_date"]))
        days.setdefault(r["ingested_at"].astimezone(dt.timezone.utc).date(), []).append(r)
    mark, seen, kept, late = None, set(), [], []
    for day in sorted(days):
        rows = days[day]
        wm = None if mark is None else mark - dt.timedelta(days=3)
        fresh = []
        for r in rows:
            if r["sale_date"] is None:
                continue
            if wm is not None and r["sale_date"] < wm:
                late.append((r["sale_id"], r["sale_date"], wm))
                continue
            valid = r["sale_id"] is not None and r["units"] is not None and r["total_price"] is not None and (
                math.isnan(r["units"]) or r["units"] > 0) and (math.isnan(r["total_price"]) or r["total_price"] > 0)
            if valid:
                fresh.append(r)
        fresh.sort(key=lambda r: (r["ingested_at"], _order_key([r[c] for c in FEED_COLUMNS if c not in ("sale_id", "ingested_at")])))
        for r in fresh:
            if r["sale_id"] not in seen:
                seen.add(r["sale_id"])
                kept.append(r)
        # A sale dated after its own delivery does not move the watermark.
        dated = [r["sale_date"] for r in rows if r["sale_date"] is not None and r["sale_date"] <= day]
        if dated:
            mark = max([mark, *dated]) if mark else max(dated)
    expected = {}
    for r in kept:
        key = (r["sale_date"], r["store_id"], r["channel"])
        rev, units = expected.get(key, (None, None))
        p = r["total_price"]
        if p is not None and not math.isnan(p):
            cents = Decimal(repr(p)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            rev = cents if rev is None else rev + cents
        if r["units"] is not None:
            units = r["units"] if units is None else units + r["units"]
        expected[key] = (rev, units)
    got = {(r["sale_date"], r["store_id"], r["channel"]): (r["revenue"], r["total_units"])
           for r in stream_jobs.stream_daily_sales_watermark(spark, small_dir).collect()}
    assert set(got) == set(expected)
    for key, (rev, units) in expected.items():
        assert got[key][0] == rev and got[key][1] == pytest.approx(units)
    got_late = sorted((r["sale_id"] or 0, r["sale_date"], r["watermark"])
                      for r in stream_jobs.stream_late_rows_dropped(spark, small_dir).collect())
    assert got_late == sorted((s or 0, d, w) for s, d, w in late)
    delivered_soon = stream_jobs.stream_late_rows_dropped(spark, small_dir).where("date_diff(date(ingested_at), sale_date) <= 4")
    assert got_late and delivered_soon.count() == 0


def test_watermark_stream_over_two_waves_matches_one(spark, small_dir, tmp_path):
    """Landing the feed in two waves gives two micro-batches and the same tables."""
    from strata.functions import utc_date
    from strata.sources import feed as src
    from strata.streaming import sinks
    from strata.streaming.replay import land_by_day, landed_schema, run_stream

    rows = src.sale_records(spark, small_dir)
    root = str(tmp_path / "waves")
    landing, checkpoint = f"{root}/landing", f"{root}/_checkpoint"
    sink = sinks.WatermarkedSalesSink(spark, root)
    land_by_day(rows, utc_date("ingested_at"), landing, last="2024-11-20")
    run_stream(spark, landing, landed_schema(rows), sink, checkpoint)
    land_by_day(rows, utc_date("ingested_at"), landing, first="2024-11-21")
    run_stream(spark, landing, landed_schema(rows), sink, checkpoint)
    sink.flush()
    assert len([v for v in sink.table("day_max").versions()]) == 2
    assert same(sink.table("daily_sales").read(), stream_jobs.stream_daily_sales_watermark(spark, small_dir))
    assert same(sink.table("late_rows").read(), stream_jobs.stream_late_rows_dropped(spark, small_dir))
