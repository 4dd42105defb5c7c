"""Streaming jobs: the feed, corrections and erasure requests replayed as streams.

Each job lands its source by delivery day (UTC date of the delivery time),
runs a Structured Streaming query with a checkpoint over the landing folder
and returns what its sink tables hold when the stream has caught up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import utc_date
from strata.operators import quality, refine
from strata.plans.sales_jobs import CONTRACT_SUITE, publish_silver
from strata.session import new_run_dir
from strata.sources import feed as src
from strata.streaming import sinks
from strata.streaming.replay import land_by_day, landed_schema, run_stream

# The stream of the restart job is stopped after this delivery day.
RESTART_AFTER_DAY = "2024-11-15"


def _feed_stream(spark: SparkSession, data_dir: str, name: str, sink_factory, last: str | None = None):
    root = new_run_dir(spark, name)
    feed = src.sale_records(spark, data_dir)
    landing, checkpoint = f"{root}/landing", f"{root}/_checkpoint"
    land_by_day(feed, utc_date("ingested_at"), landing, last=last)
    sink = sink_factory(root)
    run_stream(spark, landing, landed_schema(feed), sink, checkpoint)
    return root, sink, feed, landing, checkpoint


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed streamed into bronze by delivery day; every copy exactly once."""
    _, sink, *_ = _feed_stream(spark, data_dir, "stream-bronze", lambda r: sinks.AppendSink(spark, r, "bronze", name="bronze"))
    return sink.table("bronze").read()


def stream_quarantine_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impossible rows of the streamed feed appended to quarantine as they arrive."""
    _, sink, *_ = _feed_stream(
        spark, data_dir, "stream-quarantine",
        lambda r: sinks.AppendSink(spark, r, "silver_quarantine", transform=refine.refine_quarantine, name="quarantine"),
    )
    return sink.table("silver_quarantine").read()


def stream_silver_first_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clean from the streamed feed, keeping each sale's first valid delivery."""
    _, sink, *_ = _feed_stream(spark, data_dir, "stream-first", lambda r: sinks.FirstArrivalSink(spark, r))
    return sink.table("silver_clean").read()


def _watermarked(spark: SparkSession, data_dir: str) -> sinks.WatermarkedSalesSink:
    _, sink, *_ = _feed_stream(spark, data_dir, "stream-watermark", lambda r: sinks.WatermarkedSalesSink(spark, r))
    sink.flush()
    return sink


def stream_daily_sales_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store sales streamed under a three-day watermark on sale_date."""
    return _watermarked(spark, data_dir).table("daily_sales").read()


def stream_late_rows_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows the three-day watermark drops as too late, with their batch's watermark."""
    return _watermarked(spark, data_dir).table("late_rows").read()


def stream_restart_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze stream stopped after one delivery day and restarted from its checkpoint."""
    root, sink, feed, landing, checkpoint = _feed_stream(
        spark, data_dir, "stream-restart", lambda r: sinks.AppendSink(spark, r, "bronze", name="bronze"),
        last=RESTART_AFTER_DAY,
    )
    day = utc_date("ingested_at")
    land_by_day(feed.where(day > F.lit(RESTART_AFTER_DAY).cast("date")), day, landing)
    restarted = sinks.AppendSink(spark, root, "bronze", name="bronze")
    run_stream(spark, landing, landed_schema(feed), restarted, checkpoint)
    return restarted.table("bronze").read().groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"))


def _daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored contract results of every delivery day."""
    rules = quality.load_rules(src.quality_rules(spark, data_dir), suite=CONTRACT_SUITE)
    _, sink, *_ = _feed_stream(spark, data_dir, "stream-quality", lambda r: sinks.LoadDayQualitySink(spark, r, rules))
    return sink.table("quality_results").read()


def stream_quality_per_load_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract results per delivery day of the streamed feed, each day refined on its own."""
    return _daily_quality(spark, data_dir).select("load_date", "rule_id", "element_count", "unexpected_count", "success")


def quality_results_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each contract rule passed over all stored daily runs, and the last day that failed it."""
    return quality.pass_rates(_daily_quality(spark, data_dir), "load_date")


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The correction feed streamed by day of change and merged into silver clean."""
    root = new_run_dir(spark, "stream-corrections")
    publish_silver(spark, data_dir, root)
    corrections = src.sale_corrections(spark, data_dir)
    landing = f"{root}/landing"
    land_by_day(corrections, utc_date("changed_at"), landing)
    sink = sinks.CorrectionSink(spark, root)
    run_stream(spark, landing, landed_schema(corrections), sink, f"{root}/_checkpoint")
    return sink.table("silver_clean").read()


def stream_erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erasure requests streamed by day of request and applied to silver clean."""
    root = new_run_dir(spark, "stream-erasure")
    publish_silver(spark, data_dir, root)
    requests = src.erasure_requests(spark, data_dir)
    landing = f"{root}/landing"
    land_by_day(requests, utc_date("requested_at"), landing)
    sink = sinks.ErasureSink(spark, root)
    run_stream(spark, landing, landed_schema(requests), sink, f"{root}/_checkpoint")
    return sink.table("silver_clean").read()
