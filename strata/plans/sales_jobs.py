"""Jobs over the sale feed: refinement, routing reports, gold and profiling.

Every job takes a session and the folder holding the source tables, and
returns a DataFrame. Jobs that publish a table write it as a new version under
a fresh run folder in the shared work folder and return what they read back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import parse_iso_date
from strata.operators import aggregates, forecast, pricing, quality, refine
from strata.session import new_run_dir
from strata.sources import feed as src
from strata.sources.tables import VersionedTable

CONTRACT_SUITE = "silver_contract"
EXTENDED_SUITE = "extended"


# ------------------------------------------------------------------ building blocks
def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clean, computed (not stored) from the feed."""
    return refine.refine_clean(src.sale_records(spark, data_dir))


def publish_silver(
    spark: SparkSession, data_dir: str, root: str, at: datetime | None = None, new: bool = True
) -> VersionedTable:
    """Write silver clean, partitioned by sale date, as a new version of ``root/silver_clean``."""
    table = VersionedTable(spark, f"{root}/silver_clean", new=new)
    table.overwrite(silver_clean(spark, data_dir), partition_by=["sale_date"], at=at)
    return table


def record_results(spark: SparkSession, results: DataFrame, root: str, run_id: str, at: datetime | None = None) -> VersionedTable:
    """Append quality results, stamped with run id and time, to ``root/quality_results``."""
    at = at or datetime.now(timezone.utc)
    table = VersionedTable(spark, f"{root}/quality_results")
    stamped = results.select(F.lit(run_id).alias("run_id"), F.lit(at).alias("run_at"), "*")
    table.append(stamped, at=at, tags={"run_id": run_id})
    return table


# ------------------------------------------------------------------ refinement
def normalize_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed row's sale id, its date text as sent and the strict parse of it."""
    feed = src.read_source(spark, data_dir, "sale_records", ["sale_id", "sale_date"])
    return feed.select("sale_id", F.col("sale_date").alias("sale_date_raw"), parse_iso_date("sale_date").alias("sale_date"))


def valid_rows_before_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that pass the silver validity test, every copy kept."""
    return refine.valid_rows(refine.normalize_dates(src.sale_records(spark, data_dir)))


def undecided_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that reach neither silver table because a measure is NULL."""
    return refine.undecided_rows(refine.normalize_dates(src.sale_records(spark, data_dir)))


def silver_refine_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish silver clean (dates parsed, valid rows, one row per sale id) and read it back."""
    return publish_silver(spark, data_dir, new_run_dir(spark, "silver")).read()


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the quarantine table (every impossible row, every copy) and read it back."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'quarantine')}/silver_quarantine", new=True)
    table.overwrite(refine.refine_quarantine(src.sale_records(spark, data_dir)))
    return table.read()


def dropped_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid feed rows that deduplication by sale id drops (valid minus clean, as multisets)."""
    valid = valid_rows_before_dedup(spark, data_dir)
    return refine.dropped_duplicates(valid, refine.dedup_by_key(valid))


def duplicate_sale_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies, versions and valid copies of every repeated sale id."""
    return refine.duplicate_sale_id_report(src.sale_records(spark, data_dir))


def quarantine_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows per combination of fault flags."""
    return refine.quarantine_reason_breakdown(refine.refine_quarantine(src.sale_records(spark, data_dir)))


def row_accounting_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row accounted for across quarantine, undecided, dropped and clean."""
    return refine.row_accounting(src.sale_records(spark, data_dir), silver_clean(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per sale date and load-lag bucket."""
    feed = src.read_source(spark, data_dir, "sale_records", ["sale_date", "ingested_at"])
    return refine.late_arrival_profile(feed)


# ------------------------------------------------------------------ gold
def gold_daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue and units per sale date, store and channel from silver clean.

    Silver is published first, then checked against the contract; gold is
    written as a new version only when every rule passes. The aggregate is
    returned either way: read back from gold when published, else computed.
    """
    root = new_run_dir(spark, "gold")
    silver = publish_silver(spark, data_dir, root)
    rules = quality.load_rules(src.quality_rules(spark, data_dir), suite=CONTRACT_SUITE)
    results = quality.validate(silver.read(), rules)
    stored = record_results(spark, results, root, "gold_daily_store_sales")
    gold = aggregates.daily_store_sales(silver.read())
    if quality.gate_passes(stored.read()):
        table = VersionedTable(spark, f"{root}/gold", new=True)
        table.overwrite(gold, partition_by=["sale_date"])
        return table.read()
    return gold


def monthly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue and units per store, per channel and in total, with shares and the month before."""
    gold = VersionedTable(spark, f"{new_run_dir(spark, 'monthly')}/gold", new=True)
    gold.overwrite(aggregates.daily_store_sales(silver_clean(spark, data_dir)), partition_by=["sale_date"])
    return aggregates.monthly_report(gold.read())


def gold_totals_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver and gold revenue and units totals, which must agree."""
    root = new_run_dir(spark, "reconcile")
    silver = publish_silver(spark, data_dir, root).read()
    return aggregates.totals_reconciliation(silver, aggregates.daily_store_sales(silver))


# ------------------------------------------------------------------ profiling
def approx_distinct_customers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per sale date and store."""
    return aggregates.approx_distinct_customers(silver_clean(spark, data_dir))


def approx_sale_id_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct sale ids in the raw feed and the duplicate share."""
    return aggregates.approx_sale_id_distinct(src.read_source(spark, data_dir, "sale_records", ["sale_id"]))


def approx_total_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 1st, 50th and 99th percentile line price per channel."""
    return aggregates.approx_price_quantiles(silver_clean(spark, data_dir))


# ------------------------------------------------------------------ quality
def _rules(spark: SparkSession, data_dir: str, **which) -> list[quality.Rule]:
    return quality.load_rules(src.quality_rules(spark, data_dir), **which)


def check_not_null_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the contract's not-null rules on silver clean."""
    rules = _rules(spark, data_dir, suite=CONTRACT_SUITE, kind="not_null")
    return quality.validate(silver_clean(spark, data_dir), rules)


def check_unique_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sale id uniqueness rule on the raw feed, copies and conflicts included."""
    rules = _rules(spark, data_dir, suite=CONTRACT_SUITE, kind="unique")
    feed = src.read_source(spark, data_dir, "sale_records", ["sale_id"])
    return quality.validate(feed, rules)


def check_between_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range rules of every suite on silver clean."""
    return quality.validate(silver_clean(spark, data_dir), _rules(spark, data_dir, kind="between"))


def check_in_set_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed-value rules of every suite on silver clean."""
    return quality.validate(silver_clean(spark, data_dir), _rules(spark, data_dir, kind="in_set"))


def validate_suite_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole contract over every raw feed row (dates parsed), to see what refinement fixes."""
    feed = refine.normalize_dates(src.sale_records(spark, data_dir))
    return quality.validate(feed, _rules(spark, data_dir, suite=CONTRACT_SUITE))


def validate_suite_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extended suite on silver clean."""
    return quality.validate(silver_clean(spark, data_dir), _rules(spark, data_dir, suite=EXTENDED_SUITE))


def unexpected_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top offending values per failing contract rule on silver clean."""
    silver = publish_silver(spark, data_dir, new_run_dir(spark, "offenders")).read()
    return quality.unexpected_values(silver, _rules(spark, data_dir, suite=CONTRACT_SUITE))


def silver_rejected_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clean sales that break the contract, with the rules that each breaks, published as a table of their own."""
    rejected = quality.rejected_rows(silver_clean(spark, data_dir), _rules(spark, data_dir, suite=CONTRACT_SUITE))
    table = VersionedTable(spark, f"{new_run_dir(spark, 'rejected')}/silver_rejected", new=True)
    table.overwrite(rejected)
    return table.read()


def quality_report_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract results per sale-date partition of silver clean, rolled up per column.

    Results of every partition are appended to the results table first.
    """
    root = new_run_dir(spark, "quality-partitions")
    silver = publish_silver(spark, data_dir, root).read()
    results = quality.validate(silver, _rules(spark, data_dir, suite=CONTRACT_SUITE), by=["sale_date"])
    stored = record_results(spark, results, root, "per_partition")
    return quality.rollup_per_column(stored.read().drop("run_id", "run_at"), ["sale_date"])


def silver_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract results on published silver clean, appended to the results table.

    The results are published before any verdict; :func:`quality.enforce` turns a
    failure into an error for flows that must halt.
    """
    root = new_run_dir(spark, "gate")
    silver = publish_silver(spark, data_dir, root).read()
    results = quality.validate(silver, _rules(spark, data_dir, suite=CONTRACT_SUITE))
    stored = record_results(spark, results, root, "silver_quality_gate")
    return stored.read().select(*quality.RESULT_COLUMNS)


def quality_gate_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """passed, failed rule ids and rule count of the contract on silver clean."""
    return quality.verdict(silver_quality_gate(spark, data_dir))


def quality_report_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract results of two runs kept in one results table, rolled up per run and column.

    The first run checks the raw feed (dates parsed), the second silver clean;
    the roll-up shows per column how many rules each run evaluated, passed and
    failed, which is what refinement fixed.
    """
    root = new_run_dir(spark, "quality-runs")
    rules = _rules(spark, data_dir, suite=CONTRACT_SUITE)
    record_results(spark, quality.validate(refine.normalize_dates(src.sale_records(spark, data_dir)), rules), root, "bronze")
    silver = publish_silver(spark, data_dir, root).read()
    stored = record_results(spark, quality.validate(silver, rules), root, "silver_clean")
    return quality.rollup_per_column(stored.read().drop("run_at"), ["run_id"])


def suspected_double_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of silver clean that look alike in all but their id: likely booked twice."""
    return aggregates.suspected_doubles(silver_clean(spark, data_dir))


def mispriced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales of silver clean whose total is not units times unit price: gold adds them up as revenue."""
    return pricing.mispriced(silver_clean(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products customers buy on the same day, for bundles and placement."""
    return aggregates.bought_together(silver_clean(spark, data_dir))


def gold_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each published daily revenue figure changed as later loads arrived."""
    return aggregates.revenue_revisions(refine.choices_by_load(src.sale_records(spark, data_dir)))


def store_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store's revenue forecast a week ahead, for the last four weeks, beside what was sold."""
    return forecast.weekly_forecasts(aggregates.daily_store_sales(silver_clean(spark, data_dir)))
