"""The flow as an incremental job: only new loads are read, and only gold dates that they change are renewed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import first_of_repeated, utc_date
from strata.operators import aggregates, quality, refine
from strata.plans.medallion import FlowTables, _contract_inputs
from strata.session import new_run_dir
from strata.sources.tables import VersionedTable


def _last_day(table: VersionedTable) -> date | None:
    """The last load day that a table holds."""
    current = table.current()
    return None if current is None else date.fromisoformat(current.tags["load_date"])


def run_new_loads(spark: SparkSession, feed: DataFrame, rules: list[quality.Rule], root: str) -> VersionedTable:
    """Take the load days of ``feed`` that the tables under ``root`` lack, in ascending order, and return gold.

    Every load day (UTC date of ingested_at) becomes one version of each table that it changes:
    its rows are appended to bronze, impossible ones to quarantine, valid ones that break the
    contract to ``silver_rejected``, and the others are upserted by sale id into silver clean. Gold
    then gets a version for the day, which renews the sale dates whose sales changed. One new day
    or a year of them take the same few jobs, since days are told apart by a column, not a loop.

    The contract is checked on what each day brings before gold is written, and stored; a failed
    rule raises :class:`quality.QualityGateFailed`. A run that was stopped goes on where each table ended.
    A load that comes after a later one was taken is not looked at: days must arrive in order.
    """
    tables = FlowTables(root, spark)
    rows = feed.withColumn("load_date", utc_date("ingested_at"))

    def new(name: str, data: DataFrame) -> DataFrame:
        last = _last_day(tables.table(name))
        return data if last is None else data.where(F.col("load_date") > F.lit(last))

    parsed = refine.normalize_dates(rows)
    valid = refine.valid_rows(parsed)
    tables.table("bronze").append_batches(new("bronze", rows), "load_date")
    tables.table("silver_quarantine").append_batches(refine.quarantine_rows(new("silver_quarantine", parsed)), "load_date")
    tables.table("silver_rejected").append_batches(quality.rejected_rows(new("silver_rejected", valid), rules), "load_date")
    # A day's upsert holds one row per sale id: that day's latest delivery.
    accepted = quality.accepted_rows(new("silver_clean", valid), rules)
    daily = first_of_repeated(accepted, ["sale_id", "load_date"], refine.later_delivery_order())
    silver, gold = tables.table("silver_clean"), tables.table("gold")
    silver.append_batches(daily, "load_date", operation="MERGE", upsert_key="sale_id")
    if not silver.exists() or _last_day(silver) == _last_day(gold):
        return gold

    upserts = silver.upserts()
    results, checked = tables.table("quality_results"), quality.validate(new("gold", upserts), rules, by=["load_date"])
    results.append_batches(new("quality_results", checked.withColumn("run_date", F.col("load_date"))), "load_date")
    last = _last_day(gold)
    quality.enforce(results.read() if last is None else results.read().where(F.col("run_date") > F.lit(last)))

    groups, changed = aggregates.daily_store_sales_by_load(upserts, last)
    renewed: dict = {}
    for day, sale_date in changed.collect():  # at most every sale date for each load day
        renewed.setdefault(day, []).append(sale_date)
    gold.replace_batches(groups, "load_date", "sale_date", renewed)
    return gold


def medallion_incremental_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after all load days of the feed were taken in order, each renewing only the dates it changed."""
    rules, _, feed = _contract_inputs(spark, data_dir)
    return run_new_loads(spark, feed, rules, new_run_dir(spark, "incremental-flow")).read()
