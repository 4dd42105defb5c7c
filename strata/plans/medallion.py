"""The daily medallion flow: bronze, silver, quality gate, gold and erasure.

Stages run in order, and every table version names the run and stage that wrote
it. A run that is stopped, between two writes of a stage too, continues behind
its last version: no write is repeated, and a write stopped half-way left no
visible version (see :mod:`strata.sources.tables`). A failed gate halts the run
after its results are published: gold is not written and erasure does not run,
and the run is reported as failed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import aggregates, changes, erasure, quality, refine
from strata.sources.tables import VersionedTable

SUMMARY_LAYERS = (
    "bronze", "silver_quarantine", "undecided", "duplicates_dropped", "silver_clean", "gold", "silver_clean_erased",
)
FLOW_TABLES = ("bronze", "silver_clean", "silver_quarantine", "gold")


class StopRequested(RuntimeError):
    """Raised after a stage when a run is asked to stop there (used to exercise restarts)."""


class FlowTables:
    """One handle per table of the flow, so each history is read once per run."""

    def __init__(self, root: str, spark: SparkSession, run_id: str | None = None):
        self.root, self.spark, self.run_id, self._handles = root, spark, run_id, {}

    def table(self, name: str) -> VersionedTable:
        if name not in self._handles:
            self._handles[name] = VersionedTable(self.spark, f"{self.root}/{name}")
        return self._handles[name]

    def once(self, name: str, stage: str, write: Callable[[VersionedTable, dict], int]) -> DataFrame:
        """The rows of the version that this run's stage wrote to a table; written now if there is none."""
        table, tags = self.table(name), {"run_id": self.run_id, "stage": stage}
        version = table.version_with(tags)
        return table.read(write(table, tags) if version is None else version)


def run_daily_flow(
    spark: SparkSession,
    bronze_rows: DataFrame,
    rules: list[quality.Rule],
    requests: DataFrame,
    root: str,
    run_id: str | None = None,
    stop_after: str | None = None,
    extra_layers: DataFrame | None = None,
    raise_on_failure: bool = False,
) -> DataFrame:
    """Run (or resume) the flow over ``bronze_rows`` and return its layer summary.

    Columns of the summary: layer, row_count, written, gate_passed. With
    ``raise_on_failure``, a failed gate raises :class:`quality.QualityGateFailed`
    (carrying the failed rule ids) once its results are published.
    """
    run_id = run_id or uuid.uuid4().hex
    once = FlowTables(root, spark, run_id).once

    def finish(stage: str) -> None:
        if stop_after == stage:
            raise StopRequested(f"run {run_id} stopped after {stage}")

    bronze = once("bronze", "bronze", lambda table, tags: table.overwrite(bronze_rows, tags=tags))
    finish("bronze")

    by_date = ["sale_date"]
    clean = once("silver_clean", "silver", lambda table, tags: table.overwrite(refine.refine_clean(bronze), by_date, tags=tags))
    quarantine = once("silver_quarantine", "silver", lambda table, tags: table.overwrite(refine.refine_quarantine(bronze), tags=tags))
    finish("silver")

    stamp = F.lit(run_id).alias("run_id"), F.lit(datetime.now(timezone.utc)).alias("run_at")
    checked = once("quality_results", "gate", lambda table, tags: table.append(quality.validate(clean, rules).select(*stamp, "*"), tags=tags))
    results = checked.where(F.col("run_id") == run_id)
    passed = quality.gate_passes(results)
    finish("gate")
    if not passed and raise_on_failure:
        quality.enforce(results)

    gold = erased = None
    if passed:
        gold = once("gold", "gold", lambda table, tags: table.overwrite(aggregates.daily_store_sales(clean), by_date, tags=tags))
        finish("gold")
        erased = once("silver_clean", "erasure", lambda table, tags: erasure.erase_requested(table, requests, tags=tags))
        finish("erasure")
    return layer_summary(spark, bronze, quarantine, clean, gold, erased, extra_layers)


def run_flow_with_rejects(
    spark: SparkSession,
    bronze_rows: DataFrame,
    corrections: DataFrame,
    rules: list[quality.Rule],
    requests: DataFrame,
    root: str,
    run_id: str | None = None,
) -> DataFrame:
    """Run (or resume) the flow with corrections applied and contract-breaking sales set aside.

    Silver is refined, then corrected by the latest message of each sale. Sales that still break
    a row-level rule go to ``silver_rejected`` with the rules they break; the rest is silver
    clean. So one faulty sale no longer holds back everybody's gold, and only a fault that no
    single row shows, such as a repeated key, fails the gate, which then raises
    :class:`quality.QualityGateFailed` before gold. Returns (layer, row_count, revenue), with
    revenue in exact cents.
    """
    run_id = run_id or uuid.uuid4().hex
    once = FlowTables(root, spark, run_id).once
    by_date = ["sale_date"]
    bronze = once("bronze", "bronze", lambda table, tags: table.overwrite(bronze_rows, tags=tags))
    quarantine = once("silver_quarantine", "silver", lambda table, tags: table.overwrite(refine.refine_quarantine(bronze), tags=tags))

    def corrected_silver() -> DataFrame:
        latest = changes.as_changes(changes.latest_per_sale(changes.distinct_messages(corrections)))
        # Dealt out by sale id as a whole, as the join with the corrections needs it.
        valid = refine.valid_rows(refine.normalize_dates(bronze))
        return changes.apply_to_unique(refine.dedup_by_key(valid), latest)

    corrected = once("silver_corrected", "corrections", lambda table, tags: table.overwrite(corrected_silver(), by_date, tags=tags))
    rejected = once("silver_rejected", "rejects", lambda table, tags: table.overwrite(quality.rejected_rows(corrected, rules), tags=tags))
    clean = once("silver_clean", "rejects", lambda table, tags: table.overwrite(quality.accepted_rows(corrected, rules), by_date, tags=tags, in_place=True))

    stamp = F.lit(run_id).alias("run_id"), F.lit(datetime.now(timezone.utc)).alias("run_at")
    checked = once("quality_results", "gate", lambda table, tags: table.overwrite(quality.validate(clean, rules).select(*stamp, "*"), tags=tags))
    quality.enforce(checked)
    gold = once("gold", "gold", lambda table, tags: table.overwrite(aggregates.daily_store_sales(clean), by_date, tags=tags))
    erased = once("silver_clean", "erasure", lambda table, tags: erasure.erase_requested(table, requests, tags=tags))
    layers = {"bronze": bronze, "silver_quarantine": quarantine, "silver_corrected": corrected, "silver_rejected": rejected,
              "silver_clean": clean, "gold": gold, "silver_clean_erased": erased}
    return aggregates.layer_revenue({name: (rows, "revenue" if name == "gold" else "total_price") for name, rows in layers.items()})


def _counted(rows: DataFrame, **counts: Column) -> DataFrame:
    """One (layer, n) row for each count, from a single pass over ``rows``."""
    return rows.agg(F.array(*(F.struct(F.lit(layer).alias("layer"), n.alias("n")) for layer, n in counts.items())).alias("c")).select(F.inline("c"))


def layer_summary(
    spark: SparkSession, bronze: DataFrame, quarantine: DataFrame, clean: DataFrame,
    gold: DataFrame | None, erased: DataFrame | None, extra: DataFrame | None,
) -> DataFrame:
    """Row counts per layer of one run, with one pass over each table; gold and erased are None after a failed gate."""
    passed, every = gold is not None, F.count(F.lit(1))
    valid = F.count_if(F.coalesce(refine.is_valid(), F.lit(False)))
    parts = [
        _counted(bronze, bronze=every, undecided=F.count_if(refine.is_undecided()), duplicates_dropped=valid),
        _counted(clean, silver_clean=every, duplicates_dropped=-every),
        _counted(quarantine, silver_quarantine=every),
    ]
    if passed:
        parts += [_counted(gold, gold=every), _counted(erased, silver_clean_erased=every)]
    counts = reduce(DataFrame.unionByName, parts).groupBy("layer").agg(F.sum("n").cast("bigint").alias("row_count"))
    written = {"bronze": True, "silver_quarantine": True, "undecided": False, "duplicates_dropped": False,
               "silver_clean": True, "gold": passed, "silver_clean_erased": passed}
    layers = spark.createDataFrame(
        [(name, written[name], passed, i) for i, name in enumerate(SUMMARY_LAYERS)],
        "layer STRING, written BOOLEAN, gate_passed BOOLEAN, _order INT",
    )
    summary = layers.join(counts, "layer", "left").select(
        "layer",
        F.when(F.col("layer").isin("gold", "silver_clean_erased") & ~F.col("gate_passed"), F.lit(None))
        .otherwise(F.coalesce("row_count", F.lit(0)))
        .cast("bigint")
        .alias("row_count"),
        "written",
        "gate_passed",
        "_order",
    )
    if extra is not None:
        summary = summary.unionByName(
            extra.select("layer", "row_count", F.lit(True).alias("written"), F.lit(passed).alias("gate_passed"),
                         F.lit(len(SUMMARY_LAYERS)).alias("_order"))
        )
    return summary.orderBy("_order", "layer").drop("_order")


def version_inventory(spark: SparkSession, root: str, names=FLOW_TABLES) -> DataFrame:
    """(table_name, version, operation, row_count) for every version of the flow's tables."""
    listing, parts = [], []
    for name in names:
        table = VersionedTable(spark, f"{root}/{name}")
        for v in table.versions():
            listing.append((name, v.version, v.operation))
            parts.append(table.read(v.version).select(F.lit(name).alias("table_name"), F.lit(v.version).cast("bigint").alias("version")))
    versions = spark.createDataFrame(listing, "table_name STRING, version BIGINT, operation STRING")
    if not parts:
        return versions.withColumn("row_count", F.lit(0).cast("bigint"))
    counts = reduce(DataFrame.unionByName, parts).groupBy("table_name", "version").agg(F.count(F.lit(1)).alias("row_count"))
    return versions.join(counts, ["table_name", "version"], "left").select(
        "table_name", "version", "operation", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


# ------------------------------------------------------------------ jobs
def _contract_inputs(spark: SparkSession, data_dir: str):
    from strata.plans.sales_jobs import CONTRACT_SUITE
    from strata.sources import feed as src

    rules = quality.load_rules(src.quality_rules(spark, data_dir), suite=CONTRACT_SUITE)
    return rules, src.erasure_requests(spark, data_dir), src.sale_records(spark, data_dir)


def medallion_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One daily run over the sale feed; returns the layer summary."""
    from strata.session import new_run_dir

    rules, requests, feed = _contract_inputs(spark, data_dir)
    return run_daily_flow(spark, feed, rules, requests, new_run_dir(spark, "daily"))


def medallion_rerun_idempotent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs on the same feed and storage; every version of every flow table afterwards."""
    from strata.session import new_run_dir

    rules, requests, feed = _contract_inputs(spark, data_dir)
    root = new_run_dir(spark, "rerun")
    for _ in range(2):
        run_daily_flow(spark, feed, rules, requests, root).collect()
    return version_inventory(spark, root)


def medallion_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """A run stopped after silver is written, then resumed at the gate; its layer summary."""
    from strata.session import new_run_dir

    rules, requests, feed = _contract_inputs(spark, data_dir)
    root = new_run_dir(spark, "restart")
    run_id = uuid.uuid4().hex
    try:
        run_daily_flow(spark, feed, rules, requests, root, run_id=run_id, stop_after="silver")
    except StopRequested:
        pass
    return run_daily_flow(spark, feed, rules, requests, root, run_id=run_id)


def medallion_run_with_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily flow with corrections applied and faulty sales set aside, so that gold is published; rows and revenue by layer."""
    from strata.session import new_run_dir
    from strata.sources import feed as src

    rules, requests, feed = _contract_inputs(spark, data_dir)
    return run_flow_with_rejects(spark, feed, src.sale_corrections(spark, data_dir), rules, requests, new_run_dir(spark, "rejects"))
