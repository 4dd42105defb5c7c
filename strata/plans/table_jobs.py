"""Jobs over versioned tables: loads, overwrites, time travel, erasure and corrections."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import first_of_repeated, utc_date, utc_timestamp
from strata.operators import aggregates, changes, erasure, refine, withdrawal
from strata.plans.sales_jobs import publish_silver, silver_clean
from strata.session import new_run_dir
from strata.sources import feed as src
from strata.sources.tables import TableError, VersionedTable

# The customer erased by predicate in the single-subject erasure job.
ERASURE_SUBJECT = "C0000000001"
# Start of the fixed clock of the history sequence; each write adds one hour.
HISTORY_CLOCK_START = datetime(2025, 3, 1, 10, 0, tzinfo=timezone.utc)
# The week read by the pruned scan, both ends included.
WEEK_START, WEEK_END = "2024-11-25", "2024-12-01"
# The load that is taken back out of all layers.
FAULTY_LOAD = "2024-11-30"


# ------------------------------------------------------------------ loads and overwrites
def bronze_load_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed unchanged as a new bronze version and read it back."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'bronze')}/bronze", new=True)
    table.overwrite(src.sale_records(spark, data_dir))
    return table.read()


def _two_bronze_versions(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Bronze v0 = the whole feed, v1 = the rows loaded before 2024-12-01."""
    feed = src.sale_records(spark, data_dir)
    table = VersionedTable(spark, f"{new_run_dir(spark, 'overwrite')}/bronze", new=True)
    table.overwrite(feed)
    table.overwrite(feed.where(F.col("ingested_at") < utc_timestamp("2024-12-01 00:00:00")))
    return table


def table_overwrite_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both versions of an overwritten table, read back after the overwrite."""
    table = _two_bronze_versions(spark, data_dir)
    v0 = table.read(0).select(F.lit(0).cast("bigint").alias("version"), "*")
    v1 = table.read(1).select(F.lit(1).cast("bigint").alias("version"), "*")
    return v0.unionByName(v1)


def silver_rebuild_from_bronze_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clean recomputed from bronze version 0 while version 1 is current."""
    table = _two_bronze_versions(spark, data_dir)
    return refine.refine_clean(table.read(0))


def partitioned_overwrite_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per partition after overwriting silver with only its December rows."""
    table = publish_silver(spark, data_dir, new_run_dir(spark, "partitioned"))
    december = table.read().where(F.col("sale_date").between(F.lit("2024-12-01").cast("date"), F.lit("2024-12-31").cast("date")))
    table.overwrite(december, partition_by=["sale_date"])
    return table.read().groupBy("sale_date").agg(F.count(F.lit(1)).alias("row_count"))


def _week(table: VersionedTable) -> DataFrame:
    return table.read_between("sale_date", WEEK_START, WEEK_END)


def date_range_pruned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One week of date-partitioned silver clean; only that week's folders are listed and read."""
    return _week(publish_silver(spark, data_dir, new_run_dir(spark, "pruned")))


def gold_for_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store sales for one week, from a partition-pruned scan of silver clean."""
    return aggregates.daily_store_sales(date_range_pruned_scan(spark, data_dir))


def bronze_append_daily_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each load day's feed rows to bronze as its own version; list the versions.

    The load days are written by one job and committed as one version per day,
    in ascending order; no append rewrites an earlier day's rows.
    """
    feed = src.sale_records(spark, data_dir).withColumn("load_date", utc_date("ingested_at"))
    table = VersionedTable(spark, f"{new_run_dir(spark, 'appends')}/bronze", new=True)
    table.append_batches(feed, "load_date")
    versions = spark.createDataFrame(
        [(v.version, v.tags["load_date"]) for v in table.versions()], "version BIGINT, load_date STRING"
    ).select("version", F.col("load_date").cast("date").alias("load_date"))
    appended = table.read().groupBy(utc_date("ingested_at").alias("load_date")).agg(F.count(F.lit(1)).alias("rows_appended"))
    joined = versions.join(appended, "load_date", "left").select(
        "version", "load_date", F.coalesce("rows_appended", F.lit(0)).cast("bigint").alias("rows_appended")
    )
    # A running total over the version list: one row per load day, so this
    # single-partition window is bounded by the calendar.
    running = Window.orderBy("version").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.withColumn("total_rows", F.sum("rows_appended").over(running).cast("bigint"))


def schema_evolution_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successive extracts with growing and shrinking schemas; a type change is rejected."""
    feed = src.sale_records(spark, data_dir)
    nine = src.BUSINESS_COLUMNS
    cut = utc_timestamp("2024-11-15 00:00:00")
    table = VersionedTable(spark, f"{new_run_dir(spark, 'evolution')}/extracts", new=True)
    table.overwrite(feed.where(F.col("ingested_at") < cut).select(*nine))
    later = feed.where(F.col("ingested_at") >= cut).select(*nine, "promo_code")
    table.overwrite(later)
    without_price = later.drop("unit_price")
    table.overwrite(without_price)
    try:
        table.overwrite(without_price.withColumn("units", F.col("units").cast("string")))
    except TableError:
        pass
    else:
        raise AssertionError("a write that changes a column type must be rejected")
    return table.read()


# ------------------------------------------------------------------ history and time travel
def _clock(step: int) -> datetime:
    return HISTORY_CLOCK_START + timedelta(hours=step)


def history_table(spark: SparkSession, data_dir: str, upto: int = 5) -> VersionedTable:
    """Silver clean after a fixed sequence of operations, one version each, on a fixed clock:
    v0 write, v1 delete of one customer, v2 erasure of requested customers,
    v3 restore of v1, v4 pseudonymisation of requested customers, v5 merge of
    the latest corrections."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'history')}/silver_clean", new=True)
    table.overwrite(silver_clean(spark, data_dir), partition_by=["sale_date"], at=_clock(0))
    steps = [
        lambda: table.delete_where(
            F.col("customer_id") == F.lit(ERASURE_SUBJECT), f"customer_id = '{ERASURE_SUBJECT}'", at=_clock(1)
        ),
        lambda: erasure.erase_requested(table, src.erasure_requests(spark, data_dir), at=_clock(2)),
        lambda: table.restore(1, at=_clock(3)),
        lambda: erasure.pseudonymize_requested(table, src.erasure_requests(spark, data_dir), at=_clock(4)),
        lambda: changes.merge_changes(table, _latest_upserts(spark, data_dir), at=_clock(5)),
    ]
    for step in steps[:upto]:
        step()
    return table


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of silver clean after the fixed sequence, newest first."""
    return history_table(spark, data_dir).history()


def read_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version 1 of silver clean, read while later versions exist."""
    return history_table(spark, data_dir).read(1)


def read_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clean as of 2025-03-01 12:30 UTC (version 2)."""
    return history_table(spark, data_dir).read(as_of=datetime(2025, 3, 1, 12, 30, tzinfo=timezone.utc))


def restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore version 1 over versions 0-2 and read the current version."""
    table = history_table(spark, data_dir, upto=2)
    table.restore(1, at=_clock(3))
    return table.read()


def version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed and added between versions 0 and 2 (multiset difference of whole rows)."""
    table = history_table(spark, data_dir, upto=2)
    return table.diff(0, 2)


# ------------------------------------------------------------------ erasure
def erasure_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested customers, first request time, request count, known to the feed."""
    feed = src.read_source(spark, data_dir, "sale_records", ["customer_id"])
    return erasure.erasure_subjects(src.erasure_requests(spark, data_dir), feed)


def _erased_silver(spark: SparkSession, data_dir: str, root: str) -> VersionedTable:
    table = publish_silver(spark, data_dir, root)
    erasure.erase_requested(table, src.erasure_requests(spark, data_dir))
    return table


def gdpr_erase_requested_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clean without the rows of customers who asked for erasure (a DELETE version)."""
    return _erased_silver(spark, data_dir, new_run_dir(spark, "erase")).read()


def erasure_retention_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old versions of silver clean that still hold erased customers' rows and so call for expiry."""
    return erasure.retained_rows(history_table(spark, data_dir), src.erasure_requests(spark, data_dir))


def gold_after_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily store sales recomputed from silver clean after erasure."""
    return aggregates.daily_store_sales(gdpr_erase_requested_customers(spark, data_dir))


def delete_where_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clean without the fixed subject's rows, deleted by exact predicate."""
    table = publish_silver(spark, data_dir, new_run_dir(spark, "delete"))
    table.delete_where(F.col("customer_id") == F.lit(ERASURE_SUBJECT), f"customer_id = '{ERASURE_SUBJECT}'")
    return table.read()


def update_where_pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clean with requested customers' ids blanked (an UPDATE version)."""
    table = publish_silver(spark, data_dir, new_run_dir(spark, "pseudonymize"))
    erasure.pseudonymize_requested(table, src.erasure_requests(spark, data_dir))
    return table.read()


def gdpr_erase_all_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase requested customers from bronze, quarantine and silver clean; count the losses."""
    root = new_run_dir(spark, "erase-all")
    requests = src.erasure_requests(spark, data_dir)
    feed = src.sale_records(spark, data_dir)
    bronze = VersionedTable(spark, f"{root}/bronze", new=True)
    bronze.overwrite(feed)
    quarantine = VersionedTable(spark, f"{root}/silver_quarantine", new=True)
    quarantine.overwrite(refine.refine_quarantine(feed))
    silver = publish_silver(spark, data_dir, root)
    layers = {"bronze": bronze, "silver_quarantine": quarantine, "silver_clean": silver}
    pairs = {}
    for name, table in layers.items():
        before = table.current().version
        after = erasure.erase_requested(table, requests)
        pairs[name] = (table.read(before), table.read(after))
    return erasure.layer_losses(pairs)


def erasure_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: the customer's rows in bronze, quarantine and silver before and after erasure."""
    root = new_run_dir(spark, "erasure-audit")
    requests = src.erasure_requests(spark, data_dir)
    feed = src.sale_records(spark, data_dir)
    quarantine = VersionedTable(spark, f"{root}/silver_quarantine", new=True)
    quarantine.overwrite(refine.refine_quarantine(feed))
    silver = publish_silver(spark, data_dir, root)
    before = silver.current().version
    after = erasure.erase_requested(silver, requests)
    layers = {
        "bronze_rows": feed,
        "quarantine_rows": quarantine.read(),
        "silver_rows_before": silver.read(before),
        "silver_rows_after": silver.read(after),
    }
    return erasure.erasure_audit(requests, layers)


# ------------------------------------------------------------------ corrections
def _latest_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = changes.distinct_messages(src.sale_corrections(spark, data_dir)).where(F.col("op") == "UPSERT")
    return changes.as_changes(changes.latest_per_sale(msgs))


def _latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    msgs = changes.distinct_messages(src.sale_corrections(spark, data_dir))
    return changes.as_changes(changes.latest_per_sale(msgs))


def merge_source_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids with several correction messages, which a plain merge would reject."""
    return changes.source_key_check(src.sale_corrections(spark, data_dir))


def merge_upsert_latest_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clean with the latest UPSERT of each sale merged in (a MERGE version)."""
    table = publish_silver(spark, data_dir, new_run_dir(spark, "merge"))
    changes.merge_changes(table, _latest_upserts(spark, data_dir))
    return table.read()


def apply_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clean after the correction feed: the latest message per sale upserts or deletes."""
    table = publish_silver(spark, data_dir, new_run_dir(spark, "change-feed"))
    changes.merge_changes(table, _latest_changes(spark, data_dir))
    return table.read()


def gold_refresh_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold refreshed after the correction feed, rewriting only the touched sale dates."""
    root = new_run_dir(spark, "gold-refresh")
    silver = publish_silver(spark, data_dir, root)
    gold = VersionedTable(spark, f"{root}/gold", new=True)
    gold.overwrite(aggregates.daily_store_sales(silver.read()), partition_by=["sale_date"])
    changes.merge_changes(silver, _latest_changes(spark, data_dir))
    withdrawal.renew_gold(gold, silver)
    return gold.read()


def withdraw_faulty_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold after one day's load was taken back out of every layer, with later loads kept."""
    root = new_run_dir(spark, "withdrawal")
    feed = src.sale_records(spark, data_dir).withColumn("load_date", utc_date("ingested_at"))
    bronze, quarantine, gold = (VersionedTable(spark, f"{root}/{name}", new=True) for name in ("bronze", "silver_quarantine", "gold"))
    bronze.append_batches(feed, "load_date")
    quarantine.append_batches(refine.refine_quarantine(feed), "load_date")
    silver = publish_silver(spark, data_dir, root)
    gold.overwrite(aggregates.daily_store_sales(silver.read()), partition_by=["sale_date"])
    withdrawal.withdraw_load(bronze, quarantine, silver, gold, FAULTY_LOAD)
    return gold.read()


def _upserted_silver(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Silver clean built day by day: each load day's valid rows upserted by sale id.

    Each load day is one MERGE version that stores only that day's rows. Reading any version
    gives one row per sale id: its latest delivery up to that day.
    """
    valid = refine.valid_rows(refine.normalize_dates(src.sale_records(spark, data_dir)))
    # A day's upsert holds one row per sale id: that day's latest delivery.
    daily = first_of_repeated(
        valid.withColumn("load_date", utc_date("ingested_at")), ["sale_id", "load_date"], refine.later_delivery_order()
    )
    table = VersionedTable(spark, f"{new_run_dir(spark, 'incremental')}/silver_clean", new=True)
    table.append_batches(daily, "load_date", operation="MERGE", upsert_key="sale_id")
    return table


def incremental_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver clean after all load days were upserted in order: the latest valid delivery of each sale."""
    return _upserted_silver(spark, data_dir).read()


def compact_silver_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the files that daily upserts left in silver clean; rows and files per sale date afterwards."""
    table = _upserted_silver(spark, data_dir)
    table.compact(partition_by=["sale_date"])
    rows = table.read().select("sale_date", F.input_file_name().alias("file"))
    return rows.groupBy("sale_date").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("file").alias("files_after"))


def sale_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state a sale went through by corrections, with the period in which it held."""
    return changes.state_periods(silver_clean(spark, data_dir), src.sale_corrections(spark, data_dir))


def gdpr_purge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase requested customers from bronze, quarantine and silver clean, then expire every older version that holds them."""
    root = new_run_dir(spark, "purge")
    requests = src.erasure_requests(spark, data_dir)
    feed = src.sale_records(spark, data_dir)
    first_loads = feed.where(F.col("ingested_at") < utc_timestamp("2024-12-01 00:00:00"))
    layers = {"bronze": (lambda rows: rows, []), "silver_quarantine": (refine.refine_quarantine, []), "silver_clean": (refine.refine_clean, ["sale_date"])}
    purged = []
    for name, (refined, partition_by) in layers.items():
        table = VersionedTable(spark, f"{root}/{name}", new=True)
        for rows in (first_loads, feed):
            table.overwrite(refined(rows), partition_by=partition_by)
        erasure.erase_requested(table, requests)
        purged += [(name, *row) for row in erasure.purge_requested(table, requests)]
    return spark.createDataFrame(purged, "layer STRING, version BIGINT, operation STRING, matched_rows BIGINT, readable BOOLEAN")
