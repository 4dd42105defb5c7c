"""Taking a faulty load back out of the tables that it reached."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.functions import broadcast_if_few, utc_date
from strata.operators import aggregates, refine
from strata.session import stored
from strata.sources.tables import VersionedTable


def renew_gold(gold: VersionedTable, silver: VersionedTable) -> int:
    """Publish gold anew for the sale dates that the last change of silver rewrote; others stay as they are."""
    touched = silver.last_touched or []
    changed = F.col("sale_date").isin(*[d for d in touched if d is not None]) | (F.col("sale_date").isNull() if None in touched else F.lit(False))
    groups = aggregates.daily_store_sales(silver.read().where(changed))
    return gold.replace_partitions(groups, touched, "WRITE", {"mode": "Overwrite", "partitionBy": '["sale_date"]'})


def withdraw_load(bronze: VersionedTable, quarantine: VersionedTable, silver: VersionedTable, gold: VersionedTable, day: str) -> None:
    """Take out all rows loaded on a UTC ``day``, as one new version of each table.

    Bronze and quarantine hold each load in a folder of its own (batches of ``load_date``), which the new version
    leaves out. A sale whose row in silver came from the load falls back to the copy that silver
    would have chosen without it, if there is one. Only the sale dates concerned are
    rewritten, in silver and gold. Later loads stay, and so do all earlier versions.
    """
    for table in (bronze, quarantine):
        table.withdraw_batch("load_date", day)
    # Rows without a delivery time came from no load.
    faulty = F.coalesce(utc_date("ingested_at") == F.lit(day).cast("date"), F.lit(False))
    lost = silver.read().where(faulty).select("sale_id", "sale_date")
    ids, _ = broadcast_if_few(lost.select("sale_id"))
    remaining = bronze.read().join(ids, "sale_id", "left_semi")
    fallback = stored(refine.dedup_by_key(refine.valid_rows(refine.normalize_dates(remaining))), "fallback")
    silver.rewrite(
        lost.select("sale_date").unionByName(fallback.select("sale_date")),
        lambda rows: rows.where(~faulty).unionByName(fallback.select(*rows.columns).hint("rebalance", "sale_date")),
        "DELETE",
        {"predicate": f"load_date = '{day}'"},
        in_place=True,
    )
    renew_gold(gold, silver)
