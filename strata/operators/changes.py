"""Corrections: the change feed, its latest message per sale, merges and upserts.

A correction message either replaces a sale's business columns (UPSERT) or
removes the sale (DELETE). Replayed copies share a correction_id and act once.
Per sale, the message with the largest changed_at, then the largest
correction_id, decides. All merges are copy-on-write per sale-date partition:
only partitions holding a touched sale (its old date or its new one) are
rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import broadcast_if_few, parse_iso_date
from strata.session import stored
from strata.sources.feed import CORRECTABLE_COLUMNS, DELIVERY_COLUMNS, FEED_COLUMNS
from strata.sources.tables import VersionedTable

MERGE_PREDICATE = "target.sale_id = source.sale_id"


def distinct_messages(corrections: DataFrame) -> DataFrame:
    """One row per correction_id with a sale id; replayed copies collapse."""
    return corrections.where(F.col("sale_id").isNotNull()).dropDuplicates(["correction_id"])


def latest_per_sale(messages: DataFrame) -> DataFrame:
    """The deciding message per sale id: largest changed_at, then correction_id.

    A max-by aggregation, combined map-side, so a sale with many messages does
    not gather them in one task.
    """
    payload = F.struct(*[F.col(c) for c in messages.columns if c != "sale_id"])
    order = F.struct("changed_at", "correction_id")
    latest = messages.groupBy("sale_id").agg(F.max_by(payload, order).alias("m"))
    return latest.select("sale_id", "m.*")


def as_changes(latest: DataFrame) -> DataFrame:
    """Changes in table terms: sale_id, op and the correctable columns, date parsed."""
    return latest.select(
        "sale_id",
        "op",
        parse_iso_date("sale_date").alias("sale_date"),
        *[c for c in CORRECTABLE_COLUMNS if c != "sale_date"],
    )


def source_key_check(corrections: DataFrame) -> DataFrame:
    """Sale ids with two or more distinct messages, which a plain merge rejects."""
    per_time = distinct_messages(corrections).groupBy("sale_id", "changed_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("op") == "UPSERT").alias("u"),
        F.count_if(F.col("op") == "DELETE").alias("d"),
    )
    per_sale = per_time.groupBy("sale_id").agg(
        F.sum("n").alias("message_count"),
        F.sum("u").alias("upsert_count"),
        F.sum("d").alias("delete_count"),
        F.max_by("n", "changed_at").alias("latest_n"),
    )
    return per_sale.where(F.col("message_count") >= 2).select(
        "sale_id",
        F.col("message_count").cast("bigint").alias("message_count"),
        F.col("upsert_count").cast("bigint").alias("upsert_count"),
        F.col("delete_count").cast("bigint").alias("delete_count"),
        (F.col("latest_n") >= 2).alias("latest_tied"),
    )


def apply_changes(target: DataFrame, changes: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Apply changes (sale_id, op, correctable columns) to rows keyed by sale_id.

    Matched UPSERTs take the new business columns and keep delivery columns;
    unmatched UPSERTs are inserted with NULL delivery columns; DELETEs remove.
    Rows that no change names stay where they are if ``ids``, the sale ids of the changes, are
    broadcast; the others are dealt out by sale date.
    """
    ids = changes.select("sale_id") if ids is None else ids
    upserts = changes.where(F.col("op") == "UPSERT").select("sale_id", *CORRECTABLE_COLUMNS)
    untouched = target.join(ids, "sale_id", "left_anti")
    # Only rows that a change names go on to the joins with whole changes.
    named = target.join(ids, "sale_id", "left_semi")
    replaced = named.select("sale_id", *DELIVERY_COLUMNS).join(upserts, "sale_id")
    inserted = upserts.join(named.select("sale_id"), "sale_id", "left_anti")
    inserted = inserted.withColumns({c: F.lit(None).cast(target.schema[c].dataType) for c in DELIVERY_COLUMNS})
    changed = replaced.select(*FEED_COLUMNS).unionByName(inserted.select(*FEED_COLUMNS))
    return untouched.select(*FEED_COLUMNS).unionByName(changed.hint("rebalance", "sale_date"))


def apply_to_unique(target: DataFrame, changes: DataFrame) -> DataFrame:
    """:func:`apply_changes` in one join, for a target that holds every sale id once.

    A target that was just deduplicated by sale id is already dealt out by it and does not shuffle again.
    """
    new = changes.select("sale_id", "op", F.struct(*CORRECTABLE_COLUMNS).alias("new"))
    joined = target.join(new, "sale_id", "full").where("op IS NULL OR op = 'UPSERT'")
    values = [F.when(F.col("op").isNull(), F.col(c)).otherwise(F.col(f"new.{c}")).alias(c) for c in CORRECTABLE_COLUMNS]
    return joined.select("sale_id", *values, *DELIVERY_COLUMNS).select(*FEED_COLUMNS)


def touched_dates(target: DataFrame, changes: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Sale dates a change rewrites: old dates of matched sales, new dates of upserts."""
    old = target.join(changes.select("sale_id") if ids is None else ids, "sale_id", "left_semi").select("sale_date")
    new = changes.where(F.col("op") == "UPSERT").select("sale_date")
    return old.unionByName(new)


def merge_changes(table: VersionedTable, changes: DataFrame, operation: str = "MERGE", at=None, tags: dict | None = None) -> int:
    """Publish ``changes`` into a sale table as one copy-on-write version.

    The changes are stored first, since finding the touched dates and merging each read them.
    """
    changes = stored(changes, "changes")
    ids, few = broadcast_if_few(changes.select("sale_id"))
    current = table.read()
    params = {"predicate": MERGE_PREDICATE}
    return table.rewrite(
        touched_dates(current, changes, ids),
        lambda rows: apply_changes(rows, changes, ids),
        operation,
        params,
        at,
        tags,
        in_place=few,
    )


def state_periods(sales: DataFrame, corrections: DataFrame) -> DataFrame:
    """The successive states of every sale, each with the period in which it held.

    A sale starts with its row in ``sales``, if it has one, whose ``valid_from`` is NULL. Each
    UPSERT then starts a state and each message ends the one before, so periods never overlap;
    after a DELETE the sale has no state until the next UPSERT. Of messages made at the same time
    the one with the largest correction_id counts.
    """
    messages = distinct_messages(corrections)
    payload = F.struct("op", *CORRECTABLE_COLUMNS)
    steps = messages.groupBy("sale_id", F.col("changed_at").alias("valid_from")).agg(F.max_by(payload, "correction_id").alias("m"))
    steps = steps.select("sale_id", "valid_from", "m.*").withColumn("sale_date", parse_iso_date("sale_date"))
    first = sales.select("sale_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit("UPSERT").alias("op"), *CORRECTABLE_COLUMNS)
    order = Window.partitionBy("sale_id").orderBy(F.col("valid_from").asc_nulls_first())
    ended = first.unionByName(steps).withColumn("valid_to", F.lead("valid_from").over(order)).where("op = 'UPSERT'")
    return ended.select("sale_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *CORRECTABLE_COLUMNS)


def require_unique_keys(source: DataFrame, key: str = "sale_id") -> None:
    """Fail when the merge source holds a key twice: a merge must not pick one at random."""
    from strata.sources.tables import TableError

    dup = source.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).limit(1).collect()
    if dup:
        raise TableError(f"merge source holds {key} {dup[0][key]} more than once")


def upsert_rows(table: VersionedTable, rows: DataFrame, at=None, check_keys: bool = True) -> int:
    """Replace whole rows by sale_id (insert the new ones), as one MERGE version.

    Duplicate source keys are an error unless ``check_keys`` is off (the caller
    already deduplicated).
    """
    if check_keys:
        require_unique_keys(rows)
    current = table.read()
    touched = current.join(rows.select("sale_id"), "sale_id", "left_semi").select("sale_date").unionByName(
        rows.select("sale_date")
    )

    def replace(existing: DataFrame) -> DataFrame:
        return existing.join(rows.select("sale_id"), "sale_id", "left_anti").unionByName(rows.select(*existing.columns))

    return table.rewrite(touched, replace, "MERGE", {"predicate": MERGE_PREDICATE}, at)


__all__ = [
    "apply_changes",
    "apply_to_unique",
    "as_changes",
    "distinct_messages",
    "latest_per_sale",
    "merge_changes",
    "source_key_check",
    "state_periods",
    "require_unique_keys",
    "touched_dates",
    "upsert_rows",
]
