"""Customer erasure: request keys, subjects, deletes and pseudonymisation.

Requests are typed by people, so a customer key is the id with surrounding
blanks removed and letters upper-cased, for requests and sale rows alike. Rows
with a NULL customer id never match. A delete changes the current version only:
earlier versions keep the rows until :func:`purge_requested` expires them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import customer_key
from strata.sources.tables import VersionedTable

ERASURE_PREDICATE = "upper(trim(customer_id)) IN (requested customer keys)"


def request_keys(requests: DataFrame) -> DataFrame:
    """Distinct customer keys named by erasure requests (column ``customer_key``)."""
    return requests.select(customer_key("customer_id").alias("customer_key")).where(
        F.col("customer_key").isNotNull()
    ).distinct()


def erasure_subjects(requests: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per requested customer: first request time, request count and
    whether any feed row carries the key. The feed is semi-joined with the
    (small) subject list before deduplication, so only matching keys shuffle."""
    subjects = requests.groupBy(customer_key("customer_id").alias("customer_key")).agg(
        F.min("requested_at").alias("first_requested_at"),
        F.count(F.lit(1)).alias("request_count"),
    )
    known = (
        feed.select(customer_key("customer_id").alias("customer_key"))
        .join(subjects.select("customer_key"), "customer_key", "left_semi")
        .distinct()
        .withColumn("found", F.lit(True))
    )
    return subjects.join(known, "customer_key", "left").select(
        "customer_key",
        "first_requested_at",
        F.col("request_count").cast("bigint").alias("request_count"),
        F.coalesce("found", F.lit(False)).alias("found"),
    )


def erase_requested(table: VersionedTable, requests: DataFrame, at=None, tags: dict | None = None) -> int:
    """Delete every row of requested customers from a table, as a DELETE version."""
    return table.delete_matching(customer_key("customer_id"), request_keys(requests), ERASURE_PREDICATE, at, tags)


def pseudonymize_requested(table: VersionedTable, requests: DataFrame, at=None) -> int:
    """Blank the customer id of requested customers' rows, keeping the sales."""
    return table.update_matching(
        customer_key("customer_id"),
        request_keys(requests),
        {"customer_id": F.lit(None).cast("string")},
        ERASURE_PREDICATE,
        at,
    )


def key_counts(rows: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Rows per requested key in one layer (only keys that occur)."""
    return (
        rows.select(customer_key("customer_id").alias("customer_key"))
        .join(keys, "customer_key", "left_semi")
        .groupBy("customer_key")
        .agg(F.count(F.lit(1)).alias(name))
    )


def erasure_audit(requests: DataFrame, layers: dict[str, DataFrame]) -> DataFrame:
    """Per request, the rows each layer holds for its customer key."""
    keyed = requests.select("request_id", customer_key("customer_id").alias("customer_key"))
    keys = keyed.select("customer_key").distinct()
    out = keyed
    for name, rows in layers.items():
        out = out.join(key_counts(rows, keys, name), "customer_key", "left")
    return out.select(
        "request_id",
        "customer_key",
        *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in layers],
    )


def retained_rows(table: VersionedTable, requests: DataFrame) -> DataFrame:
    """Versions before the current one that still hold rows of requested customers, with rows and customers held."""
    older = table.versions()[:-1]
    listed = table.spark.createDataFrame([(v.version, v.timestamp, v.operation) for v in older], "version BIGINT, timestamp TIMESTAMP, operation STRING")
    keyed = [table.read(v.version).select(F.lit(v.version).cast("bigint").alias("version"), customer_key("customer_id").alias("customer_key")) for v in older]
    if not keyed:
        return listed.select("*", F.lit(0).cast("bigint").alias("held_rows"), F.lit(0).cast("bigint").alias("held_customers"))
    held = reduce(DataFrame.unionByName, keyed).join(request_keys(requests), "customer_key", "left_semi")
    per_customer = held.groupBy("version", "customer_key").agg(F.count(F.lit(1)).alias("n"))
    counts = per_customer.groupBy("version").agg(F.sum("n").alias("held_rows"), F.count(F.lit(1)).alias("held_customers"))
    return listed.join(counts, "version").select("version", "timestamp", "operation", "held_rows", "held_customers")


def purge_requested(table: VersionedTable, requests: DataFrame) -> list[tuple]:
    """Expire every older version that holds rows of requested customers, after they were erased from the current one.

    Returns (version, operation, matched rows before the purge, readable afterwards) for each
    version; versions without such rows stay as they are. A current version that still holds
    some is an error: erase first.
    """
    versions = [v for v in table.versions() if table.is_readable(v.version)]
    keyed = [table.read(v.version).select(F.lit(v.version).alias("version"), customer_key("customer_id").alias("customer_key")) for v in versions]
    held = reduce(DataFrame.unionByName, keyed).join(request_keys(requests), "customer_key", "left_semi")
    # One count for each version.
    matched = dict(held.groupBy("version").count().collect())
    table.expire(list(matched))
    return [(v.version, v.operation, matched.get(v.version, 0), table.is_readable(v.version)) for v in table.versions()]


def layer_losses(before_after: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """rows_before, rows_removed and rows_after per layer, as one lazy aggregation."""
    parts = []
    for layer, (before, after) in before_after.items():
        parts.append(before.select(F.lit(layer).alias("layer"), F.lit(1).alias("b"), F.lit(0).alias("a")))
        parts.append(after.select(F.lit(layer).alias("layer"), F.lit(0).alias("b"), F.lit(1).alias("a")))
    counted = reduce(DataFrame.unionByName, parts).groupBy("layer").agg(
        F.sum("b").cast("bigint").alias("rows_before"), F.sum("a").cast("bigint").alias("rows_after")
    )
    return counted.select(
        "layer", "rows_before", (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"), "rows_after"
    )
