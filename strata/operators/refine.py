"""Bronze to silver: date parsing, routing of rows and deduplication by sale id.

Validity and quarantine follow three-valued logic: a NULL measure satisfies
neither test, so such rows reach neither silver table ("undecided"). NaN counts
as greater than every number, in comparisons and in sort order alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import first_by_order, first_of_repeated, parse_iso_date, utc_date
from strata.sources.feed import FEED_COLUMNS


def normalize_dates(df: DataFrame, column: str = "sale_date") -> DataFrame:
    """Replace a text date column by its strict ``yyyy-MM-dd`` parse."""
    return df.withColumn(column, parse_iso_date(column))


def is_valid() -> Column:
    """sale_id present and both measures positive; NULL when a measure is NULL."""
    return F.col("sale_id").isNotNull() & (F.col("units") > 0) & (F.col("total_price") > 0)


def is_impossible() -> Column:
    """sale_id missing or a measure not positive; NULL measures alone do not count."""
    return F.col("sale_id").isNull() | (F.col("units") <= 0) | (F.col("total_price") <= 0)


def is_undecided() -> Column:
    """Rows that neither test accepts: a NULL measure and no other fault."""
    return (
        F.col("sale_id").isNotNull()
        & (F.col("units").isNull() | F.col("total_price").isNull())
        & ~F.coalesce(F.col("units") <= 0, F.lit(False))
        & ~F.coalesce(F.col("total_price") <= 0, F.lit(False))
    )


def valid_rows(df: DataFrame) -> DataFrame:
    """Rows passing the silver validity test; every copy kept."""
    return df.where(is_valid())


def quarantine_rows(df: DataFrame) -> DataFrame:
    """Rows with an impossible value; every copy kept, no reason column."""
    return df.where(is_impossible())


def undecided_rows(df: DataFrame) -> DataFrame:
    return df.where(is_undecided())


def tie_break_order(columns: list[str], key: str = "sale_id") -> list[Column]:
    """Ascending order of every non-key column, NULLs last (NaN sorts after numbers)."""
    return [F.col(c).asc_nulls_last() for c in columns if c != key]


def dedup_by_key(df: DataFrame, key: str = "sale_id", order: list[Column] | None = None) -> DataFrame:
    """One row per key: the first in the given order (default: all other columns)."""
    return first_by_order(df, [key], order or tie_break_order(df.columns, key))


def later_delivery_order() -> list[Column]:
    """Latest ingested_at first, then the first in ascending order of the other columns."""
    return [F.col("ingested_at").desc(), *tie_break_order(FEED_COLUMNS)]


def refine_clean(feed: DataFrame) -> DataFrame:
    """Silver clean: parsed dates, valid rows only, one row per sale id.

    The feed should be a stored table: it is read once to find the repeated ids and again for the rows.
    """
    valid = valid_rows(normalize_dates(feed))
    return first_of_repeated(valid, ["sale_id"], tie_break_order(valid.columns))


def choices_by_load(feed: DataFrame) -> DataFrame:
    """Every row that was ever the one of its sale in silver clean, as loads added up.

    A row is chosen on its ``load_date`` if it comes before all rows of the sale loaded until then;
    it is replaced when the next chosen row of the sale arrives.
    """
    valid = valid_rows(normalize_dates(feed)).withColumn("load_date", utc_date("ingested_at"))
    order = tie_break_order(FEED_COLUMNS)
    # At most one row for each load day of a sale goes on, however many copies it has.
    daily = first_by_order(valid, ["sale_id", "load_date"], order)
    ranked = daily.withColumn("_place", F.row_number().over(Window.partitionBy("sale_id").orderBy(*order)))
    best = F.min("_place").over(Window.partitionBy("sale_id").orderBy("load_date"))
    return ranked.withColumn("_best", best).where("_place = _best").drop("_place", "_best")


def refine_quarantine(feed: DataFrame) -> DataFrame:
    return quarantine_rows(normalize_dates(feed))


def dropped_duplicates(valid: DataFrame, clean: DataFrame) -> DataFrame:
    """Valid rows that deduplication drops: valid minus clean as multisets."""
    return valid.exceptAll(clean.select(*valid.columns))


def duplicate_sale_id_report(feed: DataFrame) -> DataFrame:
    """Profile of every sale id that occurs in two or more feed rows.

    Versions count distinct business payloads. NULL equals NULL and NaN equals
    NaN there, which grouping gives: a first aggregation groups by id and
    payload, a second rolls up per id, both with map-side partial aggregation.
    """
    business = ["store_id", "channel", "customer_id", "product", "units", "unit_price", "total_price", "sale_date"]
    per_version = (
        feed.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id", *business)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.coalesce(is_valid(), F.lit(False))).alias("v"))
    )
    return (
        per_version.groupBy("sale_id")
        .agg(
            F.sum("n").alias("row_count"),
            F.count(F.lit(1)).alias("versions"),
            F.sum("v").alias("valid_count"),
        )
        .where(F.col("row_count") >= 2)
        .select(
            "sale_id",
            F.col("row_count").cast("bigint").alias("row_count"),
            F.col("versions").cast("bigint").alias("versions"),
            F.col("valid_count").cast("bigint").alias("valid_count"),
            (F.col("versions") > 1).alias("conflicting"),
        )
    )


def quarantine_reason_breakdown(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows counted per combination of the three fault flags."""
    flags = quarantine.select(
        F.col("sale_id").isNull().alias("null_sale_id"),
        F.coalesce(F.col("units") <= 0, F.lit(False)).alias("units_not_positive"),
        F.coalesce(F.col("total_price") <= 0, F.lit(False)).alias("total_not_positive"),
    )
    return flags.groupBy("null_sale_id", "units_not_positive", "total_not_positive").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def row_accounting(feed: DataFrame, clean: DataFrame) -> DataFrame:
    """One row accounting for every feed row: quarantine, undecided, valid, clean, dropped.

    The routing counts come from one pass over the feed; the clean count from
    the deduplicated table.
    """
    parsed = normalize_dates(feed)
    routed = parsed.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.coalesce(is_impossible(), F.lit(False))).alias("quarantined_rows"),
        F.count_if(is_undecided()).alias("undecided_rows"),
        F.count_if(F.coalesce(is_valid(), F.lit(False))).alias("valid_rows"),
    )
    kept = clean.agg(F.count(F.lit(1)).alias("clean_rows"))
    names = ["input_rows", "quarantined_rows", "undecided_rows", "valid_rows", "clean_rows"]
    zero = F.lit(0).cast("bigint")
    stacked = routed.select(*[F.col(n) if n in routed.columns else zero.alias(n) for n in names]).unionByName(
        kept.select(*[F.col(n) if n in kept.columns else zero.alias(n) for n in names])
    )
    totals = stacked.agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
    return totals.select(
        *names,
        (F.col("valid_rows") - F.col("clean_rows")).alias("dropped_duplicates"),
        (
            (F.col("input_rows") == F.col("quarantined_rows") + F.col("undecided_rows") + F.col("valid_rows"))
            & (F.col("valid_rows") >= F.col("clean_rows"))
        ).alias("balanced"),
    )


def late_arrival_profile(feed: DataFrame) -> DataFrame:
    """Rows per sale date and load-lag bucket (days from sale to UTC load date)."""
    lag = F.date_diff(utc_date("ingested_at"), F.col("sale_date"))
    bucket = (
        F.when(lag < 0, "early")
        .when(lag <= 1, "on_time")
        .when(lag <= 7, "late")
        .when(lag <= 30, "very_late")
        .otherwise("stale")
    )
    return (
        normalize_dates(feed)
        .where(F.col("sale_date").isNotNull())
        .select("sale_date", bucket.alias("lag_bucket"))
        .groupBy("sale_date", "lag_bucket")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
