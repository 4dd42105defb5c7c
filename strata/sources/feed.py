"""Reading the source tables of the sales domain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the daily sale feed, in table order.
FEED_COLUMNS = [
    "sale_id", "sale_date", "store_id", "channel", "customer_id", "product",
    "units", "unit_price", "total_price", "promo_code", "source_file", "batch_id", "ingested_at",
]
# The nine business columns of a sale, sale_id to total_price.
BUSINESS_COLUMNS = FEED_COLUMNS[:9]
# Columns a correction replaces; the rest of a sale row is delivery metadata.
CORRECTABLE_COLUMNS = FEED_COLUMNS[1:9]
DELIVERY_COLUMNS = FEED_COLUMNS[9:]

CORRECTION_COLUMNS = ["correction_id", "sale_id", "op", "changed_at", *CORRECTABLE_COLUMNS, "reason"]
REQUEST_COLUMNS = ["request_id", "customer_id", "requested_at", "source", "note"]
RULE_COLUMNS = ["rule_id", "suite", "kind", "column_name", "min_value", "max_value", "value_set"]
LINE_COLUMNS = ["file_name", "line_no", "line"]


def read_source(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one source table; selecting columns lets the scan prune the rest."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "sale_records", FEED_COLUMNS)


def sale_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "sale_corrections", CORRECTION_COLUMNS)


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "erasure_requests", REQUEST_COLUMNS)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "quality_rules", RULE_COLUMNS)


def sale_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "sale_file_lines", LINE_COLUMNS)
