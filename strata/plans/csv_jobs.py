"""Jobs over CSV: folders of daily files, and the till drop files with their rejects, inference and daily run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import utc_timestamp
from strata.plans.medallion import run_daily_flow
from strata.session import new_run_dir
from strata.sources import csv_drops as csv
from strata.sources import csv_files
from strata.sources import feed as src
from strata.sources.tables import VersionedTable

# Load time stamped on every bronze row of a drop ingestion.
DROP_LOAD_TIME = "2025-01-15 06:00:00"

# Sale columns that hold text even where every value looks like a number.
SALE_TEXT = ("sale_date", "store_id", "channel", "customer_id", "product", "promo_code")


def load_csv_folder(spark: SparkSession, folder: str, root: str, loaded_at: datetime) -> VersionedTable:
    """Load a folder of daily sale files into ``root/bronze`` as a new version, stamped with the load time.

    Every record becomes a row, repeated ones too. Number columns get their type from the values;
    text stays as written.
    """
    bronze = VersionedTable(spark, f"{root}/bronze")
    bronze.overwrite(csv_files.stamp_ingestion(csv_files.read_folder(spark, folder, SALE_TEXT), loaded_at))
    return bronze


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv.parsed_lines(src.sale_file_lines(spark, data_dir))


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-file lines whose field count differs from their header's."""
    return csv.malformed_lines(_parsed(spark, data_dir))


def csv_type_conflict_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose numeric columns hold text, per column, with count and first line."""
    return csv.type_conflicts(csv.well_formed(_parsed(spark, data_dir)))


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drop file's column types inferred from header and values."""
    return csv.infer_types(_parsed(spark, data_dir))


def schema_merge_across_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The additive bronze schema merged from the headers of all accepted files."""
    parsed = _parsed(spark, data_dir)
    return csv.merged_schema(parsed, csv.type_conflicts(csv.well_formed(parsed)))


def ingest_drops(spark: SparkSession, data_dir: str, root: str) -> dict[str, VersionedTable]:
    """Parse the drops into bronze and write bronze, malformed lines and rejected files as tables."""
    parsed = _parsed(spark, data_dir)
    good = csv.well_formed(parsed)
    conflicts = csv.type_conflicts(good)
    tables = {name: VersionedTable(spark, f"{root}/{name}", new=True) for name in ("bronze", "malformed_lines", "rejected_files")}
    tables["malformed_lines"].overwrite(csv.malformed_lines(parsed))
    tables["rejected_files"].overwrite(conflicts)
    rejected = tables["rejected_files"].read()
    tables["bronze"].overwrite(csv.bronze_rows(good, rejected, utc_timestamp(DROP_LOAD_TIME)))
    return tables


def bronze_ingest_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows parsed from the drops, with malformed lines and rejected files set aside."""
    return ingest_drops(spark, data_dir, new_run_dir(spark, "drops"))["bronze"].read()


def medallion_run_from_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily flow run from the drops, with counts of malformed lines and rejected files."""
    from strata.operators import quality
    from strata.plans.sales_jobs import CONTRACT_SUITE

    root = new_run_dir(spark, "drops-daily")
    side = ingest_drops(spark, data_dir, f"{root}/ingest")
    rules = quality.load_rules(src.quality_rules(spark, data_dir), suite=CONTRACT_SUITE)
    extra = side["malformed_lines"].read().select(F.lit("malformed_lines").alias("layer")).unionByName(
        side["rejected_files"].read().select("file_name").distinct().select(F.lit("rejected_files").alias("layer"))
    )
    extra_counts = (
        spark.createDataFrame([("malformed_lines",), ("rejected_files",)], "layer STRING")
        .join(extra.groupBy("layer").agg(F.count(F.lit(1)).alias("n")), "layer", "left")
        .select("layer", F.coalesce("n", F.lit(0)).cast("bigint").alias("row_count"))
    )
    bronze = side["bronze"].read()
    return run_daily_flow(spark, bronze, rules, src.erasure_requests(spark, data_dir), root, extra_layers=extra_counts)
