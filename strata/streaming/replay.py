"""Feeding tables to Structured Streaming: landing folders and stream runs.

A feed is landed as Parquet files in a folder partitioned by its delivery day
(``_day``), the way daily drops arrive. A stream reads that folder with the
file source, records its progress in a checkpoint and hands each micro-batch
to a ``foreachBatch`` sink. Sinks treat the delivery day as the unit of
arrival, computed set-based inside a micro-batch, so a micro-batch holding one
day or many gives the same tables.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from strata.session import CODEC, small_tasks

DAY = "_day"


def land_by_day(df: DataFrame, day: Column, landing: str, first: str | None = None, last: str | None = None) -> None:
    """Append ``df`` to ``landing``, one folder per delivery day, optionally only days in [first, last]."""
    rows = df.withColumn(DAY, day)
    if first is not None:
        rows = rows.where(F.col(DAY) >= F.lit(first).cast("date"))
    if last is not None:
        rows = rows.where(F.col(DAY) <= F.lit(last).cast("date"))
    with small_tasks(df.sparkSession):
        rows.hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(landing, compression=CODEC)


def landed_schema(df: DataFrame) -> StructType:
    return StructType([*df.schema.fields, StructField(DAY, DateType(), True)])


def run_stream(
    spark: SparkSession,
    landing: str,
    schema: StructType,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process everything landed so far, then stop; progress is kept in ``checkpoint``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
