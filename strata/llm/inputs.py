"""Reading the corpus tables and storing intermediate results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_run_dir

#: Columns of the documents table, in table order.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that is read more than once to the shared work folder and read it back.

    The written files cut the lineage: a lost executor costs a reread, not a recomputation.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_row_key(docs: DataFrame, name: str) -> DataFrame:
    """Add a 64-bit key that only rows with the same doc_id and text share.

    It is the doc_id itself, so that keys keep the order of ids; but rows without one, and all but one
    of the texts that share an id, have a hash.
    """
    text_hash = F.xxhash64("text")
    hashes = docs.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id")).agg(F.min(text_hash).alias("_first"), F.max(text_hash).alias("_last"))
    shared = stored(hashes.filter("_first < _last").drop("_last"), "shared-ids")
    own = F.col("_first").isNull() | (F.col("_first") == text_hash)
    key = F.when(F.col("doc_id").isNull(), text_hash).when(own, F.col("doc_id")).otherwise(F.xxhash64("doc_id", "text"))
    return docs.join(shared, F.col("doc_id") == F.col("_id"), "left").select(*docs.columns, key.alias(name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in `folder`, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
