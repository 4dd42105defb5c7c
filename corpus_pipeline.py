"""Preparing the documents table for training: five stages, each on what the one before kept.

`run` applies STAGES in order and stores each result as Parquet before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, near_duplicates, quality, secret_scan, trie_bpe
from strata.llm.inputs import DOCUMENT_COLUMNS, read_table, stored, tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def unseen_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def redacted_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secret_scan.redact(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text: the documents' columns but text, then ids and n_tokens."""
    keep = [c for c in DOCUMENT_COLUMNS if c != "text"]
    coded = trie_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep)
    text = F.coalesce("decoded", F.lit(""))
    return coded.select(*keep, "ids", "n_tokens", F.sha2(text, 256).alias("text_sha256"))


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", unseen_documents),
    ("secret scan", redacted_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
