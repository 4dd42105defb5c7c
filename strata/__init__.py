"""strata: a Spark-native medallion lakehouse for retail sales.

Raw sale feeds and till CSV drops become bronze, silver and gold tables through
DataFrame jobs: date parsing, quarantine of impossible rows, deduplication by
business key, a declarative data-quality contract that gates publication,
daily sales aggregates, customer erasure, corrections, version history and
time travel over Parquet snapshots, and Structured Streaming forms of the same
flow.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
