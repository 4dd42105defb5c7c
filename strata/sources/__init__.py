"""Inputs and storage: source tables, versioned Parquet tables and CSV drops."""
