"""Data sources for the circulation tables: Parquet snapshots and relational databases."""
