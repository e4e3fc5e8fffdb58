"""Data sources and sinks: Parquet tables, JSON Lines files, published editions and scratch storage."""
