"""Parquet table sinks with overwrite, append and upsert support."""
