"""Structured Streaming jobs over landing folders of parquet files."""
