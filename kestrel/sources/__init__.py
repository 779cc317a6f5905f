"""Readers and writers: parquet tables, CSV, workbooks and validated ingestion."""
