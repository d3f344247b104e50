"""Readers and writers for text files, Parquet tables, round snapshots and incremental batch tables."""
