"""Readers and writers: Parquet tables, typed CSV snapshots, landing listings."""
