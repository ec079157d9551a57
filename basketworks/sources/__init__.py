"""Readers and writers: Parquet tables, CSV feeds, and the raw export."""
