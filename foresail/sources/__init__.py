"""Readers and writers: Parquet tables, CSV exports, request files and stored objects."""
