"""Readers and writers: tables, delimited text, JSON, partitioned parquet, catalog."""

from tessera.sources.tables import load, read_csv, read_delimited, read_json

__all__ = ["load", "read_csv", "read_delimited", "read_json"]
