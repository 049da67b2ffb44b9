"""Readers and decoders: Parquet tables, message logs, CSV files and lookups."""
