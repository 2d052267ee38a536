"""Readers for Parquet tables, CSV extracts, ZIP archives and the publisher's catalog."""
