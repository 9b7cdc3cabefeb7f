"""Readers and writers: Parquet tables, delimited text lines, zip bundles and text exports."""
