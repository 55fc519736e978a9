"""Readers and writers: Parquet tables, chunk-file lines, CSV and stored HTML pages."""
