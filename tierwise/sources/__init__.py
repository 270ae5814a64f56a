"""Readers and writers: workbooks, CSV exports, Parquet tables and report folders."""
