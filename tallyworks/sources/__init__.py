"""Readers for Parquet tables, directories of Excel workbooks and CSV exports of online sheets."""
