"""Readers for Parquet tables, count CSVs, XML and JSON study files, and exported documents."""
