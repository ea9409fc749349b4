"""Readers and writers for archive files, Parquet tables and the serving database."""
