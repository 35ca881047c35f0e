"""Readers for source tables and writers for CSV exports and Parquet tables."""
