"""Inputs: named Parquet tables, landed files and headers, JSON records."""
