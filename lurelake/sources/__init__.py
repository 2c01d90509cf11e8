"""Readers for raw sensor logs and the stored Parquet tables."""
