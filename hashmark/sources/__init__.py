"""Readers and writers for input tables, Parquet and CSV outputs, and tables that support appends and upserts."""
