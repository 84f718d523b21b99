"""Readers and writers for raw tables, Parquet and CSV directories, and relational databases."""
