"""Ingest landed CSV files into clean tables: manifests, profiling and null normalisation."""
