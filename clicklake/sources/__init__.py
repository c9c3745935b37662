"""Scans and sinks: input tables, the raw and Parquet lake, and the snapshot warehouse."""
