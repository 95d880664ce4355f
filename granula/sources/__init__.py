"""Readers and sinks: CSV scans, Parquet tables and the append-only run log."""
