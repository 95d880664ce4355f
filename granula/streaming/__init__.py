"""Structured Streaming versions of the ingest, genre counts and run-log summaries.

Each job reads Parquet files as they land in a source folder, keeps its state
in a checkpoint folder and writes an idempotent result, so a stop and restart
neither loses nor repeats input.
"""
