"""Idempotent Parquet and JSON sinks: retrying a job does not write duplicate rows."""
