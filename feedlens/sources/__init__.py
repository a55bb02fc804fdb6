"""Readers and writers: declared schemas for the logs, Parquet/CSV sources, and idempotent sinks."""
