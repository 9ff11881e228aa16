"""Structured Streaming jobs: hourly Parquet landing, sinks with replay-safe
writes, and stateful changelog and pattern operators."""
