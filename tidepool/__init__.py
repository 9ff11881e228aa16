"""tidepool: event-ingest analytics on Spark.

Decodes topic dumps and delimited sensor text into typed tables, lands them in
partitioned Parquet and other sinks, and provides per-key aggregates, top-k,
add/retract changelogs, event-sequence detection in event time, and audit
tables over streaming checkpoints. Every job is a Spark DataFrame plan.
"""

__all__ = ["session"]
