"""Topic records as a streaming source delivers them.

A record has the columns of Spark's Kafka source: ``key`` and ``value``
(binary), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``. Delivery is at least once, so (topic, partition, offset)
names a record and repeated deliveries are identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.tables import table_path

RECORD_ID = ["topic", "partition", "offset"]
RECORD_SCHEMA = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                 "timestamp TIMESTAMP, timestampType INT")
ARRIVAL_ORDER = ["timestamp", "partition", "offset"]


RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (topic, partition, offset); redeliveries collapse.

    A redelivery is an identical row, so ``distinct`` over the record id plus
    the columns a job needs is exact. Every column is a grouping key, so Spark
    runs a hash aggregate with map-side partial deduplication (``dropDuplicates``
    would keep ``first`` of the binary payload, which forces a sort-based
    aggregate). No key is hot: offsets are unique within a topic partition.
    """
    keep = list(dict.fromkeys([*RECORD_ID, *(columns or [c for c in records.columns if c not in RECORD_ID])]))
    return records.select(*keep).distinct()


def read_records(spark: SparkSession, folder: str, name: str, topics: list[str] | None = None,
                 columns: list[str] | None = None) -> DataFrame:
    """Batch read of a topic dump, deduplicated, optionally restricted to topics
    (the filter is pushed into the Parquet scan) and to the columns a job needs
    (besides the record id)."""
    df = spark.read.parquet(table_path(folder, name))
    if topics is not None:
        df = df.where(F.col("topic").isin(topics))
    return distinct_records(df, columns)


def stream_records(spark: SparkSession, folder: str, name: str, topics: list[str] | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a topic dump stored as Parquet with Kafka's columns, in one file or a folder of files.

    With a live broker use ``spark.readStream.format("kafka")`` instead; the
    downstream decoding is the same because the columns are the same.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # a stream takes a single file only by a pattern, here one that matches just the table
    df = reader.parquet(f"{table_path(folder, name)[:-1]}[t]")
    if topics is not None:
        df = df.where(F.col("topic").isin(topics))
    return df


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest",
                 extra_options: dict[str, str] | None = None) -> DataFrame:
    """Live topic source. New partitions are picked up at every micro-batch."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
