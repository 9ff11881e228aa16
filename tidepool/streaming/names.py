"""Streaming the id-and-name topic into a table target or a bulk store.

Both jobs read the topic as a stream from given starting offsets, drop
redelivered records by a ledger of those taken, decode strictly (an undecodable record
fails the query) and keep a checkpoint, so a stopped job resumes where its last
committed batch ended. Delivery into the target is at least once per attempt
and exactly once per batch id: targets remove an earlier attempt of a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidepool.plans.names import decode_strict
from tidepool.sinks import bulk
from tidepool.sinks.targets import ParquetTarget
from tidepool.sources.topics import RECORD_ID
from tidepool.streaming.ledger import RecordLedger

CHECKPOINT_INTERVAL = "10 seconds"
BULK_FLUSH_INTERVAL = "300 seconds"


def _start(records: DataFrame, write: Callable[[DataFrame, int], None], checkpoint_path: str, trigger: dict) -> StreamingQuery:
    """Hands every record to ``write`` once, decoded, in micro-batches."""
    ledger = RecordLedger(checkpoint_path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = ledger.fresh(batch, batch_id).persist()
        try:
            write(decode_strict(fresh), batch_id)
            ledger.note(fresh, batch_id)
        finally:
            fresh.unpersist()

    return records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path).trigger(**trigger).start()


def start_names_to_target(records: DataFrame, target, checkpoint_path: str, columns: tuple[str, ...] = ("name",),
                          trigger: dict | None = None) -> StreamingQuery:
    """Append the decoded ``columns`` of every record to ``target`` (a
    ``JdbcTarget`` or ``ParquetTarget``), checkpointed every 10 s by default."""
    def write(batch: DataFrame, batch_id: int) -> None:
        target.append(batch.select(*columns), batch_id)

    return _start(records, write, checkpoint_path, trigger or {"processingTime": CHECKPOINT_INTERVAL})


def start_names_bulk_load(records: DataFrame, loader: bulk.Loader, checkpoint_path: str, report_path: str,
                          max_rows: int = bulk.MAX_ROWS, max_bytes: int = bulk.MAX_BYTES,
                          retries: int = bulk.RETRIES, dedupe_delay: str = "1 hour",
                          trigger: dict | None = None) -> StreamingQuery:
    """Load ``(id, name)`` of every record through ``loader`` in chunks within the
    row and byte limits, flushing at least every 300 s by default; each batch's
    load report (label, rows, bytes, attempts) is appended to ``report_path``."""
    report = ParquetTarget(report_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        # chunks are cut in the order of the records, so another attempt cuts the same ones
        ordered = batch.repartition("partition").sortWithinPartitions(*RECORD_ID).select("id", "name")
        report.append(bulk.bulk_load(ordered, batch_id, loader, max_rows, max_bytes, retries), batch_id)

    return _start(records, write, checkpoint_path, trigger or {"processingTime": BULK_FLUSH_INTERVAL})


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))


def names_topic_stream(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    from tidepool.sources.topics import stream_records
    return stream_records(spark, folder, "name_records", [topic])
