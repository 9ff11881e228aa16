"""Buffered bulk loads into an analytical store.

Each micro-batch is cut into chunks on the executors (``mapInArrow``): a chunk
holds at most ``max_rows`` rows and ``max_bytes`` bytes of Arrow data. Every
chunk is handed to a loader with a stable label (batch, partition, sequence),
retried up to ``retries`` times, and reported as one row (label, rows, bytes,
attempts). A loader must make a label's load all-or-nothing and repeatable;
stores with labelled stream loads do this natively. The trigger interval bounds
the time between flushes.
"""

from __future__ import annotations

import time
import uuid
from typing import Callable, Iterator

import pyarrow as pa

from pyspark.sql import DataFrame

REPORT_SCHEMA = "label STRING, rows BIGINT, bytes BIGINT, attempts INT"
_REPORT_ARROW = pa.schema([("label", pa.string()), ("rows", pa.int64()), ("bytes", pa.int64()),
                           ("attempts", pa.int32())])

MAX_ROWS = 1_000_000
MAX_BYTES = 300_000_000
RETRIES = 3

Loader = Callable[[pa.Table, str], None]


def cut_chunks(batches: Iterator[pa.RecordBatch], max_rows: int, max_bytes: int) -> Iterator[pa.Table]:
    """Group record batches into tables within both limits (a single row larger
    than ``max_bytes`` still forms its own chunk)."""
    pending: list[pa.RecordBatch] = []
    rows = size = 0
    for rb in batches:
        start = 0
        while start < rb.num_rows:
            piece = rb.slice(start, min(rb.num_rows - start, max_rows - rows))
            # shrink the piece until it fits the byte budget
            while piece.num_rows > 1 and size + piece.nbytes > max_bytes:
                piece = piece.slice(0, max(1, piece.num_rows // 2))
            if pending and (rows + piece.num_rows > max_rows or size + piece.nbytes > max_bytes):
                yield pa.Table.from_batches(pending)
                pending, rows, size = [], 0, 0
                continue
            pending.append(piece)
            rows += piece.num_rows
            size += piece.nbytes
            start += piece.num_rows
            if rows >= max_rows or size >= max_bytes:
                yield pa.Table.from_batches(pending)
                pending, rows, size = [], 0, 0
    if pending:
        yield pa.Table.from_batches(pending)


def load_with_retries(loader: Loader, table: pa.Table, label: str, retries: int, backoff_s: float = 1.0) -> int:
    """Run the loader, retrying a failed load up to ``retries`` times; returns attempts."""
    attempt = 0
    while True:
        attempt += 1
        try:
            loader(table, label)
            return attempt
        except Exception:
            if attempt > retries:
                raise
            time.sleep(backoff_s * attempt)


def bulk_load(df: DataFrame, batch_id: int, loader: Loader, max_rows: int = MAX_ROWS, max_bytes: int = MAX_BYTES,
              retries: int = RETRIES) -> DataFrame:
    """Load ``df`` in chunks from the executors; returns the load report."""
    from tidepool.session import ship_package
    ship_package(df.sparkSession)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        for seq, table in enumerate(cut_chunks(batches, max_rows, max_bytes)):
            label = f"b{batch_id}-p{part}-c{seq}"
            attempts = load_with_retries(loader, table, label, retries)
            yield pa.RecordBatch.from_pydict({"label": [label], "rows": [table.num_rows],
                                              "bytes": [table.nbytes], "attempts": [attempts]},
                                             schema=_REPORT_ARROW)
    return df.mapInArrow(run, REPORT_SCHEMA)


class ParquetFolderLoader:
    """A loader for a file-based store: each chunk becomes ``<folder>/<label>.parquet``,
    written to a temporary name and renamed, so a chunk is there whole or not at
    all. A label that is already there was loaded whole before (a replayed batch
    cuts the same chunks), so loading it again does nothing. ``folder`` may be a
    local path or a URI that Arrow's file systems understand (HDFS, S3, ...)."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def __call__(self, table: pa.Table, label: str) -> None:
        import pyarrow.parquet as pq
        from pyarrow import fs as pafs
        if "://" in self.folder and not self.folder.startswith("file:"):
            filesystem, base = pafs.FileSystem.from_uri(self.folder)
        else:
            filesystem, base = pafs.LocalFileSystem(), self.folder.replace("file://", "").replace("file:", "")
        filesystem.create_dir(base, recursive=True)
        final = f"{base}/{label}.parquet"
        if filesystem.get_file_info(final).type != pafs.FileType.NotFound:
            return
        tmp = f"{base}/.{label}.{uuid.uuid4().hex}.tmp"
        pq.write_table(table, tmp, filesystem=filesystem)
        filesystem.move(tmp, final)
