"""Landing a topic into Parquet partitioned by day and hour.

Each micro-batch is written with dynamic partition overwrite into
``dt=<day>/hour=<hh>/batch=<id>/``. A replayed batch (after a failure between
the write and the checkpoint commit) overwrites exactly its own folders, so the
table never holds a batch twice, and no rows are lost because the checkpoint
commits only after the write. After the write, every (dt, hour) folder the
batch touched gets a ``_SUCCESS`` marker: the partition holds committed data.
Markers are empty files, so writing one again is harmless.

Redeliveries of a record, identical rows with the same (topic, partition,
offset), are dropped by a ledger of the records taken so far, in the checkpoint
folder. No record is dropped for being late.

A 5 s event-time watermark on ``log_ts`` would be declarative only: nothing
downstream is stateful on event time, so rows behind it are still written.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.sinks.files import MARKER, partition_dir, touch_many
from tidepool.sources.topics import RECORD_ID
from tidepool.streaming.ledger import RecordLedger

PARTITION_COLS = ["dt", "hour"]
BATCH_COL = "batch"
OUTPUT_COLS = ["id", "name", "description", *RECORD_ID, "dt", "hour"]
ORDER_TIEBREAK = ["partition", "offset"]


def batch_label(batch_id: int | str) -> str:
    """Folder value of a batch; never numeric, so the column always reads back as text."""
    return f"b{batch_id}" if isinstance(batch_id, int) or str(batch_id).isdigit() else str(batch_id)


def write_hourly(df: DataFrame, table_path: str, batch_id: int | str) -> None:
    """Write one batch of landed rows, replacing any earlier attempt of the same batch.

    The write is a dynamic partition overwrite of (dt, hour, batch): Spark replaces
    exactly the folders of this batch id, so an earlier attempt of the batch
    disappears and nothing else is touched. Rows are range-partitioned on (dt, hour) and then the record position, so each
    write task covers a contiguous run of hours: the table gets about one file per
    hour, and an hour holding most of the batch is still split over several tasks.
    """
    order = [c for c in (*PARTITION_COLS, *ORDER_TIEBREAK) if c in df.columns]
    label = batch_label(batch_id)
    (df.repartitionByRange(*order).select(*OUTPUT_COLS).withColumn(BATCH_COL, F.lit(label))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLS, BATCH_COL).parquet(table_path))


def mark_partitions(spark: SparkSession, df: DataFrame, table_path: str) -> int:
    """Write ``_SUCCESS`` into every (dt, hour) folder present in ``df``.

    The distinct partition list is one row per hour touched by the batch."""
    parts = df.select(*PARTITION_COLS).distinct().collect()
    touch_many(spark, [partition_dir(table_path, PARTITION_COLS, [row["dt"], row["hour"]]) + "/" + MARKER
                       for row in parts])
    return len(parts)


QUARANTINE_COLS = ["topic", "partition", "offset", "reason", "raw"]


def start_hourly_landing(spark: SparkSession, records: DataFrame, decode: Callable[[DataFrame], DataFrame],
                         table_path: str, checkpoint_path: str,
                         trigger: dict | None = None, quarantine=None, mark: bool = True) -> StreamingQuery:
    """Start the landing stream. ``records`` is a streaming DataFrame with the
    topic columns; ``decode`` adds ``raw``, ``is_object`` and the output columns.

    With ``quarantine`` (a table target such as ``ParquetTarget``), records that
    lenient decoding drops go there in the same micro-batch, with the reason
    (``null_value`` or ``not_an_object``) and the raw text, so every distinct
    record ends up in exactly one of the two tables. Without ``mark``, no partition gets
    its marker here; the caller sets it once the hour is complete."""
    ledger = RecordLedger(checkpoint_path)
    reason = F.when(F.col("raw").isNull(), F.lit("null_value")).otherwise(F.lit("not_an_object"))

    def write_batch(records: DataFrame, batch_id: int) -> None:
        fresh = ledger.fresh(records, batch_id)
        batch = decode(fresh).select(*OUTPUT_COLS, "raw", "is_object", F.when(~F.col("is_object"), reason).alias("reason")).persist()
        try:
            kept = batch.where(F.col("is_object"))
            write_hourly(kept, table_path, batch_id)
            if mark:
                mark_partitions(spark, kept, table_path)
            if quarantine is not None:
                quarantine.append(batch.where(~F.col("is_object")).select(*QUARANTINE_COLS), batch_id)
            ledger.note(batch, batch_id)
        finally:
            batch.unpersist()

    writer = records.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(**(trigger or {"processingTime": "10 seconds"}))
    return writer.start()


def raise_if_failed(query: StreamingQuery) -> None:
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


def backfill_hourly(spark: SparkSession, rows: DataFrame, table_path: str, start: tuple[str, str],
                    end: tuple[str, str], run_id: str = "backfill") -> DataFrame:
    """Rebuild the (dt, hour) partitions from ``start`` to ``end`` inclusive from
    freshly decoded ``rows``; partitions outside the range are not touched.

    The table is declared over its folder for the duration of the job, and each
    fully covered day is rewritten with ``INSERT OVERWRITE ... PARTITION (dt='d',
    hour, batch)`` (hour by hour at partial days at the range's ends). With static
    overwrite, Spark replaces every batch folder of those hours with the rebuilt
    rows; then the hours get their markers again. Running it twice gives the
    same table."""
    import datetime as dt_
    import uuid

    key = F.concat_ws(" ", F.col("dt"), F.col("hour"))
    lo, hi = f"{start[0]} {start[1]}", f"{end[0]} {end[1]}"
    in_range = (rows.where(F.col("dt").isNotNull() & (key >= F.lit(lo)) & (key <= F.lit(hi)))
                .select(*OUTPUT_COLS).withColumn(BATCH_COL, F.lit(batch_label(run_id))))
    in_range = in_range.persist()
    table = f"tidepool_hourly_{uuid.uuid4().hex[:12]}"
    view = f"{table}_rows"
    columns = "id, name, description, topic, `partition`, `offset`"
    spark.sql(f"CREATE TABLE {table} (id INT, name STRING, description STRING, topic STRING, `partition` INT, `offset` BIGINT, dt STRING, hour STRING, "
              f"{BATCH_COL} STRING) USING parquet OPTIONS ('partitionOverwriteMode' 'static') "
              f"PARTITIONED BY (dt, hour, {BATCH_COL}) LOCATION '{table_path}'")
    try:
        in_range.createOrReplaceTempView(view)
        day = dt_.date.fromisoformat(start[0])
        last = dt_.date.fromisoformat(end[0])
        while day <= last:
            d = day.isoformat()
            first_h = start[1] if d == start[0] else "00"
            last_h = end[1] if d == end[0] else "23"
            if (first_h, last_h) == ("00", "23"):
                spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (dt = '{d}', hour, {BATCH_COL}) "
                          f"SELECT {columns}, hour, {BATCH_COL} FROM {view} WHERE dt = '{d}'")
            else:
                for h in range(int(first_h), int(last_h) + 1):
                    hh = f"{h:02d}"
                    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (dt = '{d}', hour = '{hh}', {BATCH_COL}) "
                              f"SELECT {columns}, {BATCH_COL} FROM {view} "
                              f"WHERE dt = '{d}' AND hour = '{hh}'")
            day += dt_.timedelta(days=1)
        mark_partitions(spark, in_range, table_path)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.dropTempView(view)
        in_range.unpersist()
    return in_range


def _existing_partitions(spark: SparkSession, table_path: str) -> list[tuple[str, str]]:
    """(dt, hour) folders of the table, from a directory listing (no data read)."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    if not fs.exists(root):
        return out
    for d in fs.listStatus(root):
        name = d.getPath().getName()
        if not d.isDirectory() or not name.startswith("dt="):
            continue
        for h in fs.listStatus(d.getPath()):
            hname = h.getPath().getName()
            if h.isDirectory() and hname.startswith("hour="):
                out.append((name[3:], hname[5:]))
    return out
