"""Streaming checkpoints as tables.

A checkpoint folder holds ``metadata`` (the query id), ``offsets/<batch>``
(planned batches), ``commits/<batch>`` (finished batches) and, for stateful
queries, ``state/<operator>/_metadata/metadata``. An offsets file is a version
line, a JSON line of batch metadata (``batchWatermarkMs``,
``batchTimestampMs``, ``conf``) and one JSON line per source in source order:
a topic source as ``{"topic": {"partition": next_offset}}`` (the next offset to
read), a file source as ``{"logOffset": n}``. A batch counts as done only when
its commit file exists.

The input is a table of checkpoint files ``(checkpoint, path, content,
modified)``; ``files_table`` builds one from checkpoint folders on any file
system Spark can read, so many checkpoints are audited in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OFFSETS_PATH = r"^offsets/[0-9]+$"
COMMITS_PATH = r"^commits/[0-9]+$"
STATE_METADATA_PATH = r"^state/[0-9]+/_metadata/metadata$"
FILE_SOURCE_KEY = "logOffset"


def files_table(spark: SparkSession, checkpoint_glob: str) -> DataFrame:
    """``(checkpoint, path, content, modified)`` for every file under checkpoint
    folders matching ``checkpoint_glob`` (for example ``/checkpoints/*/*``)."""
    raw = (spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
           .load(checkpoint_glob).select(F.col("value").alias("content"),
                                         F.col("_metadata.file_path").alias("_p"),
                                         F.col("_metadata.file_modification_time").alias("modified")))
    split = F.regexp_extract("_p", r"^(.*?)/((?:offsets|commits|state|sources)/.*|metadata)$", 1)
    rel = F.regexp_extract("_p", r"^(.*?)/((?:offsets|commits|state|sources)/.*|metadata)$", 2)
    return raw.select(split.alias("checkpoint"), rel.alias("path"), "content", "modified").where(F.col("path") != "")


def batches(files: DataFrame) -> DataFrame:
    """One row per offsets file: ``(checkpoint, batch_id, lines)``."""
    f = files.where(F.col("path").rlike(OFFSETS_PATH))
    return f.select("checkpoint", F.regexp_extract("path", r"([0-9]+)$", 1).cast("bigint").alias("batch_id"),
                    F.split("content", "\n").alias("lines"))


def commits(files: DataFrame) -> DataFrame:
    """One row per commit file: ``(checkpoint, batch_id, commit_watermark_ms)``."""
    f = files.where(F.col("path").rlike(COMMITS_PATH))
    meta = F.from_json(F.get(F.split("content", "\n"), 1), "nextBatchWatermarkMs BIGINT")
    return f.select("checkpoint", F.regexp_extract("path", r"([0-9]+)$", 1).cast("bigint").alias("batch_id"),
                    meta.getField("nextBatchWatermarkMs").alias("commit_watermark_ms"))


def source_lines(batch_rows: DataFrame) -> DataFrame:
    """One row per source line that is a JSON object:
    ``(checkpoint, batch_id, source_index, source)`` with ``source`` a map of
    key to JSON text."""
    lines = batch_rows.select("checkpoint", "batch_id", F.posexplode("lines").alias("_pos", "_line"))
    parsed = lines.where(F.col("_pos") >= 2).select(
        "checkpoint", "batch_id", (F.col("_pos") - 2).cast("int").alias("source_index"),
        F.from_json("_line", "MAP<STRING, STRING>").alias("source"))
    return parsed.where(F.col("source").isNotNull())


def offset_entries(batch_rows: DataFrame) -> DataFrame:
    """``(checkpoint, batch_id, source_index, topic, partition, next_offset)`` for
    every source entry; a file source gives one entry with NULL topic and partition."""
    src = source_lines(batch_rows).select("checkpoint", "batch_id", "source_index",
                                          F.explode("source").alias("_key", "_val"))
    is_file = (F.col("_key") == F.lit(FILE_SOURCE_KEY)) & F.col("_val").rlike(r"^-?[0-9]+$")
    topic_parts = F.from_json("_val", "MAP<STRING, BIGINT>")
    entries = src.select(
        "checkpoint", "batch_id", "source_index",
        F.when(is_file, F.array(F.struct(F.lit(None).cast("string").alias("topic"),
                                         F.lit(None).cast("int").alias("partition"),
                                         F.col("_val").cast("bigint").alias("next_offset"))))
        .otherwise(F.transform(F.map_entries(topic_parts),
                               lambda e: F.struct(F.col("_key").alias("topic"),
                                                  e["key"].try_cast("int").alias("partition"),
                                                  e["value"].alias("next_offset")))).alias("_e"))
    return entries.select("checkpoint", "batch_id", "source_index", F.inline("_e"))


def committed(batch_rows: DataFrame, commit_rows: DataFrame) -> DataFrame:
    """Offsets files whose batch has a commit in the same checkpoint."""
    return batch_rows.join(commit_rows.select("checkpoint", "batch_id"), ["checkpoint", "batch_id"], "left_semi")
