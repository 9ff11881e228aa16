"""Audit tables over many streaming checkpoints, and topic health.

Checkpoint jobs read a table of checkpoint files (see
``tidepool.sources.checkpoints``); topic jobs read the topic dumps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.operators.intervals import within
from tidepool.operators.ordering import neighbour_in_order, quantile_bucket
from tidepool.sources import checkpoints as C
from tidepool.sources.tables import read_table
from tidepool.sources.topics import RECORD_ID, distinct_records

FILES = "checkpoint_files"
PLACE = ["topic", "partition"]
TOPIC_TABLES = ["product_log_records", "name_records", "behaviour_records"]


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FILES)


def _topics(spark: SparkSession, folder: str) -> DataFrame:
    frames = [read_table(spark, folder, t).select("key", "value", "topic", "partition", "offset", "timestamp")
              for t in TOPIC_TABLES]
    return reduce(lambda a, b: a.unionByName(b), frames)


def committed_offsets(files: DataFrame) -> DataFrame:
    """Source offsets of every committed batch in a table of checkpoint files."""
    done = C.committed(C.batches(files), C.commits(files))
    return C.offset_entries(done)


def checkpoint_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Saved source offsets of every committed batch of every checkpoint."""
    return committed_offsets(_files(spark, folder))


def checkpoint_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per planned batch: commit state, watermarks, time, sources, run id, stateful operators."""
    files = _files(spark, folder)
    b = C.batches(files)
    meta = F.from_json(F.get(F.col("lines"), 1), "batchWatermarkMs BIGINT, batchTimestampMs BIGINT")
    planned = b.select("checkpoint", "batch_id", meta.getField("batchWatermarkMs").alias("batch_watermark_ms"),
                       meta.getField("batchTimestampMs").alias("batch_timestamp_ms"))
    sources = (C.source_lines(b).groupBy("checkpoint", "batch_id")
               .agg(F.count(F.lit(1)).cast("int").alias("sources")))
    runs = (files.where(F.col("path") == "metadata")
            .select("checkpoint", F.get_json_object("content", "$.id").alias("run_id")))
    operators = (files.groupBy("checkpoint")
                 .agg(F.count(F.when(F.col("path").rlike(C.STATE_METADATA_PATH), 1)).cast("int").alias("operators")))
    commits = C.commits(files).withColumn("_has_commit", F.lit(True))
    out = (planned.join(commits, ["checkpoint", "batch_id"], "left")
           .join(sources, ["checkpoint", "batch_id"], "left")
           .join(runs, "checkpoint", "left")
           .join(operators, "checkpoint", "left"))
    return out.select("checkpoint", "batch_id", F.coalesce("_has_commit", F.lit(False)).alias("committed"),
                      "batch_watermark_ms", "batch_timestamp_ms",
                      F.coalesce("sources", F.lit(0)).alias("sources"), "commit_watermark_ms", "run_id",
                      F.coalesce("operators", F.lit(0)).alias("operators"))


def end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """``(topic, partition, end_offset)``: one past the largest offset of each topic partition."""
    return (_topics(spark, folder).groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("end_offset")))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far each checkpoint's last committed position lags the end of each topic partition."""
    files = _files(spark, folder)
    done = C.committed(C.batches(files), C.commits(files))
    last = done.groupBy("checkpoint").agg(F.max("batch_id").alias("batch_id"))
    entries = C.offset_entries(done.join(last, ["checkpoint", "batch_id"], "left_semi"))
    entries = entries.where(F.col("topic").isNotNull())
    out = entries.join(end_offsets(spark, folder), ["topic", "partition"], "left")
    return out.select("checkpoint", "topic", "partition", "next_offset", "end_offset",
                      (F.col("end_offset") - F.col("next_offset")).alias("lag"))


def checkpoint_batch_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Records and records per second of each committed batch, from the offsets
    of the nearest earlier committed batch of the same checkpoint."""
    files = _files(spark, folder)
    done = C.committed(C.batches(files), C.commits(files))
    meta = F.from_json(F.get(F.col("lines"), 1), "batchTimestampMs BIGINT")
    timed = done.select("checkpoint", "batch_id", meta.getField("batchTimestampMs").alias("ts_ms"))
    timed = timed.withColumn("_bucket", quantile_bucket(timed, "batch_id"))
    prev = neighbour_in_order(timed, ["checkpoint"], ["batch_id"], "_bucket", ["batch_id", "ts_ms"],
                              "previous", "prev_")
    pairs = prev.where(F.col("prev_batch_id").isNotNull()).drop("_bucket")
    entries = C.offset_entries(done).where(F.col("topic").isNotNull())
    now = entries.select("checkpoint", "batch_id", "source_index", "topic", "partition", "next_offset")
    before = entries.select("checkpoint", F.col("batch_id").alias("prev_batch_id"), "source_index", "topic",
                            "partition", F.col("next_offset").alias("prev_offset"))
    moved = (now.join(before.join(pairs.select("checkpoint", "batch_id", "prev_batch_id"),
                                  ["checkpoint", "prev_batch_id"]),
                      ["checkpoint", "batch_id", "source_index", "topic", "partition"])
             .groupBy("checkpoint", "batch_id")
             .agg(F.sum(F.col("next_offset") - F.col("prev_offset")).alias("records")))
    out = pairs.join(moved, ["checkpoint", "batch_id"], "left")
    seconds = (F.col("ts_ms") - F.col("prev_ts_ms")) / F.lit(1000.0)
    return out.select("checkpoint", "batch_id", "records", seconds.alias("seconds"),
                      F.when(seconds != 0, F.col("records") / seconds).alias("rate"))


def topic_partition_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: deliveries, distinct records, redeliveries, offset and
    time ranges, and records with an empty value or key.

    Records are collapsed first (one shuffle keyed by record id, never hot), then
    the per-partition totals are a partial aggregation of the collapsed rows."""
    recs = (_topics(spark, folder).groupBy(*RECORD_ID)
            .agg(F.count(F.lit(1)).alias("_copies"), F.min("timestamp").alias("_ts_min"),
                 F.max("timestamp").alias("_ts_max"), F.max(F.col("value").isNull()).alias("_null_value"),
                 F.max(F.col("key").isNull()).alias("_null_key")))
    out = recs.groupBy("topic", "partition").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("_ts_min").alias("first_ts"), F.max("_ts_max").alias("last_ts"),
        F.count(F.when(F.col("_null_value"), 1)).alias("null_values"),
        F.count(F.when(F.col("_null_key"), 1)).alias("null_keys"))
    return out.select("topic", "partition", "rows", "records", (F.col("rows") - F.col("records")).alias("redelivered"),
                      "min_offset", "max_offset", "first_ts", "last_ts", "null_values", "null_keys")


def topic_key_skew(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The heaviest producer keys of each topic with their share of the topic's records."""
    recs = _topics(spark, folder).dropDuplicates(RECORD_ID).select("topic", "key")
    per_key = recs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("records"))
    totals = per_key.groupBy("topic").agg(F.sum("records").alias("_total"))
    w = Window.partitionBy("topic").orderBy(F.col("records").desc(), F.col("key").asc())
    ranked = (per_key.where(F.col("key").isNotNull()).withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= top))
    out = ranked.join(totals, "topic")
    return out.select("topic", "rank", F.col("key").cast("string").alias("key"), "records",
                      (F.col("records") / F.col("_total")).alias("share"))


# --- brute-force statements of the same results, for DuckDB over the tables ---

_DUCK_CHECKPOINTS = r"""
WITH f AS (SELECT * FROM checkpoint_files)
, b AS (SELECT checkpoint, TRY_CAST(regexp_extract(path, '([0-9]+)$', 1) AS BIGINT) AS batch_id,
               string_split(content, chr(10)) AS lines
        FROM f WHERE regexp_full_match(path, 'offsets/[0-9]+'))
, c AS (SELECT checkpoint, TRY_CAST(regexp_extract(path, '([0-9]+)$', 1) AS BIGINT) AS batch_id,
               TRY_CAST(json_extract(string_split(content, chr(10))[2], '$.nextBatchWatermarkMs') AS BIGINT) AS cw
        FROM f WHERE regexp_full_match(path, 'commits/[0-9]+'))
, sl AS (SELECT checkpoint, batch_id, CAST(i - 3 AS INTEGER) AS source_index, lines[i] AS line
         FROM b, range(3, len(lines) + 1) t(i))
, so AS (SELECT * FROM sl WHERE coalesce(try(json_type(line)) = 'OBJECT', false))
, kv AS (SELECT checkpoint, batch_id, source_index, k, json_extract(line, '$."' || k || '"') AS v
         FROM (SELECT *, unnest(json_keys(line)) AS k FROM so))
, entries AS (
  SELECT checkpoint, batch_id, source_index, NULL::VARCHAR AS topic, NULL::INTEGER AS "partition",
         CAST(v AS BIGINT) AS next_offset FROM kv WHERE k = 'logOffset' AND json_type(v) IN ('BIGINT', 'UBIGINT')
  UNION ALL
  SELECT checkpoint, batch_id, source_index, k, TRY_CAST(p AS INTEGER), CAST(json_extract(v, '$."' || p || '"') AS BIGINT)
  FROM (SELECT *, unnest(json_keys(v)) AS p FROM kv WHERE json_type(v) = 'OBJECT'))
, done AS (SELECT b.* FROM b WHERE EXISTS (SELECT 1 FROM c WHERE c.checkpoint = b.checkpoint AND c.batch_id = b.batch_id))
"""

CHECKPOINT_OFFSETS_SQL = _DUCK_CHECKPOINTS + """
SELECT e.* FROM entries e JOIN done USING (checkpoint, batch_id)
"""

CHECKPOINT_SUMMARY_SQL = _DUCK_CHECKPOINTS + """
SELECT b.checkpoint, b.batch_id, c.batch_id IS NOT NULL AS committed,
  CASE WHEN try(json_type(b.lines[2])) = 'OBJECT' THEN TRY_CAST(json_extract(b.lines[2], '$.batchWatermarkMs') AS BIGINT) END
    AS batch_watermark_ms,
  CASE WHEN try(json_type(b.lines[2])) = 'OBJECT' THEN TRY_CAST(json_extract(b.lines[2], '$.batchTimestampMs') AS BIGINT) END
    AS batch_timestamp_ms,
  CAST((SELECT count(*) FROM so WHERE so.checkpoint = b.checkpoint AND so.batch_id = b.batch_id) AS INTEGER) AS sources,
  c.cw AS commit_watermark_ms,
  (SELECT json_extract_string(content, '$.id') FROM f WHERE f.checkpoint = b.checkpoint AND f.path = 'metadata')
    AS run_id,
  CAST((SELECT count(*) FROM f WHERE f.checkpoint = b.checkpoint
        AND regexp_full_match(f.path, 'state/[0-9]+/_metadata/metadata')) AS INTEGER) AS operators
FROM b LEFT JOIN c USING (checkpoint, batch_id)
"""

_DUCK_ENDS = """
, ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM (
    SELECT topic, "partition", "offset" FROM product_log_records UNION ALL
    SELECT topic, "partition", "offset" FROM name_records UNION ALL
    SELECT topic, "partition", "offset" FROM behaviour_records) GROUP BY 1, 2)
"""

CONSUMER_LAG_SQL = _DUCK_CHECKPOINTS + _DUCK_ENDS + """
SELECT e.checkpoint, e.topic, e."partition", e.next_offset, ends.end_offset, ends.end_offset - e.next_offset AS lag
FROM entries e JOIN (SELECT checkpoint, max(batch_id) AS batch_id FROM done GROUP BY 1) l USING (checkpoint, batch_id)
LEFT JOIN ends USING (topic, "partition") WHERE e.topic IS NOT NULL
"""

CHECKPOINT_BATCH_THROUGHPUT_SQL = _DUCK_CHECKPOINTS + """
, d AS (SELECT checkpoint, batch_id,
          TRY_CAST(json_extract(lines[2], '$.batchTimestampMs') AS BIGINT) AS ts_ms,
          lag(batch_id) OVER (PARTITION BY checkpoint ORDER BY batch_id) AS prev_batch_id,
          lag(TRY_CAST(json_extract(lines[2], '$.batchTimestampMs') AS BIGINT))
            OVER (PARTITION BY checkpoint ORDER BY batch_id) AS prev_ts_ms
        FROM done)
, moved AS (
  SELECT d.checkpoint, d.batch_id, sum(n.next_offset - p.next_offset) AS records
  FROM d JOIN entries n ON n.checkpoint = d.checkpoint AND n.batch_id = d.batch_id
         JOIN entries p ON p.checkpoint = d.checkpoint AND p.batch_id = d.prev_batch_id
              AND p.source_index = n.source_index AND p.topic = n.topic AND p."partition" = n."partition"
  GROUP BY 1, 2)
SELECT d.checkpoint, d.batch_id, moved.records, (d.ts_ms - d.prev_ts_ms) / 1000.0 AS seconds,
       CASE WHEN d.ts_ms - d.prev_ts_ms <> 0 THEN moved.records / ((d.ts_ms - d.prev_ts_ms) / 1000.0) END AS rate
FROM d LEFT JOIN moved USING (checkpoint, batch_id) WHERE d.prev_batch_id IS NOT NULL
"""

_DUCK_TOPICS = """
WITH u AS (
  SELECT key, value, topic, "partition", "offset", "timestamp" FROM product_log_records UNION ALL
  SELECT key, value, topic, "partition", "offset", "timestamp" FROM name_records UNION ALL
  SELECT key, value, topic, "partition", "offset", "timestamp" FROM behaviour_records)
, r AS (SELECT DISTINCT * FROM u)
"""

TOPIC_PARTITION_STATS_SQL = _DUCK_TOPICS + """
SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
       count(*) - count(DISTINCT "offset") AS redelivered, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       count(DISTINCT "offset") FILTER (WHERE value IS NULL) AS null_values,
       count(DISTINCT "offset") FILTER (WHERE key IS NULL) AS null_keys
FROM u GROUP BY 1, 2
"""

TOPIC_KEY_SKEW_SQL = _DUCK_TOPICS + """
, k AS (SELECT topic, key, count(*) AS records, sum(count(*)) OVER (PARTITION BY topic) AS total
        FROM r GROUP BY 1, 2)
SELECT topic, CAST(rank AS INTEGER) AS rank, decode(key) AS key, records, records / total AS share FROM (
  SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, key) AS rank FROM k WHERE key IS NOT NULL)
WHERE rank <= 10
"""


def replayed_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """The ``records`` (topic, partition, offset, timestamp) that each stopped stream will take again when it restarts.

    A checkpoint's last planned batch is pending if it has no commit. It runs again from where the
    last committed batch ended, or from the first record of a partition that no commit names.
    """
    planned, commits = C.batches(files), C.commits(files).select("checkpoint", "batch_id")
    last = planned.groupBy("checkpoint").agg(F.max("batch_id").alias("batch_id")).join(commits, ["checkpoint", "batch_id"], "left_anti")
    done = planned.join(commits, ["checkpoint", "batch_id"], "left_semi").groupBy("checkpoint").agg(F.max("batch_id").alias("batch_id"))
    entries = C.offset_entries(planned).where(F.col("topic").isNotNull())
    ends = entries.join(last, ["checkpoint", "batch_id"]).groupBy("checkpoint", "batch_id", *PLACE).agg(F.max("next_offset").alias("end"))
    starts = entries.join(done, ["checkpoint", "batch_id"]).groupBy("checkpoint", *PLACE).agg(F.max("next_offset").alias("start"))
    records = distinct_records(records, ["timestamp"])
    firsts = records.groupBy(*PLACE).agg(F.min("offset").alias("lowest"))
    pending = ends.join(starts, ["checkpoint", *PLACE], "left").join(firsts, PLACE)
    pending = pending.withColumn("start", F.greatest(F.coalesce("start", "lowest"), "lowest"))
    return within(pending, records, PLACE, "start", "end", "offset").select("checkpoint", "batch_id", *RECORD_ID, "timestamp")


def checkpoint_replay_records(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records whose uncommitted output to remove before the stopped streams restart."""
    return replayed_records(_files(spark, folder), _topics(spark, folder))



CHECKPOINT_REPLAY_RECORDS_SQL = _DUCK_CHECKPOINTS + """
, u AS (SELECT topic, "partition", "offset", "timestamp" FROM product_log_records UNION
        SELECT topic, "partition", "offset", "timestamp" FROM name_records UNION
        SELECT topic, "partition", "offset", "timestamp" FROM behaviour_records)
, last AS (SELECT checkpoint, max(batch_id) AS batch_id FROM b GROUP BY 1)
, pending AS (SELECT * FROM last ANTI JOIN done USING (checkpoint, batch_id))
, before AS (SELECT e.* FROM entries e JOIN (SELECT checkpoint, max(batch_id) AS batch_id FROM done GROUP BY 1) USING (checkpoint, batch_id))
SELECT e.checkpoint, e.batch_id, u.topic, u."partition", u."offset", u."timestamp"
FROM entries e JOIN pending USING (checkpoint, batch_id) JOIN u ON u.topic = e.topic AND u."partition" = e."partition" AND u."offset" < e.next_offset
LEFT JOIN before s ON s.checkpoint = e.checkpoint AND s.topic = e.topic AND s."partition" = e."partition"
WHERE u."offset" >= coalesce(s.next_offset, u."offset")
"""
