"""Id-and-name message jobs: strict decoding into a database table or a bulk
store, a quarantine of undecodable records, an upsert changelog, the latest
name merged into the existing name table, and duplicate ids in that table.

Messages are JSON objects ``{"id": int, "name": string}``. Strict decoding
accepts only JSON objects; a missing or null field is NULL; ``id`` takes a
JSON integer or a quoted decimal integer in the 32-bit range; ``name`` takes a
string as is or a number's JSON text. Anything else fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.operators.changelog import upsert_changes
from tidepool.operators.ordering import bucket_of, neighbour_in_order, quantile_bounds
from tidepool.sinks.targets import own_table
from tidepool.sinks.versions import VersionedTable
from tidepool.sources.tables import read_table
from tidepool.sources.topics import ARRIVAL_ORDER, read_records

TABLE = "name_records"
TARGET = "name_table"
TOPIC = "id_names"
LEGACY_TOPIC = "id_names_legacy"
FIELDS = ["id", "name"]


def classify(records: DataFrame) -> DataFrame:
    """Adds ``raw``, ``id``, ``name`` and ``reason`` (NULL when strict decoding accepts the record)."""
    raw = J.payload_text(F.col("value"))
    parsed = J.with_parsed(records.withColumn("raw", raw), F.col("raw"), FIELDS)
    doc = F.col("doc")
    obj = J.is_object(doc)
    id_text = doc.getField("id")
    reason = (F.when(F.col("raw").isNull(), F.lit("null_value"))
              .when(~obj, F.lit("not_an_object"))
              .when(J.is_bad_integer(id_text, "int"), F.lit("bad_id")))
    return parsed.select(
        *records.columns, "raw", reason.alias("reason"),
        F.when(obj, J.integer_field(id_text, "int")).alias("id"),
        F.when(obj, doc.getField("name")).alias("name"))


def decode_strict(records: DataFrame) -> DataFrame:
    """Typed ``id`` and ``name`` per record; the first undecodable record raises
    inside its task and fails the job."""
    c = classify(records)
    guard = F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("undecodable id/name record ("), F.col("reason"), F.lit(") at "),
                                          F.col("topic"), F.lit("/"), F.col("partition").cast("string"),
                                          F.lit("/"), F.col("offset").cast("string"))))
    return c.where(F.coalesce(guard.cast("boolean"), F.lit(True))).drop("reason")


def messages(spark: SparkSession, folder: str, topic: str = TOPIC) -> DataFrame:
    """Strictly decoded messages of one topic, each record once."""
    return decode_strict(read_records(spark, folder, TABLE, [topic], columns=["value", "timestamp"]))


# --- jobs -----------------------------------------------------------------

def name_decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records strict decoding would reject, per topic, with the first reason that applies, in a table of their own."""
    c = classify(read_records(spark, folder, TABLE, columns=["value"]))
    return own_table(c.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "reason", "raw"),
                     "name_quarantine")


def name_table_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Ids that occur more than once in the keyless name table."""
    t = read_table(spark, folder, TARGET).where(F.col("id").isNotNull())
    out = t.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("name").alias("names"),
        F.max(F.col("name").isNull()).alias("has_null_name"), F.max("loaded_at").alias("last_loaded_at"))
    return out.where(F.col("copies") > 1)


def latest_names(msgs: DataFrame) -> DataFrame:
    """Latest message per id by arrival (record timestamp, partition, offset):
    ``(id, name, updated_at)``; one partial-aggregated pass, no per-id sort."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    last = F.max_by(F.struct("name", F.col("timestamp").alias("updated_at")), order)
    out = msgs.where(F.col("id").isNotNull()).groupBy("id").agg(last.alias("_l"))
    return out.select("id", "_l.name", "_l.updated_at")


def merged_names(existing: DataFrame, latest: DataFrame) -> DataFrame:
    """The name table after the merge: each messaged id once with its latest name,
    every other existing row unchanged (repeated ids stay repeated)."""
    kept = existing.join(latest.select("id"), "id", "left_anti").select(
        "id", "name", F.col("loaded_at").alias("updated_at"))
    return kept.unionByName(latest.select("id", "name", "updated_at"))


def name_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The name table with each messaged id holding its latest name."""
    latest = latest_names(messages(spark, folder))
    return merged_names(read_table(spark, folder, TARGET), latest)


LATEST_TYPE = "struct<timestamp: timestamp, partition: int, offset: bigint>"
MERGED_SCHEMA = f"id INT, name STRING, loaded_at TIMESTAMP, _latest {LATEST_TYPE}"


def merge_into_table(spark: SparkSession, msgs: DataFrame, table_path: str, initial: DataFrame | None = None) -> None:
    """Merge the latest names into the versioned name table at ``table_path``.

    The first merge starts from ``initial`` (id, name, loaded_at). A messaged id keeps the
    arrival position of its name, and only a later message replaces it. So batches may be
    merged in any order, and again, with the same result.
    """
    table = VersionedTable(table_path)
    existing = table.read(spark, MERGED_SCHEMA)
    if existing is None:
        existing = initial if initial is not None else spark.createDataFrame([], "id INT, name STRING, loaded_at TIMESTAMP")
        existing = existing.select("id", "name", "loaded_at", F.lit(None).cast(LATEST_TYPE).alias("_latest"))
    position = F.struct(*ARRIVAL_ORDER).cast(LATEST_TYPE)
    named = msgs.where(F.col("id").isNotNull()).select("id", "name", F.col("timestamp").alias("loaded_at"), position.alias("_latest"))
    messaged = (existing.where(F.col("_latest").isNotNull()).unionByName(named)
                .groupBy("id").agg(F.max_by(F.struct("name", "loaded_at", "_latest"), "_latest").alias("_l"))
                .select("id", "_l.*"))
    others = existing.where(F.col("_latest").isNull()).join(messaged.select("id"), "id", "left_anti")
    number, _ = table.begin(spark)
    table.finish(others.unionByName(messaged), number)


def read_merged_names(spark: SparkSession, table_path: str) -> DataFrame:
    """The name table after the last finished merge."""
    return VersionedTable(table_path).read(spark, MERGED_SCHEMA).select("id", "name", F.col("loaded_at").alias("updated_at"))


def name_upsert_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Per id in arrival order: the first name added; each different later name
    retracts the previous one and adds the new."""
    m = messages(spark, folder).where(F.col("id").isNotNull()).select("id", "name", *ARRIVAL_ORDER)
    m = m.withColumn("_arrival_us", F.unix_micros("timestamp"))
    raw = read_table(spark, folder, TABLE).select(F.unix_micros("timestamp").alias("_arrival_us"))
    m = m.withColumn("_bucket", bucket_of(F.col("_arrival_us"), quantile_bounds(raw, "_arrival_us")))
    prev = neighbour_in_order(m.withColumn("_present", F.lit(True)), ["id"], ARRIVAL_ORDER, "_bucket",
                              ["name", "_present"], "previous", "prev_")
    prev = prev.withColumn("_had_prev", F.coalesce(F.col("prev__present"), F.lit(False)))
    ch = upsert_changes(prev, "prev_name", "_had_prev", "name")
    return ch.select("id", "partition", "offset", "is_add", F.col("change").alias("name"))


# --- brute-force statements of the same results, for DuckDB over the tables ---

_DUCK_NAMES = """
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS _n
                 FROM name_records) WHERE _n = 1
), dec AS (
  SELECT *, CASE WHEN is_object THEN raw END AS obj FROM (
    SELECT topic, "partition", "offset", "timestamp", decode(value) AS raw,
           coalesce(try(json_type(decode(value))) = 'OBJECT', false) AS is_object FROM rec)
), typed AS (
  SELECT *,
    CASE WHEN json_type(obj, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$.id') AS INTEGER)
         WHEN json_type(obj, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$.id'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(obj, '$.id') AS INTEGER) END AS id,
    json_type(obj, '$.id') AS id_type,
    json_extract_string(obj, '$.name') AS name
  FROM dec
), classified AS (
  SELECT *, CASE WHEN raw IS NULL THEN 'null_value' WHEN NOT is_object THEN 'not_an_object'
                 WHEN id_type IS NOT NULL AND id_type <> 'NULL' AND id IS NULL THEN 'bad_id' END AS reason
  FROM typed
), msgs AS (SELECT * FROM classified WHERE topic = 'id_names' AND reason IS NULL)
"""

NAME_DECODE_QUARANTINE_SQL = _DUCK_NAMES + """
SELECT topic, "partition", "offset", reason, raw FROM classified WHERE reason IS NOT NULL
"""

NAME_TABLE_DUPLICATES_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT name) AS names, bool_or(name IS NULL) AS has_null_name,
       max(loaded_at) AS last_loaded_at
FROM name_table WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

NAME_LATEST_UPSERT_SQL = _DUCK_NAMES + """
, latest AS (
  SELECT id, name, "timestamp" AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS r
    FROM msgs WHERE id IS NOT NULL) WHERE r = 1)
SELECT id, name, updated_at FROM latest
UNION ALL
SELECT id, name, loaded_at FROM name_table t WHERE t.id IS NULL OR t.id NOT IN (SELECT id FROM latest)
"""

NAME_UPSERT_CHANGELOG_SQL = _DUCK_NAMES + """
, seq AS (
  SELECT id, name, "partition", "offset",
         lag(name) OVER w AS prev_name, row_number() OVER w AS k
  FROM msgs WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY "timestamp", "partition", "offset"))
SELECT id, "partition", "offset", false AS is_add, prev_name AS name FROM seq
  WHERE k > 1 AND name IS DISTINCT FROM prev_name
UNION ALL
SELECT id, "partition", "offset", true AS is_add, name FROM seq WHERE k = 1 OR name IS DISTINCT FROM prev_name
"""


def names_to_jdbc(spark: SparkSession, folder: str, topic: str = TOPIC, target=None) -> DataFrame:
    """Streams the topic, decodes strictly and appends each record's name to a
    table target; returns the target's names. Without ``target`` it writes a
    Parquet table under the checkpoint root; pass a ``JdbcTarget`` for a database."""
    from tidepool.session import new_work_dir
    from tidepool.sinks.targets import ParquetTarget
    from tidepool.streaming.names import names_topic_stream, run_to_end, start_names_to_target
    work = new_work_dir(spark, "names_to_table")
    target = target or ParquetTarget(f"{work}/table")
    query = start_names_to_target(names_topic_stream(spark, folder, topic), target, f"{work}/checkpoint",
                                  trigger={"availableNow": True})
    run_to_end(query)
    return target.read(spark, "name STRING").select("name")


def names_to_olap_bulk(spark: SparkSession, folder: str, topic: str = TOPIC, loader=None) -> DataFrame:
    """Streams the topic, decodes strictly and bulk-loads ``(id, name)`` in
    bounded chunks with retries; returns the loaded rows. Without ``loader`` the
    store is a folder of Parquet chunks under the checkpoint root."""
    from tidepool.session import new_work_dir
    from tidepool.sinks.bulk import ParquetFolderLoader
    from tidepool.streaming.names import names_topic_stream, run_to_end, start_names_bulk_load
    work = new_work_dir(spark, "names_bulk")
    store = f"{work}/store"
    query = start_names_bulk_load(names_topic_stream(spark, folder, topic), loader or ParquetFolderLoader(store),
                                  f"{work}/checkpoint", f"{work}/report", trigger={"availableNow": True})
    run_to_end(query)
    if loader is not None:
        return spark.read.parquet(f"{work}/report")
    return spark.read.schema("id INT, name STRING").parquet(store)


NAMES_TO_JDBC_SQL = _DUCK_NAMES + "SELECT name FROM msgs"
NAMES_TO_OLAP_BULK_SQL = _DUCK_NAMES + "SELECT id, name FROM msgs"
