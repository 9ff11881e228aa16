"""Product-log jobs: lenient JSON decoding, hourly Parquet landing, quality
reports, latest state and name history.

Product messages are JSON objects ``{"id", "name", "description", "es"}`` with
``es`` in epoch seconds. Lenient decoding skips null and non-object payloads
and turns a missing, null or unconvertible field into NULL; ``log_ts`` is
``es`` as a timestamp (NULL outside the years 1 to 9999); ``dt`` and ``hour``
are its day and two-digit hour in a zone (UTC by default).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions import json as J
from tidepool.functions.time import day_key, hour_key, seconds_to_timestamp
from tidepool.operators.ordering import quantile_bounds
from tidepool.operators.watermark import with_watermark_before
from tidepool.session import checkpoint_root, new_work_dir
from tidepool.sinks.targets import ParquetTarget, own_table
from tidepool.sinks.versions import VersionedTable
from tidepool.sources.tables import read_table
from tidepool.sources.topics import ARRIVAL_ORDER, read_records, stream_records
from tidepool.streaming import landing
from tidepool.streaming.ledger import RecordLedger

TABLE = "product_log_records"
FIELDS = ["id", "name", "description", "es"]
LATE_DELAY = "INTERVAL 5 SECONDS"
LANDED_SCHEMA = "id INT, name STRING, description STRING, dt STRING, hour STRING"


def decode(records: DataFrame, zone: str = "UTC") -> DataFrame:
    """Adds ``raw``, ``is_object``, ``id``, ``name``, ``description``, ``es``,
    ``log_ts``, ``dt`` and ``hour`` to topic records."""
    staged = records.select("topic", "partition", "offset", "timestamp", J.payload_text(F.col("value")).alias("raw"))
    parsed = J.with_parsed(staged, F.col("raw"), FIELDS)
    doc = F.col("doc")
    obj = J.is_object(doc)
    es = F.when(obj, J.integer_field(doc.getField("es"), "bigint"))
    log_ts = seconds_to_timestamp(es)
    return parsed.select(
        "topic", "partition", "offset", "timestamp",
        "raw", obj.alias("is_object"),
        F.when(obj, J.integer_field(doc.getField("id"), "int")).alias("id"),
        F.when(obj, doc.getField("name")).alias("name"),
        F.when(obj, doc.getField("description")).alias("description"),
        es.alias("es"), log_ts.alias("log_ts"),
        day_key(log_ts, zone).alias("dt"),
        hour_key(log_ts, zone).alias("hour"))


def decoded_rows(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Kept records (JSON objects), each once."""
    d = decode(read_records(spark, folder, TABLE, columns=["value", "timestamp"]), zone)
    return d.where(F.col("is_object"))


def read_landed(spark: SparkSession, table_path: str) -> DataFrame:
    """The landed table with the partition keys as text (inference would turn
    ``dt`` into a date and ``hour`` into an integer)."""
    return spark.read.schema(LANDED_SCHEMA).parquet(table_path).select("id", "name", "description", "dt", "hour")


def land(spark: SparkSession, folder: str, zone: str = "UTC", with_quarantine: bool = False, mark: bool = True):
    """Streams the product topic dump in ``folder`` into a new hourly table under
    the checkpoint root, until the input is consumed; returns the table path (and
    the quarantine table path when asked for)."""
    work = new_work_dir(spark, "products_hourly")
    table, checkpoint = f"{work}/table", f"{work}/checkpoint"
    quarantine = ParquetTarget(f"{work}/quarantine")
    stream = stream_records(spark, folder, TABLE)
    query = landing.start_hourly_landing(
        spark, stream, lambda df: decode(df, zone), table, checkpoint,
        trigger={"availableNow": True}, quarantine=quarantine, mark=mark)
    query.awaitTermination()
    landing.raise_if_failed(query)
    return (table, quarantine) if with_quarantine else table


# --- jobs -----------------------------------------------------------------

def products_to_hourly_parquet(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Lands the product topic as Parquet partitioned by day and hour (late rows
    kept, a ``_SUCCESS`` marker per partition with committed data) and returns
    the table as read back."""
    return read_landed(spark, land(spark, folder, zone))


def hourly_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Landed rows per (dt, hour), the NULL partition included."""
    return read_landed(spark, table_path).groupBy("dt", "hour").agg(F.count(F.lit(1)).alias("rows"))


def hourly_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lands the product topic, then counts landed rows per day and hour from the table."""
    return hourly_counts(spark, land(spark, folder))


def product_decode_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Records that lenient decoding drops, with the reason and the raw text, in a table of their own."""
    d = decode(read_records(spark, folder, TABLE, columns=["value", "timestamp"]))
    reason = F.when(F.col("raw").isNull(), F.lit("null_value")).otherwise(F.lit("not_an_object"))
    return own_table(d.where(~F.col("is_object")).select("topic", "partition", "offset", reason.alias("reason"), "raw"), "product_rejects")


def product_hour_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing hour: rows, late rows (5 s behind the largest earlier event
    time in arrival order), rows without an id, and distinct ids."""
    d = decoded_rows(spark, folder).withColumn("_arrival_us", F.unix_micros("timestamp"))
    raw = read_table(spark, folder, TABLE).select(F.unix_micros("timestamp").alias("_arrival_us"))
    w = with_watermark_before(d, "log_ts", ARRIVAL_ORDER, "_arrival_us", F.expr(LATE_DELAY), "watermark",
                              bounds=quantile_bounds(raw, "_arrival_us"))
    late = F.coalesce(F.col("log_ts") <= F.col("watermark"), F.lit(False))
    return w.groupBy("dt", "hour").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(late, 1)).alias("late_rows"),
        F.count(F.when(F.col("id").isNull(), 1)).alias("null_id_rows"),
        F.count_distinct("id").alias("distinct_ids"))


def product_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every name each product was published under, with first and last event time."""
    d = decoded_rows(spark, folder).where(F.col("id").isNotNull())
    return d.groupBy("id", "name").agg(F.count(F.lit(1)).alias("records"),
                                       F.min("log_ts").alias("first_ts"), F.max("log_ts").alias("last_ts"))


def latest_state(decoded: DataFrame) -> DataFrame:
    """Latest row per product by arrival (record timestamp, partition, offset),
    with the number of distinct records seen. One partial-aggregated pass."""
    order = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    last = F.max_by(F.struct("name", "description", "log_ts", F.col("timestamp").alias("updated_at")), order)
    out = decoded.where(F.col("id").isNotNull()).groupBy("id").agg(last.alias("_l"),
                                                                  F.count(F.lit(1)).alias("versions"))
    return out.select("id", "_l.name", "_l.description", "_l.log_ts", "_l.updated_at", "versions")


def product_latest_state(spark: SparkSession, folder: str) -> DataFrame:
    """Latest decoded name, description and event time of each product."""
    return latest_state(decoded_rows(spark, folder))


def distinct_products_hourly_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct product ids per (dt, hour) with HyperLogLog++."""
    d = decoded_rows(spark, folder)
    return d.groupBy("dt", "hour").agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("estimate"))


def product_heavy_hitters_approx(spark: SparkSession, folder: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of the rows with an id.

    Candidates come from Spark's one-pass frequent-items sketch (bounded memory,
    no false negatives above its support); the candidates, at most 1/support of
    them, are then counted exactly in one more pass together with the total."""
    d = decoded_rows(spark, folder).where(F.col("id").isNotNull()).select("id")
    support = share * 0.9
    cands = (d.freqItems(["id"], support).select(F.explode("id_freqItems").alias("id"))
             .withColumn("_candidate", F.lit(True)))
    tagged = d.join(F.broadcast(cands), "id", "left")
    counted = tagged.groupBy(F.when(F.col("_candidate"), F.col("id")).alias("_cid")).agg(
        F.count(F.lit(1)).alias("estimate"))
    # At most 1/support + 1 rows here, so one window over all of them is small.
    counted = counted.withColumn("_n", F.sum("estimate").over(Window.partitionBy()))
    return (counted.where(F.col("_cid").isNotNull() & (F.col("estimate") >= F.col("_n") * F.lit(share)))
            .select(F.col("_cid").alias("id"), "estimate"))


# --- brute-force statements of the same results, for DuckDB over the tables ---

_DUCK_PRODUCTS = """
WITH rec AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset") AS _n
                 FROM product_log_records) WHERE _n = 1
), dec AS (
  SELECT *, CASE WHEN is_object THEN raw END AS obj FROM (
    SELECT topic, "partition", "offset", "timestamp", decode(value) AS raw,
           coalesce(try(json_type(decode(value))) = 'OBJECT', false) AS is_object FROM rec)
), typed AS (
  SELECT topic, "partition", "offset", "timestamp", raw, is_object,
    CASE WHEN json_type(obj, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$.id') AS INTEGER)
         WHEN json_type(obj, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$.id'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(obj, '$.id') AS INTEGER) END AS id,
    json_extract_string(obj, '$.name') AS name,
    json_extract_string(obj, '$.description') AS description,
    CASE WHEN json_type(obj, '$.es') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(obj, '$.es') AS BIGINT)
         WHEN json_type(obj, '$.es') = 'VARCHAR' AND regexp_full_match(json_extract_string(obj, '$.es'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(obj, '$.es') AS BIGINT) END AS es
  FROM dec
), rows_ AS (
  SELECT *, strftime(log_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS dt,
         strftime(log_ts AT TIME ZONE 'UTC', '%H') AS "hour" FROM (
    SELECT *, CASE WHEN es BETWEEN -62135596800 AND 253402300799 THEN to_timestamp(es) END AS log_ts FROM typed)
), kept AS (SELECT * FROM rows_ WHERE is_object)
"""

PRODUCTS_TO_HOURLY_PARQUET_SQL = _DUCK_PRODUCTS + 'SELECT id, name, description, dt, "hour" FROM kept'

HOURLY_PRODUCT_COUNTS_SQL = _DUCK_PRODUCTS + 'SELECT dt, "hour", count(*) AS rows FROM kept GROUP BY 1, 2'

PRODUCT_DECODE_QUARANTINE_SQL = _DUCK_PRODUCTS + """
SELECT topic, "partition", "offset", CASE WHEN raw IS NULL THEN 'null_value' ELSE 'not_an_object' END AS reason, raw
FROM rows_ WHERE NOT is_object
"""

PRODUCT_HOUR_QUALITY_SQL = _DUCK_PRODUCTS + """
, w AS (
  SELECT *, max(log_ts) OVER (ORDER BY "timestamp", "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM kept)
SELECT dt, "hour", count(*) AS rows, count(*) FILTER (WHERE log_ts <= watermark) AS late_rows,
       count(*) FILTER (WHERE id IS NULL) AS null_id_rows, count(DISTINCT id) AS distinct_ids
FROM w GROUP BY 1, 2
"""

PRODUCT_NAME_HISTORY_SQL = _DUCK_PRODUCTS + """
SELECT id, name, count(*) AS records, min(log_ts) AS first_ts, max(log_ts) AS last_ts
FROM kept WHERE id IS NOT NULL GROUP BY id, name
"""

PRODUCT_LATEST_STATE_SQL = _DUCK_PRODUCTS + """
SELECT id, name, description, log_ts, "timestamp" AS updated_at, versions FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS r,
         count(*) OVER (PARTITION BY id) AS versions
  FROM kept WHERE id IS NOT NULL) WHERE r = 1
"""

PRODUCT_HEAVY_HITTERS_EXACT_SQL = _DUCK_PRODUCTS + """
SELECT id, estimate FROM (
  SELECT id, count(*) AS estimate, sum(count(*)) OVER () AS n FROM kept WHERE id IS NOT NULL GROUP BY id)
WHERE estimate >= 0.01 * n
"""


def hourly_parquet_backfill(spark: SparkSession, folder: str, start: tuple[str, str] | None = None,
                            end: tuple[str, str] | None = None, zone: str = "UTC") -> DataFrame:
    """Lands the product topic, then rebuilds the (dt, hour) partitions from
    ``start`` to ``end`` inclusive from the topic, replacing them in place and
    leaving the others untouched; returns the whole table as read back.

    Without a range, the latest dated day of the landed table is rebuilt, all 24
    hours (the day is read from the folder listing, not from the data)."""
    table = land(spark, folder, zone)
    if start is None or end is None:
        present = sorted(p for p in landing._existing_partitions(spark, table)
                         if p[0] != "__HIVE_DEFAULT_PARTITION__")
        if not present:
            return read_landed(spark, table)
        last_day = present[-1][0]
        start, end = start or (last_day, "00"), end or (last_day, "23")
    landing.backfill_hourly(spark, decoded_rows(spark, folder, zone), table, start, end)
    return read_landed(spark, table)


HOURLY_PARQUET_BACKFILL_SQL = PRODUCTS_TO_HOURLY_PARQUET_SQL


def product_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Product log rows whose event time is at or behind the 5 s watermark when
    they arrive (they are still landed): record id, product id, event time and the
    watermark they missed."""
    d = decoded_rows(spark, folder).withColumn("_arrival_us", F.unix_micros("timestamp"))
    raw = read_table(spark, folder, TABLE).select(F.unix_micros("timestamp").alias("_arrival_us"))
    w = with_watermark_before(d, "log_ts", ARRIVAL_ORDER, "_arrival_us", F.expr(LATE_DELAY), "watermark",
                              bounds=quantile_bounds(raw, "_arrival_us"))
    return (w.where(F.col("log_ts") <= F.col("watermark"))
            .select("topic", "partition", "offset", "id", "log_ts", "watermark"))


PRODUCT_LATE_ROWS_SQL = _DUCK_PRODUCTS + """
SELECT topic, "partition", "offset", id, log_ts, watermark FROM (
  SELECT *, max(log_ts) OVER (ORDER BY "timestamp", "partition", "offset"
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 5 SECOND AS watermark
  FROM kept) WHERE log_ts <= watermark
"""


STATE_SCHEMA = ("id INT, name STRING, description STRING, log_ts TIMESTAMP, updated_at TIMESTAMP, versions BIGINT, "
                "_latest STRUCT<timestamp: TIMESTAMP, partition: INT, offset: BIGINT>")


def merge_latest_state(spark: SparkSession, decoded: DataFrame, table_path: str) -> None:
    """Upsert decoded product records into the versioned latest-state table at ``table_path``.

    A ledger beside the table holds the records merged so far, so each counts once in
    ``versions`` however late or often it comes. The row with the latest arrival position
    stays. So batches may be merged in any order, and again, with the same result. A merge
    that was cut off leaves the last finished version, and its ledger entries are ignored.
    """
    checkpoint_root(spark)
    table, ledger = VersionedTable(table_path), RecordLedger(table_path)
    number, unfinished = table.begin(spark)
    new = decoded.where(F.col("id").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "id", "name", "description", "log_ts")
    fresh = ledger.fresh(new, *unfinished).checkpoint()
    position = F.struct("timestamp", "partition", "offset")
    rows = fresh.select("id", "name", "description", "log_ts", F.col("timestamp").alias("updated_at"),
                        F.lit(1).cast("bigint").alias("versions"), position.alias("_latest"))
    existing = table.read(spark, STATE_SCHEMA)
    if existing is not None:
        rows = existing.unionByName(rows)
    latest = F.max_by(F.struct("name", "description", "log_ts", "updated_at", "_latest"), "_latest")
    merged = rows.groupBy("id").agg(latest.alias("_l"), F.sum("versions").alias("versions"))
    ledger.note(fresh, number, *unfinished)
    table.finish(merged.select("id", "_l.name", "_l.description", "_l.log_ts", "_l.updated_at", "versions", "_l._latest"), number)


def read_latest_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The state after the last finished merge."""
    return VersionedTable(table_path).read(spark, STATE_SCHEMA).drop("_latest")
