"""Watching over the landing of the product log: is every record there, and which hours are complete?"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.plans import products
from tidepool.session import new_work_dir
from tidepool.sinks.files import MARKER, partition_dir, touch_many
from tidepool.sinks.targets import ParquetTarget
from tidepool.sources.tables import read_table
from tidepool.sources.topics import RECORD_ID, RECORD_SCHEMA
from tidepool.streaming import landing

PLACE = ["topic", "partition"]
_ID_SCHEMA = "topic STRING, partition INT, offset BIGINT"


def reconcile(topic: DataFrame, landed: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Accounts for the distinct records of ``topic`` in the tables written from it (all with topic, partition, offset).

    Returns for each topic partition: records, landed, quarantined, missing (in neither table) and
    repeated (rows beyond the first of a record over both tables).
    """
    parts = [topic.select(*RECORD_ID, F.lit(1).alias("sent"), F.lit(0).alias("in_landed"), F.lit(0).alias("in_quarantine")),
             landed.select(*RECORD_ID, F.lit(0).alias("sent"), F.lit(1).alias("in_landed"), F.lit(0).alias("in_quarantine")),
             quarantined.select(*RECORD_ID, F.lit(0).alias("sent"), F.lit(0).alias("in_landed"), F.lit(1).alias("in_quarantine"))]
    records = parts[0].union(parts[1]).union(parts[2]).groupBy(*RECORD_ID).agg(
        F.max("sent").alias("sent"), F.sum("in_landed").alias("landed"), F.sum("in_quarantine").alias("quarantined"))
    found = F.col("landed") + F.col("quarantined")
    return records.groupBy(*PLACE).agg(
        F.sum("sent").cast("long").alias("records"), F.count(F.when(F.col("landed") > 0, 1)).alias("landed"),
        F.count(F.when(F.col("quarantined") > 0, 1)).alias("quarantined"), F.count(F.when((F.col("sent") > 0) & (found == 0), 1)).alias("missing"),
        F.sum(F.greatest(found - 1, F.lit(0))).alias("repeated"))


def write_steps(log: DataFrame, steps: int, path: str) -> int:
    """Writes ``log`` to ``path``, a group of topic partitions after the other; returns the number of files of each group.

    That number grows with the log, so the files and the tasks that write them do not.
    """
    files = math.ceil(log.rdd.getNumPartitions() / steps)
    for step in range(steps):
        log.where(F.pmod("partition", F.lit(steps)) == step).repartition(files).write.parquet(f"{path}/step={step}")
    return files


def product_ingest_reconciliation(spark: SparkSession, folder: str, steps: int = 4) -> DataFrame:
    """Catches up on the product log and accounts for every record, by topic partition.

    The consumer takes a group of topic partitions in each of ``steps`` micro-batches, so later ones
    reach back to the beginning of the log. It stops half way and resumes from its checkpoint.
    """
    work = new_work_dir(spark, "reconciliation")
    files = write_steps(read_table(spark, folder, products.TABLE), steps, f"{work}/log")
    quarantine = ParquetTarget(f"{work}/quarantine")
    for reached in (steps // 2, steps):
        paths = f"{work}/log/step={{{','.join(map(str, range(reached)))}}}"
        records = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", files).parquet(paths)
        query = landing.start_hourly_landing(spark, records, products.decode, f"{work}/table", f"{work}/checkpoint",
                                             trigger={"availableNow": True}, quarantine=quarantine)
        query.awaitTermination()
        landing.raise_if_failed(query)
    landed = spark.read.schema(f"{_ID_SCHEMA}, dt STRING, hour STRING").parquet(f"{work}/table")
    return reconcile(read_table(spark, folder, products.TABLE), landed, quarantine.read(spark, _ID_SCHEMA))


PRODUCT_INGEST_RECONCILIATION_SQL = products._DUCK_PRODUCTS + """
SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE is_object) AS landed, count(*) FILTER (WHERE NOT is_object) AS quarantined,
       0 AS missing, 0 AS repeated
FROM typed GROUP BY 1, 2
"""


def hour_completion(rows: DataFrame, delay: int = 1, disorder: int = 5) -> DataFrame:
    """When event time passed each hour (dt, hour) of decoded ``rows``, and how many of its rows came by then and later.

    An hour is complete at the first record, in arrival order, whose event time is ``delay`` +
    ``disorder`` seconds past the hour's end or more. So each record needs no running maximum: the first record
    of every later hour is found by an aggregate, and the earliest of those counts.
    """
    rows = rows.where(F.col("log_ts").isNotNull()).select("dt", "hour", F.unix_seconds("log_ts").alias("at"),
                                                         F.struct("timestamp", "topic", "partition", "offset").alias("arrival"))
    hour = F.floor(F.col("at") / 3600).alias("number")
    ends = rows.groupBy((F.floor((F.col("at") - delay - disorder) / 3600) - 1).alias("number")).agg(F.min("arrival").alias("arrival"))
    hours = rows.select(hour).distinct().withColumn("arrival", F.lit(None).cast(ends.schema["arrival"].dataType))
    # one row per hour, however many records: few enough for one ordered pass
    later = Window.orderBy(F.desc("number")).rangeBetween(Window.unboundedPreceding, 0)
    complete = ends.withColumn("has_rows", F.lit(False)).union(hours.withColumn("has_rows", F.lit(True))).withColumn("complete", F.min("arrival").over(later))
    complete = complete.where("has_rows").select("number", "complete")
    before = F.col("complete").isNull() | (F.col("arrival") <= F.col("complete"))
    return rows.withColumn("number", hour).join(complete, "number").groupBy("dt", "hour").agg(
        F.first("complete.timestamp").alias("complete_at"), F.count(F.when(before, 1)).alias("rows_before"), F.count(F.when(~before, 1)).alias("rows_after"))


def product_hour_completion(spark: SparkSession, folder: str, delay: int = 1) -> DataFrame:
    """Lands the product log, late rows too, and marks those hours with ``_SUCCESS`` that event time has passed."""
    table = products.land(spark, folder, mark=False)
    found = hour_completion(products.decoded_rows(spark, folder), delay)
    done = found.where(F.col("complete_at").isNotNull()).select("dt", "hour").collect()  # one row per hour
    touch_many(spark, [partition_dir(table, landing.PARTITION_COLS, list(row)) + "/" + MARKER for row in done])
    return found


PRODUCT_HOUR_COMPLETION_SQL = products._DUCK_PRODUCTS + """
, seen AS (SELECT *, row_number() OVER w AS place, max(log_ts) OVER w - INTERVAL 5 SECOND AS watermark
           FROM kept WINDOW w AS (ORDER BY "timestamp", topic, "partition", "offset"))
, hours AS (SELECT DISTINCT dt, "hour", date_trunc('hour', log_ts) + INTERVAL 3601 SECOND AS due FROM kept WHERE log_ts IS NOT NULL)
, complete AS (SELECT h.dt, h."hour", min(place) AS place, min("timestamp") AS complete_at FROM hours h LEFT JOIN seen s ON s.watermark >= due GROUP BY ALL)
SELECT dt, "hour", complete_at, count(*) FILTER (WHERE coalesce(s.place <= c.place, true)) AS rows_before,
       count(*) FILTER (WHERE s.place > c.place) AS rows_after
FROM complete c JOIN seen s USING (dt, "hour") GROUP BY ALL
"""
