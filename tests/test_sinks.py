"""Replays, restarts and repeated runs leave sink tables exactly right."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.plans import names as N
from tidepool.plans import products as P
from tidepool.sinks.targets import ParquetTarget
from tidepool.sinks.versions import VersionedTable
from tidepool.sources.topics import RECORD_SCHEMA
from tidepool.streaming import landing
from tidepool.streaming.ledger import RecordLedger
from tests.compare import assert_same_rows


def test_replayed_landing_batch_is_written_once(spark, sf001):
    table = tempfile.mkdtemp()
    rows = P.decoded_rows(spark, sf001).limit(50).cache()
    landing.write_hourly(rows, table, 7)
    landing.write_hourly(rows, table, 7)
    assert P.read_landed(spark, table).count() == 50
    landing.mark_partitions(spark, rows, table)
    dirs = {(r.dt, r.hour) for r in rows.select("dt", "hour").distinct().collect()}
    for dt, hour in dirs:
        d = f"dt={dt or '__HIVE_DEFAULT_PARTITION__'}/hour={hour or '__HIVE_DEFAULT_PARTITION__'}"
        assert os.path.exists(os.path.join(table, d, "_SUCCESS"))


def test_landing_resumes_from_checkpoint_without_loss_or_repeat(spark, sf001):
    src = tempfile.mkdtemp()
    t = pq.read_table(os.path.join(sf001, "product_log_records.parquet"))
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), os.path.join(src, "a.parquet"))
    work = tempfile.mkdtemp()
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")

    def run():
        stream = spark.readStream.schema(RECORD_SCHEMA).parquet(src)
        q = landing.start_hourly_landing(spark, stream, P.decode, table, ckpt, trigger={"availableNow": True})
        q.awaitTermination()
        landing.raise_if_failed(q)

    run()
    pq.write_table(t.slice(half), os.path.join(src, "b.parquet"))
    run()
    assert_same_rows(P.read_landed(spark, table), sf001, P.PRODUCTS_TO_HOURLY_PARQUET_SQL)


def test_backfill_replaces_only_partitions_in_range(spark, sf001):
    table = tempfile.mkdtemp()
    rows = P.decoded_rows(spark, sf001).cache()
    landing.write_hourly(rows, table, 0)
    before = P.read_landed(spark, table).where("dt <> '2024-05-10' OR dt IS NULL").cache()
    before.count()
    for _ in range(2):
        landing.backfill_hourly(spark, rows, table, ("2024-05-10", "00"), ("2024-05-10", "23"))
    after = P.read_landed(spark, table)
    assert after.count() == rows.count()
    assert after.where("dt <> '2024-05-10' OR dt IS NULL").exceptAll(before).count() == 0


def test_name_merge_in_place_is_repeatable(spark, sf001):
    work = tempfile.mkdtemp()
    table = os.path.join(work, "names")
    initial = spark.read.parquet(os.path.join(sf001, "name_table.parquet"))
    msgs = N.messages(spark, sf001).withColumn("_part", F.pmod("offset", F.lit(2))).cache()
    older = msgs.where("_part = 0")
    N.merge_into_table(spark, msgs.where("_part = 1"), table, initial)
    N.merge_into_table(spark, older, table)  # records from before and after those merged
    N.merge_into_table(spark, older, table)
    assert_same_rows(N.read_merged_names(spark, table), sf001, N.NAME_LATEST_UPSERT_SQL)


def test_parquet_target_replaces_a_replayed_batch(spark):
    target = ParquetTarget(tempfile.mkdtemp())
    df = spark.createDataFrame([("a",), ("b",)], "name STRING")
    target.append(df, 3)
    target.append(df, 3)
    target.append(df.limit(1), 4)
    assert target.read(spark, "name STRING").count() == 3


def test_checkpoint_tables_read_real_spark_checkpoints(spark, sf001):
    from tidepool.plans.checkpoints import committed_offsets
    from tidepool.sources import checkpoints as C
    src = tempfile.mkdtemp()
    t = pq.read_table(os.path.join(sf001, "product_log_records.parquet"))
    pq.write_table(t.slice(0, 100), os.path.join(src, "a.parquet"))
    pq.write_table(t.slice(100, 100), os.path.join(src, "b.parquet"))
    work = tempfile.mkdtemp()
    stream = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(src)
    q = landing.start_hourly_landing(spark, stream, P.decode, os.path.join(work, "table"),
                                     os.path.join(work, "ckpt"), trigger={"availableNow": True})
    q.awaitTermination()
    files = C.files_table(spark, os.path.join(work, "ckpt"))
    assert {"metadata", "offsets/0", "commits/0"} <= {r.path for r in files.select("path").collect()}
    got = committed_offsets(files).collect()
    # a file source saves its position in the source log as logOffset
    assert got and all(r.topic is None and r.partition is None for r in got)
    assert max(r.next_offset for r in got) >= 1


def test_landing_and_quarantine_account_for_every_record_once(spark, odd):
    table, quarantine = P.land(spark, odd, with_quarantine=True)
    landed = P.read_landed(spark, table).count()
    q = quarantine.read(spark, "topic STRING, partition INT, offset BIGINT, reason STRING, raw STRING")
    assert q.select("topic", "partition", "offset").exceptAll(
        P.product_decode_quarantine(spark, odd).select("topic", "partition", "offset")).count() == 0
    distinct = spark.read.parquet(os.path.join(odd, "product_log_records.parquet")).select(
        "topic", "partition", "offset").distinct().count()
    assert landed + q.count() == distinct


def test_latest_state_merge_is_incremental_and_replay_safe(spark, sf001):
    work = tempfile.mkdtemp()
    table = os.path.join(work, "state")
    rows = P.decode(spark.read.parquet(os.path.join(sf001, "product_log_records.parquet")).distinct())
    # batches follow offsets within each partition: split each partition at its median offset
    rows = rows.where("is_object").withColumn(
        "_half", F.percent_rank().over(Window.partitionBy("topic", "partition").orderBy("offset"))).cache()
    first, second = rows.where("_half < 0.5"), rows.where("_half >= 0.5")
    P.merge_latest_state(spark, second, table)
    number, _ = VersionedTable(table).begin(spark)
    RecordLedger(table).note(first, number)  # a merge that was cut off after it noted its records
    P.merge_latest_state(spark, first, table)  # an older batch merged later
    P.merge_latest_state(spark, second, table)  # a replayed batch
    got = P.read_latest_state(spark, table)
    want = P.product_latest_state(spark, sf001)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
