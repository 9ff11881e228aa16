"""Streams equal the batch jobs, across several micro-batches and a restart."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidepool.plans import behaviour as B
from tidepool.plans import partials as P
from tidepool.plans import sensors as S
from tidepool.sources.topics import RECORD_SCHEMA
from tidepool.sinks.targets import ParquetTarget
from tidepool.streaming import jobs
from tidepool.streaming.names import run_to_end
from tidepool.streaming.sequences import SETTLED_SCHEMA, OrderPayStream, to_targets


def _run(stream_df, out_dir, checkpoint):
    q = (stream_df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out_dir))
    q.awaitTermination()
    assert q.exception() is None


def _split_table(spark, src, name, pieces, order_col):
    """Copy a table into several Parquet files, one micro-batch each."""
    folder = tempfile.mkdtemp(prefix=f"{name}-parts-")
    rows = pq.read_table(src).sort_by([(c, "ascending") for c in order_col])
    step = max(1, len(rows) // pieces + 1)
    for i in range(0, len(rows), step):
        path = os.path.join(folder, f"part-{i:08d}.parquet")
        pq.write_table(rows.slice(i, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


@pytest.mark.parametrize("stream_fn,batch_fn,table,order", [
    (jobs.sensor_mean_changelog_stream, S.sensor_mean_changelog, "sensor_lines", ["file", "line_no"]),
    (jobs.sensor_top2_changelog_stream, S.sensor_top2_changelog, "sensor_lines", ["file", "line_no"]),
])
def test_sensor_changelog_stream_equals_batch(spark, sf001, stream_fn, batch_fn, table, order):
    folder = _split_table(spark, os.path.join(sf001, f"{table}.parquet"), table, 4, order)
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    lines = (spark.readStream.schema("file STRING, line_no BIGINT, value STRING")
             .option("maxFilesPerTrigger", 1).parquet(folder))
    _run(stream_fn(lines, "skip"), out, ckpt)
    got = spark.read.parquet(out)
    want = batch_fn(spark, sf001)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


def test_change_feed_stream_equals_batch_across_restart(spark, sf001):
    folder = _split_table(spark, os.path.join(sf001, "reading_changes.parquet"), "changes", 3, ["seq"])
    files = sorted(os.listdir(folder))
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    schema = "seq BIGINT, sensor_id STRING, temp DOUBLE, is_add BOOLEAN, changed_at TIMESTAMP"
    # first run sees only the first file, the restart sees the rest
    hidden = os.path.join(folder, "_hold")
    os.makedirs(hidden)
    for f in files[1:]:
        os.rename(os.path.join(folder, f), os.path.join(hidden, f))
    _run(jobs.change_feed_mean_changelog_stream(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)), out, ckpt)
    for f in files[1:]:
        os.rename(os.path.join(hidden, f), os.path.join(folder, f))
    _run(jobs.change_feed_mean_changelog_stream(
        spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)), out, ckpt)
    got = spark.read.parquet(out)
    want = P.change_feed_mean_changelog(spark, sf001)
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0


BASE = 1_700_000_000_000
# Six scripted events: order and pay alternating across six users, at fixed offsets.
SAMPLE = [("1", 0, "order"), ("2", 3000, "pay"), ("3", 7000, "order"), ("4", 10000, "pay"),
          ("5", 14000, "order"), ("6", 15000, "pay")]


def _records_folder(events, batches):
    """Topic records holding JSON behaviour events, written as one file per micro-batch."""
    folder = tempfile.mkdtemp(prefix="behaviour-")
    offset = 0
    for b, chunk in enumerate(batches):
        rows = []
        for i in chunk:
            user, t, kind = events[i]
            payload = json.dumps({"userid": user, "time": BASE + t, "behave": kind}).encode()
            rows.append({"key": None, "value": payload, "topic": "user_behaviour", "partition": 0,
                         "offset": offset, "timestamp": pa.scalar(BASE + 1000 * offset, pa.timestamp("ms")).as_py(),
                         "timestampType": 0})
            offset += 1
        table = pa.Table.from_pylist(rows, schema=pa.schema([
            ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
            ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())]))
        path = os.path.join(folder, f"batch-{b:04d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + b, 1_700_000_000 + b))
    return folder


def _settled(spark, folder, keyed, within):
    """Orders settled over a folder with one file per micro-batch; the stream stops after the first and resumes."""
    work = tempfile.mkdtemp()
    target = ParquetTarget(f"{work}/settled")
    for path in (f"{folder}/{min(os.listdir(folder))[:-1]}*", folder):
        records = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(path)
        stream = OrderPayStream(target.append, f"{work}/checkpoint", keyed, within)
        run_to_end(stream.start(records, trigger={"availableNow": True}))
    stream.close_input(spark)
    return target.read(spark, SETTLED_SCHEMA)


def _paid(settled):
    return settled.where(F.col("status") == "matched")


def _text(settled, user):
    return B.render_event(F.col(user), F.col("next_time"), F.col("next_behave")).alias("text")


@pytest.mark.parametrize("pieces,keyed,within,job", [
    (5, False, None, B.order_then_pay_alerts), (5, True, None, B.order_pay_per_user), (5, True, B.DEFAULT_WITHIN_MS, B.order_pay_timeouts),
    (5, False, B.DEFAULT_WITHIN_MS, B.order_then_pay_within), (1, False, B.DEFAULT_WITHIN_MS, B.order_then_pay_within)])
def test_order_pay_stream_equals_the_batch_job(spark, sf0001, pieces, keyed, within, job):
    folder = _split_table(spark, f"{sf0001}/{B.TABLE}.parquet", B.TABLE, pieces, ["timestamp", "partition", "offset"])
    got, want = _settled(spark, folder, keyed, within), job(spark, sf0001)
    if job is B.order_then_pay_alerts:
        got = _paid(got).select("userid", "time", "next_userid", "next_time", _text(got, "next_userid"))
    elif job is B.order_pay_per_user:
        got = _paid(got).select("userid", "time", "next_time", _text(got, "userid"))
    else:
        got = got.select("userid", "time", "status", "end_time", *[F.when(F.col("status") != "timeout", F.col("next_userid"))] * (not keyed))
        want = want.drop("text")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str) and want.count() > 0


def test_an_event_is_late_by_the_watermark_within_its_batch(spark):
    # made-up events of one user: the pay comes after a view 5001 ms later, once in the same micro-batch and once in the next
    events = [("1", 10000, "order"), ("1", 20000, "view"), ("1", 14999, "pay"), ("1", 15000, "cart")]
    for batches in ([[0, 1, 2, 3]], [[0, 1], [2, 3]], [[0], [1], [2], [3]]):
        rows = _settled(spark, _records_folder(events, batches), True, None).collect()
        assert [(r.time - BASE, r.status, r.next_behave) for r in rows] == [(10000, "discarded", "cart")]


def test_hash_stream_over_text_files_equals_batch(spark):
    from tidepool.plans.sensors import id_hashes
    from tidepool.sources import sensor_text
    folder = tempfile.mkdtemp(prefix="sensor-text-")
    # lines made up for this test, including a malformed one and an empty one
    days = {"2019-01-17": ["sensor_1,1547718199,35.8", "sensor_6,1547718201,15.4", "bad line"],
            "2019-01-18": ["sensor_7,1547718202,6.7", "a😀_b,1547718203,1.0", ""]}
    for i, (day, lines) in enumerate(sorted(days.items())):
        path = os.path.join(folder, f"{day}.csv")
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out, ckpt = tempfile.mkdtemp(), tempfile.mkdtemp()
    _run(jobs.sensor_id_hashes_stream(sensor_text.stream_lines(spark, folder, 1), "skip"), out, ckpt)
    got = spark.read.parquet(out)
    want = id_hashes(sensor_text.decode(sensor_text.read_lines(spark, folder), "skip"))
    assert got.count() == 4
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_timeouts_go_to_their_own_sink(spark):
    work = tempfile.mkdtemp()
    records = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(_records_folder(SAMPLE, [[0, 1, 2], [3, 4, 5]]))
    matches, timeouts = ParquetTarget(f"{work}/matches"), ParquetTarget(f"{work}/timeouts")
    stream = OrderPayStream(to_targets(matches, timeouts), f"{work}/checkpoint", keyed=False, within=3000)
    run_to_end(stream.start(records, trigger={"availableNow": True}))
    stream.close_input(spark)
    assert [r.userid for r in matches.read(spark, SETTLED_SCHEMA).collect()] == ["5"]
    assert {(r.userid, r.end_time - BASE) for r in timeouts.read(spark, SETTLED_SCHEMA).collect()} == {("1", 3000), ("3", 10000)}
