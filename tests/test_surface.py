"""Reading real text files, SQL surfaces and sink helpers."""

import math
import os
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidepool.functions.aggregates import register_aggregates
from tidepool.functions.json import is_object, with_parsed
from tidepool.functions.time import day_key, epoch_to_text, hour_key, seconds_to_timestamp, text_to_timestamp
from tidepool.plans import sensors as S
from tidepool.sinks import bulk
from tidepool.sinks.insert import insert_select
from tidepool.sources import sensor_text


def test_read_lines_numbers_lines_per_file(spark):
    # files made up for this test, with an empty and a malformed line
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("sensor_1,1547718199,35.8\nsensor_6,1547718201,15.4\n\nx\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("sensor_7,1547718202,6.7")
    got = sorted((os.path.basename(r.file), r.line_no, r.value)
                 for r in sensor_text.read_lines(spark, folder).collect())
    assert got == [("a.csv", 1, "sensor_1,1547718199,35.8"), ("a.csv", 2, "sensor_6,1547718201,15.4"),
                   ("a.csv", 3, ""), ("a.csv", 4, "x"), ("b.csv", 1, "sensor_7,1547718202,6.7")]


def test_registered_mean_aggregate_agrees_with_job(spark, sf001):
    register_aggregates(spark)
    S.readings(spark, sf001, "skip").createOrReplaceTempView("readings")
    via_sql = {r.id: r.avg for r in spark.sql("SELECT id, mean_temp(temp) AS avg FROM readings GROUP BY id").collect()}
    job = {r.id: r.avg for r in S.sensor_mean_final(spark, sf001).collect()}
    assert via_sql.keys() == job.keys()
    for k, v in job.items():
        if math.isnan(v):
            assert math.isnan(via_sql[k])
        else:
            assert math.isclose(v, via_sql[k], rel_tol=1e-12)


@pytest.mark.parametrize("es,utc,shanghai", [
    (1615939200, ("2021-03-17", "00"), ("2021-03-17", "08")),
    (1615942799, ("2021-03-17", "00"), ("2021-03-17", "08")),
    (1615942800, ("2021-03-17", "01"), ("2021-03-17", "09")),
    (1616025599, ("2021-03-17", "23"), ("2021-03-18", "07")),
    (None, (None, None), (None, None)),
    (1714521662000, (None, None), (None, None)),
])
def test_partition_keys_in_zone(spark, es, utc, shanghai):
    df = spark.createDataFrame([(es,)], "es BIGINT").select(seconds_to_timestamp(F.col("es")).alias("t"))
    row = df.select(day_key(F.col("t")), hour_key(F.col("t")), day_key(F.col("t"), "Asia/Shanghai"),
                    hour_key(F.col("t"), "Asia/Shanghai")).first()
    assert (row[0], row[1]) == utc and (row[2], row[3]) == shanghai


def test_epoch_text_round_trip(spark):
    row = spark.createDataFrame([(1615939200,)], "es BIGINT").select(
        epoch_to_text(F.col("es")).alias("s")).select("s", text_to_timestamp(F.col("s")).alias("t")).first()
    assert row.s == "2021-03-17 00:00:00" and int(row.t.timestamp()) == 1615939200


def test_insert_select_binds_by_position(spark):
    spark.createDataFrame([(1, "a", 1615939200)], "id INT, name STRING, es BIGINT").createOrReplaceTempView("src")
    out = insert_select(spark, "SELECT id, name, date_format(timestamp_seconds(es), 'yyyy-MM-dd') FROM src",
                        "id INT, name STRING, dt STRING")
    assert out.columns == ["id", "name", "dt"] and out.first().dt == "2021-03-17"


def test_bulk_chunks_respect_row_and_byte_limits():
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "name": ["x" * 50] * 1000})
    chunks = list(bulk.cut_chunks(iter([batch, batch]), max_rows=300, max_bytes=10_000))
    assert sum(c.num_rows for c in chunks) == 2000
    assert all(c.num_rows <= 300 and (c.nbytes <= 10_000 or c.num_rows == 1) for c in chunks)


def test_bulk_load_retries_then_gives_up():
    calls = []

    def flaky(table, label):
        calls.append(label)
        if len(calls) < 3:
            raise OSError("store busy")

    assert bulk.load_with_retries(flaky, pa.table({"a": [1]}), "b0-p0-c0", retries=3, backoff_s=0) == 3

    def broken(table, label):
        raise OSError("store down")

    with pytest.raises(OSError):
        bulk.load_with_retries(broken, pa.table({"a": [1]}), "b0-p0-c1", retries=3, backoff_s=0)


def test_partition_keys_ignore_summer_time_of_the_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(F.timestamp_seconds(F.lit(1710037800)).alias("t")).select(
            day_key("t"), hour_key("t"), hour_key("t", "Asia/Shanghai")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2024-03-10", "02", "10")


@pytest.mark.parametrize("payload", ["{'id':1}", '{"id":1} junk', '{"id":1}{"id":2}', '{"id":1},{"id":2}', '{"id":NaN}', "[1]",
                                     '"id"', "1", "null", "", " ", '{"id":1', None])
def test_only_one_whole_json_object_counts(spark, payload):
    frame = spark.createDataFrame([(payload,), ('{"id": 7, "x": [1]}',)], "raw string")
    rows = with_parsed(frame, F.col("raw"), ["id"]).select(is_object(F.col("doc")).alias("ok"), "doc.id").collect()
    assert [tuple(r) for r in rows] == [(False, None), (True, "7")]


def test_numbers_end_with_the_field(spark):
    frame = spark.createDataFrame([("a,17\n,1",), ("a,17,1\n",), ("a,17,1\u0085",), ("a,17,1",)], "value string")
    assert [r.reason for r in sensor_text.classify(frame).collect()] == ["bad_ts", None, "bad_temp", None]
