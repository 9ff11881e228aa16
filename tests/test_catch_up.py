"""Streams that catch up on a topic partition by partition take every record once."""

import os
import tempfile

from pyspark.sql import functions as F

from tidepool.plans import names, products
from tidepool.sinks.targets import ParquetTarget
from tidepool.sources.topics import RECORD_SCHEMA
from tidepool.streaming import landing
from tidepool.streaming import names as name_streams


def _by_partition(spark, folder, table, topic):
    """One file for each few partitions, so every micro-batch starts at the beginning of the topic again."""
    records = spark.read.parquet(f"{folder}/{table}.parquet").where(F.col("topic") == topic)
    parts = tempfile.mkdtemp(prefix="catch-up-")
    for i in range(3):
        # made-up redelivery: the first partition's records arrive again with every batch
        own = records.where((F.col("partition") % 3 == i) | (F.col("partition") == 0))
        own.coalesce(1).write.parquet(f"{parts}/{i}")
    return parts


def _runs(spark, parts, start):
    """The first file alone, then a restart that sees the others."""
    for files in (["0"], ["0", "1", "2"]):
        paths = "{" + ",".join(files) + "}"
        records = spark.readStream.schema(RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{parts}/{paths}")
        name_streams.run_to_end(start(records))


def test_hourly_landing_loses_and_repeats_nothing(spark, sf0001):
    parts, work = _by_partition(spark, sf0001, "product_log_records", "product_log"), tempfile.mkdtemp()
    dropped = ParquetTarget(f"{work}/dropped")
    _runs(spark, parts, lambda records: landing.start_hourly_landing(
        spark, records, products.decode, f"{work}/table", f"{work}/checkpoint", trigger={"availableNow": True}, quarantine=dropped))
    got, want = products.read_landed(spark, f"{work}/table"), products.decoded_rows(spark, sf0001)
    want = want.select(*got.columns)
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    rejects = dropped.read(spark, "topic STRING, partition INT, offset BIGINT, reason STRING, raw STRING")
    assert rejects.count() == products.product_decode_quarantine(spark, sf0001).count()


def test_name_stream_loses_and_repeats_nothing(spark, sf0001):
    parts, work = _by_partition(spark, sf0001, "name_records", "id_names"), tempfile.mkdtemp()
    target = ParquetTarget(os.path.join(work, "names"))
    _runs(spark, parts, lambda records: name_streams.start_names_to_target(
        records, target, f"{work}/checkpoint", trigger={"availableNow": True}))
    got, want = target.read(spark, "name STRING").select("name"), names.messages(spark, sf0001).select("name")
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
