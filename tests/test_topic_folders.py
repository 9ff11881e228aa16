"""Streams read a topic that is stored as a folder of files."""

import pytest

from tidepool.plans import names, products
from tidepool.sources.topics import RECORD_SCHEMA

LANDED = [(0, "n0", None, "1970-01-01", "00"), (1, "n1", None, "1970-01-01", "00"), (2, "n2", None, "1970-01-01", "01")]


@pytest.mark.parametrize("job, table, topic, want", [
    (names.names_to_jdbc, "name_records", "id_names", [("n0",), ("n1",), ("n2",)]),
    (products.hourly_parquet_backfill, "product_log_records", "product_log", LANDED),
    (products.hourly_product_counts, "product_log_records", "product_log", [("1970-01-01", "00", 2), ("1970-01-01", "01", 1)]),
    (names.names_to_olap_bulk, "name_records", "id_names", [(0, "n0"), (1, "n1"), (2, "n2")]),
    (products.products_to_hourly_parquet, "product_log_records", "product_log", LANDED)])
def test_stream_reads_all_files_of_a_topic(spark, tmp_path, job, table, topic, want):
    # made-up messages
    value = "encode(concat('{\"id\": ', id, ', \"name\": \"n', id, '\", \"es\": ', id * 1800, '}'), 'utf-8')"
    rows = spark.range(3).selectExpr("CAST(NULL AS BINARY) key", f"{value} value", f"'{topic}' topic", "0 partition", "id offset",
                                     "timestamp_seconds(id) timestamp", "0 timestampType")
    rows.to(spark.createDataFrame([], RECORD_SCHEMA).schema).repartition(3, "offset").write.parquet(f"{tmp_path}/{table}.parquet")
    assert sorted(map(tuple, job(spark, str(tmp_path)).collect())) == want
