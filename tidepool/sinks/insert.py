"""``INSERT INTO sink SELECT ...`` with columns bound by position.

A query feeding a sink need not name its columns as the sink does; the
select list binds to the sink's columns in order, with a cast to each sink type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def bind_by_position(df: DataFrame, sink_schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(sink_schema) if isinstance(sink_schema, str) else sink_schema
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"query has {len(df.columns)} columns, sink has {len(schema.fields)}")
    return df.select(*[F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields)])


def insert_select(spark: SparkSession, select_sql: str, sink_schema: StructType | str) -> DataFrame:
    """Run ``select_sql`` (batch or over a streaming view) and bind its columns to the sink by position."""
    return bind_by_position(spark.sql(select_sql), sink_schema)
