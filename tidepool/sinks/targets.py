"""Append targets for micro-batches, tagged with the batch id.

A streaming query may run a micro-batch again after a failure. Each target
makes that harmless. The Parquet target replaces its folder for the batch id
through Spark's dynamic partition overwrite. The JDBC target tags each attempt
so readers can drop replayed ones.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.session import new_work_dir

BATCH_ID = "batch_id"
ATTEMPT_AT = "attempt_at"


@dataclass
class ParquetTarget:
    """A Parquet table with one folder per batch (``batch_id=<n>``), replaced as a whole on replay."""
    path: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn(BATCH_ID, F.lit(int(batch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_ID).parquet(self.path))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return spark.read.schema(f"{schema}, {BATCH_ID} BIGINT").parquet(self.path)


@dataclass
class JdbcTarget:
    """A database table written through Spark's JDBC writer.

    Every row carries ``batch_id`` and ``attempt_at`` (when this attempt of the
    batch was written). A batch run again after a failure is appended again with
    a later ``attempt_at``; ``without_replays`` keeps only the last attempt of each
    batch, so readers see every record once. ``batch_size`` is the JDBC insert
    batch size (1 is a plain insert per row).
    """
    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    batch_size: int = 1

    def append(self, df: DataFrame, batch_id: int) -> None:
        (df.withColumn(BATCH_ID, F.lit(int(batch_id))).withColumn(ATTEMPT_AT, F.current_timestamp()).write
         .option("batchsize", str(self.batch_size))
         .jdbc(self.url, self.table, mode="append", properties=self.properties))

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        return without_replays(spark.read.jdbc(self.url, self.table, properties=self.properties))


def own_table(rows: DataFrame, name: str) -> DataFrame:
    """Writes rows, such as rejects, to a new table under the checkpoint root and returns it as read back."""
    path = f"{new_work_dir(rows.sparkSession, name)}/table"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def without_replays(df: DataFrame) -> DataFrame:
    """Rows of the last attempt of each batch (one small aggregate per batch id, joined back)."""
    last = df.groupBy(BATCH_ID).agg(F.max(ATTEMPT_AT).alias("_last"))
    return (df.join(last, BATCH_ID).where(F.col(ATTEMPT_AT) == F.col("_last"))
            .drop("_last"))
