"""The state of a stream after each micro-batch, in two folders that take turns.

A micro-batch reads the last complete state before it and writes the next one over the
older folder. So the state takes the room of two snapshots however long the stream runs,
and a micro-batch that runs again, or one cut off while it wrote, finds what it first read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sinks.files import MARKER, exists

AFTER = "after_batch"


@dataclass
class Snapshots:
    path: str
    schema: str

    def newest(self, spark: SparkSession, *ignored: int) -> tuple[int, int, DataFrame] | None:
        """Micro-batch, folder and rows of the newest complete state that no ``ignored`` micro-batch wrote."""
        found = []
        for folder in (0, 1):
            path = f"{self.path}/{folder}"
            if exists(spark, f"{path}/{MARKER}"):
                rows = spark.read.schema(f"{self.schema}, {AFTER} BIGINT").parquet(path)
                first = rows.select(AFTER).first()
                if first is not None and first[0] not in ignored:
                    found.append((first[0], folder, rows.drop(AFTER)))
        return max(found, key=lambda f: f[0]) if found else None

    def read(self, spark: SparkSession, *ignored: int) -> DataFrame | None:
        """The newest state but those that the ``ignored`` micro-batches wrote; None if there is none."""
        found = self.newest(spark, *ignored)
        return found and found[2]

    def write(self, rows: DataFrame, batch_id: int, *ignored: int) -> None:
        """Writes the state after ``batch_id``; it must have a row. The state that ``read`` returns stays untouched."""
        found = self.newest(rows.sparkSession, batch_id, *ignored)
        folder = 1 - found[1] if found else 0
        rows.withColumn(AFTER, F.lit(int(batch_id))).write.mode("overwrite").parquet(f"{self.path}/{folder}")
