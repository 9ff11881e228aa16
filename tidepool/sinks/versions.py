"""Tables that are replaced as a whole, so that a crash never leaves a half-written one.

Every write makes a new version in a folder of its own. Readers take the last version
that Spark finished; older ones stay until their owner removes them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidepool.sinks.files import MARKER, children, exists, touch


@dataclass
class VersionedTable:
    path: str

    def _data(self, number: int) -> str:
        return f"{self.path.rstrip('/')}/v{number}/data"

    def _numbers(self, spark: SparkSession) -> list[int]:
        return sorted(int(name[1:]) for name in children(spark, self.path) if re.fullmatch(r"v[0-9]+", name))

    def _finished(self, spark: SparkSession, number: int) -> bool:
        return exists(spark, f"{self._data(number)}/{MARKER}")

    def read(self, spark: SparkSession, schema: str) -> DataFrame | None:
        """The last finished version; None if there is none yet."""
        for number in reversed(self._numbers(spark)):
            if self._finished(spark, number):
                return spark.read.schema(schema).parquet(self._data(number))
        return None

    def begin(self, spark: SparkSession) -> tuple[int, list[int]]:
        """Reserves the next version. Returns its number and those of all unfinished versions, its own included."""
        numbers = self._numbers(spark)
        number = max(numbers, default=0) + 1
        touch(spark, f"{self.path.rstrip('/')}/v{number}/_begun")
        return number, [n for n in numbers if not self._finished(spark, n)] + [number]

    def finish(self, table: DataFrame, number: int) -> None:
        """Writes the reserved version; readers see it once it is complete."""
        table.write.parquet(self._data(number))
