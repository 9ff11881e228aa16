"""Streaming forms of the sensor jobs.

They take a streaming DataFrame of sensor lines and return a streaming DataFrame to
write with ``writeStream``; state lives in the query's checkpoint, so a restarted query
continues where it left off. Order-then-pay detection is in ``sequences``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.sources import sensor_text
from tidepool.streaming.stateful import mean_changelog_stream, top2_changelog_stream


def sensor_readings(lines: DataFrame, on_bad_line: str = "fail") -> DataFrame:
    return sensor_text.decode(lines, on_bad_line)


def sensor_mean_changelog_stream(lines: DataFrame, on_bad_line: str = "fail") -> DataFrame:
    r = sensor_readings(lines, on_bad_line)
    return mean_changelog_stream(
        r, "id", ["file", "line_no"], "temp", None,
        "file STRING, line_no BIGINT, is_add BOOLEAN, id STRING, avg DOUBLE", ["file", "line_no"], "avg")


def sensor_top2_changelog_stream(lines: DataFrame, on_bad_line: str = "fail") -> DataFrame:
    r = sensor_readings(lines, on_bad_line)
    return top2_changelog_stream(
        r, "id", ["file", "line_no"], "temp",
        "file STRING, line_no BIGINT, is_add BOOLEAN, rank INT, id STRING, v DOUBLE", ["file", "line_no"])


def change_feed_mean_changelog_stream(changes: DataFrame) -> DataFrame:
    c = changes.where(F.col("temp").isNotNull())
    sign = F.when(F.col("is_add"), F.lit(1)).otherwise(F.lit(-1))
    c = c.select("seq", "sensor_id", (F.col("temp") * sign).alias("signed"), sign.cast("bigint").alias("w"))
    return mean_changelog_stream(c, "sensor_id", ["seq"], "signed", "w",
                                 "seq BIGINT, is_add BOOLEAN, sensor_id STRING, mean DOUBLE", ["seq"], "mean")


def sensor_id_hashes_stream(lines: DataFrame, on_bad_line: str = "fail", factor: int = 31) -> DataFrame:
    """Append-only stream of readings with the hash of their sensor id."""
    from tidepool.plans.sensors import id_hashes
    return id_hashes(sensor_readings(lines, on_bad_line), factor)
