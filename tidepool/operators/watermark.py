"""Event-time watermarks over an arrival order.

A watermark trails the largest event time seen so far by a fixed delay. An
event whose time is at or below the watermark when it arrives is late. The
largest time among earlier arrivals is an ordered scan over the whole input,
done here with balanced buckets (see ``ordering``), not in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordering import bucket_of, previous_max, quantile_bucket


def with_watermark_before(df: DataFrame, time_col: str, arrival_cols: list[str], arrival_numeric: str,
                          delay, out_col: str = "watermark", buckets: int | None = None,
                          bounds: list[float] | None = None) -> DataFrame:
    """Adds ``out_col`` = (largest non-null ``time_col`` among rows arriving
    earlier) minus ``delay``; NULL when nothing arrived earlier.

    ``arrival_numeric`` is a numeric column that orders like the first arrival
    column (for a timestamp, its epoch microseconds); buckets are cut on it.
    ``delay`` is a number for numeric times or an interval column for timestamps.
    ``bounds`` (in the units of ``arrival_numeric``) skips the sketching job.
    """
    bucket = (bucket_of(F.col(arrival_numeric), bounds) if bounds is not None
              else quantile_bucket(df, arrival_numeric, buckets))
    staged = df.withColumn("_arrival_bucket", bucket)
    out = previous_max(staged, time_col, arrival_cols, "_arrival_bucket", "_seen_max")
    delay_col = delay if not isinstance(delay, (int, float)) else F.lit(delay)
    return out.withColumn(out_col, F.col("_seen_max") - delay_col).drop("_seen_max", "_arrival_bucket")


def is_late(time_col: str, watermark_col: str = "watermark"):
    """Late: the event time is at or below the watermark it arrived under."""
    return F.coalesce(F.col(time_col) <= F.col(watermark_col), F.lit(False))
