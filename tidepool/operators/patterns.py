"""Event-sequence detection: an event meeting A immediately followed by one meeting B.

"Immediately" is strict adjacency: the match is decided by the very next event
of the same sequence (the same user, or the whole stream when unkeyed), in
event-time order with arrival order breaking ties. Any other event in between
ends the attempt, so events are never filtered to A and B before pairing.
With a time limit ``within``, a start whose next event does not come before
``start + within`` times out at that deadline; a next event inside the limit
that fails B discards the attempt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ordering import bucket_of, neighbour_in_order, quantile_bucket

MATCHED = "matched"
TIMED_OUT = "timeout"
DISCARDED = "discarded"


def with_next_event(events: DataFrame, key_cols: list[str], time_col: str, tie_cols: list[str],
                    fetch_cols: list[str], buckets: int | None = None,
                    bounds: list[float] | None = None) -> DataFrame:
    """Adds ``next_<c>`` for each fetched column from the next event of the same
    key (or of the whole stream when ``key_cols`` is empty). ``bounds`` (in the
    units of ``time_col``) skips the sketching job."""
    bucket = (bucket_of(F.col(time_col), bounds) if bounds is not None
              else quantile_bucket(events, time_col, buckets))
    staged = events.withColumn("_time_bucket", bucket)
    out = neighbour_in_order(staged, key_cols, [time_col, *tie_cols], "_time_bucket", fetch_cols, "next")
    return out.drop("_time_bucket")


def classify_starts(starts: DataFrame, time_col: str, next_time_col: str, next_is_b: Column,
                    within: int | None) -> DataFrame:
    """Adds ``status`` and ``end_time`` to start events that carry next-event columns.

    Without ``within``, a start followed by B is matched and every other start
    is discarded (it never times out). With ``within``: matched if the next event
    is B and comes less than ``within`` after the start; discarded if another
    event comes in that time; otherwise timed out at ``start + within``.
    """
    t = F.col(time_col)
    nt = F.col(next_time_col)
    if within is None:
        status = F.when(next_is_b, F.lit(MATCHED)).otherwise(F.lit(DISCARDED))
        end = nt
    else:
        inside = nt.isNotNull() & ((nt - t) < F.lit(within))
        status = (F.when(inside & next_is_b, F.lit(MATCHED))
                  .when(inside, F.lit(DISCARDED))
                  .otherwise(F.lit(TIMED_OUT)))
        end = F.when(inside, nt).otherwise(t + F.lit(within))
    return starts.withColumn("status", status).withColumn("end_time", end)
