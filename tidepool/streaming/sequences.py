"""Order-then-pay detection on a stream, equal to the batch jobs whatever the micro-batches.

Each micro-batch continues the ordered scans of the batch jobs from a small state: the largest event
time seen, the events that the watermark has not passed, and the orders that still wait for the next
event. An event is late by the watermark as it arrived, also within its micro-batch. Events at or
below the last watermark are final, because anything earlier that still comes is late.

Later micro-batches must hold later arrivals. Outputs and state are written by batch id, so
a micro-batch that runs again replaces what its earlier attempt wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.patterns import DISCARDED, MATCHED, TIMED_OUT, classify_starts
from tidepool.plans import behaviour as B
from tidepool.session import checkpoint_root
from tidepool.sinks.snapshots import Snapshots
from tidepool.streaming.ledger import RecordLedger

EVENT = ["topic", "partition", "offset", "timestamp", "userid", "time", "behave"]
EVENT_SCHEMA = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, userid STRING, time BIGINT, behave STRING"
SETTLED_SCHEMA = ("userid STRING, time BIGINT, behave STRING, next_userid STRING, next_time BIGINT, next_behave STRING, "
                  "status STRING, end_time BIGINT")
#: what a row of the state is: the largest time seen, an event above the watermark, or an order without its next event
CLOCK, WAITING, OPEN = 0, 1, 2

Write = Callable[[DataFrame, int], None]


class OrderPayStream:
    """Settles every order: matched by the next event, discarded by it, or timed out ``within`` ms after the order.

    One sequence per user if ``keyed``, otherwise one for the whole stream. ``write`` takes the settled
    orders of a micro-batch and its id, and must replace what it wrote for that id before.
    """

    def __init__(self, write: Write, checkpoint_path: str, keyed: bool, within: int | None = None):
        self.write, self.path, self.keyed, self.within = write, checkpoint_path.rstrip("/"), keyed, within
        self.ledger, self.state = RecordLedger(self.path), Snapshots(f"{self.path}/pending", f"{EVENT_SCHEMA}, part INT")

    def start(self, records: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Starts on a stream of topic records, or goes on from the checkpoint."""
        writer = records.writeStream.foreachBatch(self._take).option("checkpointLocation", self.path)
        return writer.trigger(**(trigger or {"processingTime": "10 seconds"})).start()

    def close_input(self, spark: SparkSession) -> None:
        """Settles what still waits, for an input that has ended.

        It takes the id of the next micro-batch. So if input comes after all, that micro-batch replaces these results.
        """
        newest = self.state.newest(spark)
        if newest is not None:
            settled, _ = self._settle(newest[2], None)
            self.write(settled, newest[0] + 1)

    def _take(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        records = self.ledger.fresh(batch, batch_id).persist()
        pending = self.state.read(spark, batch_id)
        try:
            events = B.decode(records).where(F.col("time").isNotNull()).select(*EVENT)
            before = None if pending is None else pending.where(F.col("part") == CLOCK).first().time
            times = [t for t in (before, events.agg(F.max("time")).first()[0]) if t is not None]
            if times:
                seen, kept = max(times), B.with_lateness(events)
                if before is not None:
                    kept = kept.where(F.col("time") > before - B.LATE_DELAY_MS)
                rows = kept.where(~F.col("late")).select(*EVENT, F.lit(WAITING).alias("part"))
                rows = rows if pending is None else rows.unionByName(pending.where(F.col("part") != CLOCK))
                settled, left = self._settle(rows, seen - B.LATE_DELAY_MS)
                self.write(settled, batch_id)
                clock = spark.range(1).select(*[F.lit(seen if c == "time" else None).alias(c) for c in EVENT], F.lit(CLOCK).alias("part"))
                self.state.write(left.unionByName(clock), batch_id)
            self.ledger.note(records, batch_id)
        finally:
            records.unpersist()

    def _settle(self, rows: DataFrame, watermark: int | None) -> tuple[DataFrame, DataFrame]:
        """Orders settled by the events up to ``watermark`` (by all without one), and the rows that wait on."""
        final = F.lit(True) if watermark is None else F.col("time") <= watermark
        rows = rows.where(F.col("part") != CLOCK)
        following = B.with_next(rows.where(final), self.keyed).where(F.col("behave") == B.START_KIND).checkpoint()
        # without a next event yet, the earliest that can still come is just above the watermark
        open_ = F.col("next_time").isNull()
        waits = F.lit(False) if watermark is None else open_ if self.within is None else open_ & (F.col("time") + self.within > watermark + 1)
        settled = classify_starts(following.where(~waits), "time", "next_time", F.coalesce(F.col("next_behave") == B.NEXT_KIND, F.lit(False)), self.within)
        left = following.where(waits).select(*EVENT, F.lit(OPEN).alias("part")).unionByName(rows.where(~final).select(*EVENT, "part"))
        return settled.select("userid", "time", "behave", "next_userid", "next_time", "next_behave", "status", "end_time"), left


def to_targets(matches, timeouts) -> Write:
    """Writes matched orders to one target and timed-out ones, the side output, to another."""
    def write(settled: DataFrame, batch_id: int) -> None:
        matches.append(settled.where(F.col("status") == MATCHED), batch_id)
        timeouts.append(settled.where(F.col("status") == TIMED_OUT), batch_id)
    return write


__all__ = ["DISCARDED", "MATCHED", "SETTLED_SCHEMA", "TIMED_OUT", "OrderPayStream", "to_targets"]
