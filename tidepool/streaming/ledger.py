"""Taking every topic record once, however late or often it is delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tidepool.operators.intervals import merged_ranges, outside, ranges_of
from tidepool.sinks.snapshots import Snapshots
from tidepool.sources.topics import RECORD_ID

PLACE = ["topic", "partition"]


class RecordLedger:
    """The records a stream has taken, as ranges of offsets per topic partition.

    Ranges grow together as the offsets between them arrive, so the ledger's size follows the
    gaps in the topic, not the number of records or micro-batches. Nothing is dropped for being late.
    A micro-batch that runs again ignores what its earlier attempt noted.
    """

    def __init__(self, checkpoint_path: str):
        self.taken = Snapshots(f"{checkpoint_path.rstrip('/')}/ledger", "topic STRING, partition INT, first BIGINT, last BIGINT")

    def fresh(self, batch: DataFrame, *ignored: int) -> DataFrame:
        """The records of ``batch``, each once, that no micro-batch took but those with an ``ignored`` id."""
        taken, batch = self.taken.read(batch.sparkSession, *ignored), batch.dropDuplicates(RECORD_ID)
        return batch if taken is None else outside(batch, taken, PLACE, "offset")

    def note(self, records: DataFrame, batch_id: int, *ignored: int) -> None:
        """Notes the records of a micro-batch after its output is written."""
        taken, ranges = self.taken.read(records.sparkSession, batch_id, *ignored), ranges_of(records, PLACE, "offset")
        self.taken.write(merged_ranges(ranges if taken is None else ranges.unionByName(taken), PLACE), batch_id, *ignored)
