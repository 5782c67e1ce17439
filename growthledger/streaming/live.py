"""Maintain a stored table from a stream using an idempotent `foreachBatch` sink."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from growthledger.storage.folders import Folder
from growthledger.storage.table import Batch

_BATCH_NAME = "stream"


@dataclass(frozen=True)
class LiveTable:
    """A table updated from `stream`: `absorb` writes each micro-batch, and `read` returns the current result.

    Spark may replay a micro-batch after a restart. Stored tables record their committed batches, and a
    batch is skipped if `is_stored` returns true, which gives exactly-once semantics. The stream's
    checkpoint is stored in `folder` alongside those tables, and they must be kept or deleted together.
    """

    stream: DataFrame
    folder: str
    absorb: Callable[[DataFrame, Batch], None]
    is_stored: Callable[[Batch], bool]
    read: Callable[[], DataFrame]
    output_mode: str = "append"

    def start(self, every: str = "1 minute") -> StreamingQuery:
        """Update the table at the trigger interval `every` until the returned query is stopped."""
        return self._start(processingTime=every)

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger) -> StreamingQuery:
        if self.is_stored(Batch(_BATCH_NAME)) and not Folder(
            self.stream.sparkSession, self.folder
        ).has("checkpoint"):
            # Batch IDs would restart at 0, and new batches would be skipped as already committed.
            raise FileNotFoundError(
                f"{self.folder} holds a stream's results but not its checkpoint"
            )
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._take)
            .trigger(**trigger)
            .start()
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = Batch(_BATCH_NAME, batch_id)
        if self.is_stored(batch):
            # A streaming aggregation commits its state only if its output is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.absorb(batch_df, batch)
