"""Shared streaming utilities. Each job keeps its checkpoint and stored tables in one folder.

On restart, Spark replays the unfinished micro-batch with the same lines and batch ID. Writes are
idempotent: each table commits the batch ID atomically with the rows and skips batches it has
already committed. This gives exactly-once results, even if a job stops between two table commits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyline.sinks.tables import StoredTable


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return True if the micro-batch has not yet been committed to the table."""
    return table.latest().progress.get("batch_id", -1) < batch_id


@dataclass(frozen=True)
class StreamJob:
    """A streaming job with input `rows`, a `foreachBatch` handler `step` and a `result` reader."""

    rows: DataFrame
    step: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]
    folder: str
    output_mode: str = "append"

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        With a trigger `interval` such as `5 minutes`, the query keeps polling for new files.
        Otherwise it processes the currently available files and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self.step)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all currently available files and return the stored result."""
        self.start().awaitTermination()
        return self.result()
