"""Run a streaming job, either once over the available data or continuously."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from airtally.operators.lineage import checkpoint
from airtally.sources.destination import Destination


@dataclass(frozen=True)
class LiveJob:
    """A streaming DataFrame, its micro-batch handler and a reader for its output table.

    Checkpoints are stored in the destination, so a job restarted there resumes where it stopped.
    After every batch, the output table is registered as a temp view under the job's name.
    """

    name: str
    destination: Destination
    stream: DataFrame
    update: Callable[[DataFrame, int], None]
    result: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return the output table."""
        self._start(availableNow=True).awaitTermination()
        return self._show()

    def follow(self, every: str = "1 minute") -> StreamingQuery:
        """Process new data at the given trigger interval until the returned query is stopped."""
        return self._start(processingTime=every)

    def _start(self, **trigger_options) -> StreamingQuery:
        return (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._take)
            .option(
                "checkpointLocation", self.destination.path(f"progress/{self.name}")
            )
            .trigger(**trigger_options)
            .start()
        )

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint the batch: streaming state requires it to be computed exactly once, but the
        # handler may read it twice, or not at all on a replay.
        self.update(checkpoint(batch_df), batch_id)
        self._show()

    def _show(self) -> DataFrame:
        result_df = self.result()
        result_df.createOrReplaceTempView(self.name)
        return result_df
