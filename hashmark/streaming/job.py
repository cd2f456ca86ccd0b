"""A streaming job definition: the input stream, its micro-batch handler and a reader for its output."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hashmark.plans.workspace import Workspace


@dataclass(frozen=True)
class StreamJob:
    """A `foreachBatch` job. `apply_batch` must be idempotent: Spark retries with the same rows and batch ID."""

    workspace: Workspace
    name: str
    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start the job or resume it from its checkpoint. Keyword arguments go to `DataStreamWriter.trigger`."""
        writer = (
            self.stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.workspace.root}/checkpoints/{self.name}"
            )
            .foreachBatch(self.apply_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(availableNow=True).awaitTermination()
        return self.read()
