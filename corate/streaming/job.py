"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from corate.plans.scratch import materialize, scratch_scope
from corate.sources.storage import Storage
from corate.sources.versions import VersionedFolder


class StreamJob(ABC):
    """A streaming job with its checkpoint and tables under ``streams/<name>``. Restarts resume from the checkpoint.

    No job sets a watermark: arbitrarily late events are still processed, so state is retained for every key.
    """

    name: str
    input_table: str

    def __init__(self, storage: Storage):
        self.storage = storage

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Spark manages their state; aggregations emit only updated rows."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform``'s output. Must be idempotent, as a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if given a ``trigger_interval`` such as "1 minute"."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                self.storage.path("streams", self.name, "checkpoint"),
            )
            .foreachBatch(self._handle)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def folder(self, table: str) -> VersionedFolder:
        return self.storage.folder("streams", self.name, table)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that repeated reads update the state store only once and joins have size statistics.
        with scratch_scope(self.storage.spark):
            self.write_batch(materialize(batch_df, self.storage.spark), batch_id)
