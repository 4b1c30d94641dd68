"""Base class for streaming jobs with idempotent micro-batches and a checkpoint stored alongside their tables."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wardlake.session import get_unset_settings, overridden
from wardlake.sources.tables import Output, Table
from wardlake.tasks import get_parallelism
from wardlake.workspace import list_dir, materialize, scratch_scope

# These jobs accept arbitrarily late data, so there is no watermark and the state must be able to exceed memory.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that incrementally updates tables in ``output``.

    On restart, Spark replays the uncommitted micro-batch with the same batch ID. Table writes are idempotent
    per batch ID, so a restart neither loses nor duplicates data.
    """

    def __init__(self, output: Output) -> None:
        self.output, self.spark = output, output.spark

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before ``apply``. Aggregations emit only the groups updated in each micro-batch."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one materialized micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for all batches processed so far."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job, triggering every ``interval``. If omitted, process the available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch: stateful operators commit only if it is fully consumed, and must run only once.
            with scratch_scope(self.spark):
                self.apply(materialize(batch_df, self.spark), batch_id)

        checkpoint_path = f"{self.output.path}/checkpoints/{type(self).__name__}"
        if not list_dir(self.spark, checkpoint_path) and self._has_written():
            # Batch IDs would restart at 0, and new batches would be skipped as already committed.
            raise FileNotFoundError(
                f"the tables have batches, but their checkpoint is gone: {checkpoint_path}"
            )

        writer = (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        # A streaming query copies the session config on start, so the overrides are only needed until then.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
        }
        with overridden(
            self.spark,
            get_unset_settings(self.spark, STATE_SETTINGS) | shuffle_settings,
        ):
            return writer.start(checkpointLocation=checkpoint_path)

    def _has_written(self) -> bool:
        return any(
            isinstance(table, Table) and table.written_by(0) is not None
            for table in vars(self).values()
        )
