"""Exactly-once publishing of streaming micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from payrel.sources.store import Draft, Version, open_store
from payrel.workspace import scratch_scope


@dataclass(frozen=True)
class StreamJob:
    """A stream with callbacks to apply each micro-batch to a store and read the results.

    Jobs that buffer results while waiting for late data can provide ``flush`` to write them out.
    """

    stream: DataFrame
    apply_batch: Callable[[DataFrame, Draft], None]
    read: Callable[[Version], DataFrame]
    flush: Callable[[Draft], None] | None = None

    def start(self, store_path: str, every: str | None = None) -> StreamingQuery:
        """Process the backlog and stop, or keep running with ``every`` as the trigger interval.

        Each batch's tables are published together with its batch id. If the job stops before Spark
        commits the batch to the checkpoint, the replayed batch is detected by its id and skipped.
        """
        spark = self.stream.sparkSession
        version = open_store(spark, store_path)

        def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
            nonlocal version
            with scratch_scope(spark):
                last_batch_id = version.notes.get("batch_id")
                if last_batch_id is not None and (
                    batch_id <= last_batch_id or batch_df.isEmpty()
                ):
                    return
                draft = version.draft()
                self.apply_batch(batch_df, draft)
                version = draft.publish(batch_id=batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.option(
                "checkpointLocation", f"{store_path}/_checkpoint"
            )
            .foreachBatch(publish_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, store_path: str) -> DataFrame:
        """Process all available messages and return the results."""
        self.start(store_path).awaitTermination()
        return self.read(open_store(self.stream.sparkSession, store_path))

    def close(self, store_path: str) -> Version:
        """Process the backlog, then flush buffered results. The job can be resumed afterwards."""
        spark = self.stream.sparkSession
        self.start(store_path).awaitTermination()
        version = open_store(spark, store_path)
        last_batch_id = version.notes.get("batch_id")
        if self.flush is None or version.notes.get("closed_after") == last_batch_id:
            return version
        draft = version.draft()
        with scratch_scope(spark):
            self.flush(draft)
        return draft.publish(closed_after=last_batch_id)
