"""Exactly-once micro-batch sink for a table store."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from courtlake.sources.scratch import temporary_table
from courtlake.sources.store import Transaction, TableStore


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to a table store.

    A batch's changes and its ID are committed in the same transaction. When Spark replays a batch
    after a failure, it is therefore either applied for the first time or skipped as a duplicate.
    No job sets a watermark, so late rows are never dropped.
    """

    name: str
    stream: DataFrame
    apply_batch: Callable[[Transaction, DataFrame], None]
    output_mode: str = "append"

    def start(self, store: TableStore, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with an interval trigger (e.g. "1 minute") or availableNow."""
        last_batch_key = f"last_batch:{self.name}"

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            if (
                batch_id > store.current().notes.get(last_batch_key, -1)
                and not batch_df.isEmpty()
            ):
                with store.change() as txn:
                    self.apply_batch(txn, batch_df)
                    txn.notes[last_batch_key] = batch_id

        def materialize_and_commit(batch_df: DataFrame, batch_id: int) -> None:
            # Computing a batch advances the streaming state, so materialize it once and in full.
            # Reading it back in the store's session also restores adaptive query execution.
            with temporary_table(store.spark, batch_df) as updates_df:
                commit_batch(updates_df, batch_id)

        batch_handler = (
            materialize_and_commit if self.output_mode == "update" else commit_batch
        )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.stream.writeStream.foreachBatch(batch_handler)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.root}/_checkpoints/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def drain(self, store: TableStore) -> TableStore:
        """Process all input that has arrived since the last run, then stop."""
        self.start(store).awaitTermination()
        return store
