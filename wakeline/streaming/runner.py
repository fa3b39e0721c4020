"""Write streaming queries to a versioned store with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.store import Store, Tables, upsert
from wakeline.sources.tables import Table

# Maps a micro-batch and the current store to the table changes to commit.
BatchStep = Callable[[DataFrame, Store], Tables]


@dataclass(frozen=True)
class StreamRun:
    """A single streaming job run, configured with the options common to all streaming jobs."""

    spark: SparkSession
    data_dir: str
    output: str | None = None
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, table: Table) -> DataFrame:
        return table.stream(self.spark, self.data_dir, self.files_per_batch)

    def commit_batches(
        self, stream: DataFrame, step: BatchStep, output_mode: str = "append"
    ) -> Store:
        """Apply `step` to each micro-batch, commit its result as a new version, and return the store.

        Recent versions are compacted as they accumulate, so each batch reads only a few even in a long-running stream.
        """
        store = Store.at(self.spark, self.output)

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            _commit_batch_idempotently(store, batch, batch_id, step)
            store.merge_recent()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.outputMode(output_mode).option(
            "checkpointLocation", f"{store.folder}/_progress"
        )
        writer.foreachBatch(commit_batch).trigger(**trigger).start().awaitTermination()
        return store

    def upsert_groups(
        self, aggregates: DataFrame, table_name: str, key_columns: Sequence[str]
    ) -> DataFrame:
        """Upsert the rows of a streaming aggregation updated by each micro-batch, and return the table."""
        store = self.commit_batches(
            aggregates,
            lambda batch, _: {table_name: upsert(batch, key_columns)},
            "update",
        )
        return store.read(table_name)


def _commit_batch_idempotently(
    store: Store, batch: DataFrame, batch_id: int, step: BatchStep
) -> None:
    """Commit a micro-batch, unless it is already committed and Spark is replaying it after a restart."""
    latest_version = store.newest()
    last_batch_id = latest_version.facts["batch_id"] if latest_version else -1
    if batch_id < last_batch_id:
        raise RuntimeError(
            f"The stream's progress is older than the tables in {store.folder}"
        )
    if batch_id == last_batch_id:
        # Stateful operators restore their state only if the replayed batch is executed.
        batch.write.format("noop").mode("append").save()
    else:
        store.commit(step(batch, store), batch_id=batch_id)
