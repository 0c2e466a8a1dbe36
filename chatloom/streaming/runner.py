"""Runs a streaming query over log files and writes the results to a store.

Spark's state store handles deduplication and running aggregates, using fine-grained keys. There is
no watermark, because rows can arrive arbitrarily late and any number of times. Each micro-batch
contains the updated keys and is written in one transaction that also records its batch ID. This
makes writes idempotent when Spark replays a batch after a crash.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatloom.sources.scratch import materialize, scratch_scope
from chatloom.sources.store import Snapshot, Store, Transaction
from chatloom.sources.tables import stream_table


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    By default the query processes all available files in one batch and stops. If ``every`` is set,
    e.g. to ``"1 minute"``, it keeps running and polls for new files at that interval.
    """

    files_per_batch: int | None = None
    every: str | None = None


CATCH_UP = TriggerConfig()


class StreamJob:
    """A streaming job that resumes from the checkpoint in its own output directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None,
        pace: TriggerConfig,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._pace = pace
        self.output = Store(spark, output_dir)

    def source(self, table: str) -> DataFrame:
        """Read a log table from the input directory as a stream."""
        return stream_table(
            self._spark, self._data_dir, table, self._pace.files_per_batch
        )

    def run(
        self,
        stream: DataFrame,
        process_batch: Callable[[Transaction, DataFrame], object],
    ) -> Snapshot:
        """Call ``process_batch`` on each micro-batch and return a snapshot once the query stops."""

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self._spark):
                # Even a replayed batch must be computed to update the state store. The rest runs in
                # the caller's session, since the streaming session disables adaptive execution.
                updates = materialize(batch, self._spark)
                if batch_id != self.output.snapshot().counters.get("batch"):
                    with self.output.transaction() as store:
                        process_batch(store, updates)
                        store.counters["batch"] = batch_id

        interval = self._pace.every
        query = (
            stream.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .option("checkpointLocation", f"{self.output.root}/_checkpoint")
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if self.output.version() == 0:
            # Spark runs no batch when the source has no files, but readers expect the tables.
            with self.output.transaction() as store:
                process_batch(store, self._spark.createDataFrame([], stream.schema))
        return self.output.snapshot()
