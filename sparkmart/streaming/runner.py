"""Start micro-batch queries."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sparkmart import files
from sparkmart.workspace import materialize, short_lived_intermediates

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class Run:
    """Checkpoint and trigger settings for a streaming query.

    Attributes:
        checkpoint: the checkpoint location; restarting with the same one resumes the query.
        every: the processing-time trigger interval, such as ``"2 minutes"`` or ``"0 seconds"``.
            If unset, the query processes all available data and stops.
    """

    checkpoint: str
    every: str | None = None

    @classmethod
    def under(cls, folder: str) -> "Run":
        """Create an ``availableNow`` run with its checkpoint next to the tables in ``folder``."""
        return cls(f"{folder}/checkpoint")

    def start(
        self,
        stream: DataFrame,
        name: str,
        handler: BatchHandler,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch, token)`` for each micro-batch.

        The token is an idempotency key: it is stable across retries of a batch and unique across checkpoints.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = batch.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if query_id is None:
                raise RuntimeError(
                    "The stream's id is not available; PySpark must run in pinned thread mode."
                )
            with short_lived_intermediates(batch.sparkSession):
                handler(batch, f"{query_id}-{batch_id}")

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        # Query names must be unique within a session, which may run the same job for several tables.
        unique_name = f"{name}-{crc32(self.checkpoint.encode()):08x}"
        writer = (
            stream.writeStream.queryName(unique_name)
            .outputMode(output_mode)
            .trigger(**trigger)
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .foreachBatch(process_batch)
            .start()
        )

    def start_updates(
        self, aggregate: DataFrame, name: str, handler: BatchHandler
    ) -> StreamingQuery:
        """Like ``start``, but in update mode: each batch holds the changed groups of a streaming aggregate.

        Each batch must be computed exactly once to advance Spark's state, so it is materialized even if ``handler`` skips it.
        """
        return self.start(
            aggregate,
            name,
            lambda batch, token: handler(materialize(batch), token),
            "update",
        )


def skip_backlog(stream: DataFrame, checkpoint: str) -> None:
    """Make a file stream skip existing files, unless it is resuming from a previously used checkpoint.

    Existing files are marked as processed in the checkpoint without being read, which can take several batches.
    If this is interrupted, the next start is treated as the first and skips all files present at that point.
    """
    spark = stream.sparkSession
    started_marker = f"{checkpoint}/skipping-backlog"
    completed_marker = f"{checkpoint}/backlog-skipped"
    has_prior_run = not files.exists(spark, started_marker) and files.list_names(
        spark, f"{checkpoint}/offsets"
    )
    if has_prior_run or files.exists(spark, completed_marker):
        return
    files.touch(spark, started_marker)
    Run(checkpoint).start(
        stream, "skip-backlog", lambda batch, token: None
    ).awaitTermination()
    files.touch(spark, completed_marker)


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch while it is written to multiple sinks. Lost blocks are recomputed from the source."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()
