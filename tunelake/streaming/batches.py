"""Helpers for running streaming queries that write micro-batches to lake tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_BATCHES_PER_UPKEEP = 16


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    run_maintenance: Callable[[], object] | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch(batch_df, batch)` for each micro-batch.

    The query triggers every `interval`, or runs until it has caught up if no interval is given.
    After a restart, Spark replays the unfinished batch with the same rows. Its `batch` name is also
    the same, so tables can skip batches they have already committed. `run_maintenance` is called
    periodically between batches.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"stream {query_id} batch {batch_id}")
        if run_maintenance and (batch_id + 1) % _BATCHES_PER_UPKEEP == 0:
            run_maintenance()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(handle_batch).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
