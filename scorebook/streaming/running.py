"""Helpers to start and await streaming queries that write micro-batches to warehouse tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from scorebook.sources.scratch import scratch_scope

BatchWriter = Callable[[DataFrame, int], object]


def start_stream(
    df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint_path: str,
    trigger_interval: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its epoch ID to ``batch_writer``, which must tolerate a replay of the last batch.

    The query polls for new data every ``trigger_interval``, such as "5 minutes". Without an interval, it processes
    all available data and stops. A micro-batch's scratch tables are deleted once it is written.
    """

    def write_batch(batch_df: DataFrame, epoch_id: int) -> None:
        with scratch_scope(df.sparkSession):
            batch_writer(batch_df, epoch_id)

    stream_writer = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
    )
    return (
        stream_writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else stream_writer.trigger(availableNow=True)
    ).start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    started_queries = []
    try:
        for query in queries:
            started_queries.append(query)
        while active_queries := [
            query for query in started_queries if not query.awaitTermination(0.001)
        ]:
            active_queries[0].awaitTermination(1)
    finally:
        for query in started_queries:
            query.stop()
