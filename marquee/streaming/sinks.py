"""Streaming sinks and query lifecycle helpers.

`every` is a trigger interval such as '1 minute'. If it is None, the query processes all available data and stops.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marquee.sources.folders import ensure_text
from marquee.sources.stored import Load

_POLL_SECONDS = 1


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries and a function that reads its main output table at any time."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> RunningJob:
        """Block until all queries terminate. If one fails, the others are stopped."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()
        return self

    def stop(self) -> None:
        """Stop all queries. Restarting the job with the same output directory resumes from their checkpoints."""
        for query in self.queries:
            query.stop()


def _build_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def append_to_parquet(
    stream_df: DataFrame, output: str, table_name: str, every: str | None
) -> RunningJob:
    """Append the stream to a Parquet table under `output`. Spark's file sink guarantees exactly-once writes."""
    path = f"{output}/{table_name}"
    query = _build_stream_writer(
        stream_df, f"{output}/checkpoints/{table_name}", every
    ).start(path, "parquet")
    return RunningJob(
        [query],
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def for_each_load(
    stream_df: DataFrame,
    output: str,
    batch_handler: Callable[[DataFrame, Load], None],
    every: str | None,
) -> StreamingQuery:
    """Call `batch_handler` with each micro-batch and a `Load` holding its batch ID. Replayed batches keep their ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Fail on a new checkpoint: batch IDs would restart at 0, and the tables would skip them as already committed.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        ensure_text(batch_df.sparkSession, f"{output}/stream_id.txt", query_id)
        batch_handler(batch_df, Load("stream", batch_id))

    return (
        _build_stream_writer(stream_df, f"{output}/checkpoints/loads", every)
        .foreachBatch(process_batch)
        .start()
    )
