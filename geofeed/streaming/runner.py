"""Running streaming queries to completion or for a fixed span of time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def for_each_batch(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start ``df`` with ``fn(batch, epoch_id)`` called on every micro-batch.

    The checkpoint records the offsets of each batch, so after a failure the
    same epoch is replayed to ``fn``; ``fn`` must make a replay harmless
    (the serving sinks skip keys already stored). ``available_now`` processes
    everything present and stops; otherwise the stream runs until stopped.
    """
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded (available-now) run to finish, raising its failure if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def run_for(query: StreamingQuery, seconds: float) -> StreamingQuery:
    """Let a stream run for ``seconds`` of wall-clock time, then stop it."""
    finished = query.awaitTermination(seconds)
    if not finished:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def write_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append a stream to files; the file sink's log makes each batch land exactly once."""
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
