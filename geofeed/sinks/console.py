"""The console sink: show each micro-batch's new rows, for looking at a stream by eye."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row


def print_rows(rows: Iterable[Row]) -> None:
    """Print every row on a line of its own, its values parted by tabs."""
    for row in rows:
        print(*row, sep="\t", flush=True)


def write_console(df: DataFrame, checkpoint: str | None = None):
    """Print every new row; a batch frame is printed once.

    The tasks print their own rows, so none of them travels to the driver: on a
    cluster they appear in the executors' standard output. Returns the
    streaming query for a streaming frame.
    """
    if not df.isStreaming:
        df.foreachPartition(print_rows)
        return None
    writer = df.writeStream.foreachBatch(lambda batch, _epoch: batch.foreachPartition(print_rows))
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.start()
