"""Read a topic for a span of record time, then stop.

How many records a span holds is known from their positions alone. The stream
keeps account of the positions it has read, in whatever order they come, and
ends itself when none is missing; what lies behind stays unread.
"""

from __future__ import annotations

import os
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofeed.operators.offsets import within_span
from geofeed.streaming.recorded import RECORD_KEY, append_unrecorded, ranges_before
from geofeed.streaming.runner import for_each_batch


def read_span(
    stream: DataFrame,
    archive: DataFrame,
    start,
    seconds: float,
    path: str,
    shape: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    show: Callable[[DataFrame], None] | None = None,
) -> DataFrame:
    """What ``shape`` makes of the records of ``[start, start + seconds)``, each read once.

    ``archive`` holds the same records as ``stream`` and only tells how many to
    wait for. ``show`` gets the new rows of every micro-batch. Rows, positions and
    the checkpoint are stored below ``path``, so a run that broke off goes on there.
    """
    spark = stream.sparkSession
    wanted = within_span(archive.select(*RECORD_KEY, "timestamp"), start, seconds).select(*RECORD_KEY).distinct().count()
    empty = shape(within_span(archive, start, seconds)).limit(0)
    if not wanted:
        return empty
    over = threading.Event()

    def handle(batch: DataFrame, epoch: int) -> None:
        if over.is_set():
            return
        rows = append_unrecorded(within_span(batch, start, seconds), epoch, path, shape)
        if show:
            show(rows)
        read = ranges_before(spark, os.path.join(path, "ranges"))
        if read is not None and (read.agg(F.sum("records")).first()[0] or 0) >= wanted:
            over.set()

    query = for_each_batch(stream, handle, os.path.join(path, "checkpoint"))
    while not query.awaitTermination(0.1):
        if over.is_set():
            query.stop()
            break
    if not over.is_set() and query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return spark.read.schema(empty.schema).parquet(os.path.join(path, "rows")).select(empty.columns)
