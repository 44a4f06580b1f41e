"""Stateful streaming operators: watermarked counts and change logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_counts(posts_df: DataFrame, time_col: str = "event_time", delay: str = "1 hour") -> DataFrame:
    """Distinct posts per event-time hour, each hour closed once the watermark passes it.

    The watermark trails the largest event time seen by ``delay``; posts
    older than that are dropped as late, and so are re-sends of a post
    already counted within the watermark. In append mode each hour is
    emitted once, when it closes.
    """
    timed = posts_df.select("id", time_col).withWatermark(time_col, delay)
    once = timed.dropDuplicatesWithinWatermark(["id"])
    counts = once.groupBy(F.window(time_col, "1 hour")).agg(F.count("*").alias("posts"))
    return counts.select(F.col("window.start").alias("hour"), "posts")


def append_changes(path: str, batch_column: str = "batch_id"):
    """A per-batch callback appending updated aggregate rows tagged with their batch id.

    Together with :func:`latest_changes` this keeps a stored table current as
    a stream advances: every micro-batch appends only the groups whose value
    changed, and a replayed batch writes rows with the same batch id, which
    the reader collapses.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        batch.withColumn(batch_column, F.lit(epoch).cast("long")).write.mode("append").parquet(path)

    return handle


def latest_changes(changes: DataFrame, key: Sequence[str], batch_column: str = "batch_id") -> DataFrame:
    """The current table from an append-only change log: each key's row from its latest batch."""
    values = [c for c in changes.columns if c not in (*key, batch_column)]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct(*values), batch_column).alias("_v"))
    return latest.select(*key, "_v.*")
