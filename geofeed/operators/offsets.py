"""Topic positions: partition ends, starting points and consumer-group commits.

Per-partition tables hold one row per topic partition, a count fixed by the
topic's configuration, so joining them back to records is a broadcast join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ts(moment) -> F.Column:
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(moment.timestamp()))


def partition_ends(records: DataFrame, before=None) -> DataFrame:
    """``partition, end_offset``: one past the largest offset, counting records before ``before``."""
    rows = records if before is None else records.where(F.col("timestamp") < _ts(before))
    return rows.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))


def start_from_latest(records: DataFrame, start) -> DataFrame:
    """Records at or past each partition's end as of ``start``.

    A partition with no record before ``start`` begins at its first record.
    The position is computed fresh each run, never read from stored commits.
    """
    ends = partition_ends(records, before=start)
    joined = records.join(F.broadcast(ends), "partition", "left")
    return joined.where(F.col("end_offset").isNull() | (F.col("offset") >= F.col("end_offset"))).drop("end_offset")


def within_span(records: DataFrame, start, seconds: float) -> DataFrame:
    """Records whose timestamp lies in ``[start, start + seconds)``."""
    lo = _ts(start)
    hi = F.timestamp_micros(F.unix_micros(lo) + F.lit(int(round(seconds * 1_000_000))))
    return records.where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))


def latest_commits(commits: DataFrame, as_of=None) -> DataFrame:
    """Each (group_id, partition)'s latest commit, optionally at or before ``as_of``.

    Latest means the greatest committed_at, ties going to the larger offset.
    Group names are compared exactly.
    """
    rows = commits if as_of is None else commits.where(F.col("committed_at") <= _ts(as_of))
    best = F.max(F.struct("committed_at", "committed_offset")).alias("best")
    return rows.groupBy("group_id", "partition").agg(best).select(
        "group_id", "partition", "best.committed_offset", "best.committed_at"
    )


def group_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per (group_id, partition): last committed offset, topic end and records left unread.

    ``lag`` is null when nothing was committed (-1) or the partition has no
    records, and negative for commits past the end of the archive.
    """
    latest = latest_commits(commits)
    ends = partition_ends(records)
    joined = latest.join(F.broadcast(ends), "partition", "left")
    lag = F.when(
        (F.col("committed_offset") != -1) & F.col("end_offset").isNotNull(),
        F.col("end_offset") - F.col("committed_offset"),
    )
    return joined.select("group_id", "partition", "committed_offset", "end_offset", lag.alias("lag"))


def resume_positions(commits: DataFrame, records: DataFrame, group: str, as_of) -> DataFrame:
    """``partition, start_offset`` to resume ``group`` from its commits at or before ``as_of``.

    Commits of -1 are ignored; partitions without a usable commit start at
    their first record.
    """
    usable = commits.where((F.col("group_id") == F.lit(group)) & (F.col("committed_offset") != -1))
    latest = latest_commits(usable, as_of).select("partition", F.col("committed_offset").alias("start_offset"))
    firsts = records.groupBy("partition").agg(F.min("offset").alias("first_offset"))
    joined = firsts.join(latest, "partition", "full")
    return joined.select("partition", F.coalesce("start_offset", "first_offset").alias("start_offset"))


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or past each partition's ``start_offset``."""
    joined = records.join(F.broadcast(positions), "partition", "left")
    return joined.where(F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))).drop("start_offset")
