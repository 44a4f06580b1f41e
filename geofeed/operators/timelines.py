"""Ordered runs per key (sessions, location periods) without sorting a whole key in one task.

A per-author window would put every post of the busiest account into one
task. Instead rows are cut into time chunks (UTC hours by default): each
(key, chunk) is ordered on its own, and the only cross-chunk facts needed -
the previous row before a chunk, the latest run start before it - come from
one summary row per (key, chunk), whose count is bounded by the time span,
not by the number of posts. Intermediate rows that are read more than once
are written as reliable checkpoints in the shared folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geofeed.session import cut_lineage


def _chunked(df: DataFrame, key: str, time_col: str, chunk_seconds: int) -> DataFrame:
    secs = F.unix_seconds(F.col(time_col))
    return df.withColumn("_chunk", (secs - F.pmod(secs, F.lit(chunk_seconds))).cast("long"))


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    time_col: str,
    chunk_seconds: int = 3600,
    descending: bool = False,
) -> DataFrame:
    """Adds ``prev_<c>`` for each column in ``carry``: its value on the previous row of the key.

    Rows of a key are ordered by the columns ``order`` (the first is
    ``time_col``), backwards when ``descending``. The first row of a key gets
    nulls and ``_has_prev`` false.
    """
    rows = _chunked(df, key, time_col, chunk_seconds)
    sort = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w = Window.partitionBy(key, "_chunk").orderBy(*sort)
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    rows = rows.withColumn("_prev", F.lag(packed).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    # The last row of each (key, chunk); each chunk then takes the one of the
    # previous non-empty chunk of the same key.
    pick = F.min_by if descending else F.max_by
    last_in_chunk = rows.groupBy(key, "_chunk").agg(pick(packed, F.struct(*order)).alias("_last"))
    chunk_sort = F.col("_chunk").desc() if descending else F.col("_chunk").asc()
    carried = last_in_chunk.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(key).orderBy(chunk_sort))
    ).select(key, "_chunk", "_carry")
    rows = rows.join(carried, [key, "_chunk"], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    has_prev = F.when(F.col("_first"), F.col("_carry").isNotNull()).otherwise(F.lit(True))
    out = rows.withColumn("_p", prev).withColumn("_has_prev", has_prev)
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.col("_p")[c])
    return out.drop("_prev", "_first", "_carry", "_p")


def run_starts(rows: DataFrame, key: str, order: Sequence[str], is_start: Column, start_value: Column) -> DataFrame:
    """Adds ``run_start``: ``start_value`` of the latest row at or before each row where ``is_start``.

    ``start_value`` must grow with ``order`` (the row's time, or a struct of
    its order columns), so the latest start is the largest one. ``rows`` must
    come from :func:`with_previous` (it carries ``_chunk``).
    """
    marked = rows.withColumn("_start", F.when(is_start, start_value))
    w = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = marked.withColumn("_local", F.max("_start").over(w))
    per_chunk = marked.groupBy(key, "_chunk").agg(F.max("_start").alias("_chunk_last"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.withColumn("_inherit", F.max("_chunk_last").over(before)).select(key, "_chunk", "_inherit")
    marked = marked.join(carried, [key, "_chunk"], "left")
    return marked.withColumn("run_start", F.coalesce("_local", "_inherit")).drop("_start", "_local", "_inherit")


def sessions(df: DataFrame, key: str = "user_id", time_col: str = "event_time", gap_seconds: int = 1800) -> DataFrame:
    """Activity sessions: runs of a key's rows separated by less than ``gap_seconds``.

    Returns ``key, session_start, session_end, posts``. Rows at the same
    instant join one session.
    """
    rows = cut_lineage(with_previous(df.select(key, time_col), key, [time_col], [time_col], time_col))
    gap = F.unix_micros(F.col(time_col)) - F.unix_micros(F.col(f"prev_{time_col}"))
    is_start = ~F.col("_has_prev") | (gap >= F.lit(gap_seconds * 1_000_000))
    rows = run_starts(rows, key, [time_col], is_start, F.col(time_col))
    return rows.groupBy(key, F.col("run_start").alias("session_start")).agg(
        F.max(time_col).alias("session_end"), F.count("*").alias("posts")
    )


def value_periods(
    df: DataFrame,
    key: str,
    value: str,
    time_col: str = "event_time",
    tiebreak: str = "id",
    weight: str | None = None,
) -> DataFrame:
    """Periods of consecutive rows of a key with an equal ``value`` (null equals null).

    Rows are ordered by (``time_col``, ``tiebreak``). Returns ``key, value,
    valid_from, valid_to, posts``; ``valid_to`` is the next period's start and
    null for the last one. ``posts`` counts rows, or sums ``weight`` when given.
    """
    order = [time_col, tiebreak]
    cols = [key, value, *order] + ([weight] if weight else [])
    rows = cut_lineage(with_previous(df.select(*cols), key, order, [value], time_col))
    is_start = ~F.col("_has_prev") | ~F.col(value).eqNullSafe(F.col(f"prev_{value}"))
    rows = run_starts(rows, key, order, is_start, F.struct(*order))
    size = F.sum(weight).cast("long") if weight else F.count("*")
    periods = cut_lineage(rows.groupBy(key, "run_start").agg(
        F.first(value).alias(value), size.alias("posts")
    ).select(
        key, value, "posts",
        F.col("run_start")[time_col].alias("valid_from"), F.col("run_start")[tiebreak].alias("_tb"),
    ))
    # The next period of the same key: the same chunked lookup, run backwards.
    nxt = with_previous(periods, key, ["valid_from", "_tb"], ["valid_from"], "valid_from", descending=True)
    return nxt.select(key, value, "valid_from", F.col("prev_valid_from").alias("valid_to"), "posts")
