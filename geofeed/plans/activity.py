"""Author activity jobs: sessions, location history, profiles and reply threads."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geofeed.functions.time import parse_event_time, seconds_between, utc_day
from geofeed.operators import graph, timelines
from geofeed.operators.posts import posts
from geofeed.plans.posts import DUCKDB_POSTS, duckdb_event_time
from geofeed.session import cut_lineage, read_records, run_dir, table_path
from geofeed.sources.topic import archive_in_batches
from geofeed.streaming.history import merge_history, read_history
from geofeed.streaming.runner import for_each_batch, run_to_end


def _authored(records: DataFrame, *paths: str) -> DataFrame:
    """Distinct posts with a non-null author id and event_time."""
    rows = posts(records, "created_at", "user.id", *paths)
    rows = rows.select(
        "id", F.col("user.id").alias("user_id"), parse_event_time("created_at").alias("event_time"),
        *[F.col(p).alias(p.split(".")[-1]) for p in paths],
    )
    return rows.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).dropDuplicates(["id"])


def author_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Per author, runs of posts separated by less than ``gap_minutes`` of silence.

    The narrow (author, time) rows are written once to the shared folder;
    the chunked ordering reads them several times without parsing again.
    """
    rows = cut_lineage(_authored(read_records(spark, data_dir)).select("user_id", "event_time"))
    return timelines.sessions(rows, "user_id", "event_time", gap_minutes * 60)


def account_location_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's profile location as validity periods, ordered by (event_time, id)."""
    rows = cut_lineage(_authored(read_records(spark, data_dir), "user.location").select("user_id", "location", "event_time", "id"))
    return timelines.value_periods(rows, "user_id", "location")


def account_location_history_incremental(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """The same history, kept current while posts arrive, and compared with a recomputed one in the end.

    The archive is taken up in several micro-batches; each is merged into the
    stored periods, wherever in the past its posts belong.
    """
    base = run_dir(spark, "account_location_history_incremental")
    path = table_path(data_dir, "topic_records")
    stream = archive_in_batches(spark, path, os.path.join(base, "archive"), batches)
    history = os.path.join(base, "history")

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_history(cut_lineage(_authored(batch, "user.location")), epoch, history)

    run_to_end(for_each_batch(stream, handle, os.path.join(base, "checkpoint")))
    wanted = account_location_history(spark, data_dir)
    stored = read_history(spark, history)
    stored = wanted.limit(0) if stored is None else stored.select(wanted.columns)
    if not stored.exceptAll(wanted).unionByName(wanted.exceptAll(stored)).isEmpty():
        raise RuntimeError(f"the history below {history} differs from the one recomputed from {path}")
    return stored


def account_posting_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each account posts: amount, variety, hours of the day, median gap and busiest minute.

    Rows are cut by hour, text and gap before they meet by author, so no busy account is sorted in one task.
    """
    rows = cut_lineage(_authored(read_records(spark, data_dir), "text").select(
        "user_id", "id", "event_time", F.md5(F.col("text").cast("binary")).alias("text")
    ))
    texts = rows.where("text is not null").select("user_id", "text").distinct().groupBy("user_id").agg(F.count("*").alias("texts"))
    seconds = rows.groupBy("user_id", F.unix_seconds("event_time").alias("second")).agg(F.count("*").alias("n"))
    seconds = cut_lineage(seconds)
    totals = seconds.groupBy("user_id").agg(
        F.sum("n").alias("posts"), F.size(F.collect_set(F.pmod(F.floor(F.col("second") / 3600), F.lit(24)))).alias("active_hours")
    )
    timed = timelines.with_previous(rows, "user_id", ["event_time", "id"], ["event_time"], "event_time").where("_has_prev")
    gaps = timed.groupBy("user_id", seconds_between("event_time", "prev_event_time").alias("gap")).agg(F.count("*").alias("n"))
    gaps = gaps.groupBy("user_id").agg(F.percentile("gap", F.lit(0.5), F.col("n")).alias("median_gap"))
    # A minute begins at a post. Posts of an hour's first minute also count for minutes that began in the hour before.
    hour = F.floor(F.col("second") / 3600)
    spread = seconds.withColumn("hour", F.explode(F.array_distinct(F.array(hour, F.floor((F.col("second") - 59) / 3600)))))
    minute = W.partitionBy("user_id", "hour").orderBy("second").rangeBetween(0, 59)
    peaks = spread.withColumn("within", F.sum("n").over(minute)).groupBy("user_id").agg(F.max("within").alias("peak_minute"))
    return totals.join(texts, "user_id", "left").join(gaps, "user_id", "left").join(peaks, "user_id").select(
        "user_id", "posts", F.coalesce("texts", F.lit(0).cast("long")).alias("texts"), "active_hours", "median_gap", "peak_minute"
    )


def moves_between_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, how often and by how many authors one tagged place was left for another.

    A move is a post from another place than the author's previous placed post,
    however long ago that was.
    """
    rows = _authored(read_records(spark, data_dir), "place.url").where("url is not null")
    rows = timelines.with_previous(cut_lineage(rows), "user_id", ["event_time", "id"], ["url"], "event_time")
    moves = rows.where("prev_url <> url").select(utc_day("event_time").alias("day"), F.col("prev_url").alias("from_place"), F.col("url").alias("to_place"), "user_id")
    # Authors are told apart before the counts, so that no pair of places gathers its posts in one task.
    by_author = moves.groupBy("day", "from_place", "to_place", "user_id").agg(F.count("*").alias("moves"))
    return by_author.groupBy("day", "from_place", "to_place").agg(F.sum("moves").alias("moves"), F.count("*").alias("authors"))


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's thread root (earliest ancestor present) and its depth below it."""
    rows = posts(read_records(spark, data_dir), "in_reply_to_status_id").select("id", "in_reply_to_status_id")
    return graph.thread_roots(cut_lineage(rows.dropDuplicates(["id"])))


def mention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence score of accounts: iterated ranking over the mention graph."""
    rows = posts(read_records(spark, data_dir), "user.screen_name", "entities.user_mentions")
    rows = cut_lineage(rows.dropDuplicates(["id"]))
    edges = graph.mention_edges(rows).withColumnRenamed("posts", "weight")
    return graph.rank_nodes(graph.author_nodes(rows), edges)


# DuckDB statement of the sessions job, used to check it.
AUTHOR_SESSIONS_SQL = f"""
WITH {DUCKDB_POSTS},
t AS (SELECT id, json_extract(s, '$.user.id')::BIGINT AS user_id,
        {duckdb_event_time("json_extract_string(s, '$.created_at')")} AS event_time
      FROM p WHERE json_type(s, '$.user.id') IN ('UBIGINT', 'BIGINT')),
g AS (SELECT user_id, event_time,
        CASE WHEN lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) IS NULL
               OR event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) >= INTERVAL 30 MINUTE
             THEN 1 ELSE 0 END AS starts
      FROM t WHERE event_time IS NOT NULL),
n AS (SELECT user_id, event_time, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS session FROM g)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS posts
FROM n GROUP BY user_id, session
"""

ACCOUNT_LOCATION_HISTORY_SQL = f"""
WITH {DUCKDB_POSTS},
t AS (SELECT id, json_extract(s, '$.user.id')::BIGINT AS user_id, json_extract_string(s, '$.user.location') AS location,
        {duckdb_event_time("json_extract_string(s, '$.created_at')")} AS event_time
      FROM p WHERE json_type(s, '$.user.id') IN ('UBIGINT', 'BIGINT')),
g AS (SELECT *,
        CASE WHEN row_number() OVER w > 1 AND lag(location) OVER w IS NOT DISTINCT FROM location THEN 0 ELSE 1 END AS starts
      FROM t WHERE event_time IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY event_time, id)),
n AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_time, id ROWS UNBOUNDED PRECEDING) AS period FROM g),
per AS (SELECT user_id, period, any_value(location) AS location, min(event_time) AS valid_from, count(*) AS posts
        FROM n GROUP BY user_id, period)
SELECT user_id, location, valid_from, lead(valid_from) OVER (PARTITION BY user_id ORDER BY period) AS valid_to, posts FROM per
"""
