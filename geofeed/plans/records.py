"""Record-level jobs over the topic archive: decoding, classification, quality, positions."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.functions.payload import decode_text, is_post, quarantine_reason
from geofeed.functions.render import format_envelope as envelope_line
from geofeed.functions.time import parse_event_time, seconds_between, utc_day, utc_hour
from geofeed.operators import offsets
from geofeed.operators.fields import field_profile
from geofeed.operators.filters import filter_place_country
from geofeed.operators.posts import SERVING_PATHS, classify_records, first_records, flatten_preview, posts, with_parsed
from geofeed.operators.timelines import with_previous
from geofeed.schemas import post_schema
from geofeed.session import cut_lineage, read_records, read_table, run_dir, store, table_path
from geofeed.sinks.console import write_console
from geofeed.sources.topic import archive_in_batches
from geofeed.streaming.spans import read_span

RECORD_KEY = ["partition", "offset"]

# Moments used by the positional jobs below.
RESTART_TIME = "2026-02-09T00:00:00+00:00"
TAIL_START = "2026-02-09T00:00:00+00:00"
DURATION_START = "2026-02-15T00:00:00+00:00"
ONE_DAY = 86_400


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir)


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value decoded as UTF-8 text, one row per (partition, offset)."""
    rows = _records(spark, data_dir).select("partition", "offset", "value").dropDuplicates(RECORD_KEY)
    return rows.select("partition", "offset", decode_text("value").alias("value"))


def format_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tail tool's one-line display of every record."""
    rows = _records(spark, data_dir).select("partition", "offset", "value", "topic", "timestamp")
    rows = rows.dropDuplicates(RECORD_KEY)
    line = envelope_line(decode_text("value"), "topic", "offset", "timestamp")
    return rows.select("partition", "offset", line.alias("line"))


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record classified as post, other, corrupt or empty, with the post id.

    The stored table also keeps the text of corrupt payloads, as ``corrupt_text``.
    """
    rows = classify_records(_records(spark, data_dir)).dropDuplicates(RECORD_KEY)
    text = F.when(F.col("status") == "corrupt", F.col("corrupt_text")).alias("corrupt_text")
    stored = store(rows.select("partition", "offset", "status", "id", text), os.path.join(run_dir(spark, "parse_posts"), "records"))
    return stored.select("partition", "offset", "status", "id")


def quarantine_bad_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record that is not a usable post, with the first reason that applies.

    The records are written to their own quarantine table (read back here);
    the jobs that read posts simply skip them, so bad input never stops them.
    """
    path = os.path.join(run_dir(spark, "quarantine_bad_payloads"), "quarantine")
    quarantined(_records(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def quarantined(records: DataFrame) -> DataFrame:
    """Records that are not usable posts, one per (partition, offset), with the reason."""
    parsed = with_parsed(records.select("partition", "offset", "timestamp", "value"), post_schema("id"))
    flagged = parsed.select(
        "partition", "offset", "timestamp", quarantine_reason("value", "post").alias("reason"), "value"
    ).where(F.col("reason").isNotNull())
    return flagged.dropDuplicates(RECORD_KEY)


def payload_quality_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour of record time: records, posts, empty, corrupt and other payloads."""
    rows = classify_records(_records(spark, data_dir)).select("partition", "offset", "timestamp", "status")
    rows = rows.dropDuplicates(RECORD_KEY)

    def n(status):
        return F.sum((F.col("status") == status).cast("long")).alias(status if status != "post" else "posts")

    return rows.groupBy(utc_hour("timestamp").alias("hour")).agg(
        F.count("*").alias("records"), n("post"), n("empty"), n("corrupt"), n("other")
    )


def dedupe_resent_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per post id: its first record's position and time, and how many records carried it.

    The deduplicated posts are written as a table in a fresh folder below
    the shared folder and read back.
    """
    path = os.path.join(run_dir(spark, "dedupe_resent_posts"), "posts")
    rows = first_records(_records(spark, data_dir)).select("id", "partition", "offset", "timestamp", "copies")
    rows.write.parquet(path)
    return spark.read.parquet(path)


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field that posts really carry, by path and JSON type: in how many posts, and since and until when.

    It shows where the feed departs from the fixed schema. Re-sent posts carry
    identical bytes, so one record of each is taken apart.
    """
    rows = with_parsed(_records(spark, data_dir).select("timestamp", "value"), post_schema("id")).where(is_post("value", "post"))
    once = rows.groupBy(F.col("post.id").alias("id")).agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"), F.first("value").alias("value")
    )
    found = field_profile(cut_lineage(once.withColumn("value", F.try_parse_json(F.col("value").cast("string")))))
    return found.withColumnRenamed("documents", "posts")


def late_posts(spark: SparkSession, data_dir: str, threshold_seconds: float = 600.0) -> DataFrame:
    """Posts whose first record reached the topic more than the threshold after event time."""
    firsts = first_records(_records(spark, data_dir), "created_at")
    rows = firsts.select(
        "id", parse_event_time("created_at").alias("event_time"), "timestamp"
    ).withColumn("lag_seconds", seconds_between("timestamp", "event_time"))
    return rows.where(F.col("lag_seconds") > F.lit(threshold_seconds))


def delivery_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of event time: posts and approximate 50th, 95th and 99th lag percentiles.

    The percentiles come from Spark's mergeable quantile sketch with a
    relative rank error of 1/10,000, so the daily groups never gather in one task.
    """
    firsts = first_records(_records(spark, data_dir), "created_at")
    rows = firsts.select(parse_event_time("created_at").alias("event_time"), "timestamp")
    rows = rows.where(F.col("event_time").isNotNull()).select(
        utc_day("event_time").alias("day"), seconds_between("timestamp", "event_time").alias("lag")
    )
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], 10_000)
    out = rows.groupBy("day").agg(F.count("*").alias("posts"), q.alias("q"))
    return out.select("day", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def read_for_duration(spark: SparkSession, data_dir: str, start: str = DURATION_START, seconds: int = ONE_DAY) -> DataFrame:
    """Records whose timestamp falls in the span ``[start, start + seconds)``, from a stream that stops when it has them all."""
    shape = lambda rows: rows.select("partition", "offset", "timestamp", "value")
    return _read_span(spark, data_dir, "read_for_duration", start, seconds, shape)


def _read_span(spark: SparkSession, data_dir: str, job: str, start: str, seconds: int, shape, show=None) -> DataFrame:
    base, path = run_dir(spark, job), table_path(data_dir, "topic_records")
    stream = archive_in_batches(spark, path, os.path.join(base, "archive"))
    return read_span(stream, _records(spark, data_dir), start, seconds, os.path.join(base, "span"), shape, show)


def tail_live_topic(spark: SparkSession, data_dir: str, start: str = TAIL_START, seconds: int = ONE_DAY) -> DataFrame:
    """Show the raw records that arrive from ``start`` on for ``seconds``, a line each, then stop.

    Unlike :func:`tail_topic`, it follows the topic as a stream: every micro-batch's
    lines are printed by the tasks that hold them as soon as they are read.
    """
    line = envelope_line(decode_text("value"), "topic", "offset", "timestamp").alias("line")
    shape = lambda rows: rows.select("partition", "offset", line)
    return _read_span(spark, data_dir, "tail_live_topic", start, seconds, shape, lambda rows: write_console(rows.select("line")))


def preview_live_topic(spark: SparkSession, data_dir: str, start: str = TAIL_START, seconds: int = ONE_DAY, code: str = "UA") -> DataFrame:
    """Show the posts placed in ``code`` that arrive from ``start`` on for ``seconds`` in the seven preview columns, then stop."""
    shape = lambda rows: flatten_preview(filter_place_country(posts(rows, *SERVING_PATHS), code))
    return _read_span(spark, data_dir, "preview_live_topic", start, seconds, shape, lambda rows: write_console(rows.drop("id")))


def feed_silences(spark: SparkSession, data_dir: str, least_seconds: int = 600) -> DataFrame:
    """Stretches of over ``least_seconds`` in which nothing reached the topic, and the landed posts that could fill them.

    ``landed_posts`` counts the posts written within the silence that the landing
    files hold and the topic lacks.
    """
    topic = _records(spark, data_dir)
    times = topic.select(F.lit(0).alias("feed"), "timestamp").distinct()
    times = with_previous(times, "feed", ["timestamp"], ["timestamp"], "timestamp")
    seconds = seconds_between("timestamp", "prev_timestamp")
    silences = cut_lineage(times.where(seconds > least_seconds).select(
        F.col("prev_timestamp").alias("silent_from"), F.col("timestamp").alias("silent_to"), seconds.alias("seconds")
    ))
    landed = posts(read_table(spark, data_dir, "landed_feed"), "created_at")
    landed = landed.select("id", parse_event_time("created_at").alias("event_time")).where("event_time is not null").distinct()
    landed = landed.join(posts(topic).select("id"), "id", "left_anti")
    # Posts meet the silences of their own hour only.
    hour = lambda column: F.floor(F.unix_seconds(column) / 3600)
    hourly = silences.select("silent_from", "silent_to", F.explode(F.sequence(hour("silent_from"), hour("silent_to"))).alias("hour"))
    filling = landed.withColumn("hour", hour("event_time")).join(hourly, "hour")
    filling = filling.where((F.col("event_time") > F.col("silent_from")) & (F.col("event_time") < F.col("silent_to")))
    counts = filling.select("silent_from", "id").distinct().groupBy("silent_from").agg(F.count("*").alias("landed_posts"))
    return silences.join(counts, "silent_from", "left").fillna(0, ["landed_posts"])


def start_from_latest(spark: SparkSession, data_dir: str, start: str = RESTART_TIME) -> DataFrame:
    """Records added after each partition's end as of ``start``."""
    rows = offsets.start_from_latest(_records(spark, data_dir), start)
    return rows.select("partition", "offset", "timestamp", "value").dropDuplicates(RECORD_KEY)


def tail_lines(records: DataFrame, start: str, seconds: float) -> DataFrame:
    """Display lines of the records past each partition's end at ``start``, within the span."""
    rows = offsets.within_span(offsets.start_from_latest(records, start), start, seconds)
    rows = rows.select("partition", "offset", "value", "topic", "timestamp").dropDuplicates(RECORD_KEY)
    line = envelope_line(decode_text("value"), "topic", "offset", "timestamp")
    return rows.select("partition", "offset", line.alias("line"))


def tail_topic(spark: SparkSession, data_dir: str, start: str = TAIL_START, seconds: int = ONE_DAY) -> DataFrame:
    """Tail tool: records arriving after the partitions' ends at ``start``, for ``seconds``.

    Start positions are computed fresh from the archive, never read from
    stored commits. The lines are printed to standard output, one per
    record, by the tasks that hold them, and also returned.
    """
    lines = tail_lines(_records(spark, data_dir), start, seconds)
    path = os.path.join(run_dir(spark, "tail_topic"), "lines")
    lines.write.parquet(path)
    shown = spark.read.parquet(path)
    write_console(shown.select("line"))
    return shown


def consumer_group_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group and partition: committed offset, topic end and unread records."""
    commits = read_table(spark, data_dir, "consumer_offsets")
    return offsets.group_lag(commits, _records(spark, data_dir).select("partition", "offset"))


def latest_committed_offsets(spark: SparkSession, data_dir: str, as_of: str = RESTART_TIME) -> DataFrame:
    """Each group's last committed offset per partition at or before ``as_of``."""
    return offsets.latest_commits(read_table(spark, data_dir, "consumer_offsets"), as_of)


# DuckDB statements stating what some of the jobs above return, over views
# named after the tables. Used to check the Spark jobs.

PARSE_POSTS_SQL = """
WITH r AS (SELECT "partition", "offset", value, try(decode(value)) AS s FROM topic_records),
k AS (
  SELECT "partition", "offset",
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN s IS NULL OR NOT json_valid(s) OR json_type(s) <> 'OBJECT' THEN 'corrupt'
         WHEN json_type(s, '$.id') IS NULL OR json_type(s, '$.id') = 'NULL' THEN 'other'
         WHEN json_type(s, '$.id') IN ('UBIGINT', 'BIGINT') THEN 'post'
         ELSE 'corrupt' END AS status,
    s
  FROM r)
SELECT DISTINCT "partition", "offset", status,
  CASE WHEN status = 'post' THEN json_extract(s, '$.id')::BIGINT END AS id
FROM k
"""

READ_FOR_DURATION_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", value
FROM topic_records
WHERE "timestamp" >= TIMESTAMPTZ '2026-02-15 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2026-02-15 00:00:00+00' + INTERVAL 86400 SECOND
"""

START_FROM_LATEST_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM topic_records),
ends AS (
  SELECT "partition", max("offset") + 1 AS end_offset FROM r
  WHERE "timestamp" < TIMESTAMPTZ '2026-02-09 00:00:00+00' GROUP BY "partition")
SELECT r."partition", r."offset", r."timestamp", r.value
FROM r LEFT JOIN ends USING ("partition")
WHERE ends.end_offset IS NULL OR r."offset" >= ends.end_offset
"""

CONSUMER_GROUP_LAG_SQL = """
WITH ranked AS (
  SELECT group_id, "partition", committed_offset,
    row_number() OVER (PARTITION BY group_id, "partition" ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_offsets),
ends AS (SELECT "partition", max("offset") + 1 AS end_offset FROM topic_records GROUP BY "partition")
SELECT l.group_id, l."partition", l.committed_offset, ends.end_offset,
  CASE WHEN l.committed_offset <> -1 AND ends.end_offset IS NOT NULL
       THEN ends.end_offset - l.committed_offset END AS lag
FROM ranked l LEFT JOIN ends USING ("partition")
WHERE l.rn = 1
"""

LATEST_COMMITTED_OFFSETS_SQL = """
WITH ranked AS (
  SELECT group_id, "partition", committed_offset, committed_at,
    row_number() OVER (PARTITION BY group_id, "partition" ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_offsets
  WHERE committed_at <= TIMESTAMPTZ '2026-02-09 00:00:00+00')
SELECT group_id, "partition", committed_offset, committed_at FROM ranked WHERE rn = 1
"""

DEDUPE_RESENT_POSTS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", try(decode(value)) AS s FROM topic_records),
p AS (
  SELECT json_extract(s, '$.id')::BIGINT AS id, "partition", "offset", "timestamp" FROM r
  WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
    AND json_type(s, '$.id') IN ('UBIGINT', 'BIGINT'))
SELECT id,
  arg_min("partition", ("timestamp", "partition", "offset")) AS "partition",
  arg_min("offset", ("timestamp", "partition", "offset")) AS "offset",
  min("timestamp") AS "timestamp",
  count(*) AS copies
FROM p GROUP BY id
"""

LATE_POSTS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", try(decode(value)) AS s FROM topic_records),
p AS (
  SELECT json_extract(s, '$.id')::BIGINT AS id, "partition", "offset", "timestamp", s FROM r
  WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
    AND json_type(s, '$.id') IN ('UBIGINT', 'BIGINT')),
f AS (SELECT id, min("timestamp") AS "timestamp", arg_min(s, ("timestamp", "partition", "offset")) AS s FROM p GROUP BY id),
t AS (SELECT id, "timestamp", json_extract_string(s, '$.created_at') AS c FROM f),
e AS (SELECT id, "timestamp",
        coalesce(timezone('UTC', try_strptime(c, '%Y-%m-%d %H:%M:%S')),
                 CASE WHEN regexp_matches(c, '^[A-Za-z]{3} ') THEN try_strptime(substr(c, 5), '%b %d %H:%M:%S %z %Y') END) AS event_time
      FROM t)
SELECT id, event_time, "timestamp", (epoch_us("timestamp") - epoch_us(event_time)) / 1000000.0 AS lag_seconds
FROM e WHERE event_time IS NOT NULL AND (epoch_us("timestamp") - epoch_us(event_time)) > 600000000
"""

PAYLOAD_QUALITY_HOURLY_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value, try(decode(value)) AS s FROM topic_records),
k AS (
  SELECT "timestamp",
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN s IS NULL OR NOT json_valid(s) OR json_type(s) <> 'OBJECT' THEN 'corrupt'
         WHEN json_type(s, '$.id') IS NULL OR json_type(s, '$.id') = 'NULL' THEN 'other'
         WHEN json_type(s, '$.id') IN ('UBIGINT', 'BIGINT') THEN 'post'
         ELSE 'corrupt' END AS status
  FROM r)
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour, count(*) AS records,
  count(*) FILTER (WHERE status = 'post') AS posts, count(*) FILTER (WHERE status = 'empty') AS empty,
  count(*) FILTER (WHERE status = 'corrupt') AS corrupt, count(*) FILTER (WHERE status = 'other') AS other
FROM k GROUP BY 1
"""

QUARANTINE_BAD_PAYLOADS_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value, try(decode(value)) AS s FROM topic_records),
k AS (
  SELECT "partition", "offset", "timestamp", value,
    CASE WHEN value IS NULL THEN 'null'
         WHEN octet_length(value) = 0 THEN 'empty'
         WHEN s IS NULL THEN 'invalid_utf8'
         WHEN NOT json_valid(s) THEN 'malformed_json'
         WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(s, '$.id') IS NULL OR json_type(s, '$.id') = 'NULL' THEN 'no_id'
         WHEN json_type(s, '$.id') IN ('UBIGINT', 'BIGINT') THEN NULL
         ELSE 'bad_id' END AS reason
  FROM r)
SELECT "partition", "offset", "timestamp", reason, value FROM k WHERE reason IS NOT NULL
"""
