"""Producer-side jobs over landed feed lines and delimited exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geofeed.functions.geo import in_box
from geofeed.functions.payload import decode_text, is_json, is_post
from geofeed.operators.posts import with_parsed
from geofeed.functions.text import DEFAULT_TERMS
from geofeed.operators import delimited, filters, serving
from geofeed.schemas import SERVING_COLUMNS, post_schema
from geofeed.session import cut_lineage, read_existing, read_table, run_dir, store, table_path
from geofeed.sinks.serving import new_keys_only, read_served, store_copy, write_served
from geofeed.sinks.topic import source_header
from geofeed.sources.topic import LANDING_FILE, archive_stream, file_lines, read_landed_table
from geofeed.streaming.runner import run_to_end, write_files

POINT = "coordinates.coordinates"


def _landed_posts(lines: DataFrame, *paths: str) -> DataFrame:
    """Landed lines that hold a post, with the requested post fields in ``post``."""
    return with_parsed(lines, post_schema(*paths)).where(is_post("value", "post"))


def box_feed(lines: DataFrame, fraction: float | None = None, terms=None) -> DataFrame:
    """The producer's selection: posts inside the watched box, optionally sampled or keyword-matched.

    Returns landed_file, line_number and the line's exact UTF-8 bytes; a post
    landed twice stays twice (publishing is at least once).
    """
    paths = [POINT] + (["text"] if terms else [])
    rows = _landed_posts(lines, *paths).where(in_box(F.col("post")["coordinates"]["coordinates"]))
    if fraction is not None:
        rows = filters.sample_feed(rows, fraction, key="post.id")
    if terms:
        rows = filters.filter_keywords(rows, terms, text="post.text")
    return rows.select("landed_file", "line_number", F.col("value").cast("binary").alias("value"))


def _publish_archive(spark: SparkSession, data_dir: str, job: str, select) -> DataFrame:
    """Stream the landed lines through ``select`` into a file-backed topic and read it back.

    The checkpoint records which landed files were read, so a restart neither
    republishes finished batches nor skips a file. Records carry no key and a
    ``source`` header naming their landed line.
    """
    base = run_dir(spark, job)
    lines = read_landed_table(spark, table_path(data_dir, "landed_feed"), streaming=True)
    kept = select(lines).select(
        F.lit(None).cast("binary").alias("key"), "value", source_header().alias("headers"),
        "landed_file", "line_number",
    )
    topic = os.path.join(base, "topic")
    run_to_end(write_files(kept, topic, os.path.join(base, "checkpoint")))
    return spark.read.parquet(topic)


def ingest_box_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer job: landed posts with a point inside the watched box, published unchanged."""
    out = _publish_archive(spark, data_dir, "ingest_box_feed", box_feed)
    return out.select("landed_file", "line_number", "value")


def ingest_box_feed_sampled(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """Producer job with a stable sample of a tenth of the posts, chosen by id hash."""
    out = _publish_archive(spark, data_dir, "ingest_box_feed_sampled", lambda lines: box_feed(lines, fraction=fraction))
    return out.select("landed_file", "line_number", "value")


def ingest_keyword_feed(spark: SparkSession, data_dir: str, terms=DEFAULT_TERMS) -> DataFrame:
    """Producer job tracking keywords: landed posts inside the box holding any term."""
    out = _publish_archive(spark, data_dir, "ingest_keyword_feed", lambda lines: box_feed(lines, terms=terms))
    return out.select("landed_file", "line_number", "value")


def publish_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every non-empty landed line as a keyless record; count each value read back.

    A re-sent record carries the same source header, so it is counted once.
    """
    def non_empty(lines):
        return lines.where(F.col("value") != "").select("landed_file", "line_number", F.col("value").cast("binary").alias("value"))

    topic = _publish_archive(spark, data_dir, "publish_topic", non_empty)
    once = topic.where(F.col("key").isNull()).dropDuplicates(["headers"])
    return once.groupBy("value").agg(F.count("*").alias("copies"))


def read_landed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines read as a stream into a table and read back, unchanged."""
    base = run_dir(spark, "read_landed_feed")
    lines = read_landed_table(spark, table_path(data_dir, "landed_feed"), streaming=True)
    out = os.path.join(base, "lines")
    run_to_end(write_files(lines, out, os.path.join(base, "checkpoint")))
    return spark.read.parquet(out).select("landed_file", "line_number", "value")


def landed_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: lines, blank keep-alives, posts, other JSON, broken lines, distinct posts."""
    lines = read_table(spark, data_dir, "landed_feed")
    parsed = with_parsed(lines.select("landed_file", "value"), post_schema("id"))
    kind = (
        F.when(F.col("value").rlike(r"^(?U)\s*$"), F.lit("blank"))
        .when(is_post("value", "post"), F.lit("post"))
        .when(is_json("value"), F.lit("other"))
        .otherwise(F.lit("broken"))
    )
    rows = parsed.select("landed_file", kind.alias("kind"), F.col("post.id").alias("id"))

    def n(k):
        return F.sum((F.col("kind") == k).cast("long"))

    return rows.groupBy("landed_file").agg(
        F.count("*").alias("lines"), n("blank").alias("blank"), n("post").alias("posts"),
        n("other").alias("other"), n("broken").alias("broken"),
        F.count_distinct(F.when(F.col("kind") == "post", F.col("id"))).alias("distinct_posts"),
    )


def landed_files_to_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every landing file, numbered, as decoded text.

    The files are streamed and the checkpoint knows which were read, so a later
    run over the same folder takes up only new ones.
    """
    base = run_dir(spark, "landed_files_to_lines")
    files = archive_stream(spark, table_path(data_dir, "landing_files"), LANDING_FILE)
    lines = file_lines(files).withColumn("value", decode_text("value"))
    run_to_end(write_files(lines, os.path.join(base, "lines"), os.path.join(base, "checkpoint")))
    return spark.read.schema(lines.schema).parquet(os.path.join(base, "lines"))


_ID = T.StructType([T.StructField("id", T.LongType())])
# What a landed line holds of a post, or of a notice that withdraws one.
WITHDRAWN = T.StructType([
    *_ID.fields, T.StructField("user", _ID), T.StructField("text", T.StringType()),
    T.StructField("delete", T.StructType([T.StructField("status", _ID)])),
])


def standing_posts(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """``id, user_id, text`` of the posts among ``lines`` and ``stored`` that no delete notice among ``lines`` names."""
    parsed = cut_lineage(with_parsed(lines.select("value"), WITHDRAWN).select(is_post("value", "post").alias("is_post"), "post"))
    posts = parsed.where("is_post").select("post.id", F.col("post.user.id").alias("user_id"), "post.text")
    if stored is not None:
        posts = posts.unionByName(stored.select("id", "user_id", "text"))
    gone = parsed.where("post.delete.status.id is not null").select(F.col("post.delete.status.id").alias("id")).distinct()
    return posts.join(gone, "id", "left_anti").dropDuplicates(["id"])


def remove_deleted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed posts that their authors have not withdrawn, written as a table."""
    lines = file_lines(read_table(spark, data_dir, "landing_files"))
    return store(standing_posts(lines), os.path.join(run_dir(spark, "remove_deleted_posts"), "posts"))


def parse_delimited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export line split on commas, with the fields at the fixed positions named."""
    parsed = delimited.parse_delimited(read_table(spark, data_dir, "delimited_feed"))
    return parsed.drop("id")


def delimited_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of export lines whose field count is not 56, or header lines, with the problem found."""
    flagged = delimited.field_check(read_table(spark, data_dir, "delimited_feed"))
    return store(flagged, os.path.join(run_dir(spark, "delimited_field_check"), "quarantine"))


def delimited_to_served(spark: SparkSession, data_dir: str, code: str = "UA") -> DataFrame:
    """Export lines placed in ``code`` shaped for the serving table, one per event_time.

    Per event_time the line with the smallest integer id wins, then the
    smallest (landed_file, line_number); values are cut to the widths. Rows
    whose event_time is not stored yet are appended to a copy of the served
    table in the job's folder; all shaped rows are returned.
    """
    shaped = delimited.shape_delimited(delimited.parse_delimited(read_table(spark, data_dir, "delimited_feed")))
    kept = shaped.where((F.col("country_code") == code) & F.col("event_time").isNotNull())
    order = F.struct(
        F.col("id").isNull().alias("_no_id"), "id", "landed_file", "line_number",
        *[c for c in SERVING_COLUMNS if c != "event_time"],
    )
    best = kept.groupBy("event_time").agg(F.min(order).alias("b")).select("event_time", "b.*")
    base = run_dir(spark, "delimited_to_served")
    rows = store(serving.fit_column_widths(best.select(*SERVING_COLUMNS)), os.path.join(base, "shaped"))
    served = os.path.join(base, "served")
    stored = read_existing(lambda: read_table(spark, data_dir, "served_posts"))
    if stored is not None:
        store_copy(stored, served)
        write_served(new_keys_only(rows, read_served(spark, served)), served)
    else:
        write_served(rows, served)
    return rows


# DuckDB statements of the delimited-export jobs, used to check them.
DELIMITED_FIELD_CHECK_SQL = """
WITH f AS (
  SELECT landed_file, line_number, string_split(regexp_replace(value, '\\r$', ''), ',') AS parts
  FROM delimited_feed)
SELECT landed_file, line_number, len(parts)::INT AS fields,
  CASE WHEN parts[1] = 'created_at' THEN 'header'
       WHEN len(parts) > 56 THEN 'too_many' ELSE 'too_few' END AS problem
FROM f
WHERE parts[1] = 'created_at' OR len(parts) <> 56
"""

PARSE_DELIMITED_RECORDS_SQL = """
WITH f AS (
  SELECT landed_file, line_number, string_split(regexp_replace(value, '\\r$', ''), ',') AS parts
  FROM delimited_feed)
SELECT landed_file, line_number,
  nullif(parts[1], '') AS created_at, nullif(parts[4], '') AS text, nullif(parts[16], '') AS screen_name,
  nullif(parts[19], '') AS location, nullif(parts[37], '') AS coordinates, nullif(parts[41], '') AS country,
  nullif(parts[42], '') AS country_code, nullif(parts[56], '') AS hashtags
FROM f
"""


def ingest_to_topic(
    spark: SparkSession,
    landing: str,
    servers: str,
    topic: str,
    checkpoint: str,
    fraction: float | None = None,
    terms=None,
    options: dict | None = None,
):
    """Producer job on a live broker: watch a landing folder and publish posts inside the box.

    Landed files are read whole and split into numbered lines; posts inside
    the watched box (optionally sampled or keyword-matched) are published
    unchanged, without a key and with a ``source`` header, at least once.
    The checkpoint records which files were read. Returns the streaming query.
    """
    from geofeed.sinks.topic import publish_topic as publish
    from geofeed.sources.topic import read_landed_files

    kept = box_feed(read_landed_files(spark, landing, streaming=True), fraction=fraction, terms=terms)
    return publish(kept.withColumn("headers", source_header()), servers, topic, checkpoint, options)

DELIMITED_TO_SERVED_SQL = r"""
WITH f AS (
  SELECT landed_file, line_number, string_split(regexp_replace(value, '\r$', ''), ',') AS parts FROM delimited_feed),
n AS (
  SELECT landed_file, line_number,
    TRY_CAST(nullif(parts[2], '') AS BIGINT) AS id,
    nullif(parts[1], '') AS c,
    nullif(parts[16], '') AS screen_name, nullif(parts[4], '') AS text,
    replace(nullif(parts[56], ''), ';', ',') AS hashtags, replace(nullif(parts[37], ''), ';', ',') AS coordinates,
    nullif(parts[41], '') AS country, nullif(parts[42], '') AS country_code, nullif(parts[19], '') AS location
  FROM f),
t AS (
  SELECT *, coalesce(
      CASE WHEN regexp_matches(c, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$') THEN timezone('UTC', try_strptime(c, '%Y-%m-%dT%H:%M:%SZ')) END,
      CASE WHEN regexp_matches(c, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$') THEN timezone('UTC', try_strptime(c, '%Y-%m-%d %H:%M:%S')) END,
      CASE WHEN regexp_matches(c, '^[A-Za-z]{3} ') THEN try_strptime(substr(c, 5), '%b %d %H:%M:%S %z %Y') END) AS event_time
  FROM n WHERE country_code = 'UA'),
r AS (
  SELECT *, row_number() OVER (PARTITION BY event_time ORDER BY id IS NULL, id, landed_file, line_number) AS rn
  FROM t WHERE event_time IS NOT NULL)
SELECT event_time, substr(screen_name, 1, 50) AS screen_name, substr(text, 1, 200) AS text,
  substr(hashtags, 1, 50) AS hashtags, substr(coordinates, 1, 50) AS coordinates, substr(country, 1, 50) AS country,
  substr(country_code, 1, 50) AS country_code, substr(location, 1, 50) AS location
FROM r WHERE rn = 1
"""
