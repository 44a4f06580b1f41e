"""Serving-table jobs: the main stream, its variants, backfill, reset and audit.

Jobs that change the serving table work on a copy of the stored rows under
a fresh folder in the session's shared checkpoint folder, and return what
they read back from it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.functions.time import utc_day
from geofeed.operators import offsets, serving
from geofeed.operators.serve import log_candidates, select_posts, serve_batch, serve_by_id_batch, store_winners
from geofeed.schemas import SERVING_COLUMNS, SERVING_WIDTHS
from geofeed.session import read_existing, read_records, read_table, run_dir, table_path
from geofeed.sinks.serving import read_served, reset_table, store_copy
from geofeed.sources.topic import archive_stream
from geofeed.streaming.runner import for_each_batch, run_to_end

RESTART_TIME = "2026-02-09T00:00:00+00:00"
# Two plain decimal numbers joined by one comma, as the point column holds them.
DECIMAL_PAIR = r"^-?\d+(\.\d+)?,-?\d+(\.\d+)?$"
BACKFILL_DAY = "2026-02-04"


def _fresh_table(spark: SparkSession, data_dir: str, job: str) -> tuple[str, DataFrame]:
    """A run folder holding a day-partitioned copy of the stored serving rows."""
    base = run_dir(spark, job)
    stored = read_table(spark, data_dir, "served_posts")
    store_copy(stored, os.path.join(base, "served"))
    return base, stored


def _new_rows(spark: SparkSession, base: str, stored: DataFrame) -> DataFrame:
    table = read_served(spark, os.path.join(base, "served")).select(*SERVING_COLUMNS)
    return table.join(stored.select("event_time"), "event_time", "left_anti")


def run_serving_stream(
    spark: SparkSession,
    archive: str,
    served: str,
    checkpoint: str,
    match: str = "place",
    collided: str | None = None,
    max_files: int | None = None,
) -> None:
    """Serve all of an archived topic, a folder or a file, that ``checkpoint`` has not seen yet.

    Each micro-batch logs its candidate posts beside the checkpoint. Once the
    run has caught up, the post with the lowest id wins each event_time among
    all that were logged, so how the records were cut into batches does not
    matter. A restart resumes after the last finished batch.
    """
    candidates = checkpoint.rstrip("/") + "-candidates"
    source = archive_stream(spark, archive, max_files=max_files)
    run_to_end(for_each_batch(source, lambda batch, epoch: log_candidates(batch, epoch, candidates, match), checkpoint))
    logged = read_existing(lambda: spark.read.parquet(candidates))
    if logged is not None:
        store_winners(logged.drop("batch"), served, collided, checkpoint.rstrip("/") + "-stored-ids")


def stream_serving(spark: SparkSession, data_dir: str, match: str, job: str) -> DataFrame:
    """Run the serving stream over the archived topic from its earliest record.

    Posts dropped for a repeated event_time land in ``collided`` beside the
    table. Returns the rows this run added.
    """
    base, stored = _fresh_table(spark, data_dir, job)
    run_serving_stream(
        spark, table_path(data_dir, "topic_records"), os.path.join(base, "served"),
        os.path.join(base, "checkpoint"), match=match, collided=os.path.join(base, "collided"),
    )
    return _new_rows(spark, base, stored)


def serve_place_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main job: posts placed in UA, one per new event_time, appended to the serving table."""
    return stream_serving(spark, data_dir, "place", "serve_place_country")


def serve_profile_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile rule: posts whose author profile location is exactly UA, appended like the main job."""
    return stream_serving(spark, data_dir, "profile", "serve_profile_location")


def serve_resume_from_commits(spark: SparkSession, data_dir: str, group: str = "serve-ua", as_of: str = RESTART_TIME) -> DataFrame:
    """Restart the main job from ``group``'s last committed positions at ``as_of``.

    Positions come from the commit history (-1 ignored; a partition without
    a commit starts at its first record). On a live topic the same table
    feeds ``startingOffsets``; on the archive it is a broadcast join.
    Once the rows are stored, the positions reached are kept beside the table, in
    ``reached``, for the next restart.
    """
    base, stored = _fresh_table(spark, data_dir, "serve_resume_from_commits")
    records = read_records(spark, data_dir)
    commits = read_table(spark, data_dir, "consumer_offsets")
    positions = offsets.resume_positions(commits, records, group, as_of)
    positions.write.mode("overwrite").parquet(os.path.join(base, "positions"))
    positions = spark.read.parquet(os.path.join(base, "positions"))
    serve_batch(offsets.from_positions(records, positions), os.path.join(base, "served"))
    reached = offsets.partition_ends(records).withColumnRenamed("end_offset", "start_offset")
    reached.write.mode("overwrite").parquet(os.path.join(base, "reached"))
    return _new_rows(spark, base, stored)


def append_served_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole serving table after appending the main job's new rows to what was stored."""
    base, _ = _fresh_table(spark, data_dir, "append_served_rows")
    served = os.path.join(base, "served")
    serve_batch(read_records(spark, data_dir), served)
    return read_served(spark, served).select(*SERVING_COLUMNS)


def backfill_served_table(spark: SparkSession, data_dir: str, day: str = BACKFILL_DAY) -> DataFrame:
    """Rebuild one UTC day of the serving table from the whole archive.

    Only that day's partition folder is replaced (even by nothing), so the
    other days stay untouched.
    """
    base, _ = _fresh_table(spark, data_dir, "backfill_served_table")
    served = os.path.join(base, "served")
    target = dt.date.fromisoformat(day)
    rows = select_posts(read_records(spark, data_dir))
    rows = rows.where(F.col("event_time").isNotNull() & (utc_day("event_time") == F.lit(target)))
    winners = serving.unique_by_key(rows.dropDuplicates(["id"])).drop("candidates", "id")
    fitted = serving.fit_column_widths(winners).select(*SERVING_COLUMNS)
    fitted.write.mode("overwrite").parquet(os.path.join(served, f"day={target.isoformat()}"))
    return read_served(spark, served).select(*SERVING_COLUMNS)


def serve_keyed_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serving variant keyed on post id: each post placed in UA stored exactly once."""
    base = run_dir(spark, "serve_keyed_by_id")
    table = os.path.join(base, "served_by_id")
    source = archive_stream(spark, table_path(data_dir, "topic_records"))
    query = for_each_batch(source, lambda batch, _epoch: serve_by_id_batch(batch, table), os.path.join(base, "checkpoint"))
    run_to_end(query)
    return spark.read.parquet(table).select("id", *SERVING_COLUMNS)


def reset_served_table(spark: SparkSession, data_dir: str, name: str = "geofeed_served") -> DataFrame:
    """Drop and recreate the serving table empty, with its key and widths; twice is the same as once."""
    base = run_dir(spark, "reset_served_table")
    # Start from a table that holds the stored rows, as a reset would in use.
    first = reset_table(spark, name, base)
    read_table(spark, data_dir, "served_posts").select(*first.columns).write.insertInto(name)
    reset_table(spark, name, base)
    return reset_table(spark, name, base)


def served_partitioned_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored serving rows written as files partitioned by UTC day, read back."""
    path = os.path.join(run_dir(spark, "served_partitioned_by_day"), "served")
    store_copy(read_table(spark, data_dir, "served_posts"), path)
    return read_served(spark, path)


def audit_served_table(spark: SparkSession, data_dir: str, code: str = "UA") -> DataFrame:
    """Every (event_time, rule) the stored serving table breaks; empty means it passes."""
    stored = read_table(spark, data_dir, "served_posts")
    narrow = [c for c in SERVING_COLUMNS[1:] if c != "text"]
    rules = [
        F.when(F.length("text") > SERVING_WIDTHS["text"], F.lit("text_width")),
        F.when(F.exists(F.array(*[F.length(c) > SERVING_WIDTHS[c] for c in narrow]), lambda x: x), F.lit("column_width")),
        F.when(F.unix_micros("event_time") % 1_000_000 != 0, F.lit("fraction")),
        F.when(~F.coalesce(F.col("country_code") == code, F.lit(False)) & ~F.coalesce(F.col("location") == code, F.lit(False)), F.lit("no_match")),
        F.when(F.col("coordinates").isNotNull() & ~F.col("coordinates").rlike(DECIMAL_PAIR), F.lit("coordinates_form")),
    ]
    flagged = stored.select("event_time", F.explode(F.array_compact(F.array(*rules))).alias("rule"))
    return flagged.distinct()


# DuckDB statement of the day-partitioned copy, used to check the Spark job.
SERVED_PARTITIONED_BY_DAY_SQL = """
SELECT event_time, screen_name, text, hashtags, coordinates, country, country_code, location,
  CAST(timezone('UTC', event_time) AS DATE) AS day
FROM served_posts
"""


def serving_health_daily(spark: SparkSession, data_dir: str, code: str = "UA") -> DataFrame:
    """Per UTC day, how the main serving job treats the posts placed in ``code``.

    ``candidates`` are distinct posts with a readable event_time, ``keys``
    their distinct event_times, ``collided`` the posts the time key drops,
    ``overwide`` the posts with a value the widths would cut, ``stored`` the
    keys already in the serving table and ``new_keys`` the keys an append
    would add. Everything is a distinct (day, key) aggregation combined
    map-side; the stored keys are joined by day and key.
    """
    shaped = select_posts(read_records(spark, data_dir), "place", code).where(F.col("event_time").isNotNull())
    shaped = shaped.dropDuplicates(["id"]).select(
        "id", "event_time", (F.size(serving.overwide_columns()) > 0).cast("long").alias("over")
    )
    per_key = shaped.groupBy("event_time").agg(F.count("*").alias("n"), F.sum("over").alias("over"))
    stored = read_table(spark, data_dir, "served_posts").select("event_time", F.lit(1).alias("is_stored"))
    keyed = per_key.join(stored, "event_time", "left").withColumn("day", utc_day("event_time"))
    return keyed.groupBy("day").agg(
        F.sum("n").alias("candidates"),
        F.count("*").alias("keys"),
        (F.sum("n") - F.count("*")).alias("collided"),
        F.sum("over").cast("long").alias("overwide"),
        F.count("is_stored").alias("stored"),
        (F.count("*") - F.count("is_stored")).alias("new_keys"),
    )


def serve_from_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    served: str,
    checkpoint: str,
    match: str = "place",
    starting: str = "latest",
    options: dict | None = None,
):
    """The main job on a live broker: topic records in, new keyed rows appended to the serving table.

    ``starting`` is 'earliest', 'latest' or a per-partition offset map (see
    :func:`geofeed.sources.starting_offsets_json`, fed by
    :func:`geofeed.operators.offsets.resume_positions` to resume from a
    consumer group's commits). The checkpoint takes precedence over
    ``starting`` on restarts. Returns the streaming query.
    """
    from geofeed.sources.topic import read_topic

    source = read_topic(spark, servers, topic, starting=starting, options=options)
    return for_each_batch(
        source,
        lambda batch, epoch: serve_batch(batch, served, match=match, collided_path=f"{served.rstrip('/')}-collided/batch={epoch}"),
        checkpoint,
        available_now=False,
    )
