"""One batch of the serving job: posts in, new keyed rows appended to the table.

The same function runs as the per-batch callback of the stream and as a
plain batch job, so streaming and batch runs store the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofeed.operators import filters, serving
from geofeed.operators.posts import SERVING_PATHS, posts
from geofeed.sinks.serving import new_keys_only, read_served, write_served
from geofeed.session import cut_lineage, read_existing


def select_posts(records: DataFrame, match: str = "place", code: str = "UA") -> DataFrame:
    """Posts kept by the serving rule, shaped with ``id`` and a parsed event_time.

    ``match='place'`` keeps posts whose place country code is ``code``;
    ``match='profile'`` keeps posts whose author's profile location is
    exactly ``code``.
    """
    rows = posts(records, *SERVING_PATHS)
    if match == "place":
        rows = filters.filter_place_country(rows, code)
    elif match == "profile":
        rows = filters.filter_profile_location(rows, code)
    else:
        raise ValueError("match must be 'place' or 'profile'")
    return serving.shape_serving(rows, keep=["id"])


def store_winners(shaped: DataFrame, served_path: str, collided_path: str | None = None, stored_ids: str | None = None) -> None:
    """Append one post per new event_time, the one with the lowest id, to the table at ``served_path``.

    ``shaped`` has serving rows with ``id``. Keys already stored are skipped and
    values cut to the widths, so a replay appends nothing. With
    ``collided_path`` that folder then holds every post that lost its time to
    another, once. ``stored_ids`` is a folder in which runs over growing data
    note whose rows they append, so that ``collided_path`` names the post that
    holds the time, even if one with a lower id came later.
    """
    spark = shaped.sparkSession
    shaped = cut_lineage(shaped.where(F.col("event_time").isNotNull()).dropDuplicates(["id"]))
    # A partly combined minimum: a time that very many posts share is no task's alone.
    winners = cut_lineage(serving.unique_by_key(shaped))
    stored = read_existing(lambda: read_served(spark, served_path))
    fresh = winners if stored is None else new_keys_only(winners, stored)
    holders = winners.where("candidates > 1").select("event_time", F.col("id").alias("kept_id"))
    if stored_ids:
        # Noted before the rows are appended: after a failure in between, the next run's later note holds.
        fresh = cut_lineage(fresh)
        fresh.select("event_time", "id", F.current_timestamp().alias("noted")).write.mode("append").parquet(stored_ids)
        notes = spark.read.parquet(stored_ids).groupBy("event_time").agg(F.max_by("id", "noted").alias("held_by"))
        holders = holders.join(notes, "event_time", "left").select("event_time", F.coalesce("held_by", "kept_id").alias("kept_id"))
    if collided_path:
        lost = shaped.select("id", "event_time").join(holders, "event_time").where(F.col("id") != F.col("kept_id"))
        lost.select("id", "event_time", "kept_id").write.mode("overwrite").parquet(collided_path)
    write_served(serving.fit_column_widths(fresh.drop("id", "candidates")), served_path)


def serve_batch(
    records: DataFrame,
    served_path: str,
    match: str = "place",
    code: str = "UA",
    collided_path: str | None = None,
) -> None:
    """Serve the posts among ``records`` at once; see :func:`store_winners`."""
    store_winners(select_posts(records, match, code), served_path, collided_path)


def log_candidates(records: DataFrame, epoch: int, path: str, match: str = "place", code: str = "UA") -> None:
    """Keep a micro-batch's candidate posts in a folder of its own, which a replay writes again."""
    select_posts(records, match, code).write.mode("overwrite").parquet(os.path.join(path, f"batch={epoch}"))


def serve_by_id_batch(records: DataFrame, table_path: str, code: str = "UA") -> None:
    """Upsert posts placed in ``code`` into an id-keyed table: new ids in, stored ids left.

    event_time may be null here; posts sharing an event_time are all kept.
    """
    spark = records.sparkSession
    shaped = serving.fit_column_widths(select_posts(records, "place", code).dropDuplicates(["id"]))
    stored = read_existing(lambda: spark.read.parquet(table_path).select("id"))
    if stored is not None:
        shaped = shaped.join(stored, "id", "left_anti")
    shaped.write.mode("append").parquet(table_path)
