"""From topic records to posts: decode, parse, classify and flatten.

The parse is permissive: payloads that are not posts are classified, never
raised. Jobs ask only for the post fields they read, so the JSON parser skips
the rest of every payload.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofeed.functions.payload import CORRUPT_COLUMN, decode_text, is_post, parse_payload, payload_status
from geofeed.schemas import post_schema

ENVELOPE_COLUMNS = ("topic", "partition", "offset", "timestamp")

# Fields the serving table and its flattenings read.
SERVING_PATHS = (
    "created_at", "text", "user.screen_name", "user.location", "entities.hashtags",
    "coordinates.coordinates", "place.country", "place.country_code",
)


def decode_payload(records: DataFrame, keep: Iterable[str] = ("partition", "offset")) -> DataFrame:
    """The record value decoded as UTF-8 text, with the rest of the envelope dropped.

    Invalid byte sequences become U+FFFD, null stays null, empty bytes give ''.
    """
    return records.select(*keep, decode_text("value").alias("value"))


def with_parsed(df: DataFrame, schema, value: str = "value", name: str = "post") -> DataFrame:
    """Adds the struct parsed from ``value`` as column ``name``, parsing each payload once.

    The parse sits in a one-element explode. Filters on parsed fields then
    stay above it instead of being pushed below with copies of the parse,
    and the parse runs after any rebalancing of the scan.
    """
    return df.select("*", F.explode(F.array(parse_payload(value, schema))).alias(name))


def parse_records(records: DataFrame, *paths: str) -> DataFrame:
    """Records with a ``post`` struct parsed from the value and a ``status`` column.

    ``status`` is 'post', 'other' (a JSON object without id), 'corrupt' or
    'empty'. The struct holds only ``paths`` (plus ``id``) and the corrupt
    text of rejected payloads.
    """
    parsed = with_parsed(records, post_schema(*paths))
    return parsed.withColumn("status", payload_status("value", "post"))


def posts(records: DataFrame, *paths: str, envelope: Iterable[str] = ()) -> DataFrame:
    """Every post record, one row per record, with the requested post fields.

    Columns are the top-level post fields (``id`` plus those named by
    ``paths``) and the envelope columns listed in ``envelope``. A post re-sent
    at another offset appears once per record; see :func:`distinct_posts`.
    """
    schema = post_schema(*paths)
    rows = with_parsed(records.select(*envelope, "value"), schema)
    rows = rows.where(is_post("value", "post"))
    return rows.select(*envelope, *[F.col("post")[f.name].alias(f.name) for f in schema.fields])


def distinct_posts(records: DataFrame, *paths: str) -> DataFrame:
    """One row per post id. Re-sent posts carry identical bytes, so any copy serves."""
    return posts(records, *paths).dropDuplicates(["id"])


def first_records(records: DataFrame, *paths: str) -> DataFrame:
    """One row per post id from its first record, the smallest (timestamp, partition, offset).

    Adds ``copies``, the number of distinct (partition, offset) records that
    carried the id; exact duplicate archive rows do not add copies.
    """
    rows = posts(records, *paths, envelope=("partition", "offset", "timestamp"))
    fields = [c for c in rows.columns if c not in ("id", "partition", "offset", "timestamp")]
    first = F.min(F.struct("timestamp", "partition", "offset", *fields)).alias("first")
    grouped = rows.groupBy("id").agg(
        first, F.count_distinct("partition", "offset").alias("copies")
    )
    return grouped.select("id", "first.*", "copies")


def flatten_serving(posts_df: DataFrame, keep: Iterable[str] = ("id",), with_text: bool = True) -> DataFrame:
    """The eight serving paths of each post, renamed; arrays stay arrays.

    ``event_time`` is the created_at text unchanged. A missing parent gives
    nulls. ``with_text=False`` gives the seven-column preview form.
    """
    cols = [
        *[F.col(k) for k in keep],
        F.col("created_at").alias("event_time"),
        F.col("user.screen_name").alias("screen_name"),
    ]
    if with_text:
        cols.append(F.col("text"))
    cols += [
        F.col("entities.hashtags").alias("hashtags"),
        F.col("coordinates.coordinates").alias("coordinates"),
        F.col("place.country").alias("country"),
        F.col("place.country_code").alias("country_code"),
        F.col("user.location").alias("location"),
    ]
    return posts_df.select(*cols)


def flatten_preview(posts_df: DataFrame, keep: Iterable[str] = ("id",)) -> DataFrame:
    """The seven preview columns: the serving paths without text."""
    return flatten_serving(posts_df, keep=keep, with_text=False)


def classify_records(records: DataFrame) -> DataFrame:
    """partition, offset, timestamp, status and id (for posts) of every record."""
    parsed = parse_records(records, "id")
    return parsed.select(
        "partition", "offset", "timestamp", "status",
        F.when(F.col("status") == "post", F.col("post.id")).alias("id"),
        F.col("post")[CORRUPT_COLUMN].alias("corrupt_text"),
    )
