"""Shaping posts for the keyed serving table and enforcing its rules.

The serving table has eight scalar columns keyed on ``event_time`` with fixed
widths (text 200 characters, the rest 50). Nested values are rendered as text,
widths are cut (or rows rejected) and the key is made unique within a batch
and across appends.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geofeed.functions.render import coordinates_to_text, hashtags_to_text
from geofeed.functions.time import parse_event_time
from geofeed.schemas import SERVING_COLUMNS, SERVING_WIDTHS

# Order in which over-wide columns are reported.
WIDTH_ORDER = ("screen_name", "text", "hashtags", "coordinates", "country", "country_code", "location")


def shape_serving(posts_df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Posts as serving rows: parsed event_time and nested values rendered as text.

    Reads the post fields created_at, text, user.screen_name, user.location,
    entities.hashtags, coordinates.coordinates and place.country(_code).
    """
    return posts_df.select(
        *keep,
        parse_event_time("created_at").alias("event_time"),
        F.col("user.screen_name").alias("screen_name"),
        F.col("text"),
        hashtags_to_text("entities.hashtags").alias("hashtags"),
        coordinates_to_text("coordinates.coordinates").alias("coordinates"),
        F.col("place.country").alias("country"),
        F.col("place.country_code").alias("country_code"),
        F.col("user.location").alias("location"),
    )


def fit_column_widths(df: DataFrame, widths: Mapping[str, int] = SERVING_WIDTHS) -> DataFrame:
    """Cut each text column to its width in code points, keeping the first ones.

    A value already short enough is unchanged; null stays null; nothing is
    trimmed or re-cased.
    """
    cols = [
        F.substring(F.col(c), 1, widths[c]).alias(c) if c in widths else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def overwide_columns(widths: Mapping[str, int] = SERVING_WIDTHS, order: Iterable[str] = WIDTH_ORDER):
    """Column expression: names of the columns longer than their width, in ``order``."""
    flags = [F.when(F.length(F.col(c)) > F.lit(widths[c]), F.lit(c)) for c in order if c in widths]
    return F.array_compact(F.array(*flags))


def reject_overwide_rows(df: DataFrame, widths: Mapping[str, int] = SERVING_WIDTHS) -> tuple[DataFrame, DataFrame]:
    """Split rows into (fitting, rejected); rejected rows carry ``over_columns``.

    Nulls never exceed a width.
    """
    flagged = df.withColumn("over_columns", overwide_columns(widths))
    fitting = flagged.where(F.size("over_columns") == 0).drop("over_columns")
    rejected = flagged.where(F.size("over_columns") > 0)
    return fitting, rejected


def unique_by_key(df: DataFrame, key: str = "event_time", order: str = "id") -> DataFrame:
    """One row per non-null key: the row with the lowest ``order`` wins.

    ``df`` holds one row per ``order`` value (distinct posts). Adds
    ``candidates``, the number of rows that shared the key. The winner is a min
    over a struct led by ``order``, which combines partially before the shuffle.
    """
    others = [c for c in df.columns if c not in (key, order)]
    best = F.min(F.struct(order, *others)).alias("best")
    grouped = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(best, F.count("*").alias("candidates"))
    )
    return grouped.select(key, "best.*", "candidates")


def collided_keys(df: DataFrame, key: str = "event_time", order: str = "id") -> DataFrame:
    """Rows a unique key would drop: each row not holding the lowest ``order`` for its key.

    Returns ``order``, ``key`` and ``kept_<order>``, the winner for that key.
    """
    kept = f"kept_{order}"
    pairs = df.where(F.col(key).isNotNull()).select(order, key).distinct()
    return (
        pairs.withColumn(kept, F.min(order).over(Window.partitionBy(key)))
        .where(F.col(order) != F.col(kept))
        .select(order, key, kept)
    )


def keep_new_keys(batch: DataFrame, existing: DataFrame, key: str = "event_time") -> DataFrame:
    """Rows of ``batch`` whose key is not already in ``existing``.

    ``existing`` is only read for its key column; Spark chooses between a
    broadcast and a shuffled anti join from the measured size at run time.
    """
    stored = existing.select(key).where(F.col(key).isNotNull())
    return batch.join(stored, key, "left_anti")


def serving_columns(df: DataFrame) -> DataFrame:
    """The eight serving columns in table order."""
    return df.select(*SERVING_COLUMNS)
