"""Row filters on posts: place, profile location, box, keywords and sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofeed.functions.geo import has_point, in_box
from geofeed.functions.sampling import in_sample
from geofeed.functions.text import DEFAULT_TERMS, matched_terms
from geofeed.schemas import WATCHED_BOX


def filter_place_country(df: DataFrame, code: str = "UA", column: str = "place.country_code") -> DataFrame:
    """Posts tagged with a place in the country: exact, case-sensitive code; nulls dropped."""
    return df.where(F.col(column) == F.lit(code))


def filter_profile_location(df: DataFrame, value: str = "UA", column: str = "user.location") -> DataFrame:
    """Posts whose author's profile location equals ``value`` exactly; nulls dropped."""
    return df.where(F.col(column) == F.lit(value))


def filter_bounding_box(
    df: DataFrame,
    box=WATCHED_BOX,
    point: str = "coordinates.coordinates",
    keep_unlocated: bool = False,
) -> DataFrame:
    """Posts whose point lies in ``box`` (west, south, east, north), edges included.

    Without ``keep_unlocated`` a post with no usable point is dropped. With it,
    such posts stay (for a later place filter) while a usable point outside
    the box is still dropped.
    """
    inside = in_box(point, box)
    if keep_unlocated:
        inside = inside | ~has_point(point)
    return df.where(inside)


def filter_keywords(
    df: DataFrame,
    terms: str | Sequence[str] = DEFAULT_TERMS,
    text: str = "text",
    matched: str | None = None,
) -> DataFrame:
    """Posts whose text holds any term as a whole token, case-insensitive.

    A term without '#' matches the word or its hashtag; with '#' only the
    hashtag. ``matched`` names an optional output column of matched terms.
    """
    hits = matched_terms(text, terms)
    if matched:
        return df.withColumn(matched, hits).where(F.size(matched) > 0)
    return df.where(F.size(hits) > 0)


def sample_feed(df: DataFrame, fraction: float, key: str = "id") -> DataFrame:
    """A stable sample: keeps a key when its MD5 bucket is below ``fraction * 10,000``.

    Unlike ``DataFrame.sample`` the choice depends only on the key, so every
    run and every input split keeps the same posts.
    """
    return df.where(in_sample(key, fraction))
