"""Hashtag occurrences and their aggregations.

An occurrence is a (post, hashtag) pair with the hashtag NFC-normalised and
lower-cased, counted once per post however often the post repeats it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geofeed.functions.text import normalize_tag


def occurrences(posts_df: DataFrame, keep=("id",), tags: str = "entities.hashtags") -> DataFrame:
    """One row per (kept columns, normalised hashtag) with ``hashtag``; repeats collapsed.

    Posts with no hashtags give no rows. ``posts_df`` may hold repeated
    records; rows are made distinct on the kept columns plus the hashtag.
    """
    exploded = posts_df.select(*keep, F.explode(F.col(tags)["text"]).alias("raw"))
    exploded = exploded.where(F.col("raw").isNotNull())
    return exploded.select(*keep, normalize_tag("raw").alias("hashtag")).distinct()


def top_k_per_group(counts: DataFrame, group: str, k: int, order, salt_buckets: int = 64) -> DataFrame:
    """Top ``k`` rows per ``group`` by ``order``, with a ``rank`` column from 1.

    Runs in two rounds so a group with many rows never sorts in one task:
    first the top ``k`` inside ``salt_buckets`` slices of each group, then the
    top ``k`` of those at most ``k * salt_buckets`` survivors.
    """
    salted = counts.withColumn("_slice", F.pmod(F.xxhash64(*[c for c in counts.columns if c != group]), F.lit(salt_buckets)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy(group, "_slice").orderBy(*order)))
    survivors = first.where(F.col("_r") <= k).drop("_r", "_slice")
    ranked = survivors.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def pairs(tag_sets: DataFrame, tags: str = "tags") -> DataFrame:
    """Every unordered pair of two different tags of each row, as ``tag_a < tag_b``.

    A post's hashtag set is bounded by the length of its text, so the pairs
    of one post stay small.
    """
    pair = F.expr(
        f"flatten(transform({tags}, a -> transform(filter({tags}, b -> b > a), b -> named_struct('tag_a', a, 'tag_b', b))))"
    )
    return tag_sets.select("*", F.explode(pair).alias("p")).select("*", "p.tag_a", "p.tag_b").drop("p")
