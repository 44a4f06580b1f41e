"""Author profiles kept up to date from the user objects embedded in posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ["user_id", "screen_name", "name", "location", "followers_count",
                   "statuses_count", "verified", "last_post_id"]


def latest_profiles(posts_df: DataFrame) -> DataFrame:
    """One row per non-null user.id from that author's post with the greatest id.

    Post ids grow with time, so the greatest id is the newest post. A max over
    a struct led by the post id combines map-side, so a very busy account
    costs no more than a quiet one after the partial aggregation.
    """
    rows = posts_df.where(F.col("user.id").isNotNull()).select(
        F.col("user.id").alias("user_id"),
        F.struct(
            F.col("id").alias("last_post_id"),
            F.col("user.screen_name").alias("screen_name"),
            F.col("user.name").alias("name"),
            F.col("user.location").alias("location"),
            F.col("user.followers_count").alias("followers_count"),
            F.col("user.statuses_count").alias("statuses_count"),
            F.col("user.verified").alias("verified"),
        ).alias("p"),
    )
    best = rows.groupBy("user_id").agg(F.max("p").alias("p"))
    return best.select("user_id", "p.*").select(*PROFILE_COLUMNS)


def upsert_profiles(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge fresh profiles into a stored table by user_id; the newer last post wins."""
    both = stored.select(*PROFILE_COLUMNS).unionByName(fresh.select(*PROFILE_COLUMNS))
    packed = both.select("user_id", F.struct(*[c for c in PROFILE_COLUMNS if c != "user_id"]).alias("p"))
    winners = packed.groupBy("user_id").agg(F.max_by("p", "p.last_post_id").alias("p"))
    return winners.select("user_id", "p.*").select(*PROFILE_COLUMNS)
