"""Dashboard and analysis jobs: counts per hour, day, place, hashtag, author and cell.

Distinct-post counts are written as distinct (group, id) aggregations, which
Spark combines map-side before shuffling, so a hot group (one busy account or
place) never gathers unaggregated rows in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geofeed.functions.geo import in_box
from geofeed.functions.text import text_key
from geofeed.functions.time import parse_event_time, utc_day, utc_hour
from geofeed.operators import hashtags as H
from geofeed.operators.posts import posts
from geofeed.plans.posts import DUCKDB_IN_BOX, DUCKDB_POINT, DUCKDB_POSTS, duckdb_event_time
from geofeed.session import cut_lineage, read_records, run_dir, store

POINT = "coordinates.coordinates"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir)


def _timed_posts(spark, data_dir, *paths) -> DataFrame:
    """Posts with a parsed, non-null event_time."""
    rows = posts(_records(spark, data_dir), "created_at", *paths)
    rows = rows.withColumn("event_time", parse_event_time("created_at"))
    return rows.where(F.col("event_time").isNotNull())


def posts_per_hour_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per UTC hour of event time and place country code (null is a group)."""
    rows = _timed_posts(spark, data_dir, "place.country_code").select(
        utc_hour("event_time").alias("hour"), F.col("place.country_code").alias("country_code"), "id"
    )
    return rows.distinct().groupBy("hour", "country_code").agg(F.count("*").alias("posts"))


def language_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per UTC day and declared language, exactly as sent."""
    rows = _timed_posts(spark, data_dir, "lang").select(utc_day("event_time").alias("day"), "lang", "id")
    return rows.distinct().groupBy("day", "lang").agg(F.count("*").alias("posts"))


def posts_per_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per tagged place (country code, full name), names as sent."""
    rows = posts(_records(spark, data_dir), "place.country_code", "place.full_name").select(
        F.col("place.country_code").alias("country_code"), F.col("place.full_name").alias("full_name"), "id"
    )
    rows = rows.where(F.col("full_name").isNotNull())
    return rows.distinct().groupBy("country_code", "full_name").agg(F.count("*").alias("posts"))


def hashtag_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per UTC day and normalised hashtag."""
    rows = _timed_posts(spark, data_dir, "entities.hashtags").select(
        "id", utc_day("event_time").alias("day"), "entities"
    )
    occ = H.occurrences(rows, keep=("day", "id"))
    return occ.groupBy("day", "hashtag").agg(F.count("*").alias("posts"))


def top_hashtags_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags of each UTC day, ties by hashtag in code-point order."""
    counts = hashtag_counts_daily(spark, data_dir)
    ranked = H.top_k_per_group(counts, "day", k, [F.col("posts").desc(), F.col("hashtag").asc()])
    return ranked.select("day", F.col("rank").cast("int"), "hashtag", "posts")


def trending_hashtags_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per hashtag over one-hour windows starting every fifteen minutes."""
    rows = _timed_posts(spark, data_dir, "entities.hashtags").select("id", "event_time", "entities")
    occ = H.occurrences(rows, keep=("id", "event_time"))
    # Posts are counted per quarter of an hour; only those counts are copied into the four windows around them.
    quarters = occ.groupBy(F.window("event_time", "15 minutes").start.alias("quarter"), "hashtag").agg(F.count("*").alias("posts"))
    starts = F.explode(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: F.timestamp_add("MINUTE", -15 * i, F.col("quarter"))))
    return quarters.select(starts.alias("window_start"), "hashtag", "posts").groupBy("window_start", "hashtag").agg(F.sum("posts").alias("posts"))


def top_hashtags_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Heavy-hitter hashtags: every hashtag holding at least ``share`` of all occurrences.

    Counts are combined map-side and shuffled once by hashtag, then written
    once to the shared folder; the total is a scalar subquery over those
    counts, so the archive is parsed once and nothing gathers on the driver.
    The reported counts are exact, which is within any approximate bound.
    """
    rows = posts(_records(spark, data_dir), "entities.hashtags").select("id", "entities")
    counts = cut_lineage(H.occurrences(rows).groupBy("hashtag").agg(F.count("*").alias("occurrences")))
    total = counts.agg(F.sum("occurrences")).scalar()
    return counts.where(F.col("occurrences") >= F.lit(share) * total)


def hashtag_pairs(spark: SparkSession, data_dir: str, min_posts: int = 2) -> DataFrame:
    """Co-occurrence counts of hashtag pairs within posts, kept when seen in ``min_posts`` posts."""
    rows = posts(_records(spark, data_dir), "entities.hashtags").select("id", "entities")
    sets = H.occurrences(rows).groupBy("id").agg(F.collect_set("hashtag").alias("tags"))
    pair_rows = H.pairs(sets.where(F.size("tags") >= 2))
    counts = pair_rows.groupBy("tag_a", "tag_b").agg(F.count("*").alias("posts"))
    return counts.where(F.col("posts") >= min_posts)


def geo_grid_counts(spark: SparkSession, data_dir: str, cell: float = 0.25) -> DataFrame:
    """Distinct posts inside the watched box per grid cell of ``cell`` degrees."""
    rows = posts(_records(spark, data_dir), POINT).where(in_box(POINT))
    per = 1.0 / cell
    cells = rows.select(
        (F.floor(F.get(POINT, 0).cast("double") * per) / per).alias("cell_lon"),
        (F.floor(F.get(POINT, 1).cast("double") * per) / per).alias("cell_lat"),
        "id",
    )
    return cells.distinct().groupBy("cell_lon", "cell_lat").agg(F.count("*").alias("posts"))


def repeated_texts(spark: SparkSession, data_dir: str, min_posts: int = 3, min_authors: int = 2) -> DataFrame:
    """Texts posted again and again (``min_posts`` posts) or by ``min_authors`` accounts."""
    rows = posts(_records(spark, data_dir), "text", "user.id").where(F.col("text").isNotNull())
    rows = rows.select("id", "text", F.col("user.id").alias("user_id")).dropDuplicates(["id"])
    keyed = rows.select("id", "user_id", text_key("text").alias("text_key"))
    out = keyed.groupBy("text_key").agg(
        F.count("*").alias("posts"), F.count_distinct("user_id").alias("authors")
    )
    return out.where((F.col("posts") >= min_posts) | (F.col("authors") >= min_authors))


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mention graph: author -> mentioned account, with the number of posts giving the edge."""
    from geofeed.operators.graph import mention_edges as edges

    return edges(posts(_records(spark, data_dir), "user.screen_name", "entities.user_mentions"))


def most_active_accounts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` authors with the most distinct posts, ties by user id ascending."""
    rows = posts(_records(spark, data_dir), "user.id", "user.screen_name").where(F.col("user.id").isNotNull())
    rows = rows.select("id", F.col("user.id").alias("user_id"), F.col("user.screen_name").alias("screen_name"))
    per_author = rows.dropDuplicates(["id"]).groupBy("user_id").agg(
        F.count("*").alias("posts"), F.max(F.struct("id", "screen_name")).alias("last")
    )
    top = per_author.orderBy(F.col("posts").desc(), F.col("user_id").asc()).limit(k)
    # The window sees only the k rows left after the limit.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("posts").desc(), F.col("user_id").asc())))
    return ranked.select(F.col("rank").cast("int"), "user_id", F.col("last.screen_name").alias("screen_name"), "posts")


def distinct_authors_daily_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact distinct posts and an estimate of distinct authors (HyperLogLog++).

    The sketch is mergeable, so each day is combined map-side; repeated
    records change neither value.
    """
    rows = _timed_posts(spark, data_dir, "user.id").where(F.col("user.id").isNotNull())
    rows = rows.select("id", utc_day("event_time").alias("day"), F.col("user.id").alias("user_id")).distinct()
    return rows.groupBy("day").agg(
        F.count("*").alias("posts"), F.approx_count_distinct("user_id", rsd).alias("authors")
    )


def latest_account_profiles(spark: SparkSession, data_dir: str, stored: str | None = None) -> DataFrame:
    """One profile per author from the post with the greatest id by that author.

    The profiles are merged into the table at ``stored``, if given, and the
    result is written as the new table.
    """
    from geofeed.operators.profiles import latest_profiles, upsert_profiles

    fields = ("user.id", "user.screen_name", "user.name", "user.location", "user.followers_count",
              "user.statuses_count", "user.verified")
    profiles = latest_profiles(posts(_records(spark, data_dir), *fields))
    if stored:
        profiles = upsert_profiles(spark.read.parquet(stored), profiles)
    return store(profiles, os.path.join(run_dir(spark, "latest_account_profiles"), "profiles"))



# DuckDB statements of some of the jobs above, used to check them.

POSTS_PER_PLACE_SQL = f"""
WITH {DUCKDB_POSTS}
SELECT json_extract_string(s, '$.place.country_code') AS country_code,
  json_extract_string(s, '$.place.full_name') AS full_name, count(*) AS posts
FROM p WHERE json_extract_string(s, '$.place.full_name') IS NOT NULL
GROUP BY 1, 2
"""

LANGUAGE_MIX_DAILY_SQL = f"""
WITH {DUCKDB_POSTS},
t AS (SELECT id, json_extract_string(s, '$.lang') AS lang,
        {duckdb_event_time("json_extract_string(s, '$.created_at')")} AS event_time FROM p)
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, lang, count(*) AS posts
FROM t WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

GEO_GRID_COUNTS_SQL = f"""
WITH {DUCKDB_POSTS},
f AS (SELECT id, {DUCKDB_POINT} AS pt FROM p)
SELECT floor(CAST(pt[1] AS DOUBLE) * 4) / 4 AS cell_lon, floor(CAST(pt[2] AS DOUBLE) * 4) / 4 AS cell_lat, count(*) AS posts
FROM f WHERE {DUCKDB_IN_BOX} GROUP BY 1, 2
"""

MOST_ACTIVE_ACCOUNTS_SQL = f"""
WITH {DUCKDB_POSTS},
a AS (
  SELECT json_extract(s, '$.user.id')::BIGINT AS user_id, count(*) AS posts,
    arg_max(json_extract_string(s, '$.user.screen_name'), id) AS screen_name
  FROM p WHERE json_extract(s, '$.user.id') IS NOT NULL AND json_type(s, '$.user.id') <> 'NULL'
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INT) AS rank, user_id, screen_name, posts
FROM a QUALIFY rank <= 20
"""

MENTION_EDGES_SQL = f"""
WITH {DUCKDB_POSTS},
m AS (
  SELECT DISTINCT id, lower(json_extract_string(s, '$.user.screen_name')) AS src,
    lower(unnest(json_extract_string(s, '$.entities.user_mentions[*].screen_name'))) AS dst
  FROM p WHERE json_extract_string(s, '$.user.screen_name') IS NOT NULL)
SELECT src, dst, count(*) AS posts FROM m WHERE dst IS NOT NULL AND src <> dst GROUP BY 1, 2
"""

DUCKDB_TAGS = f"""
{DUCKDB_POSTS},
tagged AS (
  SELECT DISTINCT id, {duckdb_event_time("json_extract_string(s, '$.created_at')")} AS event_time,
    lower(nfc_normalize(unnest(json_extract_string(s, '$.entities.hashtags[*].text')))) AS hashtag
  FROM p)
"""

HASHTAG_COUNTS_DAILY_SQL = f"""
WITH {DUCKDB_TAGS}
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, hashtag, count(DISTINCT id) AS posts
FROM tagged WHERE event_time IS NOT NULL AND hashtag IS NOT NULL GROUP BY 1, 2
"""

TOP_HASHTAGS_DAILY_SQL = f"""
WITH {DUCKDB_TAGS},
c AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, hashtag, count(DISTINCT id) AS posts
      FROM tagged WHERE event_time IS NOT NULL AND hashtag IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY posts DESC, hashtag) AS INT) AS rank, hashtag, posts
FROM c QUALIFY rank <= 10
"""

POSTS_PER_HOUR_COUNTRY_SQL = f"""
WITH {DUCKDB_POSTS},
t AS (SELECT id, json_extract_string(s, '$.place.country_code') AS country_code,
        {duckdb_event_time("json_extract_string(s, '$.created_at')")} AS event_time FROM p)
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour, country_code, count(*) AS posts
FROM t WHERE event_time IS NOT NULL GROUP BY 1, 2
"""

# Unicode white space, spelled out for engines whose \\s is ASCII only.
UNICODE_SPACE_CLASS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

REPEATED_TEXTS_SQL = f"""
WITH {DUCKDB_POSTS},
k AS (
  SELECT id, json_extract(s, '$.user.id')::BIGINT AS user_id,
    lower(regexp_replace(regexp_replace(nfc_normalize(json_extract_string(s, '$.text')),
      '{UNICODE_SPACE_CLASS}+', ' ', 'g'), '^ | $', '', 'g')) AS text_key
  FROM p WHERE json_extract_string(s, '$.text') IS NOT NULL)
SELECT text_key, count(*) AS posts, count(DISTINCT user_id) AS authors
FROM k GROUP BY text_key HAVING count(*) >= 3 OR count(DISTINCT user_id) >= 2
"""

TRENDING_HASHTAGS_SLIDING_SQL = f"""
WITH {DUCKDB_TAGS},
w AS (
  SELECT id, hashtag,
    time_bucket(INTERVAL 15 MINUTE, timezone('UTC', event_time)) - INTERVAL 15 MINUTE * k AS window_start
  FROM tagged, range(4) AS r(k)
  WHERE event_time IS NOT NULL AND hashtag IS NOT NULL)
SELECT window_start, hashtag, count(DISTINCT id) AS posts FROM w GROUP BY 1, 2
"""

HASHTAG_PAIRS_SQL = f"""
WITH {DUCKDB_TAGS},
t AS (SELECT DISTINCT id, hashtag FROM tagged WHERE hashtag IS NOT NULL)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
FROM t a JOIN t b ON a.id = b.id AND a.hashtag < b.hashtag
GROUP BY 1, 2 HAVING count(*) >= 2
"""

LATEST_ACCOUNT_PROFILES_SQL = f"""
WITH {DUCKDB_POSTS}
SELECT json_extract(s, '$.user.id')::BIGINT AS user_id,
  arg_max(json_extract_string(s, '$.user.screen_name'), id) AS screen_name,
  arg_max(json_extract_string(s, '$.user.name'), id) AS name,
  arg_max(json_extract_string(s, '$.user.location'), id) AS location,
  arg_max(TRY_CAST(json_extract(s, '$.user.followers_count') AS BIGINT), id) AS followers_count,
  arg_max(TRY_CAST(json_extract(s, '$.user.statuses_count') AS BIGINT), id) AS statuses_count,
  arg_max(TRY_CAST(json_extract(s, '$.user.verified') AS BOOLEAN), id) AS verified,
  max(id) AS last_post_id
FROM p WHERE json_type(s, '$.user.id') IN ('UBIGINT', 'BIGINT')
GROUP BY 1
"""
