"""Per-post jobs: filters, flattenings and renderings of distinct posts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.functions.geo import has_point, in_box
from geofeed.functions.render import coordinates_to_text, hashtags_to_text
from geofeed.functions.sampling import hash_bucket
from geofeed.functions.text import DEFAULT_TERMS, parse_terms
from geofeed.functions.time import parse_event_time
from geofeed.operators import filters, serving
from geofeed.operators.phrases import terms_in_texts
from geofeed.operators.posts import SERVING_PATHS, distinct_posts, flatten_preview, flatten_serving, posts
from geofeed.session import cut_lineage, read_records, read_table, run_dir, store

POINT = "coordinates.coordinates"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, data_dir)


def box_country_posts(spark: SparkSession, data_dir: str, code: str = "UA") -> DataFrame:
    """Posts with a point inside the watched box that were placed in ``code``.

    The flagship question: one row per post, flattened, with hashtags and the
    point rendered as text and event_time parsed (null when unreadable). No
    width cut. The filters run before the dedupe so only matching posts shuffle.
    """
    rows = posts(_records(spark, data_dir), *SERVING_PATHS)
    rows = filters.filter_place_country(filters.filter_bounding_box(rows), code)
    shaped = serving.shape_serving(rows, keep=["id"])
    return shaped.dropDuplicates(["id"]).select("id", *serving.SERVING_COLUMNS)


def filter_bounding_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose point lies in the watched box: id, lon, lat (single precision)."""
    rows = filters.filter_bounding_box(posts(_records(spark, data_dir), POINT))
    return rows.select(
        "id", F.get(POINT, 0).alias("lon"), F.get(POINT, 1).alias("lat")
    ).dropDuplicates(["id"])


def filter_place_country(spark: SparkSession, data_dir: str, code: str = "UA") -> DataFrame:
    """Posts whose place country code equals ``code`` exactly."""
    rows = posts(_records(spark, data_dir), "place.country_code", "place.country")
    rows = filters.filter_place_country(rows, code)
    return rows.select("id", "place.country_code", "place.country").dropDuplicates(["id"])


def filter_profile_location(spark: SparkSession, data_dir: str, value: str = "UA") -> DataFrame:
    """Posts whose author's profile location equals ``value`` exactly, judged per post."""
    rows = posts(_records(spark, data_dir), "user.id", "user.location")
    rows = filters.filter_profile_location(rows, value)
    return rows.select(
        "id", F.col("user.id").alias("user_id"), F.col("user.location").alias("location")
    ).dropDuplicates(["id"])


def filter_keywords(spark: SparkSession, data_dir: str, terms=DEFAULT_TERMS) -> DataFrame:
    """Posts whose text holds any term as a whole token, with the matched terms in list order."""
    rows = posts(_records(spark, data_dir), "text")
    rows = filters.filter_keywords(rows, terms, matched="terms")
    return rows.select("id", "terms").dropDuplicates(["id"])


def keyword_match_counts(spark: SparkSession, data_dir: str, terms=DEFAULT_TERMS) -> DataFrame:
    """Distinct posts matching each term; every term gets a row, zero included.

    Terms are joined to the posts' words, so a list may hold many thousands.
    """
    tracked = spark.createDataFrame([(t,) for t in dict.fromkeys(parse_terms(terms))], "term string")
    found = terms_in_texts(posts(_records(spark, data_dir), "text").select("id", "text"), tracked)
    counts = found.groupBy("term").agg(F.count("*").alias("posts"))
    return tracked.join(counts, "term", "left").select("term", F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))


def sample_feed(spark: SparkSession, data_dir: str, fraction: float = 0.1) -> DataFrame:
    """A stable hash sample of posts by id, with each kept post's bucket."""
    rows = filters.sample_feed(posts(_records(spark, data_dir)), fraction)
    return rows.select("id", hash_bucket("id").alias("bucket")).dropDuplicates(["id"])


def flatten_serving_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight serving paths of each distinct post, arrays kept as arrays."""
    return flatten_serving(distinct_posts(_records(spark, data_dir), *SERVING_PATHS))


def flatten_preview_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven preview columns (the serving paths without text) of each distinct post."""
    paths = [p for p in SERVING_PATHS if p != "text"]
    return flatten_preview(distinct_posts(_records(spark, data_dir), *paths))


def hashtags_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's hashtags joined by ',' ('' for none, null when absent)."""
    rows = posts(_records(spark, data_dir), "entities.hashtags")
    return rows.select("id", hashtags_to_text("entities.hashtags").alias("hashtags")).dropDuplicates(["id"])


def coordinates_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's point numbers joined by ',' (null without a point)."""
    rows = posts(_records(spark, data_dir), POINT)
    return rows.select("id", coordinates_to_text(POINT).alias("coordinates")).dropDuplicates(["id"])


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's created_at text and the UTC event_time read from it."""
    rows = posts(_records(spark, data_dir), "created_at")
    return rows.select(
        "id", "created_at", parse_event_time("created_at").alias("event_time")
    ).dropDuplicates(["id"])


def fit_column_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct post shaped for serving and cut to the column widths."""
    rows = serving.shape_serving(posts(_records(spark, data_dir), *SERVING_PATHS), keep=["id"])
    return serving.fit_column_widths(rows.dropDuplicates(["id"]))


def reject_overwide_rows(spark: SparkSession, data_dir: str, code: str = "UA") -> DataFrame:
    """Posts placed in ``code`` whose shaped values exceed the serving widths.

    They are written to a quarantine table with the columns at fault; the other
    posts go to a served table beside it.
    """
    rows = filters.filter_place_country(posts(_records(spark, data_dir), *SERVING_PATHS), code)
    shaped = cut_lineage(serving.shape_serving(rows, keep=["id"]).dropDuplicates(["id"]))
    fitting, rejected = serving.reject_overwide_rows(shaped)
    base = run_dir(spark, "reject_overwide_rows")
    store(serving.unique_by_key(fitting).drop("id", "candidates"), os.path.join(base, "served"))
    return store(rejected.select("id", "over_columns"), os.path.join(base, "quarantine"))


def place_profile_rule_diff(spark: SparkSession, data_dir: str, code: str = "UA") -> DataFrame:
    """Posts kept by the place rule, the profile rule, or both."""
    rows = posts(_records(spark, data_dir), "place.country_code", "user.location")
    flags = rows.select(
        "id",
        F.coalesce(F.col("place.country_code") == F.lit(code), F.lit(False)).alias("place_match"),
        F.coalesce(F.col("user.location") == F.lit(code), F.lit(False)).alias("profile_match"),
    )
    return flags.where(F.col("place_match") | F.col("profile_match")).dropDuplicates(["id"])


def box_or_unlocated_country(spark: SparkSession, data_dir: str, code: str = "UA") -> DataFrame:
    """Posts inside the box, plus posts with no usable point that are placed in ``code``."""
    rows = posts(_records(spark, data_dir), POINT, "place.country_code")
    rows = filters.filter_bounding_box(rows, keep_unlocated=True)
    rows = rows.where(in_box(POINT) | (F.col("place.country_code") == F.lit(code)))
    return rows.select("id", has_point(POINT).alias("located")).dropDuplicates(["id"])


def keep_new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose event_time is not yet a key of the stored serving table."""
    rows = posts(_records(spark, data_dir), "created_at")
    keyed = rows.select("id", parse_event_time("created_at").alias("event_time"))
    keyed = keyed.where(F.col("event_time").isNotNull()).dropDuplicates(["id"])
    fresh = serving.keep_new_keys(keyed, read_table(spark, data_dir, "served_posts"))
    return fresh.select("id", "event_time")


def unique_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One post per event_time, the lowest id winning, with the number of competitors."""
    rows = posts(_records(spark, data_dir), "created_at")
    keyed = rows.select("id", parse_event_time("created_at").alias("event_time"))
    keyed = keyed.where(F.col("event_time").isNotNull()).distinct()
    return serving.unique_by_key(keyed).select("event_time", "id", "candidates")


def collided_event_times(spark: SparkSession, data_dir: str, code: str = "UA") -> DataFrame:
    """Posts placed in ``code`` that the time key would drop, with the id kept instead."""
    rows = filters.filter_place_country(posts(_records(spark, data_dir), "created_at", "place.country_code"), code)
    keyed = rows.select("id", parse_event_time("created_at").alias("event_time"))
    return serving.collided_keys(keyed)


# DuckDB statements of some filters, used to check the Spark jobs. A post is
# valid UTF-8 holding a JSON object whose id is an integer.
DUCKDB_POSTS = """
r AS (SELECT try(decode(value)) AS s FROM topic_records),
p AS (
  SELECT json_extract(s, '$.id')::BIGINT AS id, any_value(s) AS s FROM r
  WHERE s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
    AND json_type(s, '$.id') IN ('UBIGINT', 'BIGINT')
  GROUP BY 1)
"""

FILTER_PLACE_COUNTRY_SQL = f"""
WITH {DUCKDB_POSTS}
SELECT id, json_extract_string(s, '$.place.country_code') AS country_code,
  json_extract_string(s, '$.place.country') AS country
FROM p WHERE json_extract_string(s, '$.place.country_code') = 'UA'
"""

FILTER_PROFILE_LOCATION_SQL = f"""
WITH {DUCKDB_POSTS}
SELECT id, json_extract(s, '$.user.id')::BIGINT AS user_id, json_extract_string(s, '$.user.location') AS location
FROM p WHERE json_extract_string(s, '$.user.location') = 'UA'
"""

PLACE_PROFILE_RULE_DIFF_SQL = f"""
WITH {DUCKDB_POSTS},
m AS (
  SELECT id,
    coalesce(json_extract_string(s, '$.place.country_code') = 'UA', false) AS place_match,
    coalesce(json_extract_string(s, '$.user.location') = 'UA', false) AS profile_match
  FROM p)
SELECT id, place_match, profile_match FROM m WHERE place_match OR profile_match
"""

BOX_COUNTRY_POSTS_SQL = f"""
WITH {DUCKDB_POSTS},
f AS (
  SELECT id, s,
    json_extract_string(s, '$.created_at') AS created_at,
    CASE WHEN json_type(s, '$.coordinates.coordinates') = 'ARRAY'
         THEN CAST(json_extract(s, '$.coordinates.coordinates') AS FLOAT[]) END AS pt
  FROM p),
b AS (
  SELECT * FROM f
  WHERE len(pt) >= 2
    AND pt[1] BETWEEN CAST(22.0856083513 AS FLOAT) AND CAST(40.0807890155 AS FLOAT)
    AND pt[2] BETWEEN CAST(44.3614785833 AS FLOAT) AND CAST(52.3350745713 AS FLOAT)
    AND json_extract_string(s, '$.place.country_code') = 'UA')
SELECT id,
  coalesce(
    timezone('UTC', try_strptime(created_at, '%Y-%m-%d %H:%M:%S')),
    CASE WHEN regexp_matches(created_at, '^[A-Za-z]{{3}} ')
         THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END) AS event_time,
  json_extract_string(s, '$.user.screen_name') AS screen_name,
  json_extract_string(s, '$.text') AS text,
  CASE WHEN json_type(s, '$.entities.hashtags') = 'ARRAY'
       THEN array_to_string(json_extract_string(s, '$.entities.hashtags[*].text'), ',') END AS hashtags,
  array_to_string(CAST(pt AS VARCHAR[]), ',') AS coordinates,
  json_extract_string(s, '$.place.country') AS country,
  json_extract_string(s, '$.place.country_code') AS country_code,
  json_extract_string(s, '$.user.location') AS location
FROM b
"""


def duckdb_event_time(text: str) -> str:
    """DuckDB expression reading created_at text as the feed does (UTC, null when unreadable)."""
    return (
        f"coalesce(timezone('UTC', try_strptime({text}, '%Y-%m-%d %H:%M:%S')), "
        f"CASE WHEN regexp_matches({text}, '^[A-Za-z]{{3}} ') "
        f"THEN try_strptime(substr({text}, 5), '%b %d %H:%M:%S %z %Y') END)"
    )


DUCKDB_POINT = (
    "CASE WHEN json_type(s, '$.coordinates.coordinates') = 'ARRAY' "
    "THEN CAST(json_extract(s, '$.coordinates.coordinates') AS FLOAT[]) END"
)

DUCKDB_IN_BOX = (
    "(len(pt) >= 2 AND pt[1] BETWEEN CAST(22.0856083513 AS FLOAT) AND CAST(40.0807890155 AS FLOAT) "
    "AND pt[2] BETWEEN CAST(44.3614785833 AS FLOAT) AND CAST(52.3350745713 AS FLOAT))"
)

HASHTAGS_TO_TEXT_SQL = f"""
WITH {DUCKDB_POSTS}
SELECT id,
  CASE WHEN json_type(s, '$.entities.hashtags') = 'ARRAY'
       THEN array_to_string(json_extract_string(s, '$.entities.hashtags[*].text'), ',') END AS hashtags
FROM p
"""

COORDINATES_TO_TEXT_SQL = f"""
WITH {DUCKDB_POSTS}
SELECT id, array_to_string(CAST({DUCKDB_POINT} AS VARCHAR[]), ',') AS coordinates FROM p
"""

PARSE_EVENT_TIME_SQL = f"""
WITH {DUCKDB_POSTS}
SELECT id, json_extract_string(s, '$.created_at') AS created_at,
  {duckdb_event_time("json_extract_string(s, '$.created_at')")} AS event_time
FROM p
"""

SAMPLE_FEED_SQL = f"""
WITH {DUCKDB_POSTS},
b AS (SELECT id, (('0x' || substr(md5(CAST(id AS VARCHAR)), 1, 8))::BIGINT % 10000)::INT AS bucket FROM p)
SELECT id, bucket FROM b WHERE bucket < 1000
"""

FILTER_BOUNDING_BOX_SQL = f"""
WITH {DUCKDB_POSTS},
f AS (SELECT id, {DUCKDB_POINT} AS pt FROM p)
SELECT id, pt[1] AS lon, pt[2] AS lat FROM f WHERE {DUCKDB_IN_BOX}
"""

UNIQUE_BY_EVENT_TIME_SQL = f"""
WITH {DUCKDB_POSTS},
t AS (SELECT id, {duckdb_event_time("json_extract_string(s, '$.created_at')")} AS event_time FROM p)
SELECT event_time, min(id) AS id, count(*) AS candidates FROM t WHERE event_time IS NOT NULL GROUP BY event_time
"""

KEEP_NEW_KEYS_SQL = f"""
WITH {DUCKDB_POSTS},
t AS (SELECT id, {duckdb_event_time("json_extract_string(s, '$.created_at')")} AS event_time FROM p)
SELECT id, event_time FROM t
WHERE event_time IS NOT NULL AND event_time NOT IN (SELECT event_time FROM served_posts)
"""

COLLIDED_EVENT_TIMES_SQL = f"""
WITH {DUCKDB_POSTS},
t AS (SELECT id, {duckdb_event_time("json_extract_string(s, '$.created_at')")} AS event_time FROM p
      WHERE json_extract_string(s, '$.place.country_code') = 'UA'),
k AS (SELECT id, event_time, min(id) OVER (PARTITION BY event_time) AS kept_id FROM t WHERE event_time IS NOT NULL)
SELECT id, event_time, kept_id FROM k WHERE id <> kept_id
"""

FILTER_KEYWORDS_SQL = f"""
WITH {DUCKDB_POSTS},
t AS (SELECT id, regexp_extract_all(lower(json_extract_string(s, '$.text')), '#?[\\p{{L}}\\p{{N}}_]+') AS tok FROM p),
m AS (SELECT id, list_filter(['btc', '#eth', 'ada'],
        lambda w: list_contains(tok, w) OR (NOT starts_with(w, '#') AND list_contains(tok, '#' || w))) AS terms FROM t)
SELECT id, terms FROM m WHERE len(terms) > 0
"""

FIT_COLUMN_WIDTHS_SQL = f"""
WITH {DUCKDB_POSTS}
SELECT id,
  {duckdb_event_time("json_extract_string(s, '$.created_at')")} AS event_time,
  substr(json_extract_string(s, '$.user.screen_name'), 1, 50) AS screen_name,
  substr(json_extract_string(s, '$.text'), 1, 200) AS text,
  substr(CASE WHEN json_type(s, '$.entities.hashtags') = 'ARRAY'
              THEN array_to_string(json_extract_string(s, '$.entities.hashtags[*].text'), ',') END, 1, 50) AS hashtags,
  substr(array_to_string(CAST({DUCKDB_POINT} AS VARCHAR[]), ','), 1, 50) AS coordinates,
  substr(json_extract_string(s, '$.place.country'), 1, 50) AS country,
  substr(json_extract_string(s, '$.place.country_code'), 1, 50) AS country_code,
  substr(json_extract_string(s, '$.user.location'), 1, 50) AS location
FROM p
"""

BOX_OR_UNLOCATED_COUNTRY_SQL = f"""
WITH {DUCKDB_POSTS},
f AS (SELECT id, s, {DUCKDB_POINT} AS pt FROM p)
SELECT id, coalesce(len(pt) >= 2, false) AS located FROM f
WHERE coalesce({DUCKDB_IN_BOX}, false)
   OR (NOT coalesce(len(pt) >= 2, false) AND json_extract_string(s, '$.place.country_code') = 'UA')
"""

REJECT_OVERWIDE_ROWS_SQL = f"""
WITH {DUCKDB_POSTS},
v AS (
  SELECT id,
    json_extract_string(s, '$.user.screen_name') AS screen_name,
    json_extract_string(s, '$.text') AS text,
    CASE WHEN json_type(s, '$.entities.hashtags') = 'ARRAY'
         THEN array_to_string(json_extract_string(s, '$.entities.hashtags[*].text'), ',') END AS hashtags,
    array_to_string(CAST({DUCKDB_POINT} AS VARCHAR[]), ',') AS coordinates,
    json_extract_string(s, '$.place.country') AS country,
    json_extract_string(s, '$.place.country_code') AS country_code,
    json_extract_string(s, '$.user.location') AS location
  FROM p WHERE json_extract_string(s, '$.place.country_code') = 'UA'),
o AS (
  SELECT id, list_filter([
      CASE WHEN length(screen_name) > 50 THEN 'screen_name' END,
      CASE WHEN length(text) > 200 THEN 'text' END,
      CASE WHEN length(hashtags) > 50 THEN 'hashtags' END,
      CASE WHEN length(coordinates) > 50 THEN 'coordinates' END,
      CASE WHEN length(country) > 50 THEN 'country' END,
      CASE WHEN length(country_code) > 50 THEN 'country_code' END,
      CASE WHEN length(location) > 50 THEN 'location' END], lambda c: c IS NOT NULL) AS over_columns
  FROM v)
SELECT id, over_columns FROM o WHERE len(over_columns) > 0
"""
