"""Spark jobs against DuckDB statements of the same results over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from geofeed.plans import activity, analytics, landed, models, posts, records, serving

TABLES = ["topic_records", "landed_feed", "delimited_feed", "served_posts", "consumer_offsets", "rated_posts"]

CHECKS = {
    "parse_posts": (records.parse_posts, records.PARSE_POSTS_SQL),
    "read_for_duration": (records.read_for_duration, records.READ_FOR_DURATION_SQL),
    "start_from_latest": (records.start_from_latest, records.START_FROM_LATEST_SQL),
    "consumer_group_lag": (records.consumer_group_lag, records.CONSUMER_GROUP_LAG_SQL),
    "latest_committed_offsets": (records.latest_committed_offsets, records.LATEST_COMMITTED_OFFSETS_SQL),
    "sentiment_label_consensus": (models.sentiment_label_consensus, models.SENTIMENT_LABEL_CONSENSUS_SQL),
    "delimited_field_check": (landed.delimited_field_check, landed.DELIMITED_FIELD_CHECK_SQL),
    "parse_delimited_records": (landed.parse_delimited_records, landed.PARSE_DELIMITED_RECORDS_SQL),
    "served_partitioned_by_day": (serving.served_partitioned_by_day, serving.SERVED_PARTITIONED_BY_DAY_SQL),
    "filter_place_country": (posts.filter_place_country, posts.FILTER_PLACE_COUNTRY_SQL),
    "filter_profile_location": (posts.filter_profile_location, posts.FILTER_PROFILE_LOCATION_SQL),
    "place_profile_rule_diff": (posts.place_profile_rule_diff, posts.PLACE_PROFILE_RULE_DIFF_SQL),
    "box_country_posts": (posts.box_country_posts, posts.BOX_COUNTRY_POSTS_SQL),
    "hashtags_to_text": (posts.hashtags_as_text, posts.HASHTAGS_TO_TEXT_SQL),
    "coordinates_to_text": (posts.coordinates_as_text, posts.COORDINATES_TO_TEXT_SQL),
    "parse_event_time": (posts.event_times, posts.PARSE_EVENT_TIME_SQL),
    "sample_feed": (posts.sample_feed, posts.SAMPLE_FEED_SQL),
    "filter_bounding_box": (posts.filter_bounding_box, posts.FILTER_BOUNDING_BOX_SQL),
    "unique_by_event_time": (posts.unique_by_event_time, posts.UNIQUE_BY_EVENT_TIME_SQL),
    "keep_new_keys": (posts.keep_new_keys, posts.KEEP_NEW_KEYS_SQL),
    "posts_per_place": (analytics.posts_per_place, analytics.POSTS_PER_PLACE_SQL),
    "language_mix_daily": (analytics.language_mix_daily, analytics.LANGUAGE_MIX_DAILY_SQL),
    "geo_grid_counts": (analytics.geo_grid_counts, analytics.GEO_GRID_COUNTS_SQL),
    "most_active_accounts": (analytics.most_active_accounts, analytics.MOST_ACTIVE_ACCOUNTS_SQL),
    "mention_edges": (analytics.mention_edges, analytics.MENTION_EDGES_SQL),
    "dedupe_resent_posts": (records.dedupe_resent_posts, records.DEDUPE_RESENT_POSTS_SQL),
    "collided_event_times": (posts.collided_event_times, posts.COLLIDED_EVENT_TIMES_SQL),
    "filter_keywords": (posts.filter_keywords, posts.FILTER_KEYWORDS_SQL),
    "fit_column_widths": (posts.fit_column_widths, posts.FIT_COLUMN_WIDTHS_SQL),
    "hashtag_counts_daily": (analytics.hashtag_counts_daily, analytics.HASHTAG_COUNTS_DAILY_SQL),
    "top_hashtags_daily": (analytics.top_hashtags_daily, analytics.TOP_HASHTAGS_DAILY_SQL),
    "posts_per_hour_country": (analytics.posts_per_hour_country, analytics.POSTS_PER_HOUR_COUNTRY_SQL),
    "late_posts": (records.late_posts, records.LATE_POSTS_SQL),
    "repeated_texts": (analytics.repeated_texts, analytics.REPEATED_TEXTS_SQL),
    "trending_hashtags_sliding": (analytics.trending_hashtags_sliding, analytics.TRENDING_HASHTAGS_SLIDING_SQL),
    "hashtag_pairs": (analytics.hashtag_pairs, analytics.HASHTAG_PAIRS_SQL),
    "author_sessions": (activity.author_sessions, activity.AUTHOR_SESSIONS_SQL),
    "payload_quality_hourly": (records.payload_quality_hourly, records.PAYLOAD_QUALITY_HOURLY_SQL),
    "latest_account_profiles": (analytics.latest_account_profiles, analytics.LATEST_ACCOUNT_PROFILES_SQL),
    "box_or_unlocated_country": (posts.box_or_unlocated_country, posts.BOX_OR_UNLOCATED_COUNTRY_SQL),
    "quarantine_bad_payloads": (records.quarantine_bad_payloads, records.QUARANTINE_BAD_PAYLOADS_SQL),
    "account_location_history": (activity.account_location_history, activity.ACCOUNT_LOCATION_HISTORY_SQL),
    "reject_overwide_rows": (posts.reject_overwide_rows, posts.REJECT_OVERWIDE_ROWS_SQL),
    "delimited_to_served": (landed.delimited_to_served, landed.DELIMITED_TO_SERVED_SQL),
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=dt.timezone.utc) if v.tzinfo is None else v.astimezone(dt.timezone.utc)
    if isinstance(v, float) and not math.isnan(v):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def duck(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(d, t)}.parquet')")
    return d, con


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_matches_duckdb(spark, duck, name):
    d, con = duck
    job, sql = CHECKS[name]
    got = _rows(job(spark, d).collect())
    want = _rows(con.execute(sql).fetchall())
    assert got == want
