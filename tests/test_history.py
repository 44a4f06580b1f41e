"""Stored periods equal recomputed ones, however late and often rows arrive; and moves between places."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import brute

from geofeed.operators.timelines import value_periods
from geofeed.plans import activity
from geofeed.streaming.history import merge_history, read_history


def test_late_and_repeated_rows(spark, tmp_path):
    # Made-up posts of two authors: a place changes and changes back, within an hour and over days.
    rng = random.Random(3)
    start = dt.datetime(2026, 2, 2)
    rows = [(i % 2, rng.choice(["Lviv", "Lviv", "Kyiv", None]), start + dt.timedelta(minutes=rng.choice([1, 10, 700]) * rng.randrange(12)), i) for i in range(160)]
    schema = "user_id long, location string, event_time timestamp, id long"
    wanted = sorted(map(tuple, value_periods(spark.createDataFrame(rows, schema), "user_id", "location").collect()), key=repr)
    rng.shuffle(rows)
    path = str(tmp_path / "history")
    for epoch, some in enumerate([rows[:70], rows[40:110], [], rows[110:]]):
        for _ in range(2 if epoch == 1 else 1):  # the second batch is replayed
            merge_history(spark.createDataFrame(some, schema), epoch, path)
    assert sorted(map(tuple, read_history(spark, path).select("user_id", "location", "valid_from", "valid_to", "posts").collect()), key=repr) == wanted


def test_incremental_history_of_the_archive(spark, odd):
    """The job itself compares its stored history with a recomputed one."""
    assert activity.account_location_history_incremental(spark, odd, batches=3).count() > 0


def test_moves_between_places(spark, sf001):
    by_author = defaultdict(list)
    for post_id, post in brute.distinct_posts(brute.table(sf001, "topic_records")).items():
        time = brute.event_time(post.get("created_at"))
        author, place = brute.get(post, "user.id"), brute.get(post, "place.url")
        if None not in (time, author, place):
            by_author[author].append((time, post_id, place))
    moves = defaultdict(list)
    for author, posts in by_author.items():
        posts.sort()
        for (_, _, a), (time, _, b) in zip(posts, posts[1:]):
            if a != b:
                moves[brute.day(time), a, b].append(author)
    wanted = sorted((*key, len(who), len(set(who))) for key, who in moves.items())
    assert sorted(map(tuple, activity.moves_between_places(spark, sf001).collect())) == wanted
