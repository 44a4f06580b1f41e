"""Streams that stop by themselves, phrases in texts, silences, habits and draws against plain versions."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
import statistics
import unicodedata
from collections import defaultdict

import brute
import pytest

from geofeed.functions.render import coordinates_to_text
from geofeed.operators.phrases import phrases_in_texts, terms_in_texts
from geofeed.plans import activity, models, places, records
from geofeed.sources.topic import archive_stream, read_topic_archive
from geofeed.streaming.spans import read_span


@pytest.fixture(params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def words(text):
    # The plain version walks the characters instead of matching a pattern.
    out, held = [], ""
    for c in unicodedata.normalize("NFC", text).lower() + " ":
        if c == "_" or unicodedata.category(c)[0] in "LN":
            held += c
        elif held:
            out.append(held)
            held = ""
    return out


def test_stream_stops_once_the_span_is_read(spark, sf001, tmp_path):
    path = os.path.join(sf001, "topic_records.parquet")
    archive = read_topic_archive(spark, path)
    folder = tmp_path / "archive"
    for k, day in enumerate(["2026-02-02", "2026-02-05", "2026-02-09", "2026-02-13"]):
        ends = ["2026-02-05", "2026-02-09", "2026-02-13", "2026-03-01"][k]
        part = tmp_path / f"part{k}"
        archive.where(f"timestamp >= '{day}' and timestamp < '{ends}'").coalesce(1).write.parquet(str(part))
        folder.mkdir(exist_ok=True)
        (folder / f"{k}.parquet").write_bytes(next(part.glob("*.parquet")).read_bytes())
        os.utime(folder / f"{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    seen = []
    rows = read_span(
        archive_stream(spark, str(folder), max_files=1), read_topic_archive(spark, str(folder)), "2026-02-04T00:00:00+00:00", 2 * 86_400,
        str(tmp_path / "span"), show=lambda batch: seen.append(batch.count()),
    )
    start = dt.datetime(2026, 2, 4)
    wanted = {(r["partition"], r["offset"]) for r in brute.table(sf001, "topic_records") if start <= r["timestamp"].replace(tzinfo=None) < start + dt.timedelta(days=2)}
    found = [(r.partition, r.offset) for r in rows.collect()]
    assert len(found) == len(wanted) and set(found) == wanted
    # The last two files lie behind the span.
    assert len(seen) == 2 and sum(seen) == len(wanted)


def test_live_jobs_show_the_span(spark, sf001):
    span = dict(start="2026-02-09T00:00:00+00:00", seconds=86_400)
    lines = records.tail_live_topic(spark, sf001, **span)
    wanted = records.read_for_duration(spark, sf001, **span)
    assert lines.count() == wanted.count() > 0
    shown = records.preview_live_topic(spark, sf001, **span)
    assert set(r.country_code for r in shown.collect()) == {"UA"} and "text" not in shown.columns


def test_phrases(spark):
    rng = random.Random(4)
    some = ["New", "york", "Kyiv", "Київ", "café", "café", "a_b", "№5"]
    texts = [(i, "".join(rng.choice(some) + rng.choice([" ", ", ", "!", "-", "", "\n"]) for _ in range(rng.randrange(9)))) for i in range(300)]
    texts += [(900, None), (901, ""), (902, "#Kyiv!"), (903, "Kyivska")]
    phrases = [(k, " ".join(rng.choice(some) for _ in range(rng.randrange(1, 4)))) for k in range(40)] + [(90, "!?"), (91, None), (92, "NEW york"), (92, "kyiv")]
    found = phrases_in_texts(spark.createDataFrame(texts, "id long, text string"), spark.createDataFrame(phrases, "key long, phrase string"))
    wanted = set()
    for i, text in texts:
        held = words(text or "")
        for k, phrase in phrases:
            p = words(phrase or "")
            if p and any(held[j : j + len(p)] == p for j in range(len(held))):
                wanted.add((i, k))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted


def test_thousands_of_tracked_terms(spark):
    # Invented words; most of the 50,000 terms stand in no text.
    rng = random.Random(6)
    some = ["btc", "#btc", "ETH", "#eth", "new", "york", "#York", "київ", "a_b"]
    texts = [(i, " ".join(rng.choice(some) + rng.choice(["", ",", "!"]) for _ in range(rng.randrange(8)))) for i in range(300)]
    texts += [(900, None), (901, ""), (902, "##btc"), (903, "btcs")]
    terms = ["btc", "#eth", "eth", "new york", "new #york", "#new york", "#btc eth київ", "a_b", "#", "", None]
    tracked = terms + [f"term{k}" for k in range(50_000)]
    found = terms_in_texts(spark.createDataFrame(texts, "id long, text string"), spark.createDataFrame([(t,) for t in tracked], "term string"))
    tokens = lambda text: re.findall(r"#?\w+", (text or "").lower())
    wanted = set()
    for i, text in texts:
        held = tokens(text)
        for term in terms:
            p = tokens(term)
            fits = lambda j: len(held) >= j + len(p) and all(t in (w, "#" + w) for w, t in zip(p, held[j:]))
            if p and any(map(fits, range(len(held)))):
                wanted.add((i, term))
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted
    # No text holds the hashtag #new.
    assert {t for _, t in wanted} == {t for t in terms if t and t not in ("#", "#new york")}


def test_places_named_in_text(spark, data):
    posts = brute.distinct_posts(brute.table(data, "topic_records"))
    names = {(brute.get(p, "place.url"), tuple(words(brute.get(p, "place.name") or ""))) for p in posts.values()}
    names = {(url, name) for url, name in names if url is not None and name}
    wanted = set()
    for i, post in posts.items():
        if post.get("place") is None and isinstance(post.get("text"), str):
            held = words(post["text"])
            wanted |= {(i, url) for url, name in names if any(tuple(held[j : j + len(name)]) == name for j in range(len(held)))}
    rows = [tuple(r) for r in places.places_named_in_text(spark, data).collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted


def test_silences(spark, data):
    topic = brute.table(data, "topic_records")
    times = sorted({r["timestamp"].replace(tzinfo=brute.UTC) for r in topic})
    landed = {(i, brute.event_time(o.get("created_at"))) for r in brute.table(data, "landed_feed") for s, o in [brute.parse((r["value"] or "").encode())] if s == "post" for i in [o["id"]]}
    known = set(brute.distinct_posts(topic))
    wanted = set()
    for a, b in zip(times, times[1:]):
        if (b - a).total_seconds() > 600:
            wanted.add((a, b, (b - a).total_seconds(), len({i for i, t in landed if t and i not in known and a < t < b})))
    utc = lambda t: t.astimezone(brute.UTC)
    assert {(utc(r[0]), utc(r[1]), r[2], r[3]) for r in records.feed_silences(spark, data).collect()} == wanted


def test_posting_habits(spark, data):
    by_author = defaultdict(list)
    for post in brute.distinct_posts(brute.table(data, "topic_records")).values():
        user, time = brute.get(post, "user.id"), brute.event_time(post.get("created_at"))
        if user is not None and time:
            by_author[user].append((time.timestamp(), post.get("text")))
    wanted = {}
    for user, posts in by_author.items():
        times = sorted(t for t, _ in posts)
        gaps = [b - a for a, b in zip(times, times[1:])]
        peak = max(sum(t <= u < t + 60 for u in times) for t in times)
        wanted[user] = (len(posts), len({x for _, x in posts if x is not None}), len({t // 3600 % 24 for t in times}), statistics.median(gaps) if gaps else None, peak)
    assert {r[0]: tuple(r[1:]) for r in activity.account_posting_habits(spark, data).collect()} == wanted


def test_posts_drawn_for_rating(spark, data):
    rated = {r["post_id"] for r in brute.table(data, "rated_posts")}
    groups = defaultdict(list)
    for i, post in brute.distinct_posts(brute.table(data, "topic_records")).items():
        if i not in rated and isinstance(post.get("text"), str) and post["text"].strip():
            groups[post.get("lang")].append((hashlib.md5(str(i).encode()).hexdigest(), i, post["text"]))
    for most in (100, 7):
        wanted = {(i, lang, text, k) for lang, rows in groups.items() for k, (_, i, text) in enumerate(sorted(rows)[:most], 1)}
        assert {tuple(r) for r in models.sample_posts_for_rating(spark, data, most).collect()} == wanted


def test_points_have_no_exponent(spark):
    points = [([0.0001, -2.5e-7, 30.5234], "0.0001,-0.00000025,30.5234"), ([12345678.0, 30.0], "12345678.0,30.0"), ([], ""), (None, None)]
    rows = spark.createDataFrame(points, "point array<float>, wanted string").select(coordinates_to_text("point"), "wanted").collect()
    assert all(r[0] == r[1] for r in rows), rows
    assert not re.search("E", "".join(r[0] or "" for r in rows))


def placed_posts(data):
    for i, post in brute.distinct_posts(brute.table(data, "topic_records")).items():
        time, url = brute.event_time(post.get("created_at")), brute.get(post, "place.url")
        if time and url is not None:
            yield i, brute.get(post, "user.id"), time, url


def test_population(spark, data):
    rows = sorted((t, i, user, url) for i, user, t, url in placed_posts(data) if user is not None)
    wanted, at = {}, {}
    for day in sorted({t.date() for t, *_ in rows}):
        today = [r for r in rows if r[0].date() == day]
        at |= {user: url for _, _, user, url in today}
        writing = {user for _, _, user, _ in today}
        for url in set(at.values()):
            here = {user for user, place in at.items() if place == url}
            wanted[day, url] = (len(here), len(here & writing))
    found = places.population_by_place_daily(spark, data).collect()
    assert {(r[0], r[1]): (r[2], r[3]) for r in found} == wanted and len(found) == len(wanted)


def test_surges(spark, data):
    counts = defaultdict(lambda: defaultdict(int))
    for _, _, time, url in placed_posts(data):
        counts[url][int(time.timestamp()) // 3600] += 1
    for least, times in ((5, 3), (1, 1)):
        wanted = set()
        for url, hours in counts.items():
            for hour, n in hours.items():
                past = sum(m for h, m in hours.items() if hour - 168 <= h < hour)
                if hour - min(hours) >= 168 and n >= least and n * 168 > past * times:
                    wanted.add((url, hour * 3600, n, past))
        rows = places.place_activity_surges(spark, data, least, times).collect()
        assert {(r[0], int(r[1].astimezone(brute.UTC).timestamp()), r[2], r[3]) for r in rows} == wanted
