"""Dashboard, hashtag, author and graph jobs against the plain-Python model."""

from __future__ import annotations

import datetime as dt
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

import brute
from geofeed.plans import activity as A
from geofeed.plans import analytics as N

UTC = dt.timezone.utc


def _utc(ts):
    if ts is None:
        return None
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    d = os.path.join(data_root, request.param)
    posts = brute.distinct_posts(brute.table(d, "topic_records"))
    timed = {i: brute.event_time(o.get("created_at")) for i, o in posts.items()}
    return d, posts, timed


def test_simple_counts(spark, dataset):
    d, posts, timed = dataset
    want = Counter((brute.hour(t), brute.get(posts[i], "place.country_code")) for i, t in timed.items() if t)
    got = {(_utc(r.hour), r.country_code): r.posts for r in N.posts_per_hour_country(spark, d).collect()}
    assert got == dict(want)
    want = Counter((brute.day(t), posts[i].get("lang")) for i, t in timed.items() if t)
    assert {(r.day, r.lang): r.posts for r in N.language_mix_daily(spark, d).collect()} == dict(want)
    want = Counter((brute.get(o, "place.country_code"), brute.get(o, "place.full_name"))
                   for o in posts.values() if brute.get(o, "place.full_name") is not None)
    assert {(r.country_code, r.full_name): r.posts for r in N.posts_per_place(spark, d).collect()} == dict(want)


def test_hashtags(spark, dataset):
    d, posts, timed = dataset
    daily = Counter()
    for i, t in timed.items():
        if t:
            for tag in brute.norm_tags(posts[i]):
                daily[(brute.day(t), tag)] += 1
    assert {(r.day, r.hashtag): r.posts for r in N.hashtag_counts_daily(spark, d).collect()} == dict(daily)
    by_day = defaultdict(list)
    for (day, tag), n in daily.items():
        by_day[day].append((-n, tag, n))
    want = set()
    for day, items in by_day.items():
        for rank, (_, tag, n) in enumerate(sorted(items)[:10], start=1):
            want.add((day, rank, tag, n))
    assert {(r.day, r.rank, r.hashtag, r.posts) for r in N.top_hashtags_daily(spark, d).collect()} == want
    sliding = Counter()
    for i, t in timed.items():
        if not t:
            continue
        base = t.replace(minute=(t.minute // 15) * 15, second=0, microsecond=0)
        for k in range(4):
            start = base - dt.timedelta(minutes=15 * k)
            for tag in brute.norm_tags(posts[i]):
                sliding[(start, tag)] += 1
    got = {(_utc(r.window_start), r.hashtag): r.posts for r in N.trending_hashtags_sliding(spark, d).collect()}
    assert got == dict(sliding)
    occ = Counter(tag for o in posts.values() for tag in brute.norm_tags(o))
    total = sum(occ.values())
    got = {r.hashtag: r.occurrences for r in N.top_hashtags_approx(spark, d).collect()}
    assert all(tag in got for tag, n in occ.items() if n >= 0.01 * total)
    assert all(occ[tag] >= 0.005 * total and abs(n - occ[tag]) <= 0.001 * total for tag, n in got.items())
    pairs = Counter()
    for o in posts.values():
        tags = sorted(brute.norm_tags(o))
        for a in range(len(tags)):
            for b in range(a + 1, len(tags)):
                pairs[(tags[a], tags[b])] += 1
    got = {(r.tag_a, r.tag_b): r.posts for r in N.hashtag_pairs(spark, d).collect()}
    assert got == {k: v for k, v in pairs.items() if v >= 2}


def test_geo_and_texts(spark, dataset):
    import math

    d, posts, _ = dataset
    cells = Counter()
    for o in posts.values():
        if brute.in_box(o):
            p = brute.point(o)
            cells[(math.floor(brute.f32(p[0]) * 4) / 4, math.floor(brute.f32(p[1]) * 4) / 4)] += 1
    assert {(r.cell_lon, r.cell_lat): r.posts for r in N.geo_grid_counts(spark, d).collect()} == dict(cells)
    groups = defaultdict(lambda: [0, set()])
    ws = re.compile(r"[\s]+")
    for o in posts.values():
        text = o.get("text")
        if not isinstance(text, str):
            continue
        key = ws.sub(" ", unicodedata.normalize("NFC", text)).strip(" ").lower()
        groups[key][0] += 1
        uid = brute.get(o, "user.id")
        if uid is not None:
            groups[key][1].add(uid)
    want = {k: (n, len(a)) for k, (n, a) in groups.items() if n >= 3 or len(a) >= 2}
    assert {r.text_key: (r.posts, r.authors) for r in N.repeated_texts(spark, d).collect()} == want


def test_authors(spark, dataset):
    d, posts, timed = dataset
    per = defaultdict(list)
    for i, o in posts.items():
        uid = brute.get(o, "user.id")
        if uid is not None:
            per[uid].append(i)
    ranked = sorted(per.items(), key=lambda kv: (-len(kv[1]), kv[0]))[:20]
    want = [(r + 1, uid, brute.get(posts[max(ids)], "user.screen_name"), len(ids)) for r, (uid, ids) in enumerate(ranked)]
    got = sorted((r.rank, r.user_id, r.screen_name, r.posts) for r in N.most_active_accounts(spark, d).collect())
    assert got == want
    got = {r.user_id: (r.screen_name, r.name, r.location, r.followers_count, r.statuses_count, r.verified, r.last_post_id)
           for r in N.latest_account_profiles(spark, d).collect()}
    want = {}
    for uid, ids in per.items():
        o = posts[max(ids)]
        want[uid] = tuple(brute.get(o, f"user.{f}") for f in
                          ("screen_name", "name", "location", "followers_count", "statuses_count", "verified")) + (max(ids),)
    assert got == want
    days = defaultdict(lambda: [0, set()])
    for i, t in timed.items():
        uid = brute.get(posts[i], "user.id")
        if t and uid is not None:
            days[brute.day(t)][0] += 1
            days[brute.day(t)][1].add(uid)
    got = {r.day: (r.posts, r.authors) for r in N.distinct_authors_daily_approx(spark, d).collect()}
    assert set(got) == set(days)
    for day, (n, authors) in days.items():
        assert got[day][0] == n
        assert abs(got[day][1] - len(authors)) <= 0.05 * len(authors)


def _timeline(posts, timed):
    per = defaultdict(list)
    for i, o in posts.items():
        uid, t = brute.get(o, "user.id"), timed[i]
        if uid is not None and t is not None:
            per[uid].append((t, i, brute.get(o, "user.location")))
    for v in per.values():
        v.sort(key=lambda x: (x[0], x[1]))
    return per


def test_sessions_and_history(spark, dataset):
    d, posts, timed = dataset
    per = _timeline(posts, timed)
    want = set()
    for uid, rows in per.items():
        start = prev = None
        n = 0
        for t, _, _ in rows:
            if prev is None or (t - prev).total_seconds() >= 1800:
                if start is not None:
                    want.add((uid, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        want.add((uid, start, prev, n))
    got = {(r.user_id, _utc(r.session_start), _utc(r.session_end), r.posts) for r in A.author_sessions(spark, d).collect()}
    assert got == want
    want = set()
    for uid, rows in per.items():
        periods = []
        for t, _, loc in rows:
            if not periods or periods[-1][1] != loc:
                periods.append([t, loc, 0])
            periods[-1][2] += 1
        for k, (t, loc, n) in enumerate(periods):
            nxt = periods[k + 1][0] if k + 1 < len(periods) else None
            want.add((uid, loc, t, nxt, n))
    got = {(r.user_id, r.location, _utc(r.valid_from), _utc(r.valid_to), r.posts)
           for r in A.account_location_history(spark, d).collect()}
    assert got == want


def test_threads_and_mentions(spark, dataset):
    d, posts, _ = dataset
    want = {}
    for i, o in posts.items():
        depth, cur = 0, i
        while True:
            parent = posts[cur].get("in_reply_to_status_id")
            if not isinstance(parent, int) or parent not in posts or depth > 1000:
                break
            cur, depth = parent, depth + 1
        want[i] = (cur, depth, o.get("in_reply_to_status_id"))
    got = {r.id: (r.root_id, r.depth, r.replies_to) for r in A.reply_thread_roots(spark, d).collect()}
    assert got == want
    edges = Counter()
    nodes = set()
    for o in posts.values():
        src = brute.get(o, "user.screen_name")
        if not isinstance(src, str):
            continue
        src = src.lower()
        nodes.add(src)
        mentions = brute.get(o, "entities.user_mentions") or []
        dsts = {m["screen_name"].lower() for m in mentions if isinstance(m, dict) and isinstance(m.get("screen_name"), str)}
        for dst in dsts - {src}:
            edges[(src, dst)] += 1
    got = {(r.src, r.dst): r.posts for r in N.mention_edges(spark, d).collect()}
    assert got == dict(edges)
    for s, t in edges:
        nodes.update((s, t))
    names = sorted(nodes)
    idx = {n: k for k, n in enumerate(names)}
    n = len(names)
    out_w = Counter()
    for (s, _), w in edges.items():
        out_w[s] += w
    r = [1.0 / n] * n
    for _ in range(1000):
        dangling = sum(r[idx[v]] for v in names if out_w[v] == 0)
        nr = [0.15 / n + 0.85 * dangling / n] * n
        for (s, t), w in edges.items():
            nr[idx[t]] += 0.85 * r[idx[s]] * w / out_w[s]
        delta = max(abs(a - b) for a, b in zip(nr, r))
        r = nr
        if delta <= 1e-12:
            break
    got = {row.name: row.score for row in A.mention_rank(spark, d).collect()}
    assert set(got) == set(names)
    assert max(abs(got[v] - r[idx[v]]) for v in names) < 1e-8
