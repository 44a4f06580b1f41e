"""Per-post jobs against the plain-Python model, on sf0.01 and the odd tables."""

from __future__ import annotations

import datetime as dt

import pytest

import brute
from geofeed.plans import posts as P

DATASETS = ["sf0.01", "odd"]


def _utc(ts):
    if ts is None:
        return None
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_root):
    import os

    d = os.path.join(data_root, request.param)
    return d, brute.distinct_posts(brute.table(d, "topic_records"))


def test_box_country_posts(spark, dataset):
    d, posts = dataset
    got = {r.id: (_utc(r.event_time), r.screen_name, r.text, r.hashtags, r.coordinates, r.country, r.country_code, r.location)
           for r in P.box_country_posts(spark, d).collect()}
    want = {}
    for i, o in posts.items():
        if brute.in_box(o) and brute.get(o, "place.country_code") == "UA":
            s = brute.shaped(o, cut=False)
            want[i] = tuple(s.values())
    assert got == want
    assert len(got) > 0


def test_filter_bounding_box(spark, dataset):
    d, posts = dataset
    got = {(r.id, r.lon, r.lat) for r in P.filter_bounding_box(spark, d).collect()}
    want = {(i, brute.f32(brute.point(o)[0]), brute.f32(brute.point(o)[1])) for i, o in posts.items() if brute.in_box(o)}
    assert got == want


def test_place_and_profile_filters(spark, dataset):
    d, posts = dataset
    got = {(r.id, r.country_code, r.country) for r in P.filter_place_country(spark, d).collect()}
    want = {(i, "UA", brute.get(o, "place.country")) for i, o in posts.items() if brute.get(o, "place.country_code") == "UA"}
    assert got == want
    got = {(r.id, r.user_id, r.location) for r in P.filter_profile_location(spark, d).collect()}
    want = {(i, brute.get(o, "user.id"), "UA") for i, o in posts.items() if brute.get(o, "user.location") == "UA"}
    assert got == want
    got = {(r.id, r.place_match, r.profile_match) for r in P.place_profile_rule_diff(spark, d).collect()}
    want = set()
    for i, o in posts.items():
        a, b = brute.get(o, "place.country_code") == "UA", brute.get(o, "user.location") == "UA"
        if a or b:
            want.add((i, a, b))
    assert got == want


def test_keywords(spark, dataset):
    import regex

    d, posts = dataset
    terms = ["btc", "#eth", "ada"]
    want = {}
    for i, o in posts.items():
        text = o.get("text")
        if not isinstance(text, str):
            continue
        tokens = set(regex.findall(r"#?[\p{L}\p{N}_]+", text.lower()))
        hit = [t for t in terms if t in tokens or (not t.startswith("#") and "#" + t in tokens)]
        if hit:
            want[i] = hit
    got = {r.id: list(r.terms) for r in P.filter_keywords(spark, d).collect()}
    assert got == want
    counts = {r.term: r.posts for r in P.keyword_match_counts(spark, d).collect()}
    assert counts == {t: sum(t in v for v in want.values()) for t in terms}


def test_sample(spark, dataset):
    import hashlib

    d, posts = dataset
    got = {(r.id, r.bucket) for r in P.sample_feed(spark, d).collect()}
    want = set()
    for i in posts:
        b = int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) % 10000
        if b < 1000:
            want.add((i, b))
    assert got == want


def test_renderings(spark, dataset):
    d, posts = dataset
    got = {(r.id, r.hashtags) for r in P.hashtags_as_text(spark, d).collect()}
    assert got == {(i, brute.tags_text(o)) for i, o in posts.items()}
    got = {(r.id, r.coordinates) for r in P.coordinates_as_text(spark, d).collect()}
    assert got == {(i, brute.coords_text(o)) for i, o in posts.items()}
    got = {(r.id, r.created_at, _utc(r.event_time)) for r in P.event_times(spark, d).collect()}
    assert got == {(i, o.get("created_at"), brute.event_time(o.get("created_at"))) for i, o in posts.items()}


def test_fit_and_reject(spark, dataset):
    d, posts = dataset
    got = {r.id: (_utc(r.event_time), r.screen_name, r.text, r.hashtags, r.coordinates, r.country, r.country_code, r.location)
           for r in P.fit_column_widths(spark, d).collect()}
    assert got == {i: tuple(brute.shaped(o, cut=True).values()) for i, o in posts.items()}
    widths = {"screen_name": 50, "text": 200, "hashtags": 50, "coordinates": 50, "country": 50, "country_code": 50, "location": 50}
    want = {}
    for i, o in posts.items():
        if brute.get(o, "place.country_code") != "UA":
            continue
        s = brute.shaped(o, cut=False)
        over = [k for k in widths if isinstance(s[k], str) and len(s[k]) > widths[k]]
        if over:
            want[i] = over
    got = {r.id: list(r.over_columns) for r in P.reject_overwide_rows(spark, d).collect()}
    assert got == want


def test_box_or_unlocated(spark, dataset):
    d, posts = dataset
    want = {}
    for i, o in posts.items():
        p = brute.point(o)
        usable = p is not None and len(p) >= 2
        if brute.in_box(o) or (not usable and brute.get(o, "place.country_code") == "UA"):
            want[i] = usable
    got = {r.id: r.located for r in P.box_or_unlocated_country(spark, d).collect()}
    assert got == want


def test_time_keys(spark, dataset):
    d, posts = dataset
    served = {_utc(r["event_time"]) for r in brute.table(d, "served_posts")}
    keyed = {i: brute.event_time(o.get("created_at")) for i, o in posts.items()}
    got = {(r.id, _utc(r.event_time)) for r in P.keep_new_keys(spark, d).collect()}
    assert got == {(i, t) for i, t in keyed.items() if t is not None and t not in served}
    by_time = {}
    for i, t in keyed.items():
        if t is not None:
            by_time.setdefault(t, []).append(i)
    got = {(_utc(r.event_time), r.id, r.candidates) for r in P.unique_by_event_time(spark, d).collect()}
    assert got == {(t, min(ids), len(ids)) for t, ids in by_time.items()}
    ua = {}
    for i, o in posts.items():
        t = keyed[i]
        if t is not None and brute.get(o, "place.country_code") == "UA":
            ua.setdefault(t, []).append(i)
    want = {(i, t, min(ids)) for t, ids in ua.items() for i in ids if i != min(ids)}
    got = {(r.id, _utc(r.event_time), r.kept_id) for r in P.collided_event_times(spark, d).collect()}
    assert got == want


def test_flattenings(spark, dataset):
    d, posts = dataset

    def tags(o):
        h = brute.get(o, "entities.hashtags")
        return None if not isinstance(h, list) else [x.get("text") if isinstance(x, dict) else None for x in h]

    def point(o):
        p = brute.point(o)
        return None if p is None else [brute.f32(x) for x in p]

    def flat(o, with_text):
        row = [o.get("created_at"), brute.get(o, "user.screen_name")]
        if with_text:
            row.append(o.get("text"))
        row += [tags(o), point(o), brute.get(o, "place.country"), brute.get(o, "place.country_code"), brute.get(o, "user.location")]
        return tuple(row)

    def got_rows(df):
        out = {}
        for r in df.collect():
            vals = list(r)[1:]
            vals = [([h.text for h in v] if k == "hashtags" and v is not None else v) for k, v in zip(df.columns[1:], vals)]
            out[r.id] = tuple(vals)
        return out

    assert got_rows(P.flatten_serving_posts(spark, d)) == {i: flat(o, True) for i, o in posts.items()}
    assert got_rows(P.flatten_preview_posts(spark, d)) == {i: flat(o, False) for i, o in posts.items()}
