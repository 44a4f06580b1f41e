"""Serving-table jobs against the plain-Python model."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import brute
from geofeed.plans import serving as S

UTC = dt.timezone.utc


def _utc(ts):
    if ts is None:
        return None
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def _rows(df):
    return {_utc(r.event_time): (_utc(r.event_time),) + tuple(r)[1:] for r in df.collect()}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    d = os.path.join(data_root, request.param)
    records = brute.table(d, "topic_records")
    return d, records, brute.distinct_posts(records), brute.served_table(d)


def _ua(o):
    return brute.get(o, "place.country_code") == "UA"


def test_stream_serving(spark, dataset):
    d, _, posts, served = dataset
    want = brute.serving_rows(posts, _ua, frozenset(served))
    got = _rows(S.serve_place_country(spark, d))
    assert got == {t: (t,) + v[1:] for t, v in want.items()}
    want = brute.serving_rows(posts, lambda o: brute.get(o, "user.location") == "UA", frozenset(served))
    got = _rows(S.serve_profile_location(spark, d))
    assert got == {t: (t,) + v[1:] for t, v in want.items()}


def test_append_and_backfill(spark, dataset):
    d, _, posts, served = dataset
    new = brute.serving_rows(posts, _ua, frozenset(served))
    got = _rows(S.append_served_rows(spark, d))
    assert got == {**served, **{t: (t,) + v[1:] for t, v in new.items()}}
    day = dt.date(2026, 2, 4)
    rebuilt = brute.serving_rows(posts, lambda o: _ua(o) and (brute.event_time(o.get("created_at")) or dt.datetime.min.replace(tzinfo=UTC)).date() == day)
    want = {t: v for t, v in served.items() if t.date() != day}
    want.update({t: (t,) + v[1:] for t, v in rebuilt.items()})
    assert _rows(S.backfill_served_table(spark, d)) == want


def test_resume_from_commits(spark, dataset):
    d, records, _, served = dataset
    cut = dt.datetime(2026, 2, 9, tzinfo=UTC)
    latest = {}
    for c in brute.table(d, "consumer_offsets"):
        if c["group_id"] == "serve-ua" and c["committed_offset"] != -1 and c["committed_at"] <= cut:
            k = c["partition"]
            if k not in latest or (c["committed_at"], c["committed_offset"]) > latest[k]:
                latest[k] = (c["committed_at"], c["committed_offset"])
    firsts = {}
    for r in records:
        firsts[r["partition"]] = min(firsts.get(r["partition"], r["offset"]), r["offset"])
    starts = {p: latest[p][1] if p in latest else firsts[p] for p in firsts}
    kept = [r for r in records if r["offset"] >= starts[r["partition"]]]
    posts = brute.distinct_posts(kept)
    want = brute.serving_rows(posts, _ua, frozenset(served))
    assert _rows(S.serve_resume_from_commits(spark, d)) == {t: (t,) + v[1:] for t, v in want.items()}


def test_keyed_by_id_and_tables(spark, dataset):
    d, _, posts, served = dataset
    got = {r.id: (_utc(r.event_time),) + tuple(r)[2:] for r in S.serve_keyed_by_id(spark, d).collect()}
    assert got == {i: tuple(brute.shaped(o, cut=True).values()) for i, o in posts.items() if _ua(o)}
    reset = S.reset_served_table(spark, d)
    assert reset.count() == 0
    assert reset.columns == ["event_time", "screen_name", "text", "hashtags", "coordinates", "country", "country_code", "location"]
    by_day = {_utc(r.event_time): r.day for r in S.served_partitioned_by_day(spark, d).collect()}
    assert by_day == {t: t.date() for t in served}


def test_audit(spark, dataset):
    import re

    d, _, _, served = dataset
    num = re.compile(r"^-?\d+(\.\d+)?$")
    want = set()
    for t, row in served.items():
        _, screen, text, tags, coords, country, code, loc = row
        if text is not None and len(text) > 200:
            want.add((t, "text_width"))
        if any(v is not None and len(v) > 50 for v in (screen, tags, coords, country, code, loc)):
            want.add((t, "column_width"))
        if t.microsecond:
            want.add((t, "fraction"))
        if code != "UA" and loc != "UA":
            want.add((t, "no_match"))
        if coords is not None:
            parts = coords.split(",")
            if len(parts) != 2 or not all(num.match(p) for p in parts):
                want.add((t, "coordinates_form"))
    got = {(_utc(r.event_time), r.rule) for r in S.audit_served_table(spark, d).collect()}
    assert got == want


def test_serving_health_daily(spark, dataset):
    d, _, posts, served = dataset
    widths = {"screen_name": 50, "text": 200, "hashtags": 50, "coordinates": 50, "country": 50, "country_code": 50, "location": 50}
    per_key = {}
    for i, o in posts.items():
        t = brute.event_time(o.get("created_at"))
        if t is None or not _ua(o):
            continue
        s = brute.shaped(o, cut=False)
        over = any(isinstance(s[k], str) and len(s[k]) > w for k, w in widths.items())
        n, ov = per_key.get(t, (0, 0))
        per_key[t] = (n + 1, ov + over)
    want = {}
    for t, (n, ov) in per_key.items():
        w = want.setdefault(t.date(), [0, 0, 0, 0, 0, 0])
        w[0] += n
        w[1] += 1
        w[2] += n - 1
        w[3] += ov
        w[4] += t in served
        w[5] += t not in served
    got = {r.day: [r.candidates, r.keys, r.collided, r.overwide, r.stored, r.new_keys] for r in S.serving_health_daily(spark, d).collect()}
    assert got == want
