"""Producer jobs over landed lines and delimited exports, against the plain-Python model."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from collections import Counter

import pytest
import regex

import brute
from geofeed.plans import landed as L

UTC = dt.timezone.utc


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lines(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, brute.table(d, "landed_feed")


def _bucket(i):
    return int(hashlib.md5(str(i).encode()).hexdigest()[:8], 16) % 10000


def test_ingest(spark, lines):
    d, rows = lines
    boxed = [(r, o) for r in rows for o in [brute.landed_post(r["value"])] if o is not None and brute.in_box(o)]
    want = {(r["landed_file"], r["line_number"], r["value"].encode()) for r, _ in boxed}
    assert {tuple(x) for x in L.ingest_box_feed(spark, d).collect()} == want
    want = {(r["landed_file"], r["line_number"], r["value"].encode()) for r, o in boxed if _bucket(o["id"]) < 1000}
    assert {tuple(x) for x in L.ingest_box_feed_sampled(spark, d).collect()} == want

    def hit(o):
        text = o.get("text")
        if not isinstance(text, str):
            return False
        tokens = set(regex.findall(r"#?[\p{L}\p{N}_]+", text.lower()))
        return "btc" in tokens or "#btc" in tokens or "#eth" in tokens or "ada" in tokens or "#ada" in tokens

    want = {(r["landed_file"], r["line_number"], r["value"].encode()) for r, o in boxed if hit(o)}
    assert {tuple(x) for x in L.ingest_keyword_feed(spark, d).collect()} == want


def test_publish_and_read(spark, lines):
    d, rows = lines
    want = Counter(r["value"].encode() for r in rows if r["value"] != "")
    assert {r.value: r.copies for r in L.publish_topic(spark, d).collect()} == dict(want)
    got = sorted(tuple(r) for r in L.read_landed_feed(spark, d).collect())
    assert got == sorted((r["landed_file"], r["line_number"], r["value"]) for r in rows)


def test_quality(spark, lines):
    import json

    d, rows = lines
    want = {}
    for r in rows:
        w = want.setdefault(r["landed_file"], [0, 0, 0, 0, 0, set()])
        w[0] += 1
        v = r["value"]
        if v.strip() == "":
            w[1] += 1
            continue
        o = brute.landed_post(v)
        if o is not None:
            w[2] += 1
            w[5].add(o["id"])
            continue
        try:
            json.loads(v)
            w[3] += 1
        except ValueError:
            w[4] += 1
    got = {r.landed_file: (r.lines, r.blank, r.posts, r.other, r.broken, r.distinct_posts) for r in L.landed_feed_quality(spark, d).collect()}
    assert got == {k: (a, b, c, e, f, len(s)) for k, (a, b, c, e, f, s) in want.items()}


def _fields(v):
    if v.endswith("\r"):
        v = v[:-1]
    return v.split(",")


def test_delimited(spark, lines, data_root):
    d = lines[0]
    rows = brute.table(d, "delimited_feed")
    pos = {"created_at": 0, "text": 3, "screen_name": 15, "location": 18, "coordinates": 36, "country": 40, "country_code": 41, "hashtags": 55}

    def field(f, k):
        return f[k] if k < len(f) and f[k] != "" else None

    want = {(r["landed_file"], r["line_number"]): tuple(field(_fields(r["value"]), k) for k in pos.values()) for r in rows}
    got = {(r.landed_file, r.line_number): tuple(r)[2:] for r in L.parse_delimited_records(spark, d).collect()}
    assert got == want
    want = {}
    for r in rows:
        f = _fields(r["value"])
        problem = "header" if f[0] == "created_at" else "too_many" if len(f) > 56 else "too_few" if len(f) < 56 else None
        if problem:
            want[(r["landed_file"], r["line_number"])] = (len(f), problem)
    got = {(r.landed_file, r.line_number): (r.fields, r.problem) for r in L.delimited_field_check(spark, d).collect()}
    assert got == want

    def when(text):
        if text is None:
            return None
        for fmt in ("%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%d %H:%M:%S"):
            try:
                if len(text) in (19, 20):
                    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)
            except ValueError:
                pass
        return brute.event_time(text)

    best = {}
    for r in rows:
        f = _fields(r["value"])
        t = when(field(f, 0))
        if field(f, 41) != "UA" or t is None:
            continue
        try:
            i = int(field(f, 1)) if field(f, 1) is not None and regex.fullmatch(r"-?\d+", field(f, 1)) else None
        except ValueError:
            i = None
        order = (i is None, i or 0, r["landed_file"], r["line_number"])
        if t not in best or order < best[t][0]:
            cut = lambda v, n: None if v is None else v[:n]
            tags = field(f, 55)
            coords = field(f, 36)
            best[t] = (order, (t, cut(field(f, 15), 50), cut(field(f, 3), 200),
                               cut(tags.replace(";", ",") if tags else tags, 50), cut(coords.replace(";", ",") if coords else coords, 50),
                               cut(field(f, 40), 50), cut(field(f, 41), 50), cut(field(f, 18), 50)))
    got = {r.event_time.replace(tzinfo=UTC): (r.event_time.replace(tzinfo=UTC),) + tuple(r)[1:] for r in L.delimited_to_served(spark, d).collect()}
    assert got == {t: v for t, (_, v) in best.items()}
