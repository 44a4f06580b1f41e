"""Model jobs: label consensus, sentiment classifier quality, profile-country inference, hotspots."""

from __future__ import annotations

import hashlib
import os
from collections import Counter, defaultdict

import brute
from geofeed.plans import models as M


def _consensus(rows):
    labels = defaultdict(list)
    posts = set()
    for r in rows:
        posts.add(r["post_id"])
        if r["sentiment"] is not None:
            labels[r["post_id"]].append(r["sentiment"].strip().lower())
    out = {}
    for p in posts:
        c = Counter(labels.get(p, [])).most_common()
        label = c[0][0] if c and (len(c) == 1 or c[0][1] > c[1][1]) else None
        out[p] = (label, len(labels.get(p, [])), c[0][1] if label else 0)
    return out


def test_label_consensus(spark, data_root):
    for name in ("sf0.01", "odd"):
        d = os.path.join(data_root, name)
        want = _consensus(brute.table(d, "rated_posts"))
        got = {r.post_id: (r.label, r.ratings, r.agree) for r in M.sentiment_label_consensus(spark, d).collect()}
        assert got == want


def test_sentiment_quality_on_held_out_posts(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    labels = {p: v[0] for p, v in _consensus(brute.table(d, "rated_posts")).items() if v[0]}
    preds = {r.id: (r.sentiment, r.score) for r in M.sentiment_classifier(spark, d).collect()}
    posts = brute.distinct_posts(brute.table(d, "topic_records"))
    assert set(preds) == set(posts)
    assert all(s in ("negative", "neutral", "positive") and 0.0 <= p <= 1.0 for s, p in preds.values())
    held = [p for p in labels if p in posts and int(hashlib.md5(str(p).encode()).hexdigest()[:8], 16) % 10000 < 2000]
    right = sum(preds[p][0] == labels[p] for p in held)
    assert len(held) > 50 and right >= 0.7 * len(held)


def test_profile_country(spark, data_root):
    for name in ("sf0.01", "odd"):
        d = os.path.join(data_root, name)
        posts = brute.distinct_posts(brute.table(d, "topic_records"))
        train = defaultdict(Counter)
        targets = {}
        for i, o in posts.items():
            loc = brute.get(o, "user.location")
            loc = loc.strip().lower() if isinstance(loc, str) else None
            code = brute.get(o, "place.country_code")
            if loc and code is not None:
                train[loc][code.upper()] += 1
            if loc and code is None:
                targets[i] = loc
        got = {r.id: r.country_code for r in M.profile_country_inference(spark, d).collect()}
        assert set(got) == set(targets)
        seen = {c for counts in train.values() for c in counts}
        assert all(c in seen for c in got.values())
        known = [i for i, loc in targets.items() if loc in train]
        ok = sum(train[targets[i]][got[i]] == max(train[targets[i]].values()) for i in known)
        assert ok >= 0.9 * len(known)


def test_hotspots(spark, sf001):
    rows = M.point_hotspot_clusters(spark, sf001).collect()
    posts = brute.distinct_posts(brute.table(sf001, "topic_records"))
    assert sum(r.posts for r in rows) == sum(brute.in_box(o) for o in posts.values())
    for r in rows:
        assert 22.0 <= r.center_lon <= 40.1 and 44.3 <= r.center_lat <= 52.4


def test_languages_of_held_out_posts(spark, data_root):
    for name in ("sf0.01", "odd"):
        d = os.path.join(data_root, name)
        posts = {i: p for i, p in brute.distinct_posts(brute.table(d, "topic_records")).items() if (p.get("text") or "").strip()}
        rows = M.undetermined_languages(spark, d).collect()
        assert sorted(r.id for r in rows) == sorted(posts)
        assert all(r.declared == posts[r.id].get("lang") for r in rows)
        bucket = {r.id: int(hashlib.md5(str(r.id).encode()).hexdigest()[:8], 16) % 10_000 for r in rows}
        labelled = [r for r in rows if r.declared not in (None, "und")]
        trained = [r for r in labelled if bucket[r.id] >= 2000]
        held = [r for r in labelled if bucket[r.id] < 2000]
        assert {r.language for r in rows} <= {r.declared for r in trained}
        judged = held if len(held) >= 100 else trained
        share = sum(r.language == r.declared for r in judged) / len(judged)
        assert share >= 0.8, (name, len(judged), share)
