"""Places at points against all pairs, and field profiles against a walk through the JSON."""

from __future__ import annotations

import random
from collections import defaultdict

import brute

from geofeed.operators.places import rectangles_at_points
from geofeed.plans import places, records


def test_rectangles_of_all_sizes(spark):
    rng = random.Random(5)
    boxes = []
    for i in range(120):
        west, south, side = rng.uniform(-180, 180), rng.uniform(-90, 90), 10 ** rng.uniform(-6, 2.5)
        boxes.append((i, west, south, west + side, south + side * rng.random()))
    boxes += [(900, 10.0, 10.0, 10.0, 10.0), (901, -180.0, -90.0, 180.0, 90.0), (902, 5.0, 5.0, 4.0, 6.0), (903, -1e300, 0.0, 1e300, 1.0)]
    points = [(i, rng.uniform(-180, 180), rng.uniform(-90, 90)) for i in range(300)]
    points += [(1000 + i, x, y) for i, (_, x, y, *_) in enumerate(boxes)] + [(2000, 1e300, 0.5), (2001, None, 3.0)]
    found = rectangles_at_points(
        spark.createDataFrame(points, "id long, longitude double, latitude double"),
        spark.createDataFrame(boxes, "box long, west double, south double, east double, north double"),
    )
    wanted = {(p, b) for p, x, y in points if x is not None for b, w, s, e, n in boxes if w <= x <= e and s <= y <= n}
    rows = [(r["id"], r["box"]) for r in found.collect()]
    assert len(rows) == len(wanted) and set(rows) == wanted
    assert "CartesianProduct" not in found._jdf.queryExecution().toString()


def test_posts_at_places(spark, sf001):
    posts = brute.distinct_posts(brute.table(sf001, "topic_records"))
    boxes = set()
    for post in posts.values():
        place = post.get("place") or {}
        corners = [c for ring in brute.get(place, "bounding_box.coordinates") or [] for c in ring]
        if corners and place.get("url") is not None and place.get("country_code") is not None:
            xs, ys = zip(*corners)
            boxes.add((place["url"], place["country_code"].upper(), min(xs), min(ys), max(xs), max(ys)))
    wanted = set()
    for post_id, post in posts.items():
        point = brute.get(post, "coordinates.coordinates")
        if post.get("place") is None and point and len(point) >= 2:
            wanted |= {(post_id, url, code) for url, code, w, s, e, n in boxes if w <= point[0] <= e and s <= point[1] <= n}
    rows = [tuple(r) for r in places.place_posts_by_point(spark, sf001).collect()]
    assert wanted and len(rows) == len(wanted) and set(rows) == wanted


KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}


def fields(value, path=""):
    members = value.items() if isinstance(value, dict) else ((None, x) for x in value) if isinstance(value, list) else ()
    for key, inner in members:
        at = f"{path}[]" if key is None else f"{path}.{key}".removeprefix(".")
        yield at, KINDS.get(type(inner), "number")
        yield from fields(inner, at)


def test_fields_at_any_depth(spark, sf001):
    found = defaultdict(lambda: (set(), []))
    for row in brute.table(sf001, "topic_records"):
        status, post = brute.parse(row["value"])
        for field in set(fields(post)) if status == "post" else ():
            found[field][0].add(post["id"])
            found[field][1].append(row["timestamp"].replace(tzinfo=None))
    wanted = sorted((*field, len(ids), min(times), max(times)) for field, (ids, times) in found.items())
    assert sorted(map(tuple, records.feed_field_profile(spark, sf001).collect())) == wanted
