"""A plain-Python model of the feed's rules, used as an independent check.

It reads the parquet tables with pyarrow and evaluates each rule row by row
with the ``json`` module, sharing no code with the Spark jobs under test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import unicodedata

import numpy as np
import pyarrow.parquet as pq

UTC = dt.timezone.utc
BOX = (22.0856083513, 44.3614785833, 40.0807890155, 52.3350745713)
_FEED = re.compile(r"^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})$")
_ISO = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


def parse(value):
    """(status, object) of a payload: 'post', 'other', 'corrupt' or 'empty'."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "corrupt", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "corrupt", None
    if not isinstance(obj, dict):
        return "corrupt", None
    if "id" not in obj or obj["id"] is None:
        return "other", obj
    if isinstance(obj["id"], bool) or not isinstance(obj["id"], int):
        return "corrupt", obj
    return "post", obj


def distinct_posts(records: list[dict]) -> dict[int, dict]:
    out = {}
    for r in records:
        status, obj = parse(r["value"])
        if status == "post":
            out.setdefault(obj["id"], obj)
    return out


def get(obj, path):
    for part in path.split("."):
        if not isinstance(obj, dict):
            return None
        obj = obj.get(part)
    return obj


def event_time(text):
    if not isinstance(text, str):
        return None
    m = _FEED.match(text)
    try:
        if m:
            return dt.datetime.strptime(m.group(1), "%b %d %H:%M:%S %z %Y").astimezone(UTC)
        if _ISO.match(text):
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
    except ValueError:
        return None
    return None


def f32(x):
    return None if x is None else float(np.float32(x))


def point(obj):
    p = get(obj, "coordinates.coordinates")
    return p if isinstance(p, list) else None


def in_box(obj) -> bool:
    p = point(obj)
    if p is None or len(p) < 2 or p[0] is None or p[1] is None:
        return False
    lon, lat = np.float32(p[0]), np.float32(p[1])
    w, s, e, n = (np.float32(b) for b in BOX)
    return bool(w <= lon <= e and s <= lat <= n)


def coords_text(obj):
    p = point(obj)
    if p is None:
        return None
    return ",".join(str(np.float32(x)) for x in p if x is not None)


def tags_text(obj):
    tags = get(obj, "entities.hashtags")
    if not isinstance(tags, list):
        return None
    return ",".join(t["text"] for t in tags if isinstance(t, dict) and t.get("text") is not None)


def shaped(obj, cut: bool):
    row = {
        "event_time": event_time(obj.get("created_at")),
        "screen_name": get(obj, "user.screen_name"),
        "text": obj.get("text"),
        "hashtags": tags_text(obj),
        "coordinates": coords_text(obj),
        "country": get(obj, "place.country"),
        "country_code": get(obj, "place.country_code"),
        "location": get(obj, "user.location"),
    }
    if cut:
        for k, w in [("screen_name", 50), ("text", 200), ("hashtags", 50), ("coordinates", 50),
                     ("country", 50), ("country_code", 50), ("location", 50)]:
            if isinstance(row[k], str):
                row[k] = row[k][:w]
    return row


def nfc_lower(s):
    return unicodedata.normalize("NFC", s).lower()


def distinct_records(records: list[dict]) -> dict[tuple, dict]:
    out = {}
    for r in records:
        out.setdefault((r["partition"], r["offset"]), r)
    return out


def reason(value):
    """Why a payload is not a post, or None for a post."""
    if value is None:
        return "null"
    if len(value) == 0:
        return "empty"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed_json"
    if not isinstance(obj, dict):
        return "not_object"
    if "id" not in obj or obj["id"] is None:
        return "no_id"
    if isinstance(obj["id"], bool) or not isinstance(obj["id"], int):
        return "bad_id"
    return None


def first_records(records: list[dict]) -> dict[int, tuple]:
    """id -> ((timestamp, partition, offset), copies, obj)."""
    firsts, keys = {}, {}
    for r in distinct_records(records).values():
        status, obj = parse(r["value"])
        if status != "post":
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        keys.setdefault(obj["id"], set()).add((r["partition"], r["offset"]))
        if obj["id"] not in firsts or k < firsts[obj["id"]][0]:
            firsts[obj["id"]] = (k, obj)
    return {i: (k, len(keys[i]), o) for i, (k, o) in firsts.items()}


def day(ts):
    return ts.astimezone(UTC).date()


def hour(ts):
    return ts.astimezone(UTC).replace(minute=0, second=0, microsecond=0)


def norm_tags(obj):
    tags = get(obj, "entities.hashtags")
    if not isinstance(tags, list):
        return set()
    return {nfc_lower(t["text"]) for t in tags if isinstance(t, dict) and isinstance(t.get("text"), str)}


def serving_rows(posts: dict, keep, served_times=frozenset()):
    """Serving rows for posts passing ``keep``: one per new event_time, lowest id, values cut."""
    by_time = {}
    for i, o in posts.items():
        if not keep(o):
            continue
        t = event_time(o.get("created_at"))
        if t is None or t in served_times:
            continue
        if t not in by_time or i < by_time[t][0]:
            by_time[t] = (i, o)
    return {t: tuple(shaped(o, cut=True).values()) for t, (i, o) in by_time.items()}


def served_table(data_dir: str) -> dict:
    out = {}
    for r in table(data_dir, "served_posts"):
        t = r["event_time"].astimezone(UTC)
        out[t] = (t, r["screen_name"], r["text"], r["hashtags"], r["coordinates"], r["country"], r["country_code"], r["location"])
    return out


def landed_post(line: str):
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if isinstance(obj, dict) and isinstance(obj.get("id"), int) and not isinstance(obj.get("id"), bool):
        return obj
    return None
