"""Hand-written payloads with exact expected outcomes.

All payloads, names and texts below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from geofeed.functions.geo import in_box
from geofeed.functions.payload import quarantine_reason
from geofeed.functions.render import coordinates_to_text, hashtags_to_text
from geofeed.functions.time import parse_event_time
from geofeed.operators import delimited, serving
from geofeed.operators.posts import SERVING_PATHS, classify_records, posts, with_parsed
from geofeed.schemas import ENVELOPE, post_schema
from geofeed.sources.topic import archive_stream
from geofeed.streaming.runner import for_each_batch, run_to_end
from geofeed.streaming.recorded import append_unrecorded

UTC = dt.timezone.utc


def _records(spark, payloads):
    rows = [(None, p, "t", 0, i, dt.datetime(2026, 2, 2, tzinfo=UTC), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE)


CASES = [
    (None, "empty", "null", None),
    (b"", "empty", "empty", None),
    (b"   ", "corrupt", "malformed_json", None),
    (b'{"id":1,"text":"cut', "corrupt", "malformed_json", None),
    (b'{"notice":1}', "other", "no_id", None),
    (b'{"id":"x","text":"ok","place":{"country_code":"UA"}}', "corrupt", "bad_id", None),
    (b'{"ID":2,"text":5}', "other", "no_id", None),
    (b'[{"id":3}]', "corrupt", "not_object", None),
    (b'{"id":4,"retweet_count":"abc"}', "post", None, 4),
    (b'{"id":5,"user":{"id":1,"location":"UA","followers_count":"many"}}', "post", None, 5),
    (b'{"id":6,"user":{"location":"UA","name":"cut', "corrupt", "malformed_json", None),
    (b'{"id":7,"text":"a\xffb"}', "corrupt", "invalid_utf8", None),
    (b'{"id":1.5}', "corrupt", "bad_id", None),
    (b'{"id":null}', "other", "no_id", None),
    (b"{'id':8}", "corrupt", "malformed_json", None),
    (b'"just text"', "corrupt", "not_object", None),
    (b'{"id":9},"x":2', "corrupt", "malformed_json", None),
    (b'{"id":9},"payload":{"id":7}', "corrupt", "malformed_json", None),
    (b'{"id":9}],"x":[{"id":7}', "corrupt", "malformed_json", None),
    (b'{"id":9} {"id":7}', "corrupt", "malformed_json", None),
    (b'{"notice":1},"whole":1', "corrupt", "malformed_json", None),
    (b' {"id":10}\r\n', "post", None, 10),
]


def test_payload_outcomes(spark):
    records = _records(spark, [c[0] for c in CASES])
    status = {r.offset: (r.status, r.id) for r in classify_records(records).collect()}
    parsed = with_parsed(records, post_schema("id"))
    reasons = {r.offset: r.reason for r in parsed.select("offset", quarantine_reason("value", "post").alias("reason")).collect()}
    for i, (_, want_status, want_reason, want_id) in enumerate(CASES):
        assert status[i] == (want_status, want_id), CASES[i]
        assert reasons[i] == want_reason, CASES[i]


def test_event_times(spark):
    cases = {
        "Thu Feb 24 05:07:09 +0200 2022": dt.datetime(2022, 2, 24, 3, 7, 9, tzinfo=UTC),
        "Wed Feb 30 05:07:09 +0000 2022": None,
        "2022-02-24 03:07:09": dt.datetime(2022, 2, 24, 3, 7, 9, tzinfo=UTC),
        "2022-02-24T03:07:09Z": None,
        "not a date": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "c string")
    got = {r.c: r.t for r in df.select("c", F.unix_seconds(parse_event_time("c")).alias("t")).collect()}
    for text, want in cases.items():
        assert got[text] == (None if want is None else int(want.timestamp())), text
    zulu = df.select(F.unix_seconds(parse_event_time("c", zulu=True)).alias("t")).where(F.col("c") == "2022-02-24T03:07:09Z")
    assert zulu.first().t == int(dt.datetime(2022, 2, 24, 3, 7, 9, tzinfo=UTC).timestamp())


def test_renderings_and_box(spark):
    payloads = [
        {"id": 8, "entities": {"hashtags": []}},
        {"id": 9, "entities": {"hashtags": [{"text": "a"}, {"text": "мир"}]}},
        {"id": 10, "coordinates": {"coordinates": [22.0856083513, 44.3614785833]}},
        {"id": 11, "coordinates": {"coordinates": [50.5, 30.5]}},
        {"id": 12, "coordinates": {"coordinates": [30.5]}},
        {"id": 13, "coordinates": {"coordinates": [40.0807890155, 52.3350745713, 7]}},
        {"id": 14},
    ]
    records = _records(spark, [json.dumps(p, ensure_ascii=False).encode() for p in payloads])
    rows = posts(records, "entities.hashtags", "coordinates.coordinates").select(
        "id",
        hashtags_to_text("entities.hashtags").alias("tags"),
        coordinates_to_text("coordinates.coordinates").alias("point"),
        in_box("coordinates.coordinates").alias("inside"),
    )
    got = {r.id: (r.tags, r.point, r.inside) for r in rows.collect()}
    assert got[8] == ("", None, False)
    assert got[9] == ("a,мир", None, False)
    assert got[10] == (None, "22.085608,44.361477", True)
    assert got[11][2] is False
    assert got[12] == (None, "30.5", False)
    assert got[13] == (None, "40.080788,52.335075,7.0", True)
    assert got[14] == (None, None, False)


def _full_post(text):
    user = {k: "u" for k in ("id_str", "name", "screen_name", "location", "url", "description", "created_at",
                             "profile_banner_url", "profile_image_url_https", "withheld_scope")}
    user.update({k: 1 for k in ("id", "followers_count", "friends_count", "listed_count", "favourites_count", "statuses_count")})
    user.update({k: True for k in ("protected", "verified", "default_profile", "default_profile_image", "geo_enabled")})
    user["withheld_in_countries"] = ["XX"]
    post = {k: "s" for k in ("id_str", "source", "in_reply_to_status_id_str", "in_reply_to_user_id_str",
                             "in_reply_to_screen_name", "quoted_status_id_str", "filter_level", "lang")}
    post.update({k: 2 for k in ("in_reply_to_status_id", "in_reply_to_user_id", "quoted_status_id", "quote_count",
                                "reply_count", "retweet_count", "favorite_count")})
    post.update({k: False for k in ("truncated", "is_quote_status", "favorited", "retweeted", "possibly_sensitive")})
    post.update({
        "created_at": "Mon Feb 02 13:45:12 +0000 2026", "id": 99, "text": text, "user": user,
        "coordinates": {"type": "Point", "coordinates": [30.5234, 50.4501]},
        "place": {"country": "Ukraine", "country_code": "UA", "full_name": "Kyiv, Ukraine", "place_type": "city", "url": "u"},
        "entities": {"user_mentions": [{"screen_name": "m"}], "hashtags": [{"text": "h" * 60}], "media": [{"expanded_url": "e"}],
                     "urls": [{"expanded_url": "e"}], "symbols": [{"text": "BTC"}]},
    })
    return post


def test_all_leaves_and_widths(spark):
    records = _records(spark, [json.dumps(_full_post("x" * n)).encode() for n in (200, 201)])
    full = posts(records)
    leaves = full.select("*").first().asDict(recursive=True)
    assert all(v is not None for v in leaves.values())
    assert all(v is not None for v in leaves["user"].values())
    shaped = serving.fit_column_widths(serving.shape_serving(posts(records, *SERVING_PATHS), keep=["id"]))
    rows = shaped.collect()
    assert {len(r.text) for r in rows} == {200}
    assert {len(r.hashtags) for r in rows} == {50}
    assert {r.coordinates for r in rows} == {"30.5234,50.4501"}
    over = serving.overwide_columns()
    flags = serving.shape_serving(posts(records, *SERVING_PATHS), keep=["id"]).select(over.alias("o")).collect()
    assert sorted(tuple(r.o) for r in flags) == [("hashtags",), ("text", "hashtags")]


def test_short_delimited_line(spark):
    lines = spark.createDataFrame(
        [("f", 1, "2026-02-03T14:05:09Z,1,,hello,en"), ("f", 2, "a,b\r"), ("f", 3, "")],
        "landed_file string, line_number int, value string",
    )
    parsed = {r.line_number: r for r in delimited.parse_delimited(lines).collect()}
    assert parsed[1].text == "hello" and parsed[1].country_code is None and parsed[1].hashtags is None
    checks = {r.line_number: (r.fields, r.problem) for r in delimited.field_check(lines).collect()}
    assert checks == {1: (5, "too_few"), 2: (2, "too_few"), 3: (1, "too_few")}


def test_empty_micro_batch_and_replay(spark, tmp_path):
    # An empty archive folder gives an empty first batch; nothing is written
    # and a second run over the same checkpoint finds nothing new.
    src = tmp_path / "archive"
    _records(spark, []).write.parquet(str(src))
    table = str(tmp_path / "out")
    seen = []

    def handle(batch, epoch):
        seen.append(epoch)
        append_unrecorded(batch, epoch, table)

    for _ in range(2):
        run_to_end(for_each_batch(archive_stream(spark, str(src)), handle, str(tmp_path / "cp")))
    assert not os.path.exists(table) or spark.read.parquet(f"{table}/rows").count() == 0
    _records(spark, [b'{"id":1}', b'{"id":2}']).write.mode("append").parquet(str(src))
    run_to_end(for_each_batch(archive_stream(spark, str(src)), handle, str(tmp_path / "cp")))
    handle(_records(spark, [b'{"id":1}', b'{"id":2}']), 99)
    assert spark.read.parquet(f"{table}/rows").count() == 2


def test_replies_to_later_posts_and_in_circles(spark):
    from geofeed.operators.graph import thread_roots

    # Made-up replies: 5 answers the later 9; 20, 21 and 22 answer each other, 23 one of them; 30 answers itself.
    links = {9: None, 5: 9, 3: 5, 4: 77, 20: 22, 21: 20, 22: 21, 23: 22, 30: 30}
    links |= {100 + i: 99 + i for i in range(1, 40)} | {100: None}
    posts = spark.createDataFrame(list(links.items()), "id long, in_reply_to_status_id long")
    found = {r.id: (r.root_id, r.depth) for r in thread_roots(posts).collect()}
    wanted = {9: (9, 0), 5: (9, 1), 3: (9, 2), 4: (4, 0), 20: (20, 0), 21: (20, 1), 22: (20, 2), 23: (20, 3), 30: (30, 0)}
    assert found == wanted | {100 + i: (100, i) for i in range(40)}
