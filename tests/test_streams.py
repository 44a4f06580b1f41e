"""Stream jobs: what lands in each sink equals the batch definition."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import brute
from geofeed.plans import streams as St

UTC = dt.timezone.utc


def _utc(ts):
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def test_record_streams(spark, sf001):
    records = brute.table(sf001, "topic_records")
    recs = brute.distinct_records(records)
    got = {(r.partition, r.offset): r.value for r in St.read_topic_records(spark, sf001).collect()}
    assert got == {k: r["value"] for k, r in recs.items()}
    assert St.read_topic_records(spark, sf001, starting="latest").count() == 0
    got = {(r.partition, r.offset): r.value for r in St.write_raw_payloads(spark, sf001).collect()}
    want = {k: r["value"].decode("utf-8", errors="replace") for k, r in recs.items() if r["value"] is not None}
    assert got == want
    assert St.write_console(spark, sf001).count() == len(recs)


def test_preview(spark, sf001):
    recs = brute.distinct_records(brute.table(sf001, "topic_records"))
    want = Counter()
    for r in recs.values():
        status, o = brute.parse(r["value"])
        if status == "post" and brute.get(o, "place.country_code") == "UA":
            want[(o.get("created_at"), brute.get(o, "user.screen_name"), brute.get(o, "user.location"))] += 1
    got = Counter((r.event_time, r.screen_name, r.location) for r in St.preview_place_country(spark, sf001).collect())
    assert got == want


def test_hourly_watermark_single_batch(spark, sf001):
    # The archive is one file, so it arrives as one micro-batch: nothing is
    # late inside it, and only hours ending before the final watermark close.
    posts = brute.distinct_posts(brute.table(sf001, "topic_records"))
    times = {i: brute.event_time(o.get("created_at")) for i, o in posts.items()}
    times = {i: t for i, t in times.items() if t is not None}
    watermark = max(times.values()) - dt.timedelta(hours=1)
    counts = Counter(brute.hour(t) for t in times.values())
    want = {h: n for h, n in counts.items() if h + dt.timedelta(hours=1) <= watermark}
    got = {_utc(r.hour): r.posts for r in St.hourly_counts_with_watermark(spark, sf001).collect()}
    assert got == want


def test_hourly_country_stream_equals_batch(spark, sf001):
    from geofeed.plans import analytics

    stream = {(r.hour, r.country_code): r.posts for r in St.posts_per_hour_country(spark, sf001).collect()}
    batch = {(r.hour, r.country_code): r.posts for r in analytics.posts_per_hour_country(spark, sf001).collect()}
    assert stream == batch and len(stream) > 0


def test_hourly_watermark_over_many_batches(spark, sf001, tmp_path):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    # The archive is cut into six files by record time, oldest first, so the
    # stream sees one file per micro-batch in arrival order and posts that
    # arrive after their hour closed are dropped.
    table = pq.read_table(f"{sf001}/topic_records.parquet")
    table = table.sort_by([("timestamp", "ascending")])
    archive = tmp_path / "archive"
    archive.mkdir()
    size = -(-table.num_rows // 6)
    for k in range(6):
        path = archive / f"part-{k:02d}.parquet"
        pq.write_table(table.slice(k * size, size), path)
        os.utime(path, (1_700_000_000 + k * 60, 1_700_000_000 + k * 60))
    assert pc.sum(pc.is_null(table["timestamp"])).as_py() == 0
    got = {_utc(r.hour): r.posts for r in St.run_hourly_counts(spark, str(archive), str(tmp_path / "out"), str(tmp_path / "cp"), max_files=1).collect()}
    posts = brute.distinct_posts(brute.table(sf001, "topic_records"))
    times = [t for t in (brute.event_time(o.get("created_at")) for o in posts.values()) if t is not None]
    exact = Counter(brute.hour(t) for t in times)
    final_watermark = max(times) - dt.timedelta(hours=1)
    assert got
    assert all(h + dt.timedelta(hours=1) <= final_watermark for h in got)
    assert all(0 < n <= exact[h] for h, n in got.items())
    closed = sum(n for h, n in exact.items() if h + dt.timedelta(hours=1) <= final_watermark)
    assert sum(got.values()) >= 0.9 * closed


def test_console_prints_every_row(capsys):
    from geofeed.sinks.console import print_rows

    print_rows([(i, "text") for i in range(50)])
    assert capsys.readouterr().out.splitlines() == [f"{i}\ttext" for i in range(50)]


def test_replayed_batch_completes_what_a_failure_left_out(spark, tmp_path):
    from geofeed.streaming.recorded import append_unrecorded

    rows = lambda *offsets: spark.createDataFrame([("t", 0, i, None) for i in offsets], "topic string, partition int, offset long, timestamp timestamp")
    path = str(tmp_path / "index")
    append_unrecorded(rows(1, 2), 0, path)
    append_unrecorded(rows(2, 3, 3), 1, path)  # the job fails here, before it writes anything else
    assert [r.offset for r in append_unrecorded(rows(2, 3, 3), 1, path).collect()] == [3]
    assert sorted(r.offset for r in spark.read.parquet(f"{path}/rows").collect()) == [1, 2, 3]


def test_streams_read_folders_named_by_uri(spark, sf001, tmp_path):
    from geofeed.sources.topic import archive_stream
    from geofeed.streaming.runner import run_to_end, write_files

    archive = tmp_path / "archive"
    table = spark.read.parquet(f"{sf001}/topic_records.parquet")
    table.repartition(3).write.parquet(str(archive))
    for k, path in enumerate((str(archive), archive.as_uri(), f"file://{sf001}/topic_records.parquet")):
        out = str(tmp_path / f"out{k}")
        run_to_end(write_files(archive_stream(spark, path), out, (tmp_path / f"cp{k}").as_uri()))
        assert spark.read.parquet(out).count() == table.count()
