"""Record-level and position jobs against the plain-Python model."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import brute
from geofeed.plans import records as R

UTC = dt.timezone.utc


def _utc(ts):
    if ts is None:
        return None
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    d = os.path.join(data_root, request.param)
    return d, brute.table(d, "topic_records")


def test_decode_and_format(spark, dataset):
    d, records = dataset
    recs = brute.distinct_records(records)
    got = {(r.partition, r.offset): r.value for r in R.decode_payload(spark, d).collect()}
    want = {k: (None if r["value"] is None else r["value"].decode("utf-8", errors="replace")) for k, r in recs.items()}
    assert got == want
    got = {(r.partition, r.offset): r.line for r in R.format_envelope(spark, d).collect()}
    for k, r in recs.items():
        text = "" if r["value"] is None else r["value"].decode("utf-8", errors="replace")
        millis = int(r["timestamp"].timestamp() * 1000 // 1) if r["timestamp"].microsecond % 1000 == 0 else None
        assert got[k] == f"- '{text}' {r['topic']} {r['offset']} {millis}"


def test_classify_and_quarantine(spark, dataset):
    d, records = dataset
    recs = brute.distinct_records(records)
    got = {(r.partition, r.offset): (r.status, r.id) for r in R.parse_posts(spark, d).collect()}
    want = {}
    for k, r in recs.items():
        status, obj = brute.parse(r["value"])
        want[k] = (status, obj["id"] if status == "post" else None)
    assert got == want
    got = {(r.partition, r.offset): (r.reason, r.value) for r in R.quarantine_bad_payloads(spark, d).collect()}
    want = {k: (brute.reason(r["value"]), r["value"]) for k, r in recs.items() if brute.reason(r["value"])}
    assert got == want
    hourly = {}
    for k, r in recs.items():
        status, _ = brute.parse(r["value"])
        h = hourly.setdefault(brute.hour(r["timestamp"]), {"records": 0, "post": 0, "empty": 0, "corrupt": 0, "other": 0})
        h["records"] += 1
        h[status] += 1
    got = {_utc(r.hour): {"records": r.records, "post": r.posts, "empty": r.empty, "corrupt": r.corrupt, "other": r.other}
           for r in R.payload_quality_hourly(spark, d).collect()}
    assert got == hourly


def test_first_records_and_lag(spark, dataset):
    d, records = dataset
    firsts = brute.first_records(records)
    got = {r.id: ((_utc(r.timestamp), r.partition, r.offset), r.copies) for r in R.dedupe_resent_posts(spark, d).collect()}
    assert got == {i: (k, c) for i, (k, c, _) in firsts.items()}
    late = {}
    per_day = {}
    for i, (k, _, o) in firsts.items():
        t = brute.event_time(o.get("created_at"))
        if t is None:
            continue
        lag = (k[0] - t).total_seconds()
        per_day.setdefault(brute.day(t), []).append(lag)
        if lag > 600:
            late[i] = (t, k[0], lag)
    got = {r.id: (_utc(r.event_time), _utc(r.timestamp), r.lag_seconds) for r in R.late_posts(spark, d).collect()}
    assert set(got) == set(late)
    for i in late:
        assert got[i][:2] == late[i][:2] and abs(got[i][2] - late[i][2]) < 1e-6
    rows = R.delivery_lag_quantiles(spark, d).collect()
    assert {r.day: r.posts for r in rows} == {k: len(v) for k, v in per_day.items()}
    for r in rows:
        lags = sorted(per_day[r.day])
        n = len(lags)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [j + 1 for j, x in enumerate(lags) if abs(x - v) < 1e-6]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= max(0.01 * n, 1)


def test_positions(spark, dataset, capsys):
    d, records = dataset
    recs = brute.distinct_records(records)
    s = dt.datetime(2026, 2, 15, tzinfo=UTC)
    got = {(r.partition, r.offset) for r in R.read_for_duration(spark, d).collect()}
    assert got == {k for k, r in recs.items() if s <= r["timestamp"] < s + dt.timedelta(days=1)}
    t = dt.datetime(2026, 2, 9, tzinfo=UTC)
    ends = {}
    for (p, o), r in recs.items():
        if r["timestamp"] < t:
            ends[p] = max(ends.get(p, -1), o + 1)
    after = {k for k in recs if k[0] not in ends or k[1] >= ends[k[0]]}
    assert {(r.partition, r.offset) for r in R.start_from_latest(spark, d).collect()} == after
    tail = {k for k in after if t <= recs[k]["timestamp"] < t + dt.timedelta(days=1)}
    capsys.readouterr()
    assert {(r.partition, r.offset) for r in R.tail_topic(spark, d).collect()} == tail
    assert not capsys.readouterr().out  # the tasks print the lines, not this process


def test_offsets(spark, dataset):
    d, records = dataset
    commits = brute.table(d, "consumer_offsets")
    ends = {}
    for r in records:
        ends[r["partition"]] = max(ends.get(r["partition"], -1), r["offset"] + 1)
    latest = {}
    for c in commits:
        k = (c["group_id"], c["partition"])
        if k not in latest or (c["committed_at"], c["committed_offset"]) > latest[k]:
            latest[k] = (c["committed_at"], c["committed_offset"])
    want = {}
    for k, (_, off) in latest.items():
        end = ends.get(k[1])
        want[k] = (off, end, None if off == -1 or end is None else end - off)
    got = {(r.group_id, r.partition): (r.committed_offset, r.end_offset, r.lag) for r in R.consumer_group_lag(spark, d).collect()}
    assert got == want
    cut = dt.datetime(2026, 2, 9, tzinfo=UTC)
    latest = {}
    for c in commits:
        if c["committed_at"] <= cut:
            k = (c["group_id"], c["partition"])
            if k not in latest or (c["committed_at"], c["committed_offset"]) > latest[k]:
                latest[k] = (c["committed_at"], c["committed_offset"])
    got = {(r.group_id, r.partition): (_utc(r.committed_at), r.committed_offset) for r in R.latest_committed_offsets(spark, d).collect()}
    assert got == latest
