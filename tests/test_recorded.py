"""The account of recorded offsets, whatever the batches and their order."""

from __future__ import annotations

import datetime as dt
import random

import brute

from geofeed.plans import streams
from geofeed.streaming.recorded import append_unrecorded, merge_ranges, offset_ranges, ranges_before, record_ranges

SCHEMA = "topic string, partition int, offset long, timestamp timestamp"


def moment(partition, offset):
    return dt.datetime(2026, 2, 2) + dt.timedelta(seconds=(offset * 7919 + partition) % 100_000)


def plain_ranges(keys):
    """Longest stretches of (topic, partition, offset, time) rows by a loop."""
    out = []
    for topic, partition, offset, time in sorted(set(keys)):
        if out and out[-1][:2] == [topic, partition] and out[-1][3] == offset - 1:
            out[-1][3:] = [offset, out[-1][4] + 1, min(out[-1][5], time), max(out[-1][6], time)]
        else:
            out.append([topic, partition, offset, offset, 1, time, time])
    return sorted(map(tuple, out))


def test_ranges_do_not_depend_on_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("geofeed.streaming.recorded.BLOCK", 16)
    rng = random.Random(1)
    rows = [("t", p, o, moment(p, o)) for p in (0, 1, 5) for o in range(200) if rng.random() < 0.9]
    rng.shuffle(rows)
    for run, size in enumerate((400, 170)):
        path, cuts = str(tmp_path / f"run{run}"), [rows[i : i + size] for i in range(0, len(rows), size)]
        cuts.append(rows[50:120])  # records that came before
        for epoch, some in enumerate(cuts):
            record_ranges(spark.createDataFrame(some + some[:5], SCHEMA), epoch, path)
        record_ranges(spark.createDataFrame(cuts[-1], SCHEMA), len(cuts) - 1, path)  # a replay
        assert sorted(map(tuple, ranges_before(spark, path).collect())) == plain_ranges(rows)
    whole = offset_ranges(spark.createDataFrame(rows, SCHEMA))
    assert merge_ranges(whole.unionByName(whole)).count() == whole.count()


def test_records_are_stored_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("geofeed.streaming.recorded.BLOCK", 8)
    path, rng = str(tmp_path / "log"), random.Random(2)
    rows = [("t", p, o, moment(p, o)) for p in (0, 1) for o in range(60)]
    stored = []
    for epoch in range(4):
        some = rng.sample(rows, 70)
        new = append_unrecorded(spark.createDataFrame(some, SCHEMA), epoch, path, lambda r: r.where("offset % 3 <> 0"))
        stored += [tuple(r)[:3] for r in new.collect()]
    assert len(stored) == len(set(stored)) and all(o % 3 for _, _, o in stored)
    assert ranges_before(spark, f"{path}/ranges", 0) is None


def test_archive_ranges(spark, sf001):
    rows = [(r["topic"], r["partition"], r["offset"], r["timestamp"].replace(tzinfo=None)) for r in brute.table(sf001, "topic_records")]
    assert sorted(map(tuple, streams.recorded_offset_ranges(spark, sf001).collect())) == plain_ranges(rows)
