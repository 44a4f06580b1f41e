"""Sources and sinks: landing files, raw text round trip, Kafka option building."""

from __future__ import annotations

import json
from urllib.parse import urlparse

import brute
from geofeed.sinks.topic import write_raw
from geofeed.sources.topic import read_landed_files, starting_offsets_json


def test_landing_files_become_numbered_lines(spark, sf001, tmp_path):
    # Rebuild landing files from the landed_feed table: one file per landed
    # file name, lines in order, each file ending with a line break.
    rows = brute.table(sf001, "landed_feed")
    files = {}
    for r in rows:
        files.setdefault(r["landed_file"], {})[r["line_number"]] = r["value"]
    folder = tmp_path / "landing"
    folder.mkdir()
    names = {}
    for k, (name, lines) in enumerate(sorted(files.items())):
        path = folder / f"part-{k:05d}.jsonl"
        names[str(path)] = name
        ordered = [lines[i] for i in sorted(lines)]
        path.write_text("\n".join(ordered) + "\n", encoding="utf-8")
    got = read_landed_files(spark, str(folder)).collect()
    want = {(names[f], n, v) for f, lines in [(p, files[names[p]]) for p in names] for n, v in lines.items()}
    got_set = {(names[urlparse(r.landed_file).path], r.line_number, r.value) for r in got}
    assert len(got) == len(rows)
    assert got_set == want


def test_raw_text_round_trip(spark, tmp_path):
    # Payload texts made up for the test, including an empty one.
    payloads = ['{"id":1,"text":"a"}', "", '{"notice":1}', '{"id":2,"text":"мир"}']
    df = spark.createDataFrame([(p, i % 2) for i, p in enumerate(payloads)], "value string, partition int")
    out = str(tmp_path / "raw")
    write_raw(df, out, partition_by="partition")
    back = spark.read.text(out).collect()
    assert sorted(r.value for r in back) == sorted(payloads)


def test_starting_offsets_json(spark):
    positions = spark.createDataFrame([(0, 10), (3, 7)], "partition int, start_offset long")
    assert json.loads(starting_offsets_json(positions, "geo_posts")) == {"geo_posts": {"0": 10, "3": 7}}


def test_console_sink(spark, sf001, tmp_path):
    from geofeed.sinks.console import write_console
    from geofeed.sources.topic import archive_stream

    stream = archive_stream(spark, f"{sf001}/topic_records.parquet").select("partition", "offset")
    query = write_console(stream, checkpoint=str(tmp_path / "cp"))
    query.processAllAvailable()
    shown = sum(p["numInputRows"] for p in query.recentProgress)
    query.stop()
    assert shown == spark.read.parquet(f"{sf001}/topic_records.parquet").count()
    write_console(spark.createDataFrame([(1, "x")], "a int, b string"))
