"""Stream equals batch, across a stop and a restart from the checkpoint."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from geofeed.operators.serve import serve_batch
from geofeed.plans.serving import run_serving_stream
from geofeed.schemas import ENVELOPE, SERVING_COLUMNS
from geofeed.sinks.serving import read_served


def test_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    records = spark.read.parquet(os.path.join(sf001, "topic_records.parquet"))
    # The archive is split into three files by position; the stream first
    # sees two of them, stops, and resumes after the third lands.
    bounds = records.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    pos = records.join(bounds, "partition").withColumn("part", F.floor((F.col("offset") - F.col("lo")) * 3 / (F.col("hi") - F.col("lo") + 1)))
    archive = tmp_path / "archive"
    for k in range(3):
        if k == 2:
            served_stream = str(tmp_path / "stream")
            cp = str(tmp_path / "cp")
            run_serving_stream(spark, str(archive), served_stream, cp, max_files=1)
            first = read_served(spark, served_stream).count()
        pos.where(F.col("part") == k).drop("lo", "hi", "part").write.mode("append").parquet(str(archive / f"file={k}"))
    run_serving_stream(spark, str(archive), served_stream, cp, max_files=1)
    # A second restart with nothing new adds nothing.
    run_serving_stream(spark, str(archive), served_stream, cp, max_files=1)
    batch = str(tmp_path / "batch")
    serve_batch(records, batch)
    stream_rows = read_served(spark, served_stream).select(*SERVING_COLUMNS)
    batch_rows = read_served(spark, batch).select(*SERVING_COLUMNS)
    assert 0 < first < batch_rows.count()
    assert stream_rows.count() == stream_rows.select("event_time").distinct().count()
    assert {r.event_time for r in stream_rows.collect()} == {r.event_time for r in batch_rows.collect()}


def test_lowest_id_wins_whatever_the_batches(spark, tmp_path):
    # Made-up posts: ids 10 and 5 share a second and arrive in different files, the lower id last.
    post = lambda i, text: json.dumps({
        "id": i, "text": text, "created_at": "Mon Feb 02 13:45:12 +0000 2026", "place": {"country_code": "UA", "country": "Ukraine"},
    }).encode()
    archive = tmp_path / "archive"
    archive.mkdir()
    for k, rows in enumerate([[post(10, "later"), post(7, "middle")], [post(5, "first")]]):
        frame = spark.createDataFrame([(None, bytearray(v), "t", 0, 10 * k + i, None, 0) for i, v in enumerate(rows)], ENVELOPE)
        frame.coalesce(1).write.parquet(str(tmp_path / f"part{k}"))
        source = next((tmp_path / f"part{k}").glob("*.parquet"))
        (archive / f"{k}.parquet").write_bytes(source.read_bytes())
        os.utime(archive / f"{k}.parquet", (1_700_000_000 + k, 1_700_000_000 + k))
    for form, files in ((str(archive), 1), (archive.as_uri(), 1), (archive.as_uri(), None)):
        base = tmp_path / f"run{len(form)}{files}"
        for _ in range(2):
            run_serving_stream(spark, form, str(base / "served"), (base / "cp").as_uri(), collided=str(base / "lost"), max_files=files)
        assert [r.text for r in read_served(spark, str(base / "served")).collect()] == ["first"]
        assert sorted((r.id, r.kept_id) for r in spark.read.parquet(str(base / "lost")).collect()) == [(7, 5), (10, 5)]


def test_log_names_the_post_that_holds_the_time(spark, tmp_path):
    # Made-up posts: 10 is stored by the first run, 5 with the same time comes before the second.
    post = lambda i: json.dumps({"id": i, "text": str(i), "created_at": "Mon Feb 02 13:45:12 +0000 2026", "place": {"country_code": "UA"}}).encode()
    archive, served, lost = str(tmp_path / "archive"), str(tmp_path / "served"), str(tmp_path / "lost")
    for i in (10, 5):
        spark.createDataFrame([(None, bytearray(post(i)), "t", 0, i, None, 0)], ENVELOPE).coalesce(1).write.mode("append").parquet(archive)
        run_serving_stream(spark, archive, served, str(tmp_path / "cp"), collided=lost)
    assert [r.text for r in read_served(spark, served).collect()] == ["10"]
    assert [(r.id, r.kept_id) for r in spark.read.parquet(lost).collect()] == [(5, 10)]
