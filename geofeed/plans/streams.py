"""Streaming jobs over the archived topic: watermarked counts, console views, raw copies.

Each job streams the archive from its earliest record with an available-now
trigger, writes through a checkpointed sink and returns what it reads back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.functions.payload import decode_text
from geofeed.functions.time import parse_event_time, utc_hour
from geofeed.operators import filters, offsets
from geofeed.operators.posts import SERVING_PATHS, flatten_preview, posts
from geofeed.schemas import ENVELOPE
from geofeed.sinks import console
from geofeed.session import read_existing, read_records, run_dir, table_path
from geofeed.sources.topic import archive_in_batches, archive_stream
from geofeed.streaming.recorded import RANGES, RECORD_KEY, append_unrecorded, ranges_before, record_ranges
from geofeed.streaming.runner import for_each_batch, run_to_end, write_files
from geofeed.streaming.stateful import append_changes, hourly_counts, latest_changes

PREVIEW_COLUMNS = ["event_time", "screen_name", "hashtags", "coordinates", "country", "country_code", "location"]


def _archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return archive_stream(spark, table_path(data_dir, "topic_records"))


def run_hourly_counts(spark: SparkSession, archive: str, out: str, checkpoint: str, max_files: int | None = None) -> DataFrame:
    """Stream an archive through the watermarked hourly counts into ``out`` and read them back."""
    rows = posts(archive_stream(spark, archive, max_files=max_files), "created_at").select(
        "id", parse_event_time("created_at").alias("event_time")
    )
    counts = hourly_counts(rows.where(F.col("event_time").isNotNull()))
    run_to_end(write_files(counts, out, checkpoint))
    written = read_existing(lambda: spark.read.parquet(out))
    return written if written is not None else spark.createDataFrame([], "hour timestamp, posts bigint")


def hourly_counts_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming distinct-post counts per event-time hour with a one-hour watermark.

    Hours close, and are written, once the watermark passes their end; posts
    arriving later than that are dropped. Hours still open when the stream
    stops are not in the output.
    """
    base = run_dir(spark, "hourly_counts_with_watermark")
    return run_hourly_counts(spark, table_path(data_dir, "topic_records"), os.path.join(base, "counts"), os.path.join(base, "checkpoint"))


def posts_per_hour_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard series kept current by a stream: distinct posts per event-time hour and country.

    Post ids are de-duplicated in the stream's state, so re-sent records
    never count twice and late posts still count; each micro-batch appends
    the (hour, country_code) counts it changed to a change log, from which
    the current table is read. On a cluster the state belongs in the RocksDB
    state store (``spark.sql.streaming.stateStore.providerClass``).
    """
    base = run_dir(spark, "posts_per_hour_country")
    rows = posts(_archive(spark, data_dir), "created_at", "place.country_code").select(
        "id", parse_event_time("created_at").alias("event_time"), F.col("place.country_code").alias("country_code")
    )
    rows = rows.where(F.col("event_time").isNotNull()).select("id", utc_hour("event_time").alias("hour"), "country_code")
    counts = rows.dropDuplicates(["id"]).groupBy("hour", "country_code").agg(F.count("*").alias("posts"))
    changes = os.path.join(base, "changes")
    writer = counts.writeStream.outputMode("update").foreachBatch(append_changes(changes))
    writer = writer.option("checkpointLocation", os.path.join(base, "checkpoint")).trigger(availableNow=True)
    run_to_end(writer.start())
    return latest_changes(spark.read.parquet(changes), ["hour", "country_code"])


def _show_new(stream: DataFrame, base: str, shape) -> DataFrame:
    """Print what ``shape`` makes of each micro-batch's new records, and return all that was shown."""
    table = os.path.join(base, "shown")

    def handle(batch: DataFrame, epoch: int) -> None:
        console.write_console(append_unrecorded(batch, epoch, table, shape))

    run_to_end(for_each_batch(stream, handle, os.path.join(base, "checkpoint")))
    return stream.sparkSession.read.parquet(os.path.join(table, "rows")).drop("batch")


def preview_place_country(spark: SparkSession, data_dir: str, code: str = "UA") -> DataFrame:
    """Console preview: posts placed in ``code`` printed per micro-batch as seven raw columns.

    One row per topic record, so a post re-sent at another offset shows
    twice; nothing is parsed, cut or deduplicated beyond repeated archive rows.
    """
    paths = [p for p in SERVING_PATHS if p != "text"]

    def preview(records: DataFrame) -> DataFrame:
        return flatten_preview(filters.filter_place_country(posts(records, *paths), code), keep=())

    return _show_new(_archive(spark, data_dir), run_dir(spark, "preview_place_country"), preview)


def write_console(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print each micro-batch's new records on the console: position, time and payload text."""
    shape = lambda records: records.select("partition", "offset", "timestamp", decode_text("value").alias("value"))
    return _show_new(_archive(spark, data_dir), run_dir(spark, "write_console"), shape)


def recorded_offset_ranges(spark: SparkSession, data_dir: str, batches: int = 4) -> DataFrame:
    """The unbroken stretches of offsets that the archive holds, kept while it is streamed.

    Each further row of a partition means lost records before it. The archive is
    taken up in several micro-batches, in whatever order its files come.
    """
    base = run_dir(spark, "recorded_offset_ranges")
    stream = archive_in_batches(spark, table_path(data_dir, "topic_records"), os.path.join(base, "archive"), batches)
    ranges = os.path.join(base, "ranges")
    run_to_end(for_each_batch(stream, lambda batch, epoch: record_ranges(batch, epoch, ranges), os.path.join(base, "checkpoint")))
    stored = ranges_before(spark, ranges)
    return spark.createDataFrame([], RANGES) if stored is None else stored


def read_topic_records(spark: SparkSession, data_dir: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to the topic from its ``earliest`` or ``latest`` record and read until caught up.

    Archive rows repeating a (topic, partition, offset) are copies and are
    stored once. ``latest`` skips every record already present when the
    stream starts.
    """
    base = run_dir(spark, "read_topic_records")
    stream = _archive(spark, data_dir)
    if starting == "latest":
        ends = offsets.partition_ends(read_records(spark, data_dir))
        stream = stream.join(F.broadcast(ends), "partition", "left").where(
            F.col("end_offset").isNull() | (F.col("offset") >= F.col("end_offset"))
        ).drop("end_offset")
    elif starting != "earliest":
        raise ValueError("starting must be 'earliest' or 'latest'")
    table = os.path.join(base, "records")

    def handle(batch: DataFrame, epoch: int) -> None:
        append_unrecorded(batch.select(*ENVELOPE.names), epoch, table)

    run_to_end(for_each_batch(stream, handle, os.path.join(base, "checkpoint")))
    stored = read_existing(lambda: spark.read.schema(ENVELOPE).parquet(os.path.join(table, "rows")))
    return spark.createDataFrame([], ENVELOPE) if stored is None else stored.select(*ENVELOPE.names)


def write_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep raw payloads as text files, one decoded payload per line, per topic partition.

    Beside the text folder an index of (partition, offset, value) is kept for
    checking; both are written by the same checkpointed batch, and a
    replayed batch writes neither twice.
    """
    base = run_dir(spark, "write_raw_payloads")
    index = os.path.join(base, "index")
    text = os.path.join(base, "text")

    def payloads(records: DataFrame) -> DataFrame:
        return records.where(F.col("value").isNotNull()).select("partition", "offset", decode_text("value").alias("value"))

    def handle(batch: DataFrame, epoch: int) -> None:
        fresh = append_unrecorded(batch, epoch, index, payloads).select("value", "partition")
        fresh.write.mode("overwrite").partitionBy("partition").text(os.path.join(text, f"batch={epoch}"))

    run_to_end(for_each_batch(_archive(spark, data_dir), handle, os.path.join(base, "checkpoint")))
    return spark.read.parquet(os.path.join(index, "rows")).select("partition", "offset", "value")
