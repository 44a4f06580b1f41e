"""Publishing payloads to a topic and keeping them as raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def publish_topic(df: DataFrame, servers: str, topic: str, checkpoint: str, options: dict | None = None):
    """Write the ``value`` column to ``topic`` as keyless records, at least once.

    A ``headers`` column, when present, travels with each record (used to
    name the source line so readers can drop re-sends). Returns the
    streaming query for a streaming frame; a batch frame is written at once.
    """
    cols = [F.col("value").cast("binary").alias("value")]
    if "headers" in df.columns:
        cols.append(F.col("headers"))
    out = df.select(*cols)
    if out.isStreaming:
        writer = out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
        writer = writer.option("topic", topic).option("checkpointLocation", checkpoint)
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        return writer.start()
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
    return None


def source_header(file_col: str = "landed_file", line_col: str = "line_number"):
    """A Kafka headers column naming the source line of each payload."""
    name = F.concat(F.col(file_col), F.lit("#"), F.col(line_col).cast("string"))
    return F.array(F.struct(F.lit("source").alias("key"), name.cast("binary").alias("value")))


def write_raw(df: DataFrame, path: str, checkpoint: str | None = None, partition_by: str | None = None):
    """Keep payloads as text files, one decoded payload per line.

    ``df`` has a string ``value`` column (and the optional partition column).
    Streaming frames need a checkpoint, which makes the file sink write each
    record exactly once.
    """
    cols = ["value"] + ([partition_by] if partition_by else [])
    out = df.select(*cols)
    if out.isStreaming:
        writer = out.writeStream.format("text").option("path", path).option("checkpointLocation", checkpoint)
        if partition_by:
            writer = writer.partitionBy(partition_by)
        return writer.start()
    writer = out.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.text(path)
    return None
