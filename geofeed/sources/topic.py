"""Reading the feed: the Kafka topic, its parquet archive and landed files.

The archive has the Kafka source's columns, so every job downstream of a
source runs unchanged on the live topic or on the archive.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geofeed.schemas import ENVELOPE

LANDED = T.StructType([
    T.StructField("landed_file", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("value", T.StringType()),
])


LANDING_FILE = T.StructType([T.StructField("landed_file", T.StringType()), T.StructField("content", T.BinaryType())])


def file_lines(files: DataFrame) -> DataFrame:
    """``landed_file, line_number, value``: the bytes of each line of whole files.

    Only a line feed ends a line; one carriage return before it, or before the
    file's end, is not part of the line. Nothing follows a last line feed.
    """
    # Latin-1 maps every byte to one character and back, so invalid UTF-8 survives the split.
    pieces = F.split(F.decode("content", "ISO-8859-1"), "\n", -1)
    lines = files.select("landed_file", F.posexplode(pieces).alias("at", "line"), F.size(pieces).alias("pieces"))
    lines = lines.where((F.col("at") < F.col("pieces") - 1) | (F.col("line") != ""))
    value = F.encode(F.regexp_replace("line", r"\r\z", ""), "ISO-8859-1")
    return lines.select("landed_file", (F.col("at") + 1).cast("int").alias("line_number"), value.alias("value"))


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting: str = "latest",
    streaming: bool = True,
    options: dict | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a table of record envelopes.

    ``starting`` is 'earliest', 'latest' or a JSON map of per-partition
    offsets (see :func:`starting_offsets_json`). Extra Kafka options, such as
    credentials or ``maxOffsetsPerTrigger``, pass through ``options``.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    reader = reader.option("startingOffsets", starting)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def starting_offsets_json(positions: DataFrame, topic: str) -> str:
    """Kafka ``startingOffsets`` text from a ``partition, start_offset`` table.

    The table has one row per topic partition, a size fixed by the topic, so
    it is small enough to bring to the driver.
    """
    rows = positions.select("partition", "start_offset").collect()
    return json.dumps({topic: {str(r.partition): int(r.start_offset) for r in rows}})


def _split(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A folder to watch and a file-name filter for a single-file table, on any file system Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory():
        return path, None
    return str(target.getParent() or "."), target.getName()


def read_topic_archive(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of an archived topic (parquet files with the envelope columns)."""
    return spark.read.schema(ENVELOPE).parquet(path)


def archive_stream(spark: SparkSession, path: str, schema: T.StructType = ENVELOPE, max_files: int | None = None) -> DataFrame:
    """Stream a parquet archive from its earliest file; new files join as they land.

    ``path`` is a folder or a single file. The stream's checkpoint records
    which files were read, so a restart neither repeats nor skips one.
    """
    folder, name = _split(spark, path)
    reader = spark.readStream.schema(schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def archive_in_batches(spark: SparkSession, path: str, folder: str, batches: int = 4) -> DataFrame:
    """Stream an archive in about ``batches`` micro-batches.

    An archive of fewer files is first laid out below ``folder`` in so many, by
    the records' time.
    """
    files = len(spark.read.schema(ENVELOPE).parquet(path).inputFiles())
    if files >= batches:
        return archive_stream(spark, path, max_files=-(-files // batches))
    read_topic_archive(spark, path).repartitionByRange(batches, "timestamp", "partition", "offset").write.parquet(folder)
    return archive_stream(spark, folder, max_files=1)


def read_landed_table(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Landed feed lines stored as a table of (landed_file, line_number, value)."""
    if streaming:
        return archive_stream(spark, path, LANDED)
    return spark.read.schema(LANDED).parquet(path)


def read_landed_files(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Raw landing files (JSON lines) as (landed_file, line_number, value).

    Each file is read whole and split on line breaks, which gives every line
    its 1-based number; collector files are cut hourly, so a file stays a
    modest single row. Lines are not trimmed, joined or decoded further.
    """
    reader = spark.readStream if streaming else spark.read
    files = reader.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("landed_file"), "value")
    # A file ending in a line break yields one empty piece after it, not a line.
    last = F.size(F.split(F.col("value"), "\n", -1))
    lines = files.select(
        "landed_file", F.posexplode(F.split("value", "\n", -1)).alias("pos", "line"), last.alias("_n")
    )
    lines = lines.where(~((F.col("pos") == F.col("_n") - 1) & (F.col("line") == "")))
    return lines.select("landed_file", (F.col("pos") + 1).cast("int").alias("line_number"), F.col("line").alias("value"))
