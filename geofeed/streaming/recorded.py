"""Keep account of which stretches of a topic a job has recorded.

Offsets in a partition follow one another, so what was recorded is a few long
stretches however many records they hold. A micro-batch is checked against
these stretches instead of the stored records, and joins its own to them. The
work for a batch thus depends on the batch and the number of gaps alone.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geofeed.session import read_existing

RECORD_KEY = ["topic", "partition", "offset"]
RANGES = "topic string, partition int, first_offset long, last_offset long, records long, first_timestamp timestamp, last_timestamp timestamp"
#: Offsets that are put in order, or compared with stretches, in one group.
BLOCK = 1 << 12


def _block(offset: str) -> F.Column:
    return F.floor(F.col(offset) / BLOCK)


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The longest unbroken stretches that ``ranges`` make together; they may touch, overlap or repeat."""
    order = W.partitionBy("topic", "partition").orderBy("first_offset", "last_offset")
    reached = F.max("last_offset").over(order.rowsBetween(W.unboundedPreceding, -1))
    gap = (F.col("first_offset") > F.coalesce(reached + 1, F.lit(-1))).cast("long")
    rows = ranges.withColumn("gap", gap).withColumn("run", F.sum("gap").over(order.rowsBetween(W.unboundedPreceding, 0)))
    merged = rows.groupBy("topic", "partition", "run").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.min("first_timestamp").alias("first_timestamp"), F.max("last_timestamp").alias("last_timestamp"),
    )
    records = (F.col("last_offset") - F.col("first_offset") + 1).alias("records")
    return merged.select("topic", "partition", "first_offset", "last_offset", records, "first_timestamp", "last_timestamp")


def offset_ranges(records: DataFrame) -> DataFrame:
    """Unbroken stretches of the offsets in ``records(topic, partition, offset, timestamp)``.

    Offsets are ordered within blocks, so only stretches, not records, meet in one task for a partition.
    """
    once = records.withColumn("block", _block("offset")).groupBy("topic", "partition", "block", "offset").agg(
        F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp")
    )
    place = F.row_number().over(W.partitionBy("topic", "partition", "block").orderBy("offset"))
    runs = once.withColumn("run", F.col("offset") - place).groupBy("topic", "partition", "block", "run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.min("first_timestamp").alias("first_timestamp"), F.max("last_timestamp").alias("last_timestamp"),
    )
    return merge_ranges(runs)


def unrecorded(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offset lies in none of ``ranges``."""
    rows = records.withColumn("block", _block("offset"))
    near = ranges.select(
        "topic", "partition", "first_offset", "last_offset",
        _block("first_offset").alias("first_block"), _block("last_offset").alias("last_block"),
    )
    # Only the stretches around the batch's own blocks take part.
    near = rows.select("topic", "partition", "block").distinct().join(near, ["topic", "partition"])
    near = near.where(F.col("block").between(F.col("first_block"), F.col("last_block")))
    a, b = rows.alias("a"), near.alias("b")
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("topic", "partition", "block")]
    inside = F.col("a.offset").between(F.col("b.first_offset"), F.col("b.last_offset"))
    return a.join(b, [*same, inside], "left_anti").drop("block")


def ranges_before(spark: SparkSession, path: str, epoch: int | None = None) -> DataFrame | None:
    """The stretches stored below ``path`` by the last batch before ``epoch``, or by the last of all."""
    if epoch:
        last = read_existing(lambda: spark.read.schema(RANGES).parquet(os.path.join(path, f"epoch={epoch - 1}")))
        if last is not None:
            return last
    stored = read_existing(lambda: spark.read.schema(f"{RANGES}, epoch long").parquet(path))
    if stored is None:
        return None
    stored = stored if epoch is None else stored.where(F.col("epoch") < epoch)
    newest = stored.agg(F.max("epoch")).first()[0]
    return None if newest is None else stored.where(F.col("epoch") == newest).drop("epoch")


def record_ranges(batch: DataFrame, epoch: int, path: str) -> None:
    """Join a micro-batch's offsets to the stretches stored below ``path``.

    Every batch writes the whole account into a folder of its own. A replayed
    batch starts from the one before it and writes the same again.
    """
    found = offset_ranges(batch.select(*RECORD_KEY, "timestamp"))
    before = ranges_before(batch.sparkSession, path, epoch)
    merged = found if before is None else merge_ranges(found.unionByName(before))
    merged.coalesce(1).write.mode("overwrite").parquet(os.path.join(path, f"epoch={epoch}"))


def append_unrecorded(batch: DataFrame, epoch: int, path: str, shape: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """Store what ``shape`` makes of the records that no earlier batch brought; return it.

    The rows lie in ``rows`` below ``path``, a folder for each batch, and the
    account of all offsets seen in ``ranges``. A replay writes its batch's
    folders again with the same rows, so whatever else a batch writes from the returned rows is complete after it as well.
    """
    spark, ranges = batch.sparkSession, os.path.join(path, "ranges")
    fresh, before = batch.dropDuplicates(RECORD_KEY), ranges_before(batch.sparkSession, ranges, epoch)
    rows = shape(fresh if before is None else unrecorded(fresh, before))
    folder = os.path.join(path, "rows", f"batch={epoch}")
    rows.write.mode("overwrite").parquet(folder)
    record_ranges(batch, epoch, ranges)
    return spark.read.schema(rows.schema).parquet(folder)
