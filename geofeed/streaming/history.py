"""A stored history of periods that stays right however late rows arrive.

Rows of a key are summed up by the hour: the runs of equal values in it, each
with its first row and its size. Summaries of different hours join to
periods in any order of arrival. A late row changes the summary of its own hour
alone, and may so extend, split or join periods of the past.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geofeed.functions.time import utc_day, utc_hour
from geofeed.operators.timelines import value_periods
from geofeed.session import read_existing


def hourly_runs(rows: DataFrame, key: str, value: str) -> DataFrame:
    """``key, hour, value, event_time, id, size``: runs of rows with an equal value within each hour of a key.

    ``event_time`` and ``id`` are those of a run's first row. Null equals null.
    """
    order = W.partitionBy(key, "hour").orderBy("event_time", "id")
    before = F.lag(F.struct(value)).over(order)
    rows = rows.withColumn("starts", (~before.eqNullSafe(F.struct(value))).cast("int"))
    rows = rows.withColumn("run", F.sum("starts").over(order.rowsBetween(W.unboundedPreceding, 0)))
    runs = rows.groupBy(key, "hour", "run").agg(
        F.min(F.struct("event_time", "id")).alias("first"), F.first(value).alias(value), F.count("*").alias("size")
    )
    return runs.select(key, "hour", value, "first.event_time", "first.id", "size")


def _newest(stored: DataFrame, *group: str) -> DataFrame:
    """The rows that the latest batch wrote for each group."""
    last = F.max("batch").over(W.partitionBy(*group))
    return stored.withColumn("last", last).where("batch = last").drop("batch", "last")


def merge_history(rows: DataFrame, epoch: int, path: str, key: str = "user_id", value: str = "location") -> None:
    """Merge a micro-batch of ``rows(key, value, event_time, id)`` into the history stored below ``path``.

    Rows with an ``id`` that is stored already are passed over. Each batch
    writes its new rows, the summaries of the hours they fall in and the
    periods of their keys into folders of its own, which a replay writes again.
    Of the stored rows only the days around the new ones are read.
    """
    spark = rows.sparkSession
    fresh = rows.select(key, value, "event_time", "id").dropDuplicates(["id"]).withColumn("day", utc_day("event_time"))
    folder = {name: os.path.join(path, name) for name in ("rows", "hours", "periods")}

    def stored(name: str) -> DataFrame | None:
        found = read_existing(lambda: spark.read.parquet(folder[name]))
        return None if found is None else found.where(F.col("batch") < epoch)

    def write(frame: DataFrame, name: str, *by: str) -> DataFrame:
        own = os.path.join(folder[name], f"batch={epoch}")
        frame.write.mode("overwrite").partitionBy(*by).parquet(own)
        return spark.read.schema(frame.schema).parquet(own)

    # A batch touches few days, which prune the stored rows.
    days = [r["day"] for r in fresh.select("day").distinct().collect()]
    if not days:
        return
    known = stored("rows")
    if known is not None:
        known = known.where(F.col("day").isin(days)).select(*fresh.columns)
        fresh = fresh.join(known.select("day", "id"), ["day", "id"], "left_anti").select(*fresh.columns)
    fresh = write(fresh, "rows", "day").withColumn("hour", utc_hour("event_time"))
    if known is not None:
        known = known.withColumn("hour", utc_hour("event_time"))
        hours = fresh.unionByName(known.join(fresh.select(key, "hour").distinct(), [key, "hour"], "left_semi"))
    else:
        hours = fresh
    runs = write(hourly_runs(hours, key, value), "hours")
    earlier = stored("hours")
    if earlier is not None:
        earlier = earlier.join(runs.select(key).distinct(), key, "left_semi")
        runs = _newest(earlier.unionByName(runs.withColumn("batch", F.lit(epoch))), key, "hour")
    write(value_periods(runs, key, value, weight="size"), "periods")


def read_history(spark: SparkSession, path: str, key: str = "user_id") -> DataFrame | None:
    """The periods stored below ``path``, or None before the first batch."""
    found = read_existing(lambda: spark.read.parquet(os.path.join(path, "periods")))
    return None if found is None else _newest(found, key)
