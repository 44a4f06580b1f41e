"""The serving table: a parquet table partitioned by UTC day, or a JDBC table.

Partitioning by day lets a key check read only the days a batch touches:
the anti join carries the day, so Spark prunes the stored partitions.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geofeed.functions.time import utc_day
from geofeed.schemas import SERVING, SERVING_COLUMNS, SERVING_WIDTHS

STORED = T.StructType(list(SERVING.fields) + [T.StructField("day", T.DateType())])


def with_day(df: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Adds ``day``, the UTC date of the key, used to partition stored rows."""
    return df.withColumn("day", utc_day(time_col))


def read_served(spark: SparkSession, path: str) -> DataFrame:
    """The stored serving rows (with their ``day`` partition column)."""
    return spark.read.schema(STORED).parquet(path)


def write_served(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write serving rows partitioned by day.

    ``mode='overwrite'`` replaces only the days present in ``df`` (dynamic
    partition overwrite), so a backfill of one day leaves the others alone.
    """
    rows = with_day(df.select(*SERVING_COLUMNS)) if "day" not in df.columns else df
    writer = rows.select(*SERVING_COLUMNS, "day").write.mode(mode).partitionBy("day")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def store_copy(source: DataFrame, path: str) -> None:
    """Store existing serving rows as the day-partitioned table at ``path``."""
    write_served(with_day(source.select(*SERVING_COLUMNS)), path, mode="overwrite")


def new_keys_only(batch: DataFrame, stored: DataFrame, key: str = "event_time") -> DataFrame:
    """Rows of ``batch`` whose key is not stored yet, reading only the stored days the batch touches.

    The batch's distinct UTC days (a handful per micro-batch, bounded by the
    calendar span of its keys) are fetched first and become a partition
    filter on the stored table, so the key check never scans the whole
    history. Call it on a persisted batch, as the serving job does.
    """
    if key != "event_time":
        return batch.join(stored.select(key), key, "left_anti")
    probe = with_day(batch)
    days = [r.day for r in probe.select("day").distinct().collect()]
    touched = stored.where(F.col("day").isin(days)).select("day", key)
    return probe.join(touched, ["day", key], "left_anti").drop("day")


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000) -> None:
    """Append the eight serving columns to a JDBC table.

    The caller supplies credentials in ``properties``. Rows must already be
    unique on the key and cut to the widths.
    """
    props = dict(properties)
    props.setdefault("batchsize", str(batch_size))
    df.select(*SERVING_COLUMNS).write.jdbc(url, table, "append", props)


def reset_table(spark: SparkSession, name: str, base_location: str) -> DataFrame:
    """Drop the serving table if it exists and create it empty with its key and widths.

    ``event_time`` is NOT NULL; text holds 200 characters and the other
    columns 50, checked by Spark on every write. The table is external, so
    each reset creates it in a new folder below ``base_location`` and never
    reads files a dropped table left behind. Running it twice gives the same
    empty table.
    """
    location = os.path.join(base_location, f"table-{uuid.uuid4().hex}")
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    cols = ", ".join(
        ["event_time TIMESTAMP NOT NULL"]
        + [f"{c} VARCHAR({SERVING_WIDTHS[c]})" for c in SERVING_COLUMNS[1:]]
    )
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING parquet LOCATION '{location}' "
        "TBLPROPERTIES ('primary_key' = 'event_time')"
    )
    return spark.table(name)
