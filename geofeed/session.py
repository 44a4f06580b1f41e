"""Session-level helpers: table paths and the shared folder jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a parquet table ``name`` inside ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of the parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived topic ``topic_records`` in ``data_dir``."""
    from geofeed.sources.topic import read_topic_archive

    return read_topic_archive(spark, table_path(data_dir, "topic_records"))


def read_existing(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The frame ``read()`` returns, or None when the table it reads does not exist yet.

    Works for any file system Spark reads (local, HDFS, object stores), since
    it relies on Spark's own path check.
    """
    try:
        return read()
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs write their tables, stream checkpoints and lineage cuts below it so
    that every executor can reach them and a lost executor loses nothing.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # scratch folder is reachable by every task.
        local = tempfile.mkdtemp(prefix="geofeed-")
        spark.conf.set("spark.checkpoint.dir", local)
        return local
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return os.path.join(shared_dir(spark), "geofeed", job, uuid.uuid4().hex)


def cut_lineage(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the shared folder, ending its lineage."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "geofeed", "rdd-checkpoints"))
    return df.checkpoint(eager=True)


def store(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return what is read back from it."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
