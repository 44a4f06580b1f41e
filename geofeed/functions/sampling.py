"""Stable hash sampling by post id, independent of partitioning and run."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKETS = 10_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_bucket(key) -> Column:
    """Bucket 0..9999 of a key: first 8 hex digits of MD5(decimal text) modulo 10,000."""
    head = F.substring(F.md5(_col(key).cast("string")), 1, 8)
    return (F.conv(head, 16, 10).cast("bigint") % BUCKETS).cast("int")


def in_sample(key, fraction: float) -> Column:
    """True for keys whose bucket is below ``fraction * 10,000``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be within [0, 1]")
    return hash_bucket(key) < F.lit(int(round(fraction * BUCKETS)))
