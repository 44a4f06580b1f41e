"""Deal documents to shards of nearly equal bytes, keeping equal texts together.

Karmarkar-Karp differencing joins the two partial partitions of the largest
spread again and again, the heavy shards of one with the light shards of the
other. Buckets of text groups are differenced in parallel; each leaves one
partial partition, and differencing those places the buckets' parts.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geofeed.llm.frames import documents, text_key
from geofeed.session import cut_lineage


def difference(parts: list[tuple[int, ...]]) -> tuple[np.ndarray, list[int]]:
    """Join partial partitions into one by largest differencing.

    Each part holds the bytes of its shards. Returns, for each part, where each
    of its shards ends up, and the bytes of the final shards. Ties go by
    position, so equal input gives equal output.
    """
    shards = len(parts[0])
    # An entry's shards in ascending order of bytes; where[node] maps a node's shards into its parent's.
    heap, where, parents = [], [], []

    def push(sums: list[tuple[int, int]], node: int) -> None:
        low = sums[0][0]
        heapq.heappush(heap, (low - sums[-1][0], node, sums))

    for node, part in enumerate(parts):
        where.append(None)
        parents.append(-1)
        push(sorted((size, i) for i, size in enumerate(part)), node)
    while len(heap) > 1:
        _, a, left = heapq.heappop(heap)
        _, b, right = heapq.heappop(heap)
        node = len(where)
        to_a, to_b, sums = [0] * shards, [0] * shards, []
        for i, ((x, p), (y, q)) in enumerate(zip(left, reversed(right))):
            to_a[p], to_b[q] = i, i
            sums.append((x + y, i))
        where[a], where[b], parents[a], parents[b] = to_a, to_b, node, node
        where.append(None)
        parents.append(-1)
        sums.sort()
        push(sums, node)
    final = [0] * shards
    for size, i in heap[0][2]:
        final[i] = size
    places = np.empty((len(where), shards), np.int64)
    places[-1] = range(shards)
    for node in range(len(where) - 2, -1, -1):
        places[node] = places[parents[node]][where[node]]
    return places[: len(parts)], final


def balance(groups: DataFrame, shards: int, bucket_groups: int = 20_000) -> DataFrame:
    """Place indivisible groups: ``group_key, size`` to ``group_key, shard``.

    A task differences a bucket of about ``bucket_groups`` groups. One row a
    bucket then reaches the driver, which differences the buckets' results.
    """
    groups = cut_lineage(groups.select("group_key", F.col("size").cast("long").alias("size")))
    buckets = -(-groups.count() // bucket_groups) or 1

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "group_key"], ascending=False, ignore_index=True)
        places, sums = difference([(0,) * (shards - 1) + (s,) for s in rows["size"].tolist()])
        part = places[:, shards - 1]
        return pd.DataFrame({"group_key": rows["group_key"], "bucket": rows["bucket"], "part": part, "part_size": np.array(sums)[part]})

    bucket = F.pmod(F.xxhash64("group_key"), F.lit(buckets)).alias("bucket")
    placed = groups.select("*", bucket).groupBy("bucket").applyInPandas(place, "group_key binary, bucket long, part int, part_size long")
    placed = cut_lineage(placed)
    sums = placed.groupBy("bucket", "part").agg(F.first("part_size").alias("part_size")).collect()
    sizes: dict[int, list[int]] = {}
    for row in sums:
        sizes.setdefault(row["bucket"], [0] * shards)[row["part"]] = row["part_size"]
    order = sorted(sizes)
    places = difference([tuple(sizes[b]) for b in order])[0] if order else []
    spots = [(b, part, int(shard)) for b, row in zip(order, places) for part, shard in enumerate(row)]
    spots = groups.sparkSession.createDataFrame(spots, "bucket long, part int, shard int")
    return placed.join(F.broadcast(spots), ["bucket", "part"]).select("group_key", "shard")


def number_within(df: DataFrame, group: str, key: str, name: str, parts: int) -> DataFrame:
    """Add ``name``: a number from 0 without gaps for each row of its group.

    Rows of a group are counted in ``parts`` pieces dealt by ``key``, so that a
    large group is not one task's.
    """
    df = cut_lineage(df.withColumn("_piece", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")))
    before = W.partitionBy(group).orderBy("_piece").rowsBetween(W.unboundedPreceding, -1)
    starts = df.groupBy(group, "_piece").count().select(group, "_piece", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    number = F.row_number().over(W.partitionBy(group, "_piece").orderBy(key)) - 1
    # At most groups x parts rows are broadcast.
    df = df.withColumn("_row", number).join(F.broadcast(starts), [group, "_piece"])
    return df.withColumn(name, (F.col("_start") + F.col("_row")).cast("long")).drop("_piece", "_start", "_row")


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row, with shards of nearly equal bytes.

    ``size`` is the text's bytes in UTF-8 plus 1 (null: 1). Equal texts share a
    shard, null and empty ones too. Repeated rows count each. ``slot`` numbers a
    shard's rows from 0. A text whose copies outweigh a shard's share makes that
    shard the larger by as much.
    """
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = cut_lineage(docs.select(
        "doc_id", (F.length(data) + 1).cast("long").alias("size"), F.crc32(data).alias("text_crc32"), text_key().alias("group_key")
    ))
    placed = balance(rows.groupBy("group_key").agg(F.sum("size").alias("size")), shards)
    pieces = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return number_within(rows.join(placed, "group_key").drop("group_key"), "shard", "doc_id", "slot", pieces)


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of ``documents`` in shards 0 to 7 whose bytes are nearly equal."""
    return shard_documents(documents(spark, data_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
