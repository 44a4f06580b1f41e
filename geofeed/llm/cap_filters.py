"""Near-duplicate vectors through spherical-cap filters.

A filter is a direction that keeps the vectors in a cap around it. Directions
are the products of small random codes, one for each half of the dimensions, so
a vector's caps are listed from its inner products with the codes alone. Near
vectors share caps; vectors that meet in one are compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.llm.components import connected_components
from geofeed.session import cut_lineage, read_table

#: A vector enters every cap whose direction is this close to its best one's inner product. Vectors of 64
#: dimensions at a cosine of 0.98 always shared a cap in trials with 58,000 pairs; 0.04 parted the first ones.
MARGIN = 0.07
#: Vectors of a cap that are compared at once; larger caps are cut into blocks.
BLOCK = 1000
SEED = 20


def product_codes(dimensions: int, size: int) -> list[np.ndarray]:
    """Random unit vectors for each half of the dimensions."""
    rng = np.random.default_rng(SEED)
    halves = [rng.standard_normal((size, d)) for d in (dimensions // 2, dimensions - dimensions // 2)]
    return [h / np.maximum(np.linalg.norm(h, axis=1, keepdims=True), 1e-12) for h in halves]


def caps(units: np.ndarray, codes: list[np.ndarray]) -> list[list[int]]:
    """The filters whose caps hold each unit vector, in ascending order."""
    cut = codes[0].shape[1]
    first, second = units[:, :cut] @ codes[0].T / 2**0.5, units[:, cut:] @ codes[1].T / 2**0.5
    found = []
    for a, b in zip(first, second):
        least = a.max() + b.max() - MARGIN
        rows = np.flatnonzero(a >= least - b.max())
        i, j = np.nonzero(a[rows, None] + b >= least)
        found.append(np.sort(rows[i] * len(b) + j).tolist())
    return found


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, copy_key, unit`` of the vectors that can have links."""

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, label, values in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "embedding"))):
                if not values or None in values:
                    continue
                x = np.array(values, float)
                norm = np.linalg.norm(x)
                if np.isfinite(norm) and norm > 0:
                    rows.append((vec_id, label, hashlib.md5(x.tobytes()).digest(), (x / norm).tobytes()))
            kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["vec_id", "label", "copy_key", "unit"])

    chosen = vectors.select("vec_id", F.col("label").cast("int").alias("label"), "embedding")
    return chosen.where("vec_id is not null and label is not null").mapInArrow(units, "vec_id long, label int, copy_key binary, unit binary")


def compare(table: pa.Table, least: float) -> pa.Table:
    """Links among the vectors that meet in one cap, or between two of its blocks.

    A pair that shares several caps counts in the first of them. Returns each
    vector's links (copies of the other one included) and the smallest vector
    it reaches here.
    """
    rows = table.to_pydict()
    names, side, cap = np.array(rows["vec_id"]), np.array(rows["block"]), rows["cap"][0]
    low, high = rows["low"][0], rows["high"][0]
    x = np.frombuffer(b"".join(rows["unit"])).reshape(len(names), -1)
    near = x @ x.T >= least
    np.fill_diagonal(near, False)
    if low != high:
        near &= side[:, None] != side
    earlier = sorted({c for cs in rows["caps"] for c in cs if c < cap})
    if earlier:
        at = {c: i for i, c in enumerate(earlier)}
        held = np.zeros((len(names), len(earlier)), np.float32)
        for i, cs in enumerate(rows["caps"]):
            held[i, [at[c] for c in cs if c < cap]] = 1
        first = near & (held @ held.T == 0)
    else:
        first = near
    links = first @ np.array(rows["copies"], float)
    reach = names.copy()
    while True:
        least_near = np.where(near, reach, np.iinfo(np.int64).max).min(axis=1)
        moved = np.minimum(reach, least_near)
        if (moved == reach).all():
            break
        reach = moved
    some = (links > 0) | (reach != names)
    return pa.table([names[some], links[some].astype(np.int64), reach[some]], names=["vec_id", "links", "reach"])


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors(vec_id, label, embedding)``.

    Vectors of equal label are linked from a cosine of ``least`` on. Those that
    are null, zero or hold a null or non-finite number have no links, nor have
    rows without a label. Equal vectors are compared as one.
    """
    units = cut_lineage(unit_vectors(vectors))
    # Vectors of different lengths never meet: the length is part of the key.
    same = ["label", "copy_key"]
    groups = cut_lineage(units.groupBy(*same).agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("unit").alias("unit")))
    size = max(16, round((groups.count() / 50) ** 0.5))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            found: list[list[int]] = []
            for unit in batch.column("unit").to_pylist():
                x = np.frombuffer(unit)
                if len(x) not in codes:
                    codes[len(x)] = product_codes(len(x), size)
                found += caps(x[None], codes[len(x)])
            columns = [*(batch.column(c) for c in ("first", "label", "copies", "unit")), pa.array(found, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "copies", "unit", "caps"])

    located = groups.select("first", "label", "copies", "unit").mapInArrow(locate, "vec_id long, label int, copies long, unit binary, caps array<int>")
    located = cut_lineage(located.withColumn("size", F.length("unit")))
    cell = ["label", "size", "cap"]
    members = located.select("vec_id", "label", "size", F.explode("caps").alias("cap"))
    counts = members.groupBy(*cell).count().where("count > 1").withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count")
    members = located.withColumn("cap", F.explode("caps")).join(counts, cell)
    members = members.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    # Each block meets every other one of its cap, and itself.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    members = members.withColumn("other", other).select(
        "*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    found = cut_lineage(members.groupBy(*cell, "low", "high").applyInArrow(lambda t: compare(t, least), "vec_id long, links long, reach long"))
    links = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("reach").alias("b"))).withColumnRenamed("node", "first")
    linked = (
        units.select("vec_id", *same).join(groups.select(*same, "first", "copies"), same)
        .join(links, "first", "left").join(parts, "first", "left")
        .select("vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    return vectors.select("vec_id").join(linked.dropDuplicates(["vec_id"]), "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of every row of ``embeddings``, within its label."""
    return near_vectors(read_table(spark, data_dir, "embeddings"))
