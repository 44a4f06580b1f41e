"""Near-duplicate documents by consistent weighted sampling of TF-IDF shingles.

A document is the set of its five-word shingles, each weighted by how often it
occurs and how rare its words are in the corpus. Improved consistent weighted
sampling draws shingles so that two documents draw the same one with a
probability equal to their weighted Jaccard similarity. Documents whose draws
agree in a whole band share a bucket and are candidates; the similarity of their
full texts decides.

First each document is compared with the one before it that shares most draws,
which joins a group of n copies by n - 1 pairs. Where a bucket still holds
different classes, the shingles of its documents meet in one task. It compares
all of them across classes and returns only links that join two classes, so that
the rows that leave it never exceed the documents that enter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.llm.components import connected_components
from geofeed.llm.frames import documents, map_batches, shared_value, text_key
from geofeed.session import cut_lineage, run_dir, store

SHINGLE = 5
#: A pair of similarity 0.8 meets in a band with a probability of 0.998.
BANDS, ROWS = 12, 4
DRAWS = BANDS * ROWS
#: Cells that count in how many documents a word occurs. Words that share one, about one in V / 4,000,000 of V words, share a weight.
CELLS = 1 << 22
#: Rows of random numbers; a shingle's hash names its row.
TABLE = 1 << 13
#: Documents that are compared at once; larger buckets are cut into blocks, smaller ones put together.
BLOCK = 1000
#: Share of equal draws below which the first pass doesn't read a pair.
LEAST_DRAWS = 0.46
MEMO_WORDS = 500_000


def words(text: str | None) -> list[str]:
    """Words between white space, in lower case."""
    return (text or "").lower().split()


class Words(dict):
    """The hash of each word, without the punctuation around it."""

    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word.strip(string.punctuation))
        return value

    def of(self, text: str | None) -> np.ndarray:
        """The hashes of a text's words in their order."""
        if len(self) > MEMO_WORDS:
            self.clear()
        split = words(text)
        return np.fromiter(map(self.__getitem__, split), np.uint64, len(split))


class Shingles:
    """Hashed shingles of texts with their TF-IDF weights."""

    def __init__(self, idf: np.ndarray) -> None:
        self.idf, self.words = idf, Words()
        self.steps = np.array([pow(0x9E3779B97F4A7C15, i + 1, 1 << 64) for i in range(SHINGLE)], np.uint64)

    def of(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct shingles and weights. A shorter text is one shingle; one without words has none."""
        word = self.words.of(text)
        if not len(word):
            return np.zeros(0, np.uint64), np.zeros(0, np.float32)
        idf = self.idf[word & np.uint64(CELLS - 1)]
        n = min(SHINGLE, len(word))
        last = len(word) - n + 1
        shingle = sum(word[i : i + last] * self.steps[i] for i in range(n))
        shingle ^= shingle >> np.uint64(29)
        weight = sum(idf[i : i + last] for i in range(n))
        distinct, first, times = np.unique(shingle, return_index=True, return_counts=True)
        return distinct, weight[first] * times.astype(np.float32)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity; 1 for two texts without words."""
    _, i, j = np.intersect1d(a[0], b[0], return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum(dtype=float)
    total = a[1].sum(dtype=float) + b[1].sum(dtype=float) - shared
    return float(shared / total) if total else 1.0


def stored_shingles(shingles: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Shingles, by half of their hash, and weights from the bytes they are stored as."""
    return np.frombuffer(shingles, np.uint32), np.frombuffer(weights, np.float32)


class Sampler:
    """Improved consistent weighted sampling with random numbers from a table."""

    def __init__(self) -> None:
        rng = np.random.default_rng(8)
        self.rate = rng.gamma(2, 1, (TABLE, DRAWS)).astype(np.float32)
        self.level = np.log(rng.gamma(2, 1, (TABLE, DRAWS))).astype(np.float32)
        self.shift = rng.random((TABLE, DRAWS), np.float32)

    def draw(self, shingle: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """One 64-bit value for each draw: the shingle and the quantised weight at which it was drawn."""
        best, value = np.full(DRAWS, np.inf, np.float32), np.zeros(DRAWS, np.uint64)
        for i in range(0, len(shingle), 4000):
            some = shingle[i : i + 4000]
            row = (some & np.uint64(TABLE - 1)).astype(np.int64)
            rate, shift = self.rate[row], self.shift[row]
            step = np.log(weight[i : i + 4000]).astype(np.float32)[:, None] / rate
            step += shift
            np.floor(step, out=step)
            score = step + 1
            score -= shift
            score *= rate
            np.subtract(self.level[row], score, out=score)
            at = score.argmin(axis=0)
            low, quantum = score[at, range(DRAWS)], step[at, range(DRAWS)].astype(np.int64).astype(np.uint64)
            better = low < best
            best = np.where(better, low, best)
            value = np.where(better, some[at] ^ quantum * np.uint64(0xD6E8FEB86659FD93), value)
        return value


def rarity(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of the words in each cell.

    Tasks count documents by cell, so what they pass on and what reaches the
    driver is bounded by ``CELLS``, however many words there are.
    """
    total = docs.count()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, known = np.zeros(CELLS, np.int64), Words()
        for batch in batches:
            cells = [np.unique(known.of(text)) & np.uint64(CELLS - 1) for text in batch.column("text").to_pylist()]
            np.add.at(held, np.concatenate(cells).astype(np.int64) if cells else [], 1)
        cell = np.flatnonzero(held)
        for i in range(0, len(cell), 100_000):
            some = cell[i : i + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["cell", "n"])

    counts = map_batches(docs.select("text"), count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = counts.select(F.col("cell").cast("int").alias("cell"), F.log((F.lit(total) + 1) / F.col("n")).cast("float").alias("idf")).toArrow()
    idf = np.full(CELLS, np.log(total + 1), np.float32)
    idf[found.column("cell").to_numpy()] = found.column("idf").to_numpy()
    return idf + np.float32(0.1)


def signatures(docs: DataFrame, frequencies) -> DataFrame:
    """``doc_id, copy_key, bands, draws`` for each row; texts without words have no bands."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, sampler = Shingles(frequencies.value), Sampler()
        mix = np.array([pow(0xBF58476D1CE4E5B9, i + 1, 1 << 64) for i in range(ROWS)], np.uint64)
        for batch in batches:
            bands, draws = [], []
            for text in batch.column("text").to_pylist():
                shingle, weight = shingles.of(text)
                drawn = sampler.draw(shingle, weight) if len(shingle) else None
                bands.append(None if drawn is None else (drawn.reshape(BANDS, ROWS) * mix).sum(axis=1).view(np.int64).tolist())
                draws.append(None if drawn is None else (drawn ^ drawn >> np.uint64(31)).astype(np.uint8).tobytes())
            columns = [batch.column("doc_id"), batch.column("copy_key"), pa.array(bands, pa.list_(pa.int64())), pa.array(draws, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "copy_key", "bands", "draws"])

    return map_batches(docs.select("doc_id", text_key().alias("copy_key"), "text"), sign, "doc_id long, copy_key binary, bands array<long>, draws binary")


def nearest_before(table: pa.Table) -> pa.Table:
    """Pair each document ``b`` of a block with the one before it that shares most draws."""
    table = table.sort_by([("turn", "ascending"), ("doc_id", "ascending")])
    names = table.column("doc_id").to_pylist()
    draws = np.frombuffer(b"".join(table.column("draws").to_pylist()), np.uint8).reshape(-1, DRAWS)
    pairs = []
    for i in range(1, len(names)):
        same = (draws[:i] == draws[i]).sum(axis=1)
        best = int(same.argmax())
        if same[best] >= LEAST_DRAWS * DRAWS:
            pairs.append((names[best], names[i], int(same[best])))
    columns = zip(*pairs) if pairs else ((), (), ())
    return pa.table([pa.array(c, pa.int64()) for c in columns], names=["a", "b", "same"])


def meetings(signed: DataFrame) -> DataFrame:
    """Documents in each bucket that holds several: ``band, key, count, blocks, block, turn, doc_id``."""
    rows = signed.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = rows.groupBy("band", "key").count().where("count > 1")
    shared = shared.withColumn("blocks", F.ceil(F.col("count") / BLOCK).cast("int"))
    # One order for all bands: a document then has the same ones before it in each.
    turn = F.xxhash64("doc_id")
    met = rows.join(shared, ["band", "key"]).withColumn("turn", turn)
    return met.withColumn("block", F.pmod(F.xxhash64("doc_id", "band"), F.col("blocks")).cast("int"))


def compare_apart(table: pa.Table, least: float) -> pa.Table:
    """Links between documents of different classes, as many as it takes to join the classes that they join.

    Documents with ``role`` 0 are compared with those with 1; those with 2 stand on both sides.
    """
    names, part, role = (table.column(c).to_numpy() for c in ("doc_id", "part", "role"))
    shingles, weights = zip(*map(stored_shingles, *(table.column(c).to_pylist() for c in ("shingles", "weights"))))
    total = np.array([w.sum(dtype=float) for w in weights])
    right = np.flatnonzero(role != 0)
    if not len(right):
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
    shingle, weight = (np.concatenate([x[i] for i in right]) for x in (shingles, weights))
    owner = np.repeat(right, [len(shingles[i]) for i in right])
    order = np.argsort(shingle, kind="stable")
    shingle, weight, owner = shingle[order], weight[order], owner[order]
    joined = {int(p): int(p) for p in np.unique(part)}

    def top(p: int) -> int:
        while joined[p] != p:
            joined[p] = p = joined[joined[p]]
        return p

    links = []
    for i in np.flatnonzero(role != 1).tolist():
        start, end = np.searchsorted(shingle, shingles[i]), np.searchsorted(shingle, shingles[i], "right")
        many = end - start
        at = np.arange(many.sum()) + np.repeat(start - (np.cumsum(many) - many), many)
        shared = np.bincount(owner[at], np.minimum(weight[at], np.repeat(weights[i], many)), len(names))
        near = np.flatnonzero((shared >= least * (total + total[i] - shared)) & (part != part[i]) & (shared > 0))
        for j in near.tolist():
            p, q = top(int(part[i])), top(int(part[j]))
            if p != q:
                joined[p] = q
                links.append((names[i], names[j]))
    a, b = zip(*links) if links else ((), ())
    return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def links_apart(met: DataFrame, classes: DataFrame, shingled: DataFrame, least: float) -> DataFrame:
    """``a, b``: links that join classes which share a bucket.

    The buckets with the same largest class make a family, whose documents meet
    with their ``shingled`` form once, however many buckets they share. Small
    families are compared together. In a large one, those outside the largest
    class are compared with all, block by block.
    """
    rows = met.join(classes, "doc_id", "left").select("band", "key", "doc_id", F.coalesce("component", "doc_id").alias("part"))
    sizes = rows.groupBy("band", "key", "part").count()
    mixed = sizes.groupBy("band", "key").agg(
        F.count("*").alias("parts"), F.max_by("part", F.struct("count", -F.col("part"))).alias("family")
    ).where("parts > 1")
    rows = cut_lineage(rows.join(mixed, ["band", "key"]).select("family", "doc_id", "part").distinct())
    counts = rows.groupBy("family").agg(
        F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.ceil(F.count_if(F.col("part") != F.col("family")) / BLOCK).cast("int").alias("sides")
    )
    rows = rows.join(counts, "family")
    piles = rows.where("blocks = 1").count() // BLOCK + 1
    small = rows.where("blocks = 1").select(
        "doc_id", "part", F.lit(2).alias("role"), F.pmod(F.xxhash64("family"), F.lit(piles)).alias("pile"), F.lit(-1).alias("low"), F.lit(-1).alias("high")
    ).distinct()
    large = rows.where("blocks > 1").withColumnRenamed("family", "pile")
    place = lambda column: F.pmod(F.xxhash64("doc_id"), F.col(column)).cast("int")
    every = lambda column: F.explode(F.sequence(F.lit(0), F.col(column) - 1))
    others = large.where("part <> pile").select("doc_id", "part", F.lit(0).alias("role"), "pile", place("sides").alias("low"), every("blocks").alias("high"))
    whole = large.select("doc_id", "part", F.lit(1).alias("role"), "pile", every("sides").alias("low"), place("blocks").alias("high"))
    dealt = small.unionByName(others).unionByName(whole)
    return dealt.join(shingled, "doc_id").groupBy("pile", "low", "high").applyInArrow(lambda t: compare_apart(t, least), "a long, b long")


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id, class_id, kept``: documents in classes of near duplicates.

    Classes join documents whose weighted Jaccard similarity reaches ``least``,
    directly or through others, and bear their smallest ``doc_id``, whose row is
    ``kept``. Equal texts are one class, null and empty ones too; a text
    shorter than five words is like its own words only. One row per distinct
    ``doc_id``; rows without one are left out.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    frequencies = shared_value(docs, rarity(docs))
    signed = cut_lineage(signatures(docs, frequencies))
    first = signed.groupBy("copy_key").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"), F.first("draws").alias("draws"))
    first = cut_lineage(first)
    apart = first.select(F.col("first").alias("doc_id"), "bands", "draws").where("bands is not null").dropDuplicates(["doc_id"])
    met = cut_lineage(meetings(apart))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = Shingles(frequencies.value)
        for batch in batches:
            found = [shingles.of(t) for t in batch.column("text").to_pylist()]
            columns = [pa.array([x[0].astype(np.uint32).tobytes() for x in found], pa.binary()), pa.array([x[1].tobytes() for x in found], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "shingles", "weights"])

    @F.arrow_udf("double")
    def alike(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            rows = zip(*(c.to_pylist() for c in columns))
            yield pa.array([similarity(stored_shingles(*r[:2]), stored_shingles(*r[2:])) for r in rows], pa.float64())

    # The texts of documents without a bucket in common with others are read no further.
    shared = docs.join(met.select("doc_id").distinct(), "doc_id", "left_semi")
    shingled = store(map_batches(shared, split, "doc_id long, shingles binary, weights binary"), run_dir(docs.sparkSession, "near-duplicates"))
    pairs = met.join(apart.select("doc_id", "draws"), "doc_id").groupBy("band", "key", "block").applyInArrow(nearest_before, "a long, b long, same long")
    pairs = cut_lineage(pairs.groupBy("b").agg(F.max_by("a", F.struct("same", "a")).alias("a")))
    side = lambda x: shingled.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"shingles_{x}"), F.col("weights").alias(f"weights_{x}"))
    read = pairs.join(side("a"), "a").join(side("b"), "b")
    links = cut_lineage(read.where(alike("shingles_a", "weights_a", "shingles_b", "weights_b") >= least).select("a", "b"))
    classes = connected_components(links).select(F.col("node").alias("doc_id"), "component")
    links = links.unionByName(cut_lineage(links_apart(met, classes, shingled, least)))
    # A doc_id whose rows hold different texts ties those texts together.
    same = signed.join(first.select("copy_key", "first"), "copy_key").select(F.col("doc_id").alias("b"), F.col("first").alias("a"))
    classes = connected_components(links.unionByName(same.where("a <> b")))
    return docs.select("doc_id").distinct().join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        F.coalesce("component", "doc_id").alias("class_id"),
        (F.coalesce("component", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every row of ``documents``."""
    return near_duplicates(documents(spark, data_dir))
