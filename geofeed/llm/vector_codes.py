"""Compress vectors to short codes against small codebooks, in exact integers.

A vector's components become integers and the vector is cut into equal parts.
Each part position has a codebook of a few entries, found by rounds of k-means,
and a part's code is the index of its nearest entry.

Vectors are stored in blocks that hold, for each dimension, a dictionary of the
different integers there and every vector's index in it. To compare a block with
a codebook, the squared differences of each dictionary value to all entries are
tabulated; a part's distances are then gathered from these tables by index and
added up. Only sums for each entry leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geofeed.llm.frames import map_batches
from geofeed.session import read_table, run_dir, store

#: Vectors that share a block's dictionaries; indexes into them fit 16 bits.
BLOCK = 4096
#: Shares of a label's rows that take its sum from different rows, so that no label's rows meet in one task.
SALTS = 32
#: For each length of vectors, the entries of all parts side by side.
Codebooks = dict[int, np.ndarray]


def whole_numbers(vectors: list[list[float]], scale: int) -> np.ndarray:
    """``floor(scale * x)`` of each component, held to a range in which no distance can exceed 64 bits."""
    x = np.array(vectors, float).reshape(len(vectors), -1)
    most = isqrt((1 << 62) // max(x.shape[1], 1)) // 2
    return np.clip(np.floor(x * scale), -most, most).astype(np.int64)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, embedding`` of the vectors that are not null and hold only finite numbers."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select("vec_id", "label", "embedding").where(F.col("embedding").isNotNull() & finite)


def dictionary_blocks(vectors: DataFrame, scale: int) -> DataFrame:
    """Blocks of vectors of one length: ids, labels, and each dimension's dictionary and indexes."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = defaultdict(list)
            for row in zip(*(batch.column(c).to_pylist() for c in ("vec_id", "label", "embedding"))):
                rows[len(row[2])].append(row)
            for length, some in rows.items():
                ids, labels, embeddings = zip(*some)
                found = [np.unique(column, return_inverse=True) for column in whole_numbers(embeddings, scale).T]
                block = {
                    "length": [length], "vec_id": [ids], "label": [labels], "sizes": [[len(v) for v, _ in found]],
                    "numbers": [b"".join(v.tobytes() for v, _ in found)],
                    "indexes": [b"".join(i.astype(np.uint16).tobytes() for _, i in found)],
                }
                yield pa.RecordBatch.from_pydict(block, schema)

    long, numbers = pa.int64(), pa.binary()
    schema = pa.schema([
        ("length", pa.int32()), ("vec_id", pa.list_(long)), ("label", pa.list_(long)), ("sizes", pa.list_(pa.int32())),
        ("numbers", numbers), ("indexes", numbers),
    ])
    columns = "length int, vec_id array<long>, label array<long>, sizes array<int>, numbers binary, indexes binary"
    return map_batches(vectors.withColumn("label", F.col("label").cast("long")), encode, columns, BLOCK)


class Block:
    """One stored block of vectors."""

    def __init__(self, row: dict, parts: int) -> None:
        self.length, self.vec_id, self.label = row["length"], row["vec_id"], row["label"]
        numbers = np.frombuffer(row["numbers"], np.int64)
        self.numbers = np.split(numbers, np.cumsum(row["sizes"])[:-1]) if row["sizes"] else []
        self.indexes = np.frombuffer(row["indexes"], np.uint16).reshape(self.length, len(self.vec_id))
        self.parts = np.array_split(np.arange(self.length), parts)

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part and vector, the first of the nearest entries and the squared distance to it."""
        entry, error = (np.zeros((len(self.parts), len(self.vec_id)), np.int64) for _ in range(2))
        for part, dimensions in enumerate(self.parts):
            distance = np.zeros((len(self.vec_id), len(book)), np.int64)
            for d in dimensions:
                squares = (self.numbers[d][:, None] - book[:, d]) ** 2
                distance += squares[self.indexes[d]]
            entry[part] = distance.argmin(axis=1)
            error[part] = distance.min(axis=1)
        return entry, error

    def sums(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many parts each entry is nearest to, and their sums, for each entry and dimension."""
        entry, _ = self.nearest(book)
        count, total = np.zeros_like(book), np.zeros_like(book)
        for part, dimensions in enumerate(self.parts):
            for d in dimensions:
                size = len(self.numbers[d])
                times = np.bincount(entry[part] * size + self.indexes[d], minlength=len(book) * size).reshape(-1, size)
                count[:, d], total[:, d] = times.sum(axis=1), times @ self.numbers[d]
        return count, total


def first_codebooks(vectors: DataFrame, entries: int, scale: int) -> Codebooks:
    """The vectors of the smallest ids, for each length."""
    rank = F.row_number().over(W.partitionBy("length").orderBy(F.col("vec_id").asc_nulls_last(), "embedding"))
    first = vectors.select(F.size("embedding").alias("length"), "vec_id", "embedding").withColumn("rank", rank)
    found = defaultdict(list)
    for row in sorted(first.where(F.col("rank") <= entries).collect(), key=lambda r: r["rank"]):
        found[row["length"]].append(row["embedding"])
    return {length: whole_numbers(rows, scale) for length, rows in found.items()}


def moved_codebooks(blocks: DataFrame, books: Codebooks, parts: int) -> Codebooks:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it; an entry without any stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                found = Block(row, parts).sums(books[row["length"]])
                held = sums.setdefault(row["length"], [np.zeros_like(x) for x in found])
                for a, b in zip(held, found):
                    a += b
        for length, (count, total) in sums.items():
            entry, dimension = np.nonzero(count)
            columns = [np.full(len(entry), length), entry, dimension, count[entry, dimension], total[entry, dimension]]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["length", "entry", "dimension", "count", "total"])

    sums = blocks.mapInArrow(add, "length long, entry long, dimension long, count long, total long")
    moved = {length: book.copy() for length, book in books.items()}
    # As many rows as the codebooks have numbers.
    for row in sums.groupBy("length", "entry", "dimension").agg(F.sum("count").alias("count"), F.sum("total").alias("total")).collect():
        moved[row["length"]][row["entry"], row["dimension"]] = row["total"] // row["count"]
    return moved


def codebook_text(book: np.ndarray, parts: int) -> str:
    """All numbers of a codebook by part, entry and place in the part, joined by commas."""
    return ",".join(str(x) for part in np.array_split(book, parts, axis=1) for x in part.ravel().tolist())


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, Codebooks]:
    """Codes of ``vectors(vec_id, label, embedding)``, and the codebooks by vector length.

    The codes have a row ``vec_id, label, code, error, codebooks_sha256`` for
    each vector: ``code`` writes each part's entry as two hexadecimal digits and
    ``error`` adds up the squared distances. Vectors that are null or hold a null
    or non-finite number are left out. Repeated rows each count. Vectors of
    another length have codebooks of their own; fewer vectors than ``entries``
    make smaller codebooks. Integers too large for exact 64-bit distances are held
    at the largest ones possible (2 ** 27 for 64 dimensions).
    """
    chosen = usable(vectors)
    books = first_codebooks(chosen, entries, scale)
    blocks = store(dictionary_blocks(chosen, scale), run_dir(vectors.sparkSession, "vector-codes"))
    for _ in range(rounds):
        books = moved_codebooks(blocks, books, parts)
    digests = {length: hashlib.sha256(codebook_text(book, parts).encode()).hexdigest() for length, book in books.items()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row, parts)
                entry, error = block.nearest(books[block.length])
                codes = [x.tobytes().hex() for x in entry.T.astype(np.uint8)]
                columns = [block.vec_id, block.label, codes, error.sum(axis=0), [digests[block.length]] * len(codes)]
                kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], ["vec_id", "label", "code", "error", "codebooks_sha256"]
                )

    return blocks.mapInArrow(encode, "vec_id long, label long, code string, error long, codebooks_sha256 string"), books


def with_label_error(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the sum of ``error`` over the rows of equal label; those without one count together.

    It is null where the sum exceeds 64 bits.
    """
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    sums = codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")).withColumn("salt", salts)
    rows = codes.withColumn("turn", F.pmod(F.xxhash64("vec_id", "code"), F.lit(SALTS)).cast("int"))
    return rows.join(sums, F.col("label").eqNullSafe(F.col("of")) & (F.col("turn") == F.col("salt")), "left").drop("of", "turn", "salt")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all rows of ``embeddings`` in 8 parts with 16 entries each, and their errors."""
    codes, _ = compress_vectors(read_table(spark, data_dir, "embeddings"))
    return with_label_error(codes).select("vec_id", "code", "error", "label_error", "codebooks_sha256")
