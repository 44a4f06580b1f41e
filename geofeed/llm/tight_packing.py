"""Pack documents into as few training sequences as possible, and prove how few that is.

Only documents longer than a sequence are cut. The pieces are dealt to
partitions of bounded size, and each packs its own by best fit, the longest
first. Dual-feasible functions turn the pieces' lengths into a number of
sequences that no packing can go below. A partition that reaches its number is
certified and gives away only its emptiest sequence; one that does not gives
away all that are not full. What was given away is dealt and packed
again, until the whole table reaches its own bound or nothing is gained.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.llm.frames import documents, map_batches, shared_value, word_tokenizer
from geofeed.llm.packing import worker_memo
from geofeed.session import cut_lineage, run_dir, store

#: Pieces that a partition packs, about.
PARTITION = 10_000
#: Exchanges between partitions, at most.
EXCHANGES = 8
#: Functions of the second kind that a bound tries.
STEPS = 64


def fewest_sequences(lengths: np.ndarray, counts: np.ndarray, window: int) -> int:
    """A number of sequences that no packing of ``counts`` pieces of each of the ``lengths`` can go below.

    It is the largest bound that dual-feasible functions give. Those of the first
    kind take pieces longer than ``window - e`` as whole sequences and leave out
    those shorter than ``e``; those of the second kind round each length down to a
    multiple of ``1 / k`` of a sequence.
    """
    if not len(lengths):
        return 0
    order = np.argsort(lengths)
    lengths, counts = lengths[order].astype(np.int64), counts[order].astype(np.int64)
    pieces, tokens = np.append(0, np.cumsum(counts)), np.append(0, np.cumsum(lengths * counts))
    cut = np.append(0, lengths[lengths <= window // 2])
    low, high = np.searchsorted(lengths, cut), np.searchsorted(lengths, window - cut, "right")
    first = (pieces[-1] - pieces[high]) * window + tokens[high] - tokens[low]
    best = -(-int(first.max()) // window)
    for k in range(1, STEPS):
        even = (k + 1) * lengths % window == 0
        rounded = (counts * np.where(even, k * lengths, (k + 1) * lengths // window * window)).sum()
        best = max(best, -(-int(rounded) // (k * window)))
    return best


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Sequence and offset of each piece, and the tokens in each sequence, by best fit decreasing."""
    sequence, offset, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    # Open sequences by the room they have; bit r of ``rooms`` is set where some have room r.
    open_with: dict[int, list[int]] = defaultdict(list)
    rooms = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = open_with[room].pop()
            if not open_with[room]:
                rooms ^= 1 << room
        else:
            room, at = window, len(used)
            used.append(0)
        sequence[piece], offset[piece] = at, used[at]
        used[at] += length
        if room > length:
            open_with[room - length].append(at)
            rooms |= 1 << room - length
    return sequence, offset, used


def pack_partition(table: pa.Table, window: int, alone: bool) -> pa.Table:
    """Pack one partition; ``given`` marks the pieces of the sequences that it gives away."""
    table = table.sort_by("piece_id")
    lengths = table.column("length").to_numpy()
    sequence, offset, used = best_fit(lengths, window)
    filled = np.array(used)
    if alone:
        given = np.zeros(len(used), bool)
    elif len(used) > fewest_sequences(*np.unique(lengths, return_counts=True), window):
        given = filled < window
    else:
        given = (np.arange(len(used)) == filled.argmin()) & (filled < window)
    part = table.column("part").to_numpy().astype(np.int64)
    columns = [table.column("piece_id"), table.column("length"), pa.array((part << 32) + sequence), pa.array(offset), pa.array(given[sequence])]
    return pa.table(columns, names=["piece_id", "length", "sequence_id", "offset", "given"])


def packed_parts(dealt: DataFrame, window: int, alone: bool) -> DataFrame:
    """Each ``part`` of the pieces packed on its own."""
    schema = "piece_id long, length long, sequence_id long, offset long, given boolean"
    return dealt.groupBy("part").applyInArrow(lambda table: pack_partition(table, window, alone), schema)


def place_pieces(pieces: DataFrame, window: int, partition: int = PARTITION) -> DataFrame:
    """``piece_id, sequence_id, offset`` of each row of ``pieces(piece_id, length)``, in as few sequences as can be found.

    Lengths lie between 1 and ``window`` and ids are distinct.
    """
    waiting = pieces.select("piece_id", F.col("length").cast("long").alias("length"))
    lengths = waiting.groupBy("length").count().collect()  # ``window`` rows at most
    bound = fewest_sequences(*np.array([tuple(r) for r in lengths], np.int64).reshape(-1, 2).T, window)
    rows, settled, done, given, held = sum(r["count"] for r in lengths), [], 0, None, 0
    for exchange in range(EXCHANGES + 1):
        parts = -(-rows // partition) or 1
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64("piece_id", F.lit(exchange)), F.lit(parts)) + exchange * (1 << 24))
        packed = cut_lineage(packed_parts(dealt, window, alone=parts == 1))
        # Every sequence has one piece at its start.
        start = F.col("offset") == 0
        found = packed.agg(F.count_if(start).alias("all"), F.count_if(start & F.col("given")).alias("given"), F.count_if("given").alias("rows")).first()
        if given is not None and found["all"] >= held:
            break
        settled.append(packed.where(~F.col("given")))
        given, held, rows = packed.where("given"), found["given"], found["rows"]
        done += found["all"] - held
        if not rows or done + held <= bound:
            break
        waiting = given.select("piece_id", "length")
    return reduce(DataFrame.unionByName, [*settled, given]).select("piece_id", "sequence_id", "offset")


def cut_documents(docs: DataFrame, tokenizer: str, window: int, end_id: int = 1) -> DataFrame:
    """``piece_id, doc_id, piece, start, length, ids``: each document's tokens in pieces of at most ``window``.

    ``ids`` are little-endian unsigned 32-bit integers. The pieces are written to
    the shared folder, so that they are encoded once.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = shared_value(docs, file.read())
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = worker_memo(spec.value)
        for batch in batches:
            encoded = words.encode([t or "" for t in batch.column("text").to_pylist()])
            rows = [
                (doc_id, start // window, start, min(window, len(ids) // 4 - start), ids[4 * start : 4 * (start + window)])
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), (x + end for x in encoded))
                for start in range(0, len(ids) // 4, window)
            ]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "piece", "start", "length", "ids"])

    pieces = map_batches(docs.select("doc_id", "text"), cut, "doc_id long, piece int, start long, length long, ids binary", rows=1000)
    return store(pieces.withColumn("piece_id", F.monotonically_increasing_id()), run_dir(docs.sparkSession, "tight-packing"))


def pack_tightly(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 1) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset``: all documents in as few sequences as can be found.

    Each document's tokens end with ``end_id``; a null or empty text is that id
    alone. Documents longer than ``window`` are cut into pieces of that length
    and a rest. Repeated rows, and rows without an id, are packed as often as
    they occur. A sequence is filled from offset 0 without gaps.
    """
    pieces = cut_documents(docs, tokenizer, window, end_id)
    return pieces.join(place_pieces(pieces, window), "piece_id").drop("piece_id")


def tightly_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every row of ``documents`` in sequences of 4,096 tokens, with its ids' CRC-32."""
    pieces = cut_documents(documents(spark, data_dir), word_tokenizer(), 4096)
    # Only the digests travel to the pieces' places.
    digests = pieces.select("piece_id", "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return digests.join(place_pieces(pieces, 4096), "piece_id").drop("piece_id")
