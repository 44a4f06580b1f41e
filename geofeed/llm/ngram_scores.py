"""Stupid-backoff language-model scores of documents, from counts of the same corpus.

A word's score after another is count(pair) / count(first) where the pair
occurs often enough in the corpus, and 0.4 * count(word) / words otherwise.
Every word and every pair has its own count.

The commonest words have short ids and known counts in every task, and so have
the few pairs that would crowd one task. All other pairs go to buckets by the
pair's hash, and those with an unlisted word to the bucket of that word. A bucket
holds all occurrences of its pairs and unlisted words, so it counts them and sums
logarithms for the documents that have some there; the buckets' sums are then
added up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.llm.frames import common_words, documents, map_batches, shared_value

#: Words with a short id at most; all others go by their 64-bit hash.
LISTED = (1 << 16) - 1
#: Pairs that make up more than this share of all words are counted ahead.
CROWD = 1 / 2000
#: Words of the corpus for each bucket at most, on average.
BUCKET_WORDS = 3_000_000
BACKOFF = 0.4
#: An occurrence of an unlisted word beside another word: 0 for none, a short id or a hash.
BESIDE = np.dtype([("word", "<u8"), ("other", "<u8"), ("doc", "<u2"), ("other_first", "?")])
PACKED = "bucket int, slice long, doc_ids array<long>, pairs binary, docs binary, times binary, beside binary, own binary"


def tokens(text: str | None) -> list[str]:
    """Words in lower case, with full stops, commas, question and exclamation marks apart."""
    text = (text or "").lower()
    for mark in ".,?!":
        text = text.replace(mark, f" {mark} ")
    return text.split()


class WordKeys(dict):
    """Short ids of listed words, from 1 on; any other word's key is its hash, which is never that small."""

    def __missing__(self, word: str) -> int:
        return xxhash.xxh64_intdigest(word) | 1 << 63


def word_pairs(keys: WordKeys, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words, of those before them (0 for a text's first), their texts, and the texts' sizes."""
    split = [tokens(t) for t in texts]
    sizes = np.array([len(s) for s in split], np.int64)
    word = np.fromiter((keys[w] for s in split for w in s), np.uint64, sizes.sum())
    before = np.concatenate([np.zeros(1, np.uint64), word])[:-1]
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 0
    return word, before, np.repeat(np.arange(len(split)), sizes), sizes


def crowded_pairs(docs: DataFrame, top: list[tuple[str, int]], least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (as two short ids) that occur ``least`` times or more, ascending, and their counts."""
    # Both words of such a pair are as common, so few words need a look.
    common = shared_value(docs, [word for word, n in top if n >= least])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = WordKeys((word, i) for i, word in enumerate(common.value, 1))
        n = len(keys) + 1
        seen = np.zeros(n * n, np.int64)
        for batch in batches:
            word, before, _, _ = word_pairs(keys, batch.column("text").to_pylist())
            both = (word < n) & (before < n) & (before > 0)
            seen += np.bincount((before[both] * np.uint64(n) + word[both]).astype(np.int64), minlength=n * n)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at // n << 16 | at % n), pa.array(seen[at])], ["pair", "n"])

    counted = map_batches(docs.select("text"), count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = sorted(tuple(r) for r in counted.where(F.col("n") >= least).collect())
    return np.array([p for p, _ in found], np.int64), np.array([n for _, n in found], np.int64)


def pack_pairs(docs: DataFrame, listed, single: np.ndarray, crowded: tuple[np.ndarray, np.ndarray], buckets: int) -> DataFrame:
    """Explode documents into word pairs, packed by bucket for each slice of documents.

    A bucket gets only the documents with pairs in it. ``own`` holds what needs
    no more counts, and the number of words; it goes to one bucket for a slice.
    """

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = WordKeys((word, i) for i, word in enumerate(listed.value, 1))
        for batch in batches:
            n, names = batch.num_rows, batch.column("doc_id")
            word, before, doc, sizes = word_pairs(keys, batch.column("text").to_pylist())
            rare, rare_before = word > LISTED, before > LISTED
            first = ~rare & (before == 0)
            own = np.zeros(n) + np.bincount(doc[first], single[word[first].astype(np.int64)], n)
            plain = ~rare & ~rare_before & (before > 0)
            pair, owner = (before[plain] << np.uint64(16) | word[plain]).astype(np.int64), doc[plain]
            if len(crowded[0]):
                at = np.minimum(np.searchsorted(crowded[0], pair), len(crowded[0]) - 1)
                known = crowded[0][at] == pair
                own += np.bincount(owner[known], crowded[1][at[known]], n)
                pair, owner = pair[~known], owner[~known]
            held, times = np.unique(owner << 32 | pair, return_counts=True)
            pair, owner = held & 0xFFFFFFFF, held >> 32
            bucket = (pair * 0x9E3779B1 & 0xFFFFFFFF) * buckets >> 32
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            beside = np.zeros(rare.sum() + rare_before.sum(), BESIDE)
            beside["word"] = np.concatenate([word[rare], before[rare_before]])
            beside["other"] = np.concatenate([before[rare], word[rare_before]])
            beside["doc"] = np.concatenate([doc[rare], doc[rare_before]])
            beside["other_first"][: rare.sum()] = True
            place = (beside["word"] % np.uint64(buckets)).astype(np.int64)
            beside = beside[np.argsort(place, kind="stable")]
            beside_cuts = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=buckets))])
            part = xxhash.xxh64_intdigest(repr(names[0].as_py())) >> 1
            rows = [(part % buckets, part, names.to_pylist(), b"", b"", b"", b"", np.stack([own, sizes]).tobytes())]
            for b in range(buckets):
                some, near = order[cuts[b] : cuts[b + 1]], beside[beside_cuts[b] : beside_cuts[b + 1]].copy()
                if len(some) or len(near):
                    here = np.zeros(n, bool)
                    here[owner[some]] = here[near["doc"]] = True
                    turn = np.cumsum(here) - 1
                    near["doc"] = turn[near["doc"]]
                    rows.append((b, part, names.filter(pa.array(here)).to_pylist(), pair[some].astype("<u4").tobytes(),
                                 turn[owner[some]].astype("<u2").tobytes(), times[some].astype("<u4").tobytes(), near.tobytes(), b""))
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], [c.split()[0] for c in PACKED.split(", ")])

    return map_batches(docs.select("doc_id", "text"), explode, PACKED)


def beside_scores(beside: np.ndarray, counts: np.ndarray, total: int, least_count: int) -> np.ndarray:
    """What each occurrence of an unlisted word adds to its document's score.

    A pair of two unlisted words comes twice, once for each. If it is known, its
    first word's entry scores it, and otherwise its second word's.
    """
    _, word = np.unique(beside["word"], return_inverse=True)
    others, other = np.unique(beside["other"], return_inverse=True)
    second = beside["other_first"]
    count = np.bincount(word, second)[word]
    _, which, times = np.unique((word * len(others) + other) * 2 + second, return_inverse=True, return_counts=True)
    seen = times[which]
    known = (seen >= least_count) & (beside["other"] > 0)
    listed = beside["other"] <= LISTED
    other_count = counts[np.where(listed, beside["other"], 0).astype(np.int64)]
    before, after = np.where(second, other_count, count), np.where(second, count, other_count)
    scored = listed | (known != second)
    return np.where(scored, np.log(np.where(known, seen / np.maximum(before, 1), BACKOFF * np.maximum(after, 1) / total)), 0.0)


def backoff_scores(docs: DataFrame, least_count: int = 2) -> DataFrame:
    """``doc_id, n_words, log_score, mean_log_score``: one row per distinct ``doc_id``.

    Pairs are known from ``least_count`` occurrences in ``docs`` on. Rows that
    share a ``doc_id`` (null ones as well) count as one document. Null and empty
    texts have no words, a score of 0 and no mean.
    """
    spark = docs.sparkSession
    top, total = common_words(docs, tokens, LISTED)
    counts = np.array([1, *(n for _, n in top)], np.int64)
    single = np.log(BACKOFF * counts / max(total, 1))
    pairs, times = crowded_pairs(docs, top, max(least_count, total * CROWD))
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_WORDS))
    crowded = pairs, np.log(times / counts[pairs >> 16])
    packed = pack_pairs(docs, shared_value(docs, [word for word, _ in top]), single, crowded, buckets)

    def score(table: pa.Table) -> pa.Table:
        column = lambda name: table.column(name).to_pylist()
        ids = table.column("doc_ids").combine_chunks()
        at = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
        pair = np.frombuffer(b"".join(column("pairs")), "<u4").astype(np.int64)
        times = np.frombuffer(b"".join(column("times")), "<u4")
        doc = np.concatenate([np.frombuffer(d, "<u2") + a for d, a in zip(column("docs"), at)]).astype(np.int64)
        _, which = np.unique(pair, return_inverse=True)
        seen = np.bincount(which, times)[which] if len(pair) else np.zeros(0)
        each = np.where(seen >= least_count, np.log(np.maximum(seen, 1) / counts[pair >> 16]), single[pair & 0xFFFF])
        sums, words = np.zeros(at[-1]) + np.bincount(doc, times * each, at[-1]), np.zeros(at[-1])
        near = [np.frombuffer(b, BESIDE) for b in column("beside")]
        if sum(map(len, near)):
            doc = np.concatenate([b["doc"] + a for b, a in zip(near, at)]).astype(np.int64)
            sums += np.bincount(doc, beside_scores(np.concatenate(near), counts, total, least_count), at[-1])
        for own, a, b in zip(column("own"), at, at[1:]):
            if own:
                own_sums, words[a:b] = np.frombuffer(own).reshape(2, -1)
                sums[a:b] += own_sums
        lists = [pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(x)) for x in (sums, words)]
        return pa.table([table.column("slice"), ids, *lists], names=["slice", "doc_ids", "scores", "words"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = [batch.column(c).flatten() for c in ("doc_ids", "scores", "words")]
            sums = pa.table(flat, names=["doc_id", "score", "words"]).group_by("doc_id").aggregate([("score", "sum"), ("words", "sum")])
            yield from sums.select(["doc_id", "score_sum", "words_sum"]).rename_columns(["doc_id", "score", "words"]).to_batches()

    parts = packed.groupBy("bucket").applyInArrow(score, "slice long, doc_ids array<long>, scores array<double>, words array<double>")
    # The parts of a slice meet, so that a document's parts are added before the last shuffle.
    parts = parts.repartition(buckets, "slice")
    sums = parts.mapInArrow(add, "doc_id long, score double, words double").groupBy("doc_id").agg(
        F.sum("words").cast("long").alias("n_words"), F.sum("score").alias("log_score")
    )
    return sums.withColumn("mean_log_score", F.when(F.col("n_words") > 0, F.col("log_score") / F.col("n_words")))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every row of ``documents``."""
    return backoff_scores(documents(spark, data_dir))
