"""Find sources whose words differ from those of other sources in the same language.

Every source has a smoothed probability for each term of its language, and two
sources differ by the squared differences of these, in exact integers. A
probability depends on the source and the term's count there alone. So each
source keeps, for each count, a bitmap of the terms that occur so often; the
bitmaps of two sources, combined and counted, tell how many terms have each pair
of counts, and one difference serves them all. Terms that a source lacks are the
complement of its other bitmaps.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geofeed.llm.frames import PENDING_WORDS, documents, map_batches
from geofeed.session import run_dir, store

#: The same audit in SQL.
SOURCE_DIVERGENCE_SQL = Path(__file__).with_suffix(".sql").read_text(encoding="utf-8")
#: Probabilities are whole numbers of this fraction.
UNIT = 1_000_000_000
#: Counts that one task holds, about: terms are dealt to slices of such size.
SLICE = 200_000
#: Pairs of bitmap words that are combined at once.
PAIRS = 2_000_000
#: Bytes of a text that are split into terms at once.
STRETCH = 1 << 20
#: Makes letters A to Z small and ends a term at every other ASCII character; all others are parts of terms.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in lists, so that a very long one is never split as a whole."""
    text, at = (text or b"").translate(LETTERS), 0
    while at < len(text):
        end = text.find(b" ", at + STRETCH)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, documents``: how often and in how many documents each source has a term.

    A task passes its counts on whenever it holds ``PENDING_WORDS`` of them.
    """

    def table(seen: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (count, held) in seen.items():
            group = [pa.array([x] * len(count), pa.string()) for x in (lang, source)]
            columns = [*group, pa.array(count.keys(), pa.binary()), pa.array(count.values(), pa.int64()), pa.array(map(held.__getitem__, count), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
                count, held = seen[lang, source]
                different: set[bytes] = set()
                for some in terms(text):
                    count.update(some)
                    different.update(some)
                held.update(different)
            if sum(len(c) for c, _ in seen.values()) > PENDING_WORDS:
                yield from table(seen)
                seen.clear()
        yield from table(seen)

    texts = docs.select("lang", "source", F.col("text").cast("binary").alias("text"))
    found = map_batches(texts, count, "lang string, source string, term binary, count long, documents long")
    counts = found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    return counts.withColumn("term", F.col("term").cast("string"))


def probability(count: str, total: str) -> F.Column:
    """A count's smoothed share of its source's terms in billionths, plus one."""
    return F.expr(f"1 + (cast({count} as decimal(20, 0)) + 2) * {UNIT} div (cast({total} as decimal(20, 0)) + 2 * kept_terms)")


def difference(p, q):
    """Squared difference of two probabilities over their sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


def sort_bitmaps(counts: pa.Table, sources: pa.Table) -> pa.Table:
    """Bitmaps of a slice's terms: one for each source and count, and one for the terms a source lacks.

    Terms that are about as frequent lie in the same 64-bit words, of which only
    those with terms are kept.
    """
    names, zero = sources.column("source"), sources.column("p").to_numpy()
    term = counts.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    kept = int(term.max()) + 1 if len(term) else 0
    frequency = np.zeros(kept, np.int64)
    frequency[term] = counts.column("lang_count").to_numpy()
    place = np.empty(kept, np.int64)
    place[np.argsort(-frequency, kind="stable")] = np.arange(kept)
    at = place[term]
    source = pa.compute.index_in(counts.column("source"), value_set=names.combine_chunks()).to_numpy()
    count, p = counts.column("count").to_numpy(), counts.column("p").to_numpy()
    bit = np.uint64(1) << (at % 64).astype(np.uint64)

    order = np.lexsort((at, count, source))
    key = np.stack([source[order], count[order], at[order] // 64])
    first = np.flatnonzero(np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))) if len(order) else order
    bits = np.bitwise_or.reduceat(bit[order], first) if len(order) else np.zeros(0, np.uint64)
    source, count, word = key[:, first].astype(np.int64)

    held = np.zeros((len(names), -(-kept // 64)), np.uint64)
    np.bitwise_or.at(held, (source, word), bits)
    whole = np.full(held.shape[1], ~np.uint64(0))
    if kept % 64:
        whole[-1] = (np.uint64(1) << np.uint64(kept % 64)) - np.uint64(1)
    lacked = whole & ~held
    lacking, lacked_word = np.nonzero(lacked)
    source, word = np.append(source, lacking), np.append(word, lacked_word)
    count, bits = np.append(count, np.zeros(len(lacking), np.int64)), np.append(bits, lacked[lacking, lacked_word])
    p = np.append(p[order][first], zero[lacking])
    # Every source has a row, even in a slice without terms.
    alone = np.setdiff1d(np.arange(len(names)), source)
    source, count, p = np.append(source, alone), np.append(count, np.zeros(len(alone), np.int64)), np.append(p, zero[alone])

    order = np.lexsort((count, source))
    filled = np.append(np.ones(len(word), np.int64), np.zeros(len(alone), np.int64))[order]
    first = np.flatnonzero(np.append(True, (np.diff(source[order]) != 0) | (np.diff(count[order]) != 0))) if len(order) else order
    starts = np.append(np.cumsum(filled) - filled, filled.sum())[np.append(first, len(order))].astype(np.int32)
    used = order[filled > 0]
    lists = [pa.ListArray.from_arrays(starts, pa.array(x)) for x in (word[used].astype(np.int32), bits[used].view(np.int64))]
    chosen = order[first]
    group = [pa.array([sources.column(c)[0].as_py()] * len(chosen), k) for c, k in (("lang", pa.string()), ("slice", pa.int32()))]
    columns = [*group, names.take(source[chosen]).combine_chunks(), pa.array(count[chosen]), pa.array(p[chosen]), *lists]
    return pa.table(columns, names=["lang", "slice", "source", "count", "p", "words", "bits"])


def compare_bitmaps(table: pa.Table) -> pa.Table:
    """Difference of each two sources over the terms of a slice: ``lang, source, other, value``."""
    names = table.column("source").combine_chunks().dictionary_encode()
    lists = table.column("words").combine_chunks()
    size = lists.value_lengths().to_numpy()
    word, bits = lists.flatten().to_numpy().astype(np.int64), table.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64)
    source, p = np.repeat(names.indices.to_numpy(), size).astype(np.int64), np.repeat(table.column("p").to_numpy(), size)
    n = len(names.dictionary)
    key = word * n + source
    order = np.argsort(key, kind="stable")
    key, word, bits, source, p = (x[order] for x in (key, word, bits, source, p))
    total = np.zeros((n, n), np.int64)
    # Each bitmap word meets the same word of the sources behind its own.
    start, end = np.searchsorted(key, key, "right"), np.searchsorted(key, (word + 1) * n)
    reach = np.cumsum(end - start)
    at = 0
    while at < len(key):
        till = max(at + 1, int(np.searchsorted(reach, (reach[at - 1] if at else 0) + PAIRS, "right")))
        many = (end - start)[at:till]
        a = np.repeat(np.arange(at, till), many)
        b = np.arange(len(a)) + np.repeat(start[at:till] - (np.cumsum(many) - many), many)
        both = np.bitwise_count(bits[a] & bits[b])
        a, b, both = a[both > 0], b[both > 0], both[both > 0].astype(np.int64)
        np.add.at(total, (source[a], source[b]), both * difference(p[a], p[b]))
        at = till
    i, j = np.triu_indices(n, 1)
    lang = pa.array([table.column("lang")[0].as_py()] * len(i), pa.string())
    return pa.table([lang, names.dictionary.take(i), names.dictionary.take(j), pa.array(total[i, j])], names=["lang", "source", "other", "value"])


def count_bitmaps(counts: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang, slice, source, count, p, words, bits``: the terms of each source by count, as sparse bitmaps.

    ``words`` lists the 64-bit words that hold terms and ``bits`` their values.
    A language's terms are dealt to slices by hash.
    """
    slices = F.greatest(F.lit(1), F.ceil(F.col("lang_rows") / SLICE)).cast("int")
    dealt = counts.withColumn("slice", F.pmod(F.xxhash64("term"), slices).cast("int"))
    everywhere = sources.withColumn("slice", F.explode(F.sequence(F.lit(0), slices - 1)))
    return (
        dealt.select("lang", "slice", "source", "term", "count", "lang_count", "p").groupBy("lang", "slice")
        .cogroup(everywhere.select("lang", "slice", "source", F.col("absent_p").alias("p")).groupBy("lang", "slice"))
        .applyInArrow(sort_bitmaps, "lang string, slice int, source string, count long, p long, words array<int>, bits array<long>")
    )


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for each source within each language.

    A term is a run of letters and non-ASCII characters, with only A to Z made
    small; a language keeps those in at least ``least_documents`` of its
    documents. Part ``pair`` ranks all other sources of the language by how much
    their terms differ, part ``term`` the ``top`` terms that a source uses more than the
    language as a whole. Ranks go by falling value, then by item. Null texts,
    languages and sources are empty ones; repeated rows each count; a source
    without terms still has its pairs.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    folder = run_dir(spark, "source-divergence")
    found = store(count_terms(docs), f"{folder}/terms")
    kept = found.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
    kept = kept.where(F.col("documents") >= least_documents).drop("documents")
    counts = store(found.drop("documents").join(kept, ["lang", "term"]), f"{folder}/kept")
    sums = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("rows"))
    sources = docs.select("lang", "source").distinct().join(sums, ["lang", "source"], "left").na.fill(0, ["total", "rows"])
    different = counts.groupBy("lang").agg(F.count_distinct("term").alias("kept_terms"))
    langs = sources.groupBy("lang").agg(F.sum("total").alias("lang_total"), F.sum("rows").alias("lang_rows"))
    langs = langs.join(different, "lang", "left").na.fill(0, ["kept_terms"])
    # A source without kept terms in a language without any has no probabilities to compare.
    absent = F.when(F.col("kept_terms") > 0, probability("0L", "total")).otherwise(F.lit(1))
    sources = store(sources.join(langs, "lang").withColumn("absent_p", absent), f"{folder}/sources")
    counts = counts.join(sources, ["lang", "source"]).withColumn("p", probability("count", "total"))

    bitmaps = store(count_bitmaps(counts, sources), f"{folder}/bitmaps")
    pairs = bitmaps.groupBy("lang", "slice").applyInArrow(compare_bitmaps, "lang string, source string, other string, value long")
    pairs = pairs.groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("source").alias("item"))))
    pairs = pairs.select("lang", both.alias("ends"), "value").select("lang", "ends.source", F.lit("pair").alias("part"), "ends.item", "value")

    telling = counts.withColumn("q", probability("lang_count", "lang_total")).where("p > q")
    telling = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    rank = F.row_number().over(W.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).unionByName(telling.withColumn("rank", rank).where(F.col("rank") <= top))


def audited_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source of ``documents`` differs from the others of its language, and by which terms."""
    return source_divergence(documents(spark, data_dir))
