"""Fill training windows with documents that are about the same things.

Documents are put in the order of their most telling words, the commonest of
them first, and cut into shards of bounded size, so that likely neighbours meet
in one. Each shard holds a BM25 inverted index over its documents' tokens. A seed document opens a window, its best
unused neighbours fill it, and the one that overflows is cut and seeds the next
window, so that windows are full but for a shard's last one.
"""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from itertools import groupby, islice
from unicodedata import is_normalized, normalize
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.llm.frames import documents, map_batches, shared_value, word_tokenizer
from geofeed.session import cut_lineage, run_dir, store

#: BM25's saturation of repeated terms and its correction for length.
K1, B = 1.2, 0.75
#: A seed asks for its neighbours by so many of its most telling tokens.
QUERY_TERMS = 24
#: Words that place a document among the others, and how many words are known for it.
TOPIC_WORDS, TOPIC_VOCABULARY = 8, (1 << 16) - 1
#: Words that a task counts before it passes its counts on, and documents for each further part that adds counts up.
PENDING_WORDS, PART_DOCS = 3_000_000, 10_000
#: Shards that a task packs one after the other, since starting a task takes much of the time that packing one does.
TASK_SHARDS = 4
#: Texts that are split into words at once.
TEXTS = 2000
#: A document's place in the order: its most telling words and eight random bytes.
PLACE = f"S{2 * TOPIC_WORDS + 8}"
#: Distinct words whose ids a worker remembers between groups of texts, and characters of such a group.
MEMO_WORDS, GROUP_CHARS = 900_000, 8_000_000
#: New words that are encoded at once.
TOGETHER = 500
#: Punctuation that the vocabulary splits from the letters before it.
MARKS = string.punctuation
#: Whether a byte is an ASCII letter or digit, which no token joins to a mark behind it.
PLAIN = np.array([chr(byte).isalnum() and byte < 128 for byte in range(256)])
#: Special tokens, and separators that only Python splits at: texts that bypass the memo.
UNUSUAL = ("<|", "\x1c", "\x1d", "\x1e", "\x1f")
SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class WordIds:
    """Token ids of whole texts by ``tokenizers``, which sees each distinct word once.

    The vocabulary splits words from punctuation, so a word's ids are those of
    its letters followed by those of the marks behind them.
    """

    def __init__(self, spec: str) -> None:
        from tokenizers import Tokenizer

        self.words: dict[str, bytes] = {"": b""}
        self.whole = Tokenizer.from_str(spec)
        self.whole.no_truncation()
        self.whole.no_padding()
        # The same vocabulary for words that are split and in normal form already.
        plain = json.loads(spec) | {"normalizer": None, "truncation": None, "padding": None}
        plain["pre_tokenizer"]["pretokenizers"][0] = {"type": "WhitespaceSplit"}
        self.plain = Tokenizer.from_str(json.dumps(plain))
        end = plain["model"]["end_of_word_suffix"]
        self.ends = np.zeros(self.whole.get_vocab_size() + 1, bool)
        self.ends[[i for t, i in plain["model"]["vocab"].items() if t.endswith(end)]] = True

    def exact(self, text: str) -> bytes:
        """Ids of a text by the unchanged tokenizer."""
        return np.array(self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def learn(self, new: list[str]) -> None:
        """Add words without white space to the memo, those of ASCII characters in lower case."""
        words, joined = self.words, []
        parts = {w for w in new if w.isalpha() and w.isascii() and len(w) <= 200}
        for word in new:
            if word in parts:
                continue
            letters = word.rstrip(MARKS)
            marks = word[len(letters) :]
            if not letters.isascii() and "Σ" not in letters:
                letters = normalize("NFC", letters).lower()
            if len(word) <= 200 and "Σ" not in letters and (letters.isalpha() or not letters):
                if letters not in words:
                    parts.add(letters)
                if marks not in words:
                    parts.add(marks)
                if marks or letters != word:
                    joined.append((word, letters, marks))
            else:
                words[word] = self.exact(word)
        listed = list(parts)
        for i in range(0, len(listed), TOGETHER):
            some = listed[i : i + TOGETHER]
            ids = np.array(self.plain.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self.ends[ids]) + 4).tolist()
            words.update(zip(some, map(ids.tobytes().__getitem__, map(slice, [0, *ends[:-1]], ends)), strict=True))
        for word, letters, marks in joined:
            words[word] = words[letters] + words[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        return [ids for group in text_groups(texts) for ids in self.encode_group(group)]

    def encode_group(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, put together from those of the group's distinct words."""
        unusual = [any(sign in text for sign in UNUSUAL) for text in texts]
        found = self.encode_words(*distinct_words(["" if u else lower_words(t) for t, u in zip(texts, unusual)]))
        return [self.exact(t) if u else ids for t, u, ids in zip(texts, unusual, found)]

    def encode_split(self, texts: list[str], lower: list[str], split: tuple[pa.StringArray, pa.Array, np.ndarray]) -> list[bytes]:
        """Ids of each text, whose ``distinct_words`` in lower case are ``split`` already."""
        found = self.encode_words(*split)
        other = [i for i, (t, low) in enumerate(zip(texts, lower)) if any(sign in t for sign in UNUSUAL) or not (t.isascii() or composed(t, low))]
        for i, ids in zip(other, self.encode_group([texts[i] for i in other]) if other else []):
            found[i] = ids
        return found

    def encode_words(self, words: pa.StringArray, word: pa.Array, borders: np.ndarray) -> list[bytes]:
        """Ids of each text, given as ``distinct_words`` does."""
        if len(self.words) > MEMO_WORDS:
            # Common words tend to come first.
            self.words = dict(islice(self.words.items(), MEMO_WORDS // 2))
        halves = cut_marks(words).dictionary_encode()
        parts = halves.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.words.get, parts))
        if None in found:
            new = [i for i, ids in enumerate(found) if ids is None]
            self.learn([parts[i] for i in new])
            for i in new:
                found[i] = self.words[parts[i]]
        # The ids of a word's two halves follow each other, as do those of a text's words.
        ends, ids = joined_ids(pa.array(found, pa.large_binary()).take(halves.indices))
        ends, ids = joined_ids(pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends[::2].copy()), ids]).take(word))
        ids, ends = ids.to_pybytes(), ends[borders].tolist()
        return [ids[a:b] for a, b in zip(ends, ends[1:])]


def joined_ids(ids: pa.LargeBinaryArray) -> tuple[np.ndarray, pa.Buffer]:
    """Where each value begins and the last one ends, and the bytes of all."""
    _, ends, data = ids.buffers()
    return np.frombuffer(ends, np.int64, len(ids) + 1), data or pa.py_buffer(b"")


def text_groups(texts: list[str]) -> Iterator[list[str]]:
    """The texts in groups of ``GROUP_CHARS`` characters, about."""
    first, chars = 0, 0
    for i, text in enumerate(texts, 1):
        chars += len(text)
        if chars > GROUP_CHARS or i == len(texts):
            yield texts[first:i]
            first, chars = i, 0


def distinct_words(texts: list[str]) -> tuple[pa.StringArray, pa.Array, np.ndarray]:
    """Distinct words of some texts, which of them each occurrence is, and the occurrences at which texts begin and end."""
    split = pc.utf8_split_whitespace(pa.array(texts, pa.string()))
    words = split.flatten().dictionary_encode()
    return words.dictionary, words.indices, split.offsets.to_numpy()


def cut_marks(words: pa.StringArray) -> pa.StringArray:
    """Two strings for each word: the marks behind its last letter or digit, if that is an ASCII one, are the second."""
    if not len(words):
        return words
    _, borders, data = words.buffers()
    borders = np.frombuffer(borders, np.int32, len(words) + 1)
    cut = borders[:-1] + pc.binary_length(pc.utf8_rtrim(words, MARKS)).to_numpy()
    # The zero stands before the first word.
    last = np.append(np.frombuffer(data or b"", np.uint8), 0)[cut - 1]
    cut = np.where(PLAIN[last], cut, borders[1:])
    halves = np.append(np.column_stack([borders[:-1], cut]), borders[-1]).astype(np.int32)
    return pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(halves), data)


def composed(text: str, lower: str) -> bool:
    """Whether the tokenizer, too, turns a text into ``lower``."""
    return "Σ" not in text and is_normalized("NFC", text) and is_normalized("NFC", lower)


def lower_words(text: str) -> str:
    """The text in lower case, but for words beyond ASCII whose normal form has to be found one by one."""
    lower = text.lower()
    if text.isascii() or composed(text, lower):
        return lower
    return " ".join([w.lower() if w.isascii() else w for w in text.split()])


class Neighbours:
    """BM25 inverted index over the token ids of a shard's documents."""

    def __init__(self, docs: list[np.ndarray]) -> None:
        self.n = len(docs)
        lengths, tokens = np.array([len(d) for d in docs]), np.concatenate(docs)
        sizes, different = lengths.astype(float), int(tokens.max()) + 1
        kind = np.uint32 if self.n * different < 1 << 32 else np.int64
        pairs, tf = np.unique(np.repeat(np.arange(self.n, dtype=kind) * kind(different), lengths) + tokens.astype(kind), return_counts=True)
        owner, term = (pairs // different).astype(np.int64), (pairs % different).astype(tokens.dtype)
        df = np.bincount(term)
        idf = np.log1p((self.n - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * sizes[owner] / sizes.mean()))
        order = np.argsort(term, kind="stable")
        self.owner, self.weight = owner[order], weight[order]
        self.first = np.concatenate([[0], np.cumsum(df)])
        # A document's query: its tokens of the largest weight; its own end mark says nothing.
        starts = np.searchsorted(owner, np.arange(self.n + 1)).tolist()
        self.queries = [
            term[a:b][np.argpartition(-weight[a:b], QUERY_TERMS)[:QUERY_TERMS]] if b - a > QUERY_TERMS else term[a:b]
            for a, b in zip(starts, starts[1:])
        ]

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document of the shard for the query that ``doc`` makes."""
        spans = [slice(self.first[t], self.first[t + 1]) for t in self.queries[doc].tolist()]
        return np.bincount(
            np.concatenate([self.owner[s] for s in spans]), np.concatenate([self.weight[s] for s in spans]), self.n
        )


def fill(sizes: list[int], scores, window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``document, start, length, sequence, offset`` that hold every token once.

    The last sequence is cut into powers of two, which need no padding.
    """
    unused = np.ones(len(sizes))
    left, sequence, offset, following = sum(sizes), 0, 0, 0
    room = window if left >= window else 1 << max(left.bit_length() - 1, 0)
    doc, ranked = -1, None
    for _ in sizes:
        best = int(np.argmax(ranked)) if ranked is not None else 0
        if ranked is None or ranked[best] <= 0:
            while not unused[following]:
                following += 1
            best = following
        doc, start = best, 0
        unused[doc] = 0
        if ranked is not None:
            ranked[doc] = 0
        while start < sizes[doc]:
            length = min(sizes[doc] - start, room - offset)
            yield doc, start, length, sequence, offset
            start, offset, left = start + length, offset + length, left - length
            if offset == room:
                sequence, offset, ranked = sequence + 1, 0, None
                room = window if left >= window else 1 << max(left.bit_length() - 1, 0)
        if ranked is None and left:
            ranked = scores(doc) * unused


def documents_with(texts: list[str | None]) -> pa.Table:
    """Each distinct ``word`` of some texts in lower case, without marks around it, and in how many, ``n``, of them it is."""
    words, word, borders = distinct_words([(text or "").lower() for text in texts])
    bare = pc.utf8_trim(words, MARKS).dictionary_encode()
    bits = len(texts).bit_length()
    kind = np.uint32 if len(words) < 1 << 32 - bits else np.int64
    text = np.repeat(np.arange(len(texts), dtype=kind), np.diff(borders))
    held = (bare.indices.to_numpy().astype(kind) << kind(bits))[word.to_numpy()] | text
    held.sort()
    first = np.append(True, held[1:] != held[:-1])[: len(held)]
    n = np.bincount(held[first] >> kind(bits), minlength=len(bare.dictionary))
    return pa.table({"word": bare.dictionary, "n": n}).filter(pc.field("word") != "")


def add_up(counts: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(counts).group_by("word", use_threads=False).aggregate([("n", "sum")])
    return pa.table({"word": total.column("word"), "n": total.column("n_sum")}).combine_chunks()


def known_words(docs: DataFrame) -> list[tuple[str, int]]:
    """The commonest words, ``TOPIC_VOCABULARY`` at most, with the number of documents that hold each.

    A task joins the words of each part to one string, so that few rows are dealt.
    """
    parts = 32 + docs.count() // PART_DOCS

    def dealt(counts: list[pa.Table]) -> pa.RecordBatch:
        total = add_up(counts)
        words = total.column("word").combine_chunks()
        part = np.fromiter(map(crc32, words.cast(pa.binary()).to_pylist()), np.int64, len(words)) % parts
        order = np.argsort(part, kind="stable")
        borders = np.searchsorted(part[order], np.arange(parts + 1))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(borders, pa.int32()), words.take(pa.array(order))), " ")
        n = total.column("n").to_numpy()[order]
        numbers = pa.array([n[a:b].astype("<i4").tobytes() for a, b in zip(borders, borders[1:])], pa.binary())
        found = pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), joined, numbers], ["part", "words", "counts"])
        return found.filter(pa.array(np.diff(borders) > 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(documents_with(batch.column("text").to_pylist()))
            size += held[-1].num_rows
            if size > PENDING_WORDS:
                yield dealt(held)
                held, size = [], 0
        if size:
            yield dealt(held)

    def add(table: pa.Table) -> pa.Table:
        counts = [
            pa.table({"word": pc.split_pattern(pa.array([words.as_py()]), " ").flatten(), "n": np.frombuffer(n.as_buffer(), "<i4").astype(np.int64)})
            for words, n in zip(table.column("words"), table.column("counts"))
        ]
        # A word that a single document holds leads to no neighbour.
        total = add_up(counts).filter(pc.field("n") > 1)
        if total.num_rows > TOPIC_VOCABULARY:
            total = total.take(pc.select_k_unstable(total, TOPIC_VOCABULARY, [("n", "descending"), ("word", "ascending")]))
        return total

    counted = map_batches(docs.select("text"), count, "part int, words string, counts binary", TEXTS)
    found = cut_lineage(counted.groupBy("part").applyInArrow(add, "word string, n long"))
    # Only words of the magnitudes that fill the list reach the driver.
    magnitude, least, held = F.floor(F.log2("n") * 8), 0, 0
    for level, words in sorted((tuple(r) for r in found.groupBy(magnitude).count().collect()), reverse=True):
        least, held = level, held + words
        if held >= TOPIC_VOCABULARY:
            break
    found = found.where(magnitude >= least).orderBy(F.desc("n"), "word").limit(TOPIC_VOCABULARY)
    return [(r["word"], r["n"]) for r in found.collect()]


def telling_words(split: tuple[pa.StringArray, pa.Array, np.ndarray], known: pa.Array, idf: np.ndarray) -> np.ndarray:
    """For each text the ranks, from 1 and ascending, of its ``TOPIC_WORDS`` most telling words, then zeros."""
    words, word, borders = split
    texts = len(borders) - 1
    ranks = pc.index_in(pc.utf8_trim(words, MARKS), value_set=known).fill_null(-1).to_numpy()[word.to_numpy()]
    text = np.repeat(np.arange(texts), np.diff(borders))
    some = ranks >= 0
    pairs, times = np.unique(text[some].astype(np.uint32) << 16 | ranks[some].astype(np.uint32), return_counts=True)
    text, ranks = (pairs >> 16).astype(np.int64), pairs & 0xFFFF
    score = idf[ranks] * times / (times + K1)
    # Only words that reach a text's last place are put in order.
    borders = np.searchsorted(text, np.arange(texts + 1)).tolist()
    least = [np.partition(score[a:b], -TOPIC_WORDS)[-TOPIC_WORDS] if b - a > TOPIC_WORDS else 0 for a, b in zip(borders, borders[1:])]
    high = score >= np.array(least)[text]
    text, ranks, score = text[high], ranks[high], score[high]
    order = np.lexsort((-score, text))
    text, ranks = text[order], ranks[order]
    turn = np.arange(len(text)) - np.searchsorted(text, text)
    most = turn < TOPIC_WORDS
    found = np.full((texts, TOPIC_WORDS), 1 << 16)
    found[text[most], turn[most]] = ranks[most] + 1
    found.sort(axis=1)
    return np.where(found < 1 << 16, found, 0)


def shard_borders(places: DataFrame, rows: int, shards: int) -> np.ndarray:
    """The ``place`` at which each shard but the first begins, so that their numbers of rows differ by one at most."""
    ordered = cut_lineage(places.orderBy("place").withColumn("run", F.spark_partition_id()))
    before, held = {}, 0
    for run, count in sorted(tuple(r) for r in ordered.groupBy("run").count().collect()):
        before[run], held = held, held + count

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, at = np.arange(1, shards) * rows // shards, None
        for batch in batches:
            if batch.num_rows:
                at = before[batch.column("run")[0].as_py()] if at is None else at
                yield batch.select(["place"]).take(pa.array(first[(first >= at) & (first < at + batch.num_rows)] - at))
                at += batch.num_rows

    return np.array(sorted(bytes(r["place"]) for r in ordered.mapInArrow(pick, "place binary").collect()), PLACE)


def by_topic(docs: DataFrame, rows: int, shards: int, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, ids`` in ``shards`` partitions of equal size, documents with the same telling words together.

    ``ids`` are as wide as ``id_kind`` says. Texts are encoded where they are
    placed, so that they are split into words once for both.
    """
    with open(tokenizer or word_tokenizer(), encoding="utf-8") as file:
        text = file.read()
    spec, kind = shared_value(docs, text), id_kind(text)
    known = shared_value(docs, known_words(docs) if shards > 1 else [])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_memo(spec.value)
        listed = pa.array([word for word, _ in known.value], pa.string())
        idf = np.log1p(rows / np.array([n for _, n in known.value] or [1], float))
        rng = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            ids, places = [], []
            for texts in text_groups([t or "" for t in batch.column("text").to_pylist()]):
                lower = [t.lower() for t in texts]
                split = distinct_words(lower)
                ids += [np.frombuffer(x, "<u4").astype(kind).tobytes() for x in encoder.encode_split(texts, lower, split)]
                # A random end parts the many documents of one topic.
                places += [topic.tobytes() + rng.bytes(8) for topic in telling_words(split, listed, idf).astype(">u2")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(places, pa.binary())], ["doc_id", "ids", "place"])

    placed = map_batches(docs.select("doc_id", "text"), place, "doc_id long, ids binary, place binary", TEXTS)
    if shards == 1:
        return placed.select("doc_id", "ids").repartition(1)
    # Stored, since the places are put in order before the rows are dealt.
    placed = store(placed, run_dir(docs.sparkSession, "packing"), compression="snappy")
    borders = shared_value(docs, shard_borders(placed.select("place"), rows, shards))

    @F.arrow_udf("int")
    def shard(places: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(borders.value, np.array(places.to_pylist(), PLACE), "right"), pa.int32())

    return placed.repartitionById(shards, shard("place")).select("doc_id", "ids")


def id_kind(spec: str) -> str:
    """The narrowest little-endian integers that hold every id of a vocabulary."""
    spec_ = json.loads(spec)
    most = max([*spec_["model"]["vocab"].values(), *(t["id"] for t in spec_["added_tokens"])])
    return "<u2" if most < 1 << 16 else "<u4"


def pack(docs: DataFrame, tokenizer: str, window: int = 2048, end_id: int = 1, shard_docs: int = 1000) -> DataFrame:
    """Cut and join every document's tokens into sequences of at most ``window``.

    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens,
    sequence_id, offset``. ``ids`` are little-endian unsigned 32-bit integers and
    each document ends with ``end_id``; a null or empty text is that id alone.
    Only a shard's last sequences are shorter than ``window``, each a power of
    two. Repeated rows are packed as often as they occur. A shard holds about
    ``shard_docs`` documents, so a task's memory does not grow with the table.
    """
    with open(tokenizer, encoding="utf-8") as file:
        kind = id_kind(file.read())
    rows = docs.count()
    shards = -(-rows // shard_docs) or 1

    def pack_shard(table: pa.Table, shard: int) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        end = np.array([end_id], kind if end_id < 1 << 16 else "<u4")
        arrays = [np.append(np.frombuffer(x, kind), end) for x in table.column("ids").to_pylist()]
        ids = [a.astype("<u4").tobytes() for a in arrays]
        pieces = list(fill([len(a) for a in arrays], Neighbours(arrays).scores, window))
        doc_ids = table.column("doc_id").to_pylist()
        rows = [
            (doc_ids[d], start, n, ids[d][4 * start : 4 * (start + n)], len(arrays[d]), (shard << 32) + seq, offset)
            for d, start, n, seq, offset in pieces
        ]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        return pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task gets its shards one behind the other; a batch may hold rows of two.
        runs = (run for batch in batches for run in shard_runs(batch))
        for shard, held in groupby(runs, lambda run: run.column("shard")[0].as_py()):
            yield from pack_shard(pa.Table.from_batches(held), shard).to_batches()

    dealt = by_topic(docs, rows, shards, tokenizer).withColumn("shard", F.spark_partition_id())
    return dealt.coalesce(-(-shards // TASK_SHARDS)).mapInArrow(pack_shards, SCHEMA)


def shard_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of each shard in a batch, whose shards are not mixed."""
    shard = batch.column("shard").to_numpy()
    borders = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
    return (batch.slice(a, b - a) for a, b in zip(borders, borders[1:]) if b > a)


_memo: dict[int, WordIds] = {}


def worker_memo(spec: str) -> WordIds:
    """The worker's memo for a vocabulary, kept from shard to shard."""
    key = hash(spec)
    if key not in _memo:
        _memo.clear()
        _memo[key] = WordIds(spec)
    return _memo[key]


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every row of ``documents`` in windows of 2,048 tokens, with its ids' CRC-32."""
    pieces = pack(documents(spark, data_dir), word_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
