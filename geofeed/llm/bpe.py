"""Byte-pair encoding and decoding as streaming transducers.

A merge list lets the end of a text change tokens only within a bounded
distance to its left. ``sufficient_lookahead`` computes that distance from the
merge list, so a long run of letters is encoded through a sliding window:
tokens leave it once nothing still unread can change them. Short words come
from a bounded memo. Decoding feeds each token's bytes to an incremental UTF-8
state machine, which holds back at most one unfinished character.
"""

from __future__ import annotations

import codecs
import json
import unicodedata
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, pre_tokenizers

from geofeed.llm.frames import documents, map_batches, shared_value, word_tokenizer

#: Words kept in a worker's memo, and the longest one that is kept.
MEMO_WORDS, MEMO_CHARS = 400_000, 48
#: Characters of a text that are split into words at once.
BLOCK_CHARS = 1 << 20
#: Bytes of one word that are merged without the sliding window.
WHOLE_WORD = 256
NO_MERGE = 1 << 60
#: White space to Python's str.split() but not to the tokenizer.
SEPARATORS = regex.compile("[\x1c-\x1f]")
#: First character behind the Latin letters, on whose classes all versions of Unicode agree.
BEYOND_LATIN = "\u0250"


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], sizes: dict[int, int]) -> int:
    """Bytes to read past a position before the tokens ending there are final.

    ``merges`` holds (left, right, merged) in order of priority. What follows a
    text can change tokens only through a chain of merges of falling priority,
    each taking in the symbol to its left. The longest chain bounds the reach.
    """
    first_parts: dict[int, list[int]] = {}
    reach: dict[int, int] = {}
    longest = 0
    for left, right, merged in merges:
        spine = first_parts.get(right, [right])
        far = sizes[left] + max(reach.get(s, 0) for s in spine)
        reach[left] = max(far, reach.get(left, 0))
        first_parts.setdefault(merged, [merged, *first_parts.get(left, [left])])
        longest = max(longest, far)
    return longest + 1


class Encoder(dict):
    """Token ids of texts by a byte-level vocabulary whose words carry an end mark.

    As a dict it memoises white-space separated words as little-endian unsigned
    32-bit ids. ``spec`` is the text of a ``tokenizers`` JSON file.
    """

    def __init__(self, spec: str) -> None:
        super().__init__()
        self.known: dict[str, bytes] = {}
        spec_ = json.loads(spec)
        model = spec_["model"]
        self.vocab = model["vocab"]
        end = model["end_of_word_suffix"]
        alphabet = byte_alphabet()
        self.inner = [self.vocab[c] for c in alphabet]
        self.last = [self.vocab[c + end] for c in alphabet]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merges = [(self.vocab[a], self.vocab[b], self.vocab[a + b]) for a, b in pairs]
        self.ranks: dict[int, int] = {}
        for rank, (a, b, merged) in enumerate(merges):
            self.ranks.setdefault(a << 20 | b, rank << 20 | merged)
        self.sizes = {i: len(t.removesuffix(end)) for t, i in self.vocab.items()}
        self.lookahead = sufficient_lookahead(merges, self.sizes)
        pattern = spec_["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern)
        self.other_words = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self.normalizer = Tokenizer.from_str(spec).normalizer
        self.special = {t["content"]: t["id"] for t in spec_["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to ``symbols`` in order of priority, leftmost first."""
        get = self.ranks.get
        ranks = [get(a << 20 | b, NO_MERGE) for a, b in zip(symbols, symbols[1:])]
        while ranks:
            best = min(ranks)
            if best == NO_MERGE:
                break
            i = ranks.index(best)
            symbols[i : i + 2] = [best & 0xFFFFF]
            del ranks[i]
            if i:
                ranks[i - 1] = get(symbols[i - 1] << 20 | symbols[i], NO_MERGE)
            if i < len(ranks):
                ranks[i] = get(symbols[i] << 20 | symbols[i + 1], NO_MERGE)
        return symbols

    def word(self, data: bytes) -> Iterator[list[int]]:
        """Ids of one word's bytes, in pieces that later bytes cannot change."""
        window: list[int] = []
        held = 0
        step = WHOLE_WORD + self.lookahead
        for at in range(0, len(data), step):
            symbols = [self.inner[b] for b in data[at : at + step]]
            if at + step >= len(data):
                symbols[-1] = self.last[data[-1]]
                yield self.merge(self._bytes_of(window) + symbols)
                return
            tokens = self.merge(self._bytes_of(window) + symbols)
            held += len(symbols)
            stable = 0
            while stable < len(tokens) and held - self.sizes[tokens[stable]] >= self.lookahead:
                held -= self.sizes[tokens[stable]]
                stable += 1
            yield tokens[:stable]
            window = tokens[stable:]

    def _bytes_of(self, tokens: list[int]) -> list[int]:
        if not tokens:
            return []
        if not hasattr(self, "_strings"):
            self._strings = {i: t for t, i in self.vocab.items()}
        return [self.vocab[c] for t in tokens for c in self._strings[t]]

    def chunk(self, text: str) -> Iterator[bytes]:
        """Ids of a text without white space, in pieces."""
        for word in self.split(text):
            for ids in self.word(word.encode()):
                yield np.array(ids, "<u4").tobytes()

    def __missing__(self, text: str) -> bytes:
        if len(text) > MEMO_CHARS:
            return b"".join(self.chunk(text))
        if text.isascii():
            text_ = text.lower()
            words = [text_] if text_.isalpha() else self.words.findall(text_)
        else:
            words = self.split(text)
        ids = self[text] = b"".join([self.short(w) for w in words])
        return ids

    def short(self, word: str) -> bytes:
        """Ids of one short normalised word, from a second memo that ignores case and punctuation."""
        ids = self.known.get(word)
        if ids is None:
            data = word.encode()
            symbols = [self.inner[b] for b in data]
            symbols[-1] = self.last[data[-1]]
            symbols = self.merge(symbols)
            ids = self.known[word] = pack(f"<{len(symbols)}I", *symbols)
        return ids

    def split(self, text: str) -> list[str]:
        """Words, numbers and signs of a text without white space, composed and in lower case.

        Beyond Latin letters the ``tokenizers`` library decides, since Python may
        know another version of Unicode.
        """
        if max(text, default="") < BEYOND_LATIN:
            return self.words.findall(unicodedata.normalize("NFC", text).lower())
        return [word for word, _ in self.other_words.pre_tokenize_str(self.normalizer.normalize_str(text))]

    def pieces(self, text: str) -> Iterator[bytes]:
        """Ids of a whole text as little-endian unsigned 32-bit integers, in bounded pieces."""
        for part in self.split_special.split(text) if "<|" in text else [text]:
            if part in self.special:
                yield np.array([self.special[part]], "<u4").tobytes()
                continue
            at = 0
            while at < len(part):
                to = at + BLOCK_CHARS
                while to < len(part) and not part[to].isspace():
                    to += 1
                yield self._block(part[at:to] if at or to < len(part) else part)
                at = to

    def _block(self, text: str) -> bytes:
        if len(self) > MEMO_WORDS:
            self.clear()
        if len(self.known) > MEMO_WORDS:
            self.known.clear()
        words = text.split() if not SEPARATORS.search(text) else regex.split(r"\s+", text)
        return b"".join(map(self.__getitem__, words))


class Decoder:
    """Text of token ids, fed in any pieces.

    With ``readable`` the word-end mark becomes a space and bytes become the
    characters they encode. Otherwise the tokens' own strings are joined by
    spaces, as the vocabulary file prescribes by naming no decoder.
    """

    def __init__(self, spec: str, readable: bool = False) -> None:
        spec_ = json.loads(spec)
        end = spec_["model"]["end_of_word_suffix"]
        byte_of = {c: b for b, c in enumerate(byte_alphabet())}
        tokens = {i: t for t, i in spec_["model"]["vocab"].items()}
        special = {t["id"]: t["content"] for t in spec_["added_tokens"]}
        self.table = []
        for i in range(max([*tokens, *special]) + 1):
            token = special.get(i, tokens.get(i, ""))
            if not readable or i in special:
                self.table.append(token.encode())
            else:
                self.table.append(bytes(byte_of[c] for c in token.removesuffix(end)) + b" " * token.endswith(end))
        self.between = b"" if readable else b" "

    def feed(self, pieces: Iterable[bytes]) -> Iterator[str]:
        """Decode pieces of little-endian unsigned 32-bit ids as they come."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        begun = False
        for piece in pieces:
            if piece:
                data = self.between.join(map(self.table.__getitem__, np.frombuffer(piece, "<u4").tolist()))
                yield state.decode(self.between * begun + data)
                begun = True
        yield state.decode(b"", True)


def transcode(docs: DataFrame, tokenizer: str, readable: bool = False) -> DataFrame:
    """Encode every whole text and decode the ids again: ``doc_id, ids, decoded``.

    ``ids`` are little-endian unsigned 32-bit integers in a binary column. A null
    text counts as empty. ``tokenizer`` is the path of a ``tokenizers`` JSON file;
    ``readable`` is the decoder's. No rows are shuffled, and other columns of
    ``docs`` are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = shared_value(docs, file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(spec.value), Decoder(spec.value, readable)
        for batch in batches:
            ids, decoded = [], []
            for text in batch.column("text").to_pylist():
                pieces = list(encoder.pieces(text or ""))
                ids.append(b"".join(pieces))
                decoded.append("".join(decoder.feed(pieces)))
            columns = [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, ids binary, decoded string")


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and SHA-256 digests of ids and decoded text for every row of ``documents``."""
    return transcode(documents(spark, data_dir), word_tokenizer()).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
