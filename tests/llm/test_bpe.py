"""The streaming encoder gives the ids of the tokenizers library, and decoding gives the text back."""

from __future__ import annotations

import random
import unicodedata

import numpy as np
import pytest
from tokenizers import Tokenizer

from geofeed.llm.bpe import Decoder, Encoder, transcode


@pytest.fixture(scope="module")
def spec(tokenizer):
    return open(tokenizer, encoding="utf-8").read()


def ids_of(encoder, text):
    return np.frombuffer(b"".join(encoder.pieces(text)), "<u4").tolist()


def test_same_ids_as_the_library(spec, tokenizer):
    library, encoder, rng = Tokenizer.from_file(tokenizer), Encoder(spec), random.Random(1)
    alphabets = ["abcdefghij", "theinanre", "éèßñ'sΣς٣²½ -_.<|>\x1c\x85中👍", " \n\t!?$%#Ab9"]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.choice([1, 9, 90]))) for _ in range(400)]
    for text in [*texts, "", "a <|endoftext|> b<|startoftext|>", "don't 'SA'LL ΑΣ. İx"]:
        assert ids_of(encoder, text) == library.encode(text, add_special_tokens=False).ids, text


def test_every_character_is_split_as_the_library_does(spec, tokenizer):
    # Made-up words: each character between letters, and each mark behind another one.
    library, encoder = Tokenizer.from_file(tokenizer), Encoder(spec)
    plane = [chr(c) for c in range(0x21, 0x10000) if not 0xD800 <= c < 0xE000]
    words = [f"a{c}b" for c in plane] + [f"a\u0301{c}\u0316b" for c in plane if unicodedata.combining(c) or unicodedata.category(c) == "Cn"]
    for i in range(0, len(words), 500):
        text = " ".join(words[i : i + 500])
        assert ids_of(encoder, text) == library.encode(text, add_special_tokens=False).ids, hex(i)


def test_long_words_pass_through_the_window(spec, tokenizer):
    library, encoder, rng = Tokenizer.from_file(tokenizer), Encoder(spec), random.Random(2)
    for alphabet in ("ab", "theinanre", "abcdefghijklmnopqrstuvwxyz"):
        text = "".join(rng.choice(alphabet) for _ in range(5000))
        assert len(list(encoder.chunk(text))) > 3
        assert ids_of(encoder, text) == library.encode(text, add_special_tokens=False).ids


def test_decoder_holds_back_unfinished_characters(spec):
    encoder, text = Encoder(spec), "naïve 中文 👍 done"
    ids = b"".join(encoder.pieces(text))
    pieces = [ids[i : i + 4] for i in range(0, len(ids), 4)]
    assert "".join(Decoder(spec, readable=True).feed(pieces)).split() == text.split()


def test_odd_rows(make_docs, odd_rows, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = transcode(make_docs(odd_rows), tokenizer).collect()
    assert len(rows) == len(odd_rows)
    texts = {i: t or "" for i, t in odd_rows}
    for row in rows:
        ids = library.encode(texts[row["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert transcode(make_docs([]), tokenizer).count() == 0
