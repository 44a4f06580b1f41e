"""Packing into the fewest sequences: whole texts, true bounds, exchanges that gain."""

from __future__ import annotations

import random
from collections import defaultdict
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from geofeed.llm.tight_packing import best_fit, fewest_sequences, pack_tightly, place_pieces


def test_pieces_join_to_the_documents(make_docs, odd_rows, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    rows = pack_tightly(make_docs(odd_rows), tokenizer, window=512).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["start"] == 512 * r["piece"]
        texts[r["doc_id"]].append((r["start"], ids))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text in {i: t for i, t in odd_rows if i != 4}.items():
        pieces = [ids for _, ids in sorted(texts[doc_id])]
        assert sum(pieces, []) == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(len(p) == 512 for p in pieces[:-1])
    assert len(texts[4]) == 2
    for spans in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(spans)])]
        assert [at for at, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 512
    assert pack_tightly(make_docs([]), tokenizer).count() == 0


def fewest_by_trying(lengths, window):
    @cache
    def most(left, room):
        if not left:
            return 0
        options = [1 + most(left[:i] + left[i + 1 :], window - n) for i, n in enumerate(left) if n > room]
        return min(options + [most(left[:i] + left[i + 1 :], room - n) for i, n in enumerate(left) if n <= room])

    return most(tuple(sorted(lengths)), 0)


def test_bounds_lie_between_the_token_count_and_the_best_packing():
    rng = random.Random(2)
    for _ in range(60):
        lengths = np.array([rng.randint(1, 20) for _ in range(rng.randint(1, 7))])
        bound = fewest_sequences(*np.unique(lengths, return_counts=True), 20)
        best = fewest_by_trying(lengths.tolist(), 20)
        assert -(-lengths.sum() // 20) <= bound <= best <= len(best_fit(lengths, 20)[2])
    # Seven pieces just over half a sequence need one each, though their tokens would fit in four.
    assert fewest_sequences(np.array([11]), np.array([7]), 20) == 7


def test_partitions_exchange_until_the_bound_is_reached(spark):
    rng = random.Random(4)
    lengths = [min(100, int(rng.expovariate(1 / 25)) + 1) for _ in range(4000)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece_id long, length long")
    rows = place_pieces(pieces, 100, partition=200).collect()
    assert sorted(r["piece_id"] for r in rows) == list(range(4000))
    used = defaultdict(int)
    for r in rows:
        used[r["sequence_id"]] += lengths[r["piece_id"]]
    assert max(used.values()) <= 100
    assert len(used) == fewest_sequences(*np.unique(lengths, return_counts=True), 100)
