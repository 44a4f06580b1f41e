"""Packed sequences and shards hold every row once."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geofeed.llm.packing import WordIds, by_topic, id_kind, known_words, pack
from geofeed.llm.sharding import difference, shard_documents


def test_pieces_join_to_the_documents(make_docs, odd_rows, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    pieces = pack(make_docs(odd_rows), tokenizer, window=256, shard_docs=15).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] > 0
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
        texts[p["doc_id"]].append((p["start"], ids))
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at == 256 or at & (at - 1) == 0
    once = {i: t for i, t in odd_rows if i != 4}
    for doc_id, text in once.items():
        whole = [x for _, ids in sorted(texts[doc_id]) for x in ids]
        assert whole == [*library.encode(text or "", add_special_tokens=False).ids, 1]
    assert pack(make_docs([]), tokenizer).count() == 0


def test_words_have_the_ids_of_the_library(tokenizer):
    # Words made up for the test: marks, case and normal forms that the memo must not mix up.
    words = ["a\u037eB", "\u037e", "ΟΔΟΣ", "J\u030cO", "\u01f0", "İstanbul", "a.,", "Word.", "word,", "don't", "12ab", "x" * 250, "e\u0301", "<|", "\x1c"]
    rng = random.Random(7)
    texts = ["", " ", *words, *("".join(rng.choice(words) + rng.choice(["", " ", "\u2003\n"]) for _ in range(9)) for _ in range(500))]
    library = Tokenizer.from_file(tokenizer)
    with open(tokenizer, encoding="utf-8") as file:
        found = WordIds(file.read()).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_word_is_learned_once_whatever_marks_follow_it(tokenizer):
    # Texts made up for the test; marks behind other signs than plain letters and digits may belong to one token with them.
    texts = ["Stone, stone. STONE!", "stone...", "\u2026, \u00e9, \x00; 7)", "", ","]
    library = Tokenizer.from_file(tokenizer)
    with open(tokenizer, encoding="utf-8") as file:
        encoder = WordIds(file.read())
    assert encoder.encode(["", " "]) == [b"", b""]
    encoder.encode(texts[:2])
    assert set(encoder.words) == {"", "stone", ",", ".", "!", "..."}
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [library.encode(t, add_special_tokens=False).ids for t in texts]


def test_a_task_packs_several_shards(make_docs, tokenizer):
    # Invented texts.
    docs = make_docs([(i, f"stone w{i % 97} river") for i in range(400)])
    pieces = pack(docs, tokenizer, window=64, shard_docs=20)
    assert pieces.rdd.getNumPartitions() == 5
    held = defaultdict(set)
    for r in pieces.collect():
        held[r["sequence_id"] >> 32].add(r["doc_id"])
    assert [len(held[shard]) for shard in range(20)] == [20] * 20 and len(held) == 20


def test_neighbours_share_a_window(make_docs, tokenizer):
    topics = ["apples pears cherries orchard", "engines pistons gearbox diesel"]
    docs = make_docs([(i, " ".join([topics[i % 2]] * 15)) for i in range(16)])
    rows = pack(docs, tokenizer, window=512).collect()
    groups = defaultdict(set)
    for r in rows:
        groups[r["sequence_id"]].add(r["doc_id"] % 2)
    assert sum(len(g) == 1 for g in groups.values()) >= len(groups) / 2


def test_neighbours_meet_across_a_table_of_many_shards(make_docs, tokenizer):
    # Invented texts: 20 topics with words of their own, each in 20 documents all over the table.
    rng = random.Random(3)
    common = "the and of with for about".split()
    texts = [" ".join(rng.choice(common) if rng.random() < 0.5 else f"topic{i % 20}word{rng.randrange(9)}" for _ in range(60)) for i in range(400)]
    groups = defaultdict(list)
    for r in pack(make_docs(list(enumerate(texts))), tokenizer, window=1024, shard_docs=20).collect():
        groups[r["sequence_id"]].append(r["doc_id"] % 20)
    same = sum(max(map(g.count, g)) for g in groups.values())
    assert same > 0.6 * sum(map(len, groups.values()))


def test_topic_words_are_counted_in_every_document(make_docs):
    # Invented texts: more than any part of them that could stand for all.
    rows = [(i, f"Stone, stone {'river' if i % 3 else 'cloud'} only{i}" + (" seldom." if i % 20_000 == 7 else "")) for i in range(60_000)]
    assert known_words(make_docs(rows)) == [("stone", 60_000), ("river", 40_000), ("cloud", 20_000), ("seldom", 3)]
    assert known_words(make_docs([])) == []


def test_topics_are_cut_into_shards_of_equal_size(make_docs):
    # Invented texts: one topic fills half of the table.
    docs = make_docs([(i, f"stone w{i % 997}" if i % 2 else "river cloud") for i in range(30_007)])
    held = [r["count"] for r in by_topic(docs, 30_007, 20).groupBy(F.spark_partition_id()).count().collect()]
    assert sorted(held) == [1500] * 13 + [1501] * 7


def test_texts_are_encoded_where_they_are_placed(make_docs, tokenizer):
    # Texts made up for the test: marks, case, normal forms and special tokens beside plain words.
    words = ["Stone,", "river", "don't", "ΟΔΟΣ", "J\u030cO", "É", "<|endoftext|>", "a\x1cb", "12ab"]
    texts = [" ".join(words[i % 9 : i % 9 + 1 + i % 4]) for i in range(90)]
    library = Tokenizer.from_file(tokenizer)
    found = by_topic(make_docs([*enumerate(texts), (90, None)]), 91, 4, tokenizer).collect()
    kind = id_kind(library.to_str())
    assert kind == "<u2" and len(found) == 91
    for r in found:
        assert np.frombuffer(r["ids"], kind).tolist() == library.encode([*texts, ""][r["doc_id"]], add_special_tokens=False).ids


def test_shards_balance_bytes_and_keep_copies_together(make_docs, odd_rows):
    rows = shard_documents(make_docs([r for r in odd_rows if r[0] != 34]), shards=3).collect()
    assert len(rows) == len(odd_rows) - 1
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    for members in shards.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
    sizes = [sum(r["size"] for r in m) for m in shards.values()]
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[3]["shard"] == by_id[35]["shard"] and by_id[30]["shard"] == by_id[31]["shard"]
    assert by_id[30]["size"] == 1 and max(sizes) - min(sizes) < 5000
    assert shard_documents(make_docs([])).count() == 0


def test_differencing_beats_a_known_case():
    places, sums = difference([(0, s) for s in (8, 7, 6, 5, 4)])
    assert sorted(sums) == [14, 16]
    assert sum(s for s, p in zip((8, 7, 6, 5, 4), places[:, 1]) if p == 0) == sums[0]
