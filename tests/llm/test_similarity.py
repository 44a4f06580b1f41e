"""Fingerprints, near-duplicate documents and vectors against plain comparisons."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
from collections import Counter

import numpy as np

from geofeed.llm.cap_filters import caps, near_vectors, product_codes
from geofeed.llm.components import connected_components
from geofeed.llm.fingerprints import edited_text, likeness, with_next, with_spots
from geofeed.llm.minhash import Shingles, near_duplicates, rarity, similarity


def test_next_row_and_fingerprints(make_docs, odd_rows):
    rows = [r for r in odd_rows if r[0] != 4]
    docs = with_next(with_spots(make_docs(rows).na.fill({"text": ""}), "text", "spots"), "doc_id", ["text", "spots"], 4)
    found = docs.select("*", edited_text("text", "next_text").alias("edited"), likeness("spots", "next_spots").alias("near")).collect()
    order = sorted(rows, key=lambda r: math.inf if r[0] is None else -r[0])
    following = {a[0]: (a[1] or "", b[1] or "") for a, b in zip(order, [*order[1:], order[0]])}
    assert len(found) == len(rows)
    for row in found:
        text, after = following[row["doc_id"]]
        half = len(text) // 2
        assert row["edited"] == text[: len(text) - half] + after[:half]
        assert 0 <= row["near"] <= 1 and bool(row["spots"]) == bool(text.strip())
    spots = {r["doc_id"]: r["spots"] for r in found}
    assert spots[3] == spots[35]


def test_near_duplicate_documents(make_docs, odd_rows):
    rng = random.Random(9)
    base = " ".join(f"w{rng.randrange(9999)}" for _ in range(200)).split()
    copies = [(100 + i, " ".join(base[:i] + ["changed"] + base[i + 1 :])) for i in range(0, 60, 3)]
    other = (99, " ".join(base[:60] + [f"v{i}" for i in range(140)]))
    found = {r["doc_id"]: r for r in near_duplicates(make_docs([*odd_rows, *copies, other])).collect()}
    assert len(found) == 38 + len(copies)
    assert {found[i]["class_id"] for i, _ in copies} == {100}
    assert found[99]["kept"] and found[35]["class_id"] == 3 and found[31]["class_id"] == 30
    assert {r["doc_id"] for r in found.values() if r["kept"]} == {r["class_id"] for r in found.values()}
    assert near_duplicates(make_docs([])).count() == 0


def test_classes_among_templated_documents_match_all_pairs(spark, make_docs, monkeypatch):
    # Invented texts from one template: most pairs are just too different, and each text has one true partner.
    monkeypatch.setattr("geofeed.llm.minhash.BLOCK", 40)
    rng = random.Random(6)
    base = [f"w{i}" for i in range(200)]

    def changed(words, n):
        words = list(words)
        for i in rng.sample(range(200), n):
            words[i] = rng.choice(base)
        return words

    texts = [changed(t, 2) for _ in range(60) for t in [changed(base, 2)] for _ in range(2)]
    docs = make_docs([(i, " ".join(t)) for i, t in enumerate(texts)])
    shingles = Shingles(rarity(docs))
    sets = [shingles.of(" ".join(t)) for t in texts]
    links = [(i, j) for i in range(120) for j in range(i) if similarity(sets[i], sets[j]) >= 0.8]
    wanted = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert len(set(wanted.values())) > 20
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()} == {i: wanted.get(i, i) for i in range(120)}


def test_every_word_has_its_own_weight(make_docs):
    # Made-up words: more of them than a short list could hold, most in one document, and all in one text.
    many = [f"word{i}" for i in range(70_000)]
    texts = [" ".join(many), " ".join(many[:40]), " ".join(many[:30] + ["other"] * 10), " ".join(many[20:60]), " ".join(many[:69_000])]
    docs = make_docs(list(enumerate(texts)))
    shingles = Shingles(rarity(docs))
    held = Counter(w for t in texts for w in set(t.split()))

    def plain(text):
        split = text.split()
        found = Counter(tuple(split[i : i + 5]) for i in range(len(split) - 4))
        return {s: n * sum(math.log(6 / held[w]) + 0.1 for w in s) for s, n in found.items()}

    for a, b in itertools.combinations(texts, 2):
        x, y = plain(a), plain(b)
        shared = sum(min(x[s], y[s]) for s in x.keys() & y.keys())
        assert abs(similarity(shingles.of(a), shingles.of(b)) - shared / (sum(x.values()) + sum(y.values()) - shared)) < 0.01
    assert {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 0}


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 16))
    x = np.concatenate([c + 0.05 * rng.standard_normal((8, 16)) for c in centres]).astype(np.float32)
    rows = [(i, v.tolist(), i % 3 // 2) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [math.nan] * 16, 1), (903, [None] * 16, 1), (904, rows[0][1], None), (905, rows[0][1], 0)]
    schema = "vec_id long, embedding array<float>, label int"
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame([*rows, *odd], schema)).collect()}
    usable = [r for r in [*rows, odd[5]]]
    units = np.array([r[1] for r in usable], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = (units @ units.T >= 0.98) & (np.array([r[2] for r in usable])[:, None] == [r[2] for r in usable])
    wanted = near.sum(1) - 1
    got = np.array([found[r[0]]["n_links"] for r in usable])
    assert (got <= wanted).all() and got.sum() >= 0.95 * wanted.sum()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 905))
    assert near_vectors(spark.createDataFrame([], schema)).count() == 0


def test_vectors_at_the_threshold_share_a_cap():
    rng = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a, aside = unit(rng.standard_normal((4000, 64))), rng.standard_normal((4000, 64))
    b = 0.98 * a + (1 - 0.98**2) ** 0.5 * unit(aside - (aside * a).sum(1, keepdims=True) * a)
    for size in (16, 100):
        codes = product_codes(64, size)
        held = [caps(x, codes) for x in (a, b)]
        assert all(set(x) & set(y) for x, y in zip(*held))
        # A vector lies in few of the caps, so that few others are compared with it.
        assert sum(map(len, held[0])) / len(a) < 10 * size**0.5 / 4


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (200, 201), (201, 200)]
    found = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(61)} | {100 + i: 100 for i in range(50)} | {200: 200, 201: 200}
