"""Vector codes against a plain integer k-means."""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict

import numpy as np

from geofeed.llm.vector_codes import compress_vectors, with_label_error

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows, parts, entries, rounds):
    """Codes and errors of (id, integers) by loops over Python integers."""
    rows = sorted(rows)
    width = len(rows[0][1]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for _, v in rows] for p in range(parts)]
    books = [list(part[:entries]) for part in cut]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda x, book: min(range(len(book)), key=lambda i: (far(x, book[i]), i))
    for _ in range(rounds):
        for part, book in zip(cut, books):
            members = defaultdict(list)
            for x in part:
                members[nearest(x, book)].append(x)
            for i, held in members.items():
                book[i] = tuple(sum(column) // len(held) for column in zip(*held))
    codes = {}
    for at, (vec_id, _) in enumerate(rows):
        chosen = [nearest(part[at], book) for part, book in zip(cut, books)]
        codes[vec_id] = "".join(f"{i:02x}" for i in chosen), sum(far(part[at], book[i]) for part, book, i in zip(cut, books, chosen))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    return codes, hashlib.sha256(text.encode()).hexdigest()


def test_codes_match_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr("geofeed.llm.vector_codes.BLOCK", 50)
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((300, 8)).astype(np.float32)
    vectors[200:220] = vectors[0]
    rows = [(i, v.tolist(), None if i % 3 == 0 else i % 5, "own") for i, v in enumerate(vectors)]
    odd = [(900, None, 1, ""), (901, [math.nan] * 8, 1, ""), (902, [math.inf] + [0.0] * 7, 1, ""), (903, [None] * 8, 1, "")]
    codes, books = compress_vectors(spark.createDataFrame([*rows, *odd], SCHEMA).repartition(4), parts=4, entries=6, rounds=3)
    found = {r["vec_id"]: r for r in with_label_error(codes).collect()}
    wanted, digest = plain_codes([(i, [math.floor(4096 * x) for x in v]) for i, v, *_ in rows], 4, 6, 3)
    assert {i: (r["code"], r["error"]) for i, r in found.items()} == wanted
    assert {r["codebooks_sha256"] for r in found.values()} == {digest} and books[8].shape == (6, 8)
    sums = defaultdict(int)
    for i, _, label, _ in rows:
        sums[label] += wanted[i][1]
    assert all(found[i]["label_error"] == sums[label] for i, _, label, _ in rows)


def test_few_large_and_differently_long_vectors(spark):
    rows = [(1, [1e30] * 8, 0, ""), (1, [-1e30] * 8, 0, ""), (2, [0.5] * 16, 0, ""), (3, [0.5] * 3, 0, ""), (4, [], 0, "")]
    codes, _ = compress_vectors(spark.createDataFrame(rows, SCHEMA))
    found = codes.collect()
    assert len(found) == 5 and all(r["error"] == 0 and len(r["code"]) == 16 for r in found)
    none, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert with_label_error(none).count() == 0 and not books
