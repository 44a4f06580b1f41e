"""Differences between sources against the same audit in SQL."""

from __future__ import annotations

import random

import duckdb
import pytest

from geofeed.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence


def by_sql(docs):
    with duckdb.connect() as db:
        db.register("documents", docs.toArrow())
        return db.execute(SOURCE_DIVERGENCE_SQL).fetchall()


@pytest.fixture
def odd_documents(spark):
    """Sources of very different size, terms with accents and marks, a language without common terms; made up for the test."""
    rng = random.Random(8)
    words = ["Rain", "rain", "été", "Été", "don't", "under_score", "x1y", "日本", "a", "stone", "river", "cloud", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300))]
    rows = []
    for i in range(400):
        source = rng.choice(["big", "big", "big", "small", "", None, "other"])
        text = " ".join(words[min(int(rng.paretovariate(0.6)) - 1, len(words) - 1)] for _ in range(rng.randint(0, 80)))
        rows.append((i, text, rng.choice(["en", "en", "de", None]), source, "extra"))
    rows += [(900, None, "en", "silent", ""), (901, "once", "la", "a", ""), (902, "twice", "la", "b", ""), (903, "alone", "el", "a", ""), rows[0]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, term string").repartition(5)


def test_audit_matches_sql(odd_documents, monkeypatch):
    found = source_divergence(odd_documents).collect()
    wanted = by_sql(odd_documents)
    assert sorted(map(tuple, found)) == sorted(wanted)
    assert ("la", "a", "pair", "b", 0, 1) in wanted and any(r[2] == "term" for r in wanted)
    monkeypatch.setattr("geofeed.llm.source_divergence.SLICE", 100)
    monkeypatch.setattr("geofeed.llm.source_divergence.PAIRS", 50)
    monkeypatch.setattr("geofeed.llm.source_divergence.STRETCH", 10)
    assert sorted(map(tuple, source_divergence(odd_documents).collect())) == sorted(wanted)


def test_empty_table(odd_documents):
    assert source_divergence(odd_documents.limit(0)).count() == 0
