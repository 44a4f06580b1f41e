"""Small tables of documents that the tests build."""

from __future__ import annotations

import os
import random

import pytest


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a table of documents from (id, text), with extra columns whose names the jobs use themselves."""

    def make(rows):
        rows = [(i, t, "en", 1.5, "x") for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, class_id string").repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null and empty texts, a null id, a repeated row, one word, and a very long text; made up for the tests."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "the and of sun rain stone river cloud".split() for b in ("", "s", "ing", "er")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n)) + "."
    rows = [(i, prose(60)) for i in range(30)]
    return [*rows, (30, None), (31, ""), (32, "  \n"), (33, "word"), (34, prose(20_000)), (35, rows[3][1]), rows[4], (None, prose(40)), (36, "x" * 5000)]
