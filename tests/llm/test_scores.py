"""Quality, toxicity, language-model scores and URL lists on small tables made up here."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from geofeed.llm.frames import fit_logistic, fit_logistic_table
from geofeed.llm.ngram_scores import BACKOFF, backoff_scores, tokens
from geofeed.llm.quality import fit_quality, quality_score
from geofeed.llm.toxicity import Scorer, count_evidence, fit_toxicity, labelled_halves, toxicity
from geofeed.llm.url_lists import judge_captures


def labelled(spark, seed, spoil):
    """Invented prose, a third of it spoilt, with labels for ids below 300."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randint(1, 4))) for _ in range(400)]
    rows = []
    for i in range(450):
        text = " ".join(rng.choice(words) for _ in range(80))
        rows.append((i, spoil(text, rng) if i % 3 == 0 else text))
    return rows, spark.createDataFrame([(i, int(i % 3 != 0), int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")


def test_quality_of_held_out_texts(spark, make_docs, odd_rows):
    rows, labels = labelled(spark, 1, lambda text, _: text.upper().replace(" ", "!! "))
    docs = make_docs(rows)
    model = fit_quality(docs, labels)
    found = docs.where("doc_id >= 300").select("doc_id", quality_score(docs, model).alias("good")).collect()
    assert sum((r["good"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in found) > 0.95 * len(found)
    odd = make_docs(odd_rows)
    assert odd.where(quality_score(odd, model).between(0, 1)).count() == len(odd_rows)
    assert fit_quality(make_docs([]), labels.limit(0)) is not None


def test_toxicity_sees_through_disguises(spark, make_docs, odd_rows):
    # "zorgfump" is an insult invented for this test.
    rows, labels = labelled(spark, 2, lambda text, _: text[:200] + " zorgfump " + text[200:])
    docs = make_docs(rows)
    model = fit_toxicity(docs, labels)
    found = docs.where("doc_id >= 300").select("doc_id", toxicity(docs, model)["score"].alias("toxic")).collect()
    assert all((r["toxic"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in found)
    scorer = Scorer(model)
    for disguised in ("z0rgfump", "you z o r g f u m p", "zoooorgfump!", "Z.O.R.G.F.U.M.P", "what a z o r g f u m p", "m e n o z o r g f u m p", "zoorgfump", "z0rgfump" + "!1" * 40):
        assert scorer.evidence(disguised)[0][0] > 0, disguised
    odd = make_docs(odd_rows)
    assert odd.where(toxicity(odd, model)["score"] < 0.5).count() == len(odd_rows)


def test_toxicity_learns_from_every_labelled_text(make_docs, spark):
    # "zorgfump" and "blikwarp" are insults invented for this test; the second stands in few of many toxic texts.
    rows = [(i, f"rain on stone {'zorgfump' if i % 2 else 'river'}" + (" blikwarp" if i % 500 == 1 else "")) for i in range(20_000)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, toxic int")
    counts = {(r["kind"], r["item"]): r for r in count_evidence(labelled_halves(make_docs(rows), labels)).collect()}
    assert sum(counts["text", ""][c] for c in ("toxic0", "toxic1", "clean0", "clean1")) == 20_000
    assert sum(counts["word", "blikwarp$"][c] for c in ("toxic0", "toxic1")) == 40
    assert {"zorgfump$", "blikwarp$"} <= set(fit_toxicity(make_docs(rows), labels).weights)


def test_logistic_regression_over_a_table_matches_the_one_in_memory(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(500, 2))
    y = (x[:, 0] + rng.normal(size=500) > 0.5).astype(int)
    weight = rng.integers(1, 4, 500)
    table = spark.createDataFrame([(*map(float, a), int(b), int(c)) for a, b, c in zip(x, y, weight)], "a double, b double, y int, n long")
    assert np.allclose(fit_logistic_table(table, ["a", "b"], "y", "n"), fit_logistic(x, y, weight), atol=1e-6)


def plain_scores(rows):
    """The scores by counts held in memory."""
    words = [(i, tokens(t)) for i, t in rows]
    single = Counter(w for _, ws in words for w in ws)
    pairs = Counter(p for _, ws in words for p in zip(ws, ws[1:]))
    total, wanted = sum(single.values()), Counter()
    for i, ws in words:
        for before, word in zip([None, *ws], ws):
            seen = pairs[before, word]
            wanted[i] += math.log(seen / single[before] if seen >= 2 else BACKOFF * single[word] / total)
    return wanted


def test_backoff_scores_match_plain_counts(make_docs, odd_rows):
    found, wanted = {r["doc_id"]: r for r in backoff_scores(make_docs(odd_rows)).collect()}, plain_scores(odd_rows)
    assert set(found) == {i for i, _ in odd_rows}
    for i, row in found.items():
        assert math.isclose(row["log_score"], wanted[i], abs_tol=1e-6)
    assert found[30]["n_words"] == 0 and found[30]["mean_log_score"] is None
    assert backoff_scores(make_docs([])).count() == 0


def test_backoff_scores_count_every_word_of_a_large_vocabulary(make_docs):
    # Invented words, more than have a short id; some pairs of rare ones repeat, others do not.
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{rng.randrange(90_000)} the w{(w := rng.randrange(90_000))} x{w} y{w % 7}" for _ in range(500))) for i in range(150)]
    found, wanted = backoff_scores(make_docs(rows)).collect(), plain_scores(rows)
    assert len({w for _, t in rows for w in t.split()}) > 1 << 16 and len(found) == len(rows)
    for row in found:
        assert math.isclose(row["log_score"], wanted[row["doc_id"]], abs_tol=1e-6)


def test_list_entries_count_while_in_force(spark):
    day = lambda d: datetime(2025, d // 100, d % 100)
    entries = [
        ("hosts", "bad.example", "block", day(110)), ("hosts", "bad.example", None, day(301)), ("hosts", "bad.example", "block", day(601)),
        ("paths", "bad.example/news", "allow", day(201)), ("paths", "Bad.example/Sport", "allow", day(201)), ("hosts", None, "block", day(101)), ("hosts", "x.example", "block", None),
    ]
    captures = [
        (1, "http://www.bad.example/a", day(109)), (2, "https://BAD.example:80/a?q", day(110)), (3, "http://m.bad.example/", day(228)),
        (4, "http://bad.example/a", day(301)), (5, "http://bad.example/news/1#t", day(202)), (6, "http://bad.example/newspaper", day(701)),
        (7, None, day(701)), (8, "http://bad.example/", None), (9, "", day(701)),
        (10, "http://BAD.example/Sport/1", day(202)), (11, "http://bad.example/sport/1", day(202)),
    ]
    found = judge_captures(
        spark.createDataFrame(captures, "capture_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "list_name string, pattern string, verdict string, listed_at timestamp"),
    )
    got = {r["capture_id"]: (r["verdict"], r["n_entries"]) for r in found.orderBy(F.col("capture_id")).collect()}
    assert got == {1: (None, 0), 2: ("block", 1), 3: ("block", 1), 4: (None, 0), 5: ("allow", 2), 6: ("block", 1), 7: (None, 0), 8: (None, 0), 9: (None, 0), 10: ("allow", 2), 11: ("block", 1)}
    assert judge_captures(found.select("capture_id", F.lit("").alias("url"), F.lit(None).cast("timestamp").alias("fetched_at")).limit(0), spark.createDataFrame([], "list_name string, pattern string, verdict string, listed_at timestamp")).count() == 0
