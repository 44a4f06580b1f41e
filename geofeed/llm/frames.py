"""What the corpus jobs share: reading documents, shipping fixed values, Arrow batches."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.session import cut_lineage, read_table

#: Different words that a task counts before it passes its counts on.
PENDING_WORDS = 300_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` in ``data_dir``."""
    return read_table(spark, data_dir, "documents")


def word_tokenizer() -> str:
    """Path of the word-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def shared_value(df: DataFrame, value: object):
    """Broadcast a value whose size does not grow with the data (a vocabulary, a bounded model)."""
    return df.sparkSession.sparkContext.broadcast(value)


def map_batches(df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str, rows: int = 500) -> DataFrame:
    """``df.mapInArrow`` whose ``work`` gets at most ``rows`` rows at once, which bounds a worker's memory."""

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows))

    return df.mapInArrow(sliced, schema)


def text_key() -> F.Column:
    """128-bit digest of the column ``text``; null and empty texts share one."""
    return F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary")))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: tuple[int, int]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Whole texts, labels and weights of a bounded sample of labelled documents.

    At most ``rows[v]`` documents of label ``v`` are taken, in the order of a
    hash of their id. Each carries a weight that restores the labels' shares.
    Rows without an id, text or label are left out.
    """
    labels = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    share = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    parts = [labels.where(F.col("label") == v).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows[v]) for v in (0, 1)]
    wanted = parts[0].unionByName(parts[1]).collect()
    chosen = docs.sparkSession.createDataFrame(wanted, "doc_id long, label int").dropDuplicates(["doc_id"])
    found = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").collect()
    found.sort(key=lambda r: (r["doc_id"], r["text"]))
    y = np.array([r["label"] for r in found], float)
    weight = np.array([share[v] / max(1, (y == v).sum()) for v in y])
    return [r["text"] for r in found], y, weight / max(weight.mean(), 1e-9) if len(y) else weight


def newton(sums: Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]], size: int, ridge: float) -> np.ndarray:
    """Coefficients, the intercept last, that minimise a convex loss; ``sums`` gives its value, gradient and Hessian."""
    beta = np.zeros(size)
    penalty = ridge * np.eye(size)
    penalty[-1, -1] = 0.01
    loss, gradient, hessian = sums(beta)
    for _ in range(50):
        step = np.linalg.solve(hessian + penalty, -gradient - penalty @ beta)
        found = sums(beta + step)
        while found[0] + (beta + step) @ penalty @ (beta + step) / 2 > loss + beta @ penalty @ beta / 2 and np.abs(step).max() > 1e-9:
            step /= 2
            found = sums(beta + step)
        beta += step
        loss, gradient, hessian = found
        if np.abs(step).max() < 1e-8:
            break
    return beta


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients, the intercept last, of a logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])

    def sums(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        return float(weight @ (np.logaddexp(0, x @ b) - y * (x @ b))), x.T @ (weight * (p - y)), (x.T * (weight * p * (1 - p))) @ x

    return newton(sums, x.shape[1], ridge)


def fit_logistic_table(table: DataFrame, features: list[str], label: str, weight: str, ridge: float = 0.1) -> np.ndarray:
    """``fit_logistic`` for a table of any size: each step is one aggregation over all its rows."""
    x, y, w = [*map(F.col, features), F.lit(1.0)], F.col(label), F.col(weight)
    pairs = [(i, j) for i in range(len(x)) for j in range(i + 1)]

    def sums(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        z = sum((c * float(v) for c, v in zip(x, b)), F.lit(0.0))
        seen = table.select(*(c.alias(f"x{i}") for i, c in enumerate(x)), y.alias("y"), w.alias("w"), z.alias("z"))
        seen = seen.withColumn("p", 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), "z")))))
        loss = F.greatest("z", F.lit(0.0)) + F.log1p(F.exp(-F.abs("z"))) - F.col("y") * F.col("z")
        row = seen.agg(
            F.sum(F.col("w") * loss),
            *(F.sum(F.col("w") * (F.col("p") - F.col("y")) * F.col(f"x{i}")) for i in range(len(x))),
            *(F.sum(F.col("w") * F.col("p") * (1 - F.col("p")) * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs),
        ).first()
        hessian = np.zeros((len(x), len(x)))
        for (i, j), value in zip(pairs, row[1 + len(x) :]):
            hessian[i, j] = hessian[j, i] = value
        return row[0], np.array(row[1 : 1 + len(x)]), hessian

    # Tasks end in any order, which changes the last digits of a sum.
    return newton(sums, len(x), ridge).round(7)


def word_counts(seen: Counter) -> pa.RecordBatch:
    """What ``seen`` counted, as ``word, n``."""
    return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])


def count_words(docs: DataFrame, split: Callable[[str | None], Iterable[str]]) -> DataFrame:
    """``word, n``: how often ``split`` yields each word over all whole texts.

    A task adds up its own words and passes them on whenever ``PENDING_WORDS``
    differ, so its memory does not grow with the vocabulary.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(split(text))
                if len(seen) > PENDING_WORDS:
                    yield word_counts(seen)
                    seen = Counter()
        yield word_counts(seen)

    return map_batches(docs.select("text"), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(docs: DataFrame, split: Callable[[str | None], Iterable[str]], most: int) -> tuple[list[tuple[str, int]], int]:
    """The commonest words with their counts, ``most`` at most, and the sum of all words' counts.

    They are all words from some count on, found from how many words there are
    of each magnitude, so that only they reach the driver.
    """
    words = cut_lineage(count_words(docs, split))
    magnitude = F.floor(F.log2("n") * 8)
    levels = words.groupBy(magnitude.alias("level")).agg(F.count("*").alias("words"), F.sum("n").alias("n")).collect()
    least, held = float("inf"), 0
    for level in sorted(levels, key=lambda r: -r["level"]):
        held += level["words"]
        if held > most:
            break
        least = level["level"]
    found = words.where(magnitude >= least).collect() if least < float("inf") else []
    return sorted(((r["word"], r["n"]) for r in found), key=lambda w: (-w[1], w[0])), sum(r["n"] for r in levels)
