"""Quality of a text by how well it compresses with dictionaries of good and bad text.

Two zstandard dictionaries are built from labelled texts. A text resembles the
side whose dictionary makes it smaller. The size difference, relative to the
text's length, becomes a probability by logistic regression on labelled texts
that went into neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofeed.llm.frames import documents, fit_logistic, labelled_texts, shared_value
from geofeed.session import read_table

#: Labelled documents to learn from at most, bad and good; half make the dictionaries.
SAMPLE = (3000, 3000)
DICTIONARY_BYTES, LEVEL = 16 << 10, 3
#: Samples from which a dictionary is trained are pieces of this many bytes.
PIECE = 2000


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text and the coefficients that turn sizes into a probability."""

    dictionaries: tuple[bytes, bytes]
    beta: np.ndarray

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(LEVEL, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
            for d in self.dictionaries
        ]


def features(texts: list[str | None], compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Relative size difference, how much smaller the text gets at all, and a damped difference for short texts."""
    data = [(t or "").encode() for t in texts]
    bad, good = (np.array([len(c.compress(d)) for d in data], float) for c in compressors)
    size = np.array([len(d) for d in data], float)
    gap = (bad - good) / (size + 1)
    return np.column_stack([20 * gap, np.minimum(bad, good) / (size + 20), 20 * (bad - good) / (size + 200)])


def dictionary(texts: list[str]) -> bytes:
    """A zstandard dictionary of whole texts; where they are too few to train one, the texts themselves."""
    data = [t.encode() for t in texts]
    pieces = [d[i : i + PIECE] for d in data for i in range(0, len(d), PIECE)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"".join(data)[-DICTIONARY_BYTES:] or b"\n" * 8


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from labelled documents, ``SAMPLE`` at most; ``labels`` has ``doc_id`` and ``quality``, 1 for good."""
    texts, y, weight = labelled_texts(docs, labels, "quality", SAMPLE)
    # Every other text of each label is kept for the calibration.
    turn = np.zeros(len(y), bool)
    for v in (0, 1):
        turn[np.flatnonzero(y == v)[::2]] = True
    sides = tuple(dictionary([t for t, b, s in zip(texts, turn, y) if b and s == v]) for v in (0, 1))
    model = QualityModel(sides, np.zeros(4))
    rest = ~turn
    if not rest.any():
        return model
    x = features([t for t, r in zip(texts, rest) if r], model.compressors())
    return QualityModel(sides, fit_logistic(x, y[rest], weight[rest], 0.01))


def quality_score(docs: DataFrame, model: QualityModel, text: str = "text") -> Column:
    """Probability that a whole text is good. Null texts count as empty ones, which get a score too."""
    shared = shared_value(docs, model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors, beta = shared.value.compressors(), shared.value.beta
        for batch in batches:
            x = features(batch.to_pylist(), compressors)
            yield pa.array(1 / (1 + np.exp(-np.clip(x @ beta[:-1] + beta[-1], -30, 30))))

    return score(F.coalesce(F.col(text), F.lit("")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every row of ``documents``; labels of the held-out quarter are never read."""
    docs, held_out = documents(spark, data_dir), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
