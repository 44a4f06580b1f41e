"""Turn a table of documents into packed training sequences.

Toxic documents and poor ones go, one document of each group of near duplicates
stays, and what is left is packed into windows by topic. Each stage's result is
written as Parquet in the shared folder and read again, so a lost executor costs
a part of one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geofeed.llm.frames import documents, text_key, word_tokenizer
from geofeed.llm.minhash import near_duplicates
from geofeed.llm.packing import pack
from geofeed.llm.quality import fit_quality, quality_score
from geofeed.llm.toxicity import fit_toxicity, toxicity
from geofeed.session import read_table, run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are probably not toxic, with all their columns."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity(docs, model)["score"] < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are probably of good quality, with all their columns."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.where(quality_score(docs, model) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each class of near duplicates, with all its columns.

    Rows that repeat both id and text count once. Rows without an id belong to
    no class and stay, once for each text.
    """
    copies = near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    turn = F.row_number().over(W.partitionBy("doc_id", text_key()).orderBy("doc_id"))
    return left.withColumn("__turn_among_copies", turn).where("__turn_among_copies = 1").drop("__turn_among_copies")


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's tokens in windows of 2,048, next to documents about the same things."""
    return pack(docs, word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs, folder = documents(spark, data_dir), run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
