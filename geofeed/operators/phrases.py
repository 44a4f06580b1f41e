"""Find which of very many phrases stand in texts.

Phrases are indexed by their first word and joined to the words of the texts, so
the work grows with the texts and the matches, not with texts times phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geofeed.functions.text import keyword_tokens, nfc

WORD_PATTERN = r"[\p{L}\p{N}_]+"


def words(text) -> Column:
    """The words of a text in order: runs of letters, digits and underscores, NFC-normalised and in lower case."""
    return F.regexp_extract_all(F.lower(nfc(text)), F.lit(WORD_PATTERN), 0)


def phrases_in_texts(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``id, key``, once each: the texts that hold all words of a phrase in a row, in order.

    ``texts`` has ``id, text`` and ``phrases`` has ``key, phrase``; a key may have
    several phrases. A phrase without words, or null, stands in no text.
    """
    index = phrases.select("key", words("phrase").alias("wanted")).where(F.size("wanted") > 0).distinct()
    index = index.withColumn("word", F.col("wanted")[0])
    # A text's word takes along as many of its successors as the longest phrase has.
    longest = index.agg(F.max(F.size("wanted"))).first()[0] or 1
    split = texts.select("id", words("text").alias("all"))
    placed = split.select("id", "all", F.posexplode("all").alias("at", "word"))
    placed = placed.select("id", "word", F.slice("all", F.col("at") + 1, F.lit(longest)).alias("ahead")).distinct()
    found = placed.join(index, "word").where(F.slice("ahead", F.lit(1), F.size("wanted")) == F.col("wanted"))
    return found.select("id", "key").distinct()


def terms_in_texts(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``id, term``, once each: the texts that hold a tracked term as whole tokens, case-insensitive.

    ``texts`` has ``id, text`` and ``terms`` has ``term``, of one or several words
    that must stand in a row. A word matches itself and its hashtag, a hashtag only
    itself. Terms are found by their first word, so there may be very many of them.
    A term without words, or null, stands in no text.
    """
    bare = lambda token: F.ltrim(token, F.lit("#"))
    index = terms.select("term", keyword_tokens("term").alias("wanted")).where(F.size("wanted") > 0).distinct()
    index = index.withColumn("word", bare(F.col("wanted")[0]))
    longest = index.agg(F.max(F.size("wanted"))).first()[0] or 1
    split = texts.select("id", keyword_tokens("text").alias("all"))
    placed = split.select("id", "all", F.posexplode("all").alias("at", "token"))
    placed = placed.select("id", bare(F.col("token")).alias("word"), F.slice("all", F.col("at") + 1, F.lit(longest)).alias("ahead")).distinct()
    same = F.zip_with(
        "wanted", F.slice("ahead", F.lit(1), F.size("wanted")),
        lambda want, token: F.coalesce((token == want) | (token == F.concat(F.lit("#"), want)), F.lit(False)),
    )
    return placed.join(index, "word").where(F.forall(same, lambda x: x)).select("id", "term").distinct()
