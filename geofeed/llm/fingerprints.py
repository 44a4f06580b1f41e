"""Document fingerprints from spots: common words and the content words behind them.

A common word (an anchor) followed by the next content words makes a spot
signature. Boilerplate such as menus has few common words and so few spots, so
the set of signatures stands for a text's prose. Two sets are compared by
Jaccard similarity; set sizes alone bound it, which spares most comparisons and
lets similar sets be sought among partitions of neighbouring sizes only.

Everything here is DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from geofeed.llm.frames import documents

#: Very common words of English, German, French and Spanish, which open a spot.
ANCHORS = (
    "a an and are as at be but by for from has have he in is it not of on or that the this to was were which with you "
    "der die das den dem des ein eine einer und ist im mit von zu auf für nicht sich auch es sie als "
    "le la les un une et est en dans de du des pour que qui sur par pas au aux avec ce il "
    "el los las una y es por para con del se su al lo como más no"
).split()
#: Content words in a signature, and how many words after the anchor they may stand.
CHAIN, REACH = 2, 8


#: Likeness below this counts as 0 when the sizes of the sets already rule out more.
LEAST = 0.05


def with_spots(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the distinct 32-bit spot signatures of column ``text``, ascending.

    The start of a text is an anchor as well, so every text with a word has a
    signature; null texts, empty ones and those without a word have none.
    """
    words = f"{name}_words"
    # The split words are a column of their own: a lambda would split again for each word.
    df = df.withColumn(words, F.split(F.lower(F.concat(F.lit("the "), F.coalesce(text, F.lit("")))), r"[^\p{L}\p{N}]+"))

    def spot(word: Column, i: Column) -> Column:
        near = F.filter(F.slice(words, i + 2, F.lit(REACH)), lambda w: ~w.isin(ANCHORS) & (w != ""))
        return F.when(word.isin(ANCHORS), F.concat_ws(" ", word, F.slice(near, 1, CHAIN)))

    spots = F.filter(F.transform(words, spot), lambda s: s.contains(" "))
    df = df.withColumn(name, F.array_sort(F.array_distinct(F.transform(spots, lambda s: F.hash(s)))))
    # A text of common words alone has no chain; its first words stand for it.
    alone = F.array(F.hash(F.array_join(F.slice(words, 2, REACH), " ")))
    empty = F.array_join(F.slice(words, 2, 2), "") == ""
    return df.withColumn(name, F.when(F.size(name) > 0, F.col(name)).when(empty, F.array().cast("array<int>")).otherwise(alone)).drop(words)


def size_partition(signatures: str, least: float = LEAST) -> Column:
    """Partition of a set by its length: sets whose Jaccard similarity reaches ``least`` differ by one at most."""
    return F.floor(F.ln(F.greatest(F.size(signatures), F.lit(1))) / -math.log(least))


def likeness(a: str, b: str, least: float = LEAST) -> Column:
    """Jaccard similarity of two signature sets; 0 where their lengths keep it below ``least``.

    Two empty sets are alike (1); an empty one and another are not (0).
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    far = F.abs(size_partition(a, least) - size_partition(b, least)) > 1
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(large == 0, 1.0)
        .when(far | (small < least * large), 0.0)
        .otherwise(shared / (F.size(a) + F.size(b) - shared))
    )


def with_next(df: DataFrame, key: str, columns: list[str], parts: int) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``key``; after the smallest comes the largest.

    Keys are cut into ranges that hold about equally many rows, each ordered on
    its own. The first row of a range also goes to the range before it, so
    that one shuffle suffices. Null keys come last; equal keys stand in the
    order of ``columns``.
    """
    cuts = df.agg(F.percentile_approx(key, [i / parts for i in range(1, parts)], 20 * parts)).first()[0] if parts > 1 else None
    cuts = sorted(set(cuts or []))
    # Binary search for the number of cuts below a key.
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    bounds = F.array(*map(F.lit, cuts)) if cuts else None
    place = F.lit(0)
    if cuts:
        place = F.aggregate(
            F.array(*map(F.lit, steps)), F.lit(0),
            lambda at, step: F.when((at + step <= len(cuts)) & (F.try_element_at(bounds, at + step) < F.col(key)), at + step).otherwise(at),
        )
    place = F.when(F.col(key).isNull(), F.lit(-1)).otherwise(place)
    df = df.withColumn("_range", place)
    tops = {r["_range"]: r["top"] for r in df.groupBy("_range").agg(F.max(key).alias("top")).collect()}
    held = sorted(tops)
    # Where the largest key of each range is wanted as well: in the range above, and the largest of all in the lowest.
    above = dict(zip(held, [*held[1:], held[0]]))
    also = F.create_map(*(F.lit(x) for r in held for x in (r, above[r]))) if held else F.create_map().cast("map<int,int>")
    top = F.create_map(*(F.lit(x) for r in held for x in (r, tops[r]))) if held else F.create_map().cast("map<int,bigint>")
    is_top = F.col(key).eqNullSafe(F.try_element_at(top, F.col("_range")))
    spread = F.when(is_top, F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest")),
                                    F.struct(F.try_element_at(also, F.col("_range")).alias("r"), F.lit(True).alias("guest"))))
    spread = spread.otherwise(F.array(F.struct(F.col("_range").alias("r"), F.lit(False).alias("guest"))))
    df = df.withColumn("_at", F.explode(spread)).drop("_range")
    order = W.partitionBy("_at.r").orderBy("_at.guest", F.desc_nulls_last(key), *columns)
    return df.select("*", *(F.lead(c).over(order).alias(f"next_{c}") for c in columns)).where(~F.col("_at.guest")).drop("_at")


def edited_text(text: str, other: str) -> Column:
    """``text`` whose last half gives way to as many first characters of ``other``, or all it has."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.left(text, F.length(text) - half), F.left(other, half))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every row of ``documents`` and of its text with half replaced by the next document's.

    The next document has the next smaller ``doc_id``. ``near_edited`` and
    ``near_next`` tell how alike the fingerprint is to that of the edited text
    and to the next document's.
    """
    docs = documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next(with_spots(docs, "text", "spots"), "doc_id", ["text", "spots"], parts)
    rows = with_spots(rows.withColumn("edited", edited_text("text", "next_text")), "edited", "edited_spots")
    return rows.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.array_join(F.col("spots").cast("array<string>"), ",").alias("fingerprint"),
        F.array_join(F.col("edited_spots").cast("array<string>"), ",").alias("edited_fingerprint"),
        likeness("spots", "edited_spots").alias("near_edited"),
        likeness("spots", "next_spots").alias("near_next"),
    )
