"""Rendering nested post values as text for the serving table and the console."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hashtags_to_text(hashtags) -> Column:
    """Hashtag texts in order, joined by ','. An empty list gives '', null stays null."""
    return F.array_join(_col(hashtags)["text"], ",")


def coordinates_to_text(point) -> Column:
    """Point numbers joined by ',', each the shortest decimal of its float32 value.

    Very small and very large numbers are written out, without an exponent. All
    numbers are kept, even one or three; a missing point gives null.
    """
    return F.array_join(F.transform(_col(point).cast("array<string>"), _without_exponent), ",")


def _without_exponent(number: Column) -> Column:
    # Decimals hold up to 38 digits; what lies beyond keeps its exponent.
    written = F.regexp_replace(number.try_cast("decimal(38,19)").cast("string"), r"(\.\d+?)0+$", "$1")
    exact = written.try_cast("float") == number.try_cast("float")
    return F.when(number.contains("E") & exact, written).otherwise(number)


def format_envelope(value_text, topic, offset, timestamp) -> Column:
    """The tail tool's line: "- '<payload>' <topic> <offset> <epoch millis>".

    ``value_text`` is the decoded payload; null prints as empty.
    """
    return F.concat(
        F.lit("- '"), F.coalesce(_col(value_text), F.lit("")), F.lit("' "),
        F.coalesce(_col(topic), F.lit("")), F.lit(" "),
        _col(offset).cast("string"), F.lit(" "),
        F.unix_millis(_col(timestamp)).cast("string"),
    )
