"""Comma-delimited export lines: positional fields, validation and serving shape.

Exports write 56 comma-separated fields with commas inside values replaced
by ';'. Splitting on every comma shifts later fields when a raw comma slips
into a value, so lines are checked for their field count before use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofeed.functions.time import parse_event_time

FIELD_COUNT = 56

# Zero-based positions of the fields the serving table uses.
POSITIONS = {
    "created_at": 0,
    "id": 1,
    "text": 3,
    "screen_name": 15,
    "location": 18,
    "coordinates": 36,
    "country": 40,
    "country_code": 41,
    "hashtags": 55,
}


def _fields(value: str = "value"):
    # One trailing carriage return is dropped, then every comma splits.
    return F.split(F.regexp_replace(F.col(value), r"\r\z", ""), ",", -1)


def parse_delimited(df: DataFrame, positions: dict[str, int] = POSITIONS, keep=("landed_file", "line_number")) -> DataFrame:
    """Named fields at fixed positions; a position past the end or an empty field gives null."""
    fields = _fields()
    named = [F.nullif(F.get(fields, pos), F.lit("")).alias(name) for name, pos in positions.items()]
    return df.select(*keep, *named)


def field_check(df: DataFrame, expected: int = FIELD_COUNT, keep=("landed_file", "line_number")) -> DataFrame:
    """Lines whose field count is not ``expected``, or header lines, with the problem.

    ``problem`` is 'header' (field 0 is 'created_at'), 'too_many' or
    'too_few'; header wins when both apply. An empty line has one field.
    """
    fields = _fields()
    counted = df.select(*keep, F.size(fields).cast("int").alias("fields"), F.get(fields, 0).alias("_f0"))
    problem = (
        F.when(F.col("_f0") == "created_at", F.lit("header"))
        .when(F.col("fields") > expected, F.lit("too_many"))
        .when(F.col("fields") < expected, F.lit("too_few"))
    )
    return counted.select(*keep, "fields", problem.alias("problem")).where(F.col("problem").isNotNull())


def shape_delimited(parsed: DataFrame) -> DataFrame:
    """Parsed export lines as serving rows, with ``id`` as an integer when field 1 is one."""
    return parsed.select(
        "landed_file", "line_number",
        F.col("id").try_cast("bigint").alias("id"),
        parse_event_time("created_at", zulu=True).alias("event_time"),
        "screen_name", "text",
        F.regexp_replace("hashtags", ";", ",").alias("hashtags"),
        F.regexp_replace("coordinates", ";", ",").alias("coordinates"),
        "country", "country_code", "location",
    )
