"""Which fields JSON documents really hold, at any depth, whether a schema knows them or not."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geofeed.session import cut_lineage

#: JSON types by the first word of the type that Spark gives a value; all others are numbers.
JSON_TYPES = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def _json_type(value) -> F.Column:
    word = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    names = F.create_map(*(F.lit(x) for pair in JSON_TYPES.items() for x in pair))
    return F.coalesce(F.try_element_at(names, word), F.lit("number"))


def _members(value: str) -> F.Column:
    """The entries of an object, or the elements of a list with a null key."""
    entries = F.map_entries(F.try_variant_get(value, F.lit("$"), "map<string, variant>"))
    elements = F.transform(F.try_variant_get(value, F.lit("$"), "array<variant>"), lambda x: F.struct(F.lit(None).cast("string").alias("key"), x.alias("value")))
    return F.coalesce(entries, elements)


def _member_path(path: str) -> F.Column:
    key = F.col("held.key")
    return F.when(key.isNull(), F.concat(path, F.lit("[]"))).when(F.col(path) == "", key).otherwise(F.concat(path, F.lit("."), key))


def field_profile(documents: DataFrame) -> DataFrame:
    """``path, type, documents, first_seen, last_seen`` of the fields in ``documents(id, value, first_seen, last_seen)``.

    ``value`` is a variant and ids are distinct. A path joins the keys that lead
    to a field by dots, with ``[]`` for each step into a list. ``documents`` counts those
    with at least one such field. The documents are taken apart level by level,
    until none holds another object or list.
    """
    seen = ["first_seen", "last_seen"]
    inner, levels = documents.select("id", *seen, F.lit("").alias("path"), F.lit("object").alias("type"), "value"), []
    while not inner.isEmpty():
        held = F.explode(_members("value")).alias("held")
        found = inner.select("id", *seen, "path", held).select("id", *seen, _member_path("path").alias("path"), "held.value")
        found = found.withColumn("type", _json_type("value"))
        # Only fields within lists can occur more than once in a document.
        many = F.contains("path", F.lit("[]"))
        once = found.where(~many).select("path", "type", *seen)
        repeated = found.where(many).groupBy("id", "path", "type").agg(*(F.first(c).alias(c) for c in seen))
        rows = once.unionByName(repeated.select("path", "type", *seen))
        levels.append(cut_lineage(rows.groupBy("path", "type").agg(
            F.count("*").alias("documents"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
        )))
        inner = cut_lineage(found.where("type in ('object', 'array')"))
    if not levels:
        return documents.sparkSession.createDataFrame([], "path string, type string, documents long, first_seen timestamp, last_seen timestamp")
    return reduce(DataFrame.unionByName, levels)
