"""Decoding and classifying raw record payloads.

A payload is a *post* when its bytes are valid UTF-8 and hold a JSON object
whose ``id`` is an integer (keys are case-sensitive). Everything else is empty,
corrupt, or another JSON object such as a delete, limit or warning notice.
Bad input never fails a job: parsing is permissive and the outcome is a column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name of the field that receives the raw text of a payload the parser rejects.
CORRUPT_COLUMN = "_corrupt_record"
# Name of the field that holds a payload's hash while it is parsed.
_HASH = "_hash_of_payload"

# Strict JSON: single-quoted strings are not JSON.
_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "allowSingleQuotes": "false"}

_ID_ONLY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField(CORRUPT_COLUMN, T.StringType()),
])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def raw_text(value) -> Column:
    """The payload bytes as a string, byte for byte (may hold invalid UTF-8)."""
    return _col(value).cast("string")


def decode_text(value) -> Column:
    """The payload bytes decoded as UTF-8; invalid sequences become U+FFFD.

    Null stays null and empty bytes give ``''``. Nothing is trimmed or normalised.
    """
    return F.make_valid_utf8(raw_text(value))


def _wrapped(value) -> Column:
    """The payload inside an object that goes on behind it: only a payload without further text leaves that object valid."""
    return F.concat(F.lit('{"payload":'), raw_text(value), F.lit(',"whole":true}'))


def is_single(value) -> Column:
    """True for text that holds one JSON value, also as the only element of a list.

    A payload may close the object around it, or go on in it with further keys;
    it cannot do the same in a list.
    """
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), raw_text(value), F.lit("]"))) == 1, F.lit(False))


def is_json(value) -> Column:
    """True for one complete JSON value with nothing behind it."""
    return F.try_parse_json(_wrapped(value)).isNotNull() & is_single(value)


def parse_payload(value, schema: T.StructType) -> Column:
    """Parse payload bytes against ``schema`` (a struct of post fields).

    The struct gains a ``_corrupt_record`` field holding the text of payloads
    that are not one complete JSON object; their other fields are null. A
    wrongly typed field only nulls that field.

    The payload is read as the first element of a list whose second one holds
    the payload's own hash. Text behind the object either breaks the list or
    moves the hash from its place, so one parse shows that nothing follows.
    """
    value = _col(value)
    element = T.StructType([*schema.fields, T.StructField(_HASH, T.LongType())])
    text = F.concat(F.lit("["), raw_text(value), F.lit(f',{{"{_HASH}":'), F.xxhash64(value).cast("string"), F.lit("}]"))

    def unwrap(parsed: Column) -> Column:
        whole = (F.size(parsed) == 2) & (F.get(parsed, 1)[_HASH] == F.xxhash64(value)) & F.get(parsed, 0).isNotNull()
        fields = [F.when(whole, F.get(parsed, 0)[f.name]).alias(f.name) for f in schema.fields]
        return F.struct(*fields, F.when(~F.coalesce(whole, F.lit(False)), raw_text(value)).alias(CORRUPT_COLUMN))

    # A lambda's argument is evaluated once, however many fields are read from it.
    return F.transform(F.array(F.from_json(text, T.ArrayType(element), _JSON_OPTIONS)), unwrap)[0]


def is_post(value, parsed) -> Column:
    """True for a valid UTF-8 payload holding one complete JSON object whose parsed ``id`` is an integer."""
    return _col(parsed)["id"].isNotNull() & F.coalesce(F.is_valid_utf8(raw_text(value)), F.lit(False))


def _id_is_bad(value) -> Column:
    # Re-parse with only the id field: a rejection then means the id itself is
    # not an integer (or the text is not a JSON object at all).
    return F.from_json(raw_text(value), _ID_ONLY, _JSON_OPTIONS)[CORRUPT_COLUMN].isNotNull()


def payload_status(value, parsed) -> Column:
    """'post', 'other' (an object without id), 'corrupt' or 'empty'."""
    value = _col(value)
    parsed = _col(parsed)
    text = raw_text(value)
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("corrupt"))
        .when(is_post(value, parsed), F.lit("post"))
        .when(parsed[CORRUPT_COLUMN].isNotNull() | _id_is_bad(value), F.lit("corrupt"))
        .otherwise(F.lit("other"))
    )


def quarantine_reason(value, parsed) -> Column:
    """Why a record is not a usable post, or null for a post.

    The first reason that applies: 'null', 'empty', 'invalid_utf8',
    'malformed_json' (not complete JSON), 'not_object' (JSON but not an
    object), 'bad_id' (id present but not an integer), 'no_id'.
    """
    value = _col(value)
    parsed = _col(parsed)
    text = raw_text(value)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
        .when(is_post(value, parsed), F.lit(None).cast("string"))
        .when(~F.coalesce(is_json(value), F.lit(False)), F.lit("malformed_json"))
        .when(~F.ltrim(text).startswith("{"), F.lit("not_object"))
        .when(_id_is_bad(value), F.lit("bad_id"))
        .otherwise(F.lit("no_id"))
    )
