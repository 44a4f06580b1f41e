"""Schemas of the feed: topic envelope, post document and serving table."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a record read from the message topic (the Kafka source schema).
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

def _s(name, dtype):
    return T.StructField(name, dtype, True)


_STR, _LONG, _BOOL = T.StringType(), T.LongType(), T.BooleanType()

# The post document as the feed sends it: 27 top-level fields, 57 leaves, all
# nullable. Unknown fields in a payload are ignored; keys are case-sensitive.
USER = T.StructType([
    _s("id", _LONG), _s("id_str", _STR), _s("name", _STR), _s("screen_name", _STR),
    _s("location", _STR), _s("url", _STR), _s("description", _STR), _s("protected", _BOOL),
    _s("verified", _BOOL), _s("followers_count", _LONG), _s("friends_count", _LONG),
    _s("listed_count", _LONG), _s("favourites_count", _LONG), _s("statuses_count", _LONG),
    _s("created_at", _STR), _s("profile_banner_url", _STR), _s("profile_image_url_https", _STR),
    _s("default_profile", _BOOL), _s("default_profile_image", _BOOL),
    _s("withheld_in_countries", T.ArrayType(_STR)), _s("withheld_scope", _STR),
    _s("geo_enabled", _BOOL),
])

POINT = T.StructType([_s("coordinates", T.ArrayType(T.FloatType())), _s("type", _STR)])

PLACE = T.StructType([
    _s("country", _STR), _s("country_code", _STR), _s("full_name", _STR),
    _s("place_type", _STR), _s("url", _STR),
])


def _items(field):
    return T.ArrayType(T.StructType([_s(field, _STR)]))


ENTITIES = T.StructType([
    _s("user_mentions", _items("screen_name")), _s("hashtags", _items("text")),
    _s("media", _items("expanded_url")), _s("urls", _items("expanded_url")),
    _s("symbols", _items("text")),
])

POST = T.StructType([
    _s("created_at", _STR), _s("id", _LONG), _s("id_str", _STR), _s("text", _STR),
    _s("source", _STR), _s("truncated", _BOOL), _s("in_reply_to_status_id", _LONG),
    _s("in_reply_to_status_id_str", _STR), _s("in_reply_to_user_id", _LONG),
    _s("in_reply_to_user_id_str", _STR), _s("in_reply_to_screen_name", _STR),
    _s("user", USER), _s("coordinates", POINT), _s("place", PLACE),
    _s("quoted_status_id", _LONG), _s("quoted_status_id_str", _STR),
    _s("is_quote_status", _BOOL), _s("quote_count", _LONG), _s("reply_count", _LONG),
    _s("retweet_count", _LONG), _s("favorite_count", _LONG), _s("entities", ENTITIES),
    _s("favorited", _BOOL), _s("retweeted", _BOOL), _s("possibly_sensitive", _BOOL),
    _s("filter_level", _STR), _s("lang", _STR),
])


def post_schema(*paths: str) -> T.StructType:
    """The post schema cut down to the given dotted paths (``"user.location"``).

    Parsing only the fields a job reads lets the JSON parser skip the rest of
    each payload instead of materialising all 57 leaves. ``id`` is always kept
    because it decides whether a payload is a post. With no paths the full
    schema is returned.
    """
    if not paths:
        return POST
    wanted = {"id"} | set(paths)

    def prune(struct: T.StructType, prefix: str) -> T.StructType:
        fields = []
        for f in struct.fields:
            path = prefix + f.name
            if path in wanted:
                fields.append(f)
            elif isinstance(f.dataType, T.StructType) and any(w.startswith(path + ".") for w in wanted):
                fields.append(T.StructField(f.name, prune(f.dataType, path + "."), True))
        return T.StructType(fields)

    unknown = [p for p in wanted if not _has_path(POST, p)]
    if unknown:
        raise ValueError(f"not in the post schema: {sorted(unknown)}")
    return prune(POST, "")


def _has_path(struct: T.StructType, path: str) -> bool:
    head, _, rest = path.partition(".")
    for f in struct.fields:
        if f.name == head:
            if not rest:
                return True
            return isinstance(f.dataType, T.StructType) and _has_path(f.dataType, rest)
    return False


# Column widths of the serving table; text holds 200 characters, the rest 50.
SERVING_WIDTHS = {
    "screen_name": 50,
    "text": 200,
    "hashtags": 50,
    "coordinates": 50,
    "country": 50,
    "country_code": 50,
    "location": 50,
}

# Column order of the serving table; event_time is its primary key.
SERVING_COLUMNS = ["event_time", "screen_name", "text", "hashtags", "coordinates",
                   "country", "country_code", "location"]

SERVING = T.StructType(
    [T.StructField("event_time", T.TimestampType(), False)]
    + [T.StructField(c, T.StringType()) for c in SERVING_COLUMNS[1:]]
)

# The watched area as (west, south, east, north) in degrees, longitude first.
WATCHED_BOX = (22.0856083513, 44.3614785833, 40.0807890155, 52.3350745713)
