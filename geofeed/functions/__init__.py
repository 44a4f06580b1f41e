"""Column functions: each takes and returns a Spark ``Column``."""

from geofeed.functions.geo import in_box, has_point
from geofeed.functions.payload import (
    decode_text,
    parse_payload,
    payload_status,
    quarantine_reason,
    CORRUPT_COLUMN,
)
from geofeed.functions.render import coordinates_to_text, format_envelope, hashtags_to_text
from geofeed.functions.sampling import hash_bucket
from geofeed.functions.text import keyword_tokens, matched_terms, normalize_tag, text_key
from geofeed.functions.time import parse_event_time

__all__ = [
    "CORRUPT_COLUMN",
    "coordinates_to_text",
    "decode_text",
    "format_envelope",
    "has_point",
    "hash_bucket",
    "hashtags_to_text",
    "in_box",
    "keyword_tokens",
    "matched_terms",
    "normalize_tag",
    "parse_event_time",
    "parse_payload",
    "payload_status",
    "quarantine_reason",
    "text_key",
]
