"""geofeed: Spark jobs that turn a feed of geotagged posts into queryable tables.

The library reads raw post payloads from a message topic (or its parquet
archive), landed JSON-lines files and delimited exports; parses them against a
fixed post schema; filters by place, profile location, bounding box, keyword or
a stable hash sample; shapes rows for a keyed serving table; and computes the
dashboard, quality, graph and model tables built on top of that feed.

Every transform is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function that works on batch and streaming input alike.
"""

__all__ = ["schemas"]
