"""Sources: the message topic, its parquet archive, landed feed files and exports."""

from geofeed.sources.topic import (
    archive_stream,
    read_landed_files,
    read_landed_table,
    read_topic,
    read_topic_archive,
    starting_offsets_json,
)

__all__ = [
    "archive_stream",
    "read_landed_files",
    "read_landed_table",
    "read_topic",
    "read_topic_archive",
    "starting_offsets_json",
]
