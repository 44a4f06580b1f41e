"""Jobs over the feed's tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
parquet tables in ``data_dir`` (``topic_records``, ``landed_feed``,
``delimited_feed``, ``served_posts``, ``consumer_offsets``, ``rated_posts``)
and returns its result. Jobs that write tables or run streams put their output
under the session's shared checkpoint folder and return what they read back.
"""
