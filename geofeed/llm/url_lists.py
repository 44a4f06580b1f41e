"""Judge web captures by the URL list entries in force when each was fetched.

List entries are dated: a host, domain or path is listed one day and taken off
another. The entries of a pattern become intervals of validity, and every
capture is joined to the intervals of its own patterns that hold its fetch time.
Intervals and captures meet by pattern and month, so a pattern that nearly all
captures share is spread over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def url_patterns(url: str) -> F.Column:
    """Every pattern that may list a URL: its host, the domains above, and its path's beginnings.

    Scheme, user, port, query, fragment and a leading ``www.`` do not count.
    """
    address = F.regexp_replace(F.trim(F.col(url)), r"^[A-Za-z][A-Za-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.lower(F.substring_index(address, "/", 1)), r"^.*@|:\d*$", "")
    labels = F.split(F.regexp_replace(host, r"^www\.|\.$", ""), r"\.")
    site = F.array_join(labels, ".")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    parts = F.filter(F.split(F.when(address.contains("/"), F.regexp_replace(address, r"^[^/]*/", "")).otherwise(""), "/"), lambda p: p != "")
    paths = F.transform(parts, lambda _, i: F.concat(site, F.lit("/"), F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.array_distinct(F.filter(F.concat(domains, paths), lambda p: p != ""))


def validity(entries: DataFrame) -> DataFrame:
    """``pattern, list_name, verdict, valid_from, valid_to`` from dated entries.

    ``entries`` has ``list_name, pattern, verdict, listed_at``; a null verdict
    takes the pattern off its list. An entry holds until the next of its list
    and pattern. Of several at one time the last verdict by name counts, and
    taking off only if there is no other. Entries without pattern or time are
    left out.
    """
    entries = entries.where("pattern is not null and listed_at is not null")
    # Hosts are the same in any case, paths are not.
    pattern = F.concat(F.lower(F.substring_index("pattern", "/", 1)), F.regexp_extract("pattern", "/.*", 0))
    entries = entries.groupBy("list_name", pattern.alias("pattern"), "listed_at").agg(F.max("verdict").alias("verdict"))
    following = F.lead("listed_at").over(W.partitionBy("list_name", "pattern").orderBy("listed_at"))
    return entries.select(
        "pattern", "list_name", "verdict", F.col("listed_at").alias("valid_from"), following.alias("valid_to")
    ).where("verdict is not null")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``capture_id, n_entries, verdict, pattern, lists`` for each row of ``captures``.

    ``captures`` has ``capture_id, url, fetched_at``. ``n_entries`` counts the
    entries in force. The longest pattern decides; of equally long ones the
    last verdict by name. A capture without an entry, URL or fetch time has the
    verdict null. Repeated capture ids are judged as one capture.
    """
    last = captures.agg(F.max("fetched_at")).first()[0]
    month = lambda time: F.trunc(time, "month")
    until = F.least(F.coalesce("valid_to", F.lit(last).cast("timestamp")), F.lit(last).cast("timestamp"))
    spans = validity(entries).where(F.col("valid_from") <= F.lit(last).cast("timestamp")).select(
        "*", F.explode(F.sequence(month("valid_from"), month(until), F.expr("interval 1 month"))).alias("month")
    )
    asked = captures.select("capture_id", "fetched_at", F.explode(url_patterns("url")).alias("pattern"), month("fetched_at").alias("month"))
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = asked.join(spans, ["pattern", "month"]).where(in_force)
    best = F.max(F.struct(F.length("pattern").alias("size"), "verdict", "pattern"))
    judged = hits.groupBy("capture_id").agg(
        F.countDistinct("list_name", "pattern").alias("n_entries"), best.alias("best"), F.array_sort(F.collect_set("list_name")).alias("lists")
    )
    return captures.select("capture_id").distinct().join(judged, "capture_id", "left").select(
        "capture_id", F.coalesce("n_entries", F.lit(0)).alias("n_entries"), "best.verdict", "best.pattern", "lists"
    )
