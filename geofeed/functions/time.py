"""Event-time parsing for the feed's ``created_at`` text, and UTC calendar units.

Nothing here depends on the session time zone: text without an offset is
read as UTC, and days and hours are cut from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's own form without the leading weekday: 'Feb 24 05:07:09 +0200 2022'.
FEED_PATTERN = "MMM dd HH:mm:ss Z yyyy"
# Plain ISO text with an explicit zero offset appended: '2022-02-24 03:07:09 +0000'.
ISO_PATTERN = "yyyy-MM-dd HH:mm:ss Z"
# ISO with a T, as the delimited exports write it, after its trailing Z is
# replaced by an explicit zero offset.
ISO_T_PATTERN = "yyyy-MM-dd'T'HH:mm:ss Z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_feed_time(c) -> Column:
    """'Www Mmm dd HH:mm:ss +hhmm yyyy' with the offset applied; null otherwise.

    Spark cannot parse a weekday name, so the first four characters are dropped
    after checking that they look like one; the weekday is not validated.
    """
    c = _col(c)
    return F.when(
        c.rlike("^[A-Za-z]{3} "),
        F.try_to_timestamp(F.substring(c, 5, 1 << 20), F.lit(FEED_PATTERN)),
    )


def parse_iso_utc(c) -> Column:
    """'yyyy-MM-dd HH:mm:ss' read as UTC; null otherwise."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(ISO_PATTERN))


def parse_iso_zulu(c) -> Column:
    """'yyyy-MM-ddTHH:mm:ssZ' (a literal Z, meaning UTC); null otherwise."""
    c = _col(c)
    body = F.regexp_extract(c, r"^(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})Z$", 1)
    return F.when(body != "", F.try_to_timestamp(F.concat(body, F.lit(" +0000")), F.lit(ISO_T_PATTERN)))


def parse_event_time(c, *, zulu: bool = False) -> Column:
    """UTC timestamp from created_at text, or null when it cannot be read.

    Accepts the feed form and 'yyyy-MM-dd HH:mm:ss' (UTC). With ``zulu=True``
    'yyyy-MM-ddTHH:mm:ssZ' is accepted too. Impossible dates (Feb 30), empty
    or missing text give null; bad text never fails the job.
    """
    c = _col(c)
    forms = [parse_iso_zulu(c)] if zulu else []
    forms += [parse_iso_utc(c), parse_feed_time(c)]
    return F.coalesce(*forms)


def utc_day(ts) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_floor(ts, seconds: int) -> Column:
    """The timestamp cut down to a multiple of ``seconds`` since the epoch (UTC hours, quarters)."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def utc_hour(ts) -> Column:
    """The timestamp truncated to its UTC hour."""
    return utc_floor(ts, 3600)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds with microsecond fractions, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)
