"""Built-in column expressions for the pipeline's scalar work.

Everything here is a ``Column -> Column`` function made of Spark built-ins, so it
runs inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendlake.schemas import CATEGORY_MARKER, VIDEO_MARKER

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c) -> Column:
    """Count text as a 64-bit integer: an optional sign and ASCII digits within range.

    Anything else (empty text, ``'n/a'``, surrounding spaces, decimals, overflow)
    gives null.  A plain cast would accept ``' 12'``, so the shape is checked first.
    """
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("long"))


def calendar_date(c) -> Column:
    """The first ten characters of an ISO-8601 text as a date, or null.

    Only ``yyyy-MM-dd`` with a valid Gregorian day is accepted.  The text is read
    as a calendar date, so no time-zone shift can move it to another day.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), head.try_cast("date"))


def served_date_text(c) -> Column:
    """Publish date as served: ``yyyy-MM-dd`` text of :func:`calendar_date`."""
    return calendar_date(c).cast("string")


def snapshot_date(year="year", month="month", day="day") -> Column:
    """Date of a snapshot from its zero-padded year, month and day strings."""
    return F.concat_ws("-", _col(year), _col(month), _col(day)).try_cast("date")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts) -> Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    hours = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_HOUR))
    return F.timestamp_micros(hours * F.lit(_MICROS_PER_HOUR))


def parse_utc_instant(c) -> Column:
    """An ISO-8601 UTC time (``...T..:..:..Z``, fraction optional) as its UTC wall clock.

    The result is a ``timestamp_ntz``, so its hour and date are the UTC ones in any
    session time zone; an unreadable text gives null.
    """
    c = _col(c)
    shaped = c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z\z")
    wall = F.regexp_replace(F.regexp_replace(c, "Z$", ""), "T", " ")
    return F.when(shaped, wall.try_cast("timestamp_ntz"))


def form_decode(c) -> Column:
    """Form-decode an object key: ``+`` is a space, ``%XX`` a byte, bytes read as UTF-8.

    A ``%`` not followed by two hex digits is kept as it is; it is escaped as
    ``%25`` first because the built-in decoder rejects it.
    """
    escaped = F.regexp_replace(_col(c), r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)


def route_of_key(c) -> Column:
    """Cleaner route of an object key: ``'categories'``, ``'videos'`` or null.

    A case-sensitive substring test anywhere in the key; a key naming both
    datasets routes to categories.
    """
    c = _col(c)
    return (F.when(c.contains(CATEGORY_MARKER), F.lit("categories"))
            .when(c.contains(VIDEO_MARKER), F.lit("videos")))


def path_segment(c, name: str) -> Column:
    """Value of the first ``name=value`` path segment of a key, or null when absent."""
    c = _col(c)
    pattern = rf"(^|/){name}=([^/]*)"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 2))


def output_key(c) -> Column:
    """Clean-layer key of a routed raw key: every ``.json`` becomes ``.parquet``."""
    c = _col(c)
    return F.when(route_of_key(c).isNotNull(), F.replace(c, F.lit(".json"), F.lit(".parquet")))


def request_url(base, resource, region) -> Column:
    """API request URL of a resource and region, without any credential."""
    resource = _col(resource)
    region = _col(region)
    base = F.regexp_replace(_col(base), "/+$", "")
    return (F.when(resource == "videos",
                   F.concat(base, F.lit("/videos?part=id,snippet,statistics&chart=mostPopular&regionCode="), region))
            .when(resource == "videoCategories",
                  F.concat(base, F.lit("/videoCategories?part=snippet&regionCode="), region)))


def with_page_token(url, token) -> Column:
    """Adds ``&pageToken=`` to a request URL only when the token is non-empty."""
    url = _col(url)
    token = _col(token)
    return F.when(token.isNotNull() & (token != ""), F.concat(url, F.lit("&pageToken="), token)).otherwise(url)


def item_count(c) -> Column:
    """Number of elements of an array, 0 when the array is null (in any ANSI setting)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.size(c)).otherwise(F.lit(0))
