"""Column expressions: casts, dates, key decoding, routing and path building."""

from trendlake.functions.columns import (
    calendar_date,
    form_decode,
    item_count,
    output_key,
    parse_utc_instant,
    path_segment,
    request_url,
    route_of_key,
    served_date_text,
    snapshot_date,
    strict_long,
    utc_date,
    utc_hour_start,
    with_page_token,
)

__all__ = [
    "calendar_date", "form_decode", "item_count", "output_key", "parse_utc_instant", "path_segment", "request_url",
    "route_of_key", "served_date_text", "snapshot_date", "strict_long", "utc_date", "utc_hour_start",
    "with_page_token",
]
