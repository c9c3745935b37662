"""Column expressions: event-time parsing and small guarded computations."""

from clicklake.functions.columns import (
    FUNNEL_EVENT_TYPES,
    KNOWN_EVENT_TYPES,
    PURCHASE,
    UNKNOWN,
    clean_price,
    has_ids,
    is_type,
    or_unknown,
    ratio_or_zero,
    revenue_sum,
    session_id,
)
from clicklake.functions.time import (
    EVENT_TIME_PATTERN,
    is_iso_date_text,
    landing_date,
    parse_event_time,
    utc_date,
    utc_hour,
)

__all__ = [
    "EVENT_TIME_PATTERN",
    "FUNNEL_EVENT_TYPES",
    "KNOWN_EVENT_TYPES",
    "PURCHASE",
    "UNKNOWN",
    "clean_price",
    "has_ids",
    "is_iso_date_text",
    "is_type",
    "landing_date",
    "or_unknown",
    "parse_event_time",
    "ratio_or_zero",
    "revenue_sum",
    "session_id",
    "utc_date",
    "utc_hour",
]
