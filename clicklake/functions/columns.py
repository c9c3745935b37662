"""Small column expressions shared by the cleaning step, the marts and the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicklake.functions.time import utc_date

# The event types the funnel counts, in funnel order, with the mart column each one fills.
FUNNEL_EVENT_TYPES = (
    ("page_view", "page_views"),
    ("click", "clicks"),
    ("add_to_cart", "adds_to_cart"),
    ("purchase", "purchases"),
)
KNOWN_EVENT_TYPES = tuple(t for t, _ in FUNNEL_EVENT_TYPES)
PURCHASE = "purchase"

# Default for a missing product id or category.
UNKNOWN = "unknown"

# Revenue is summed exactly as a decimal, so its value does not depend on row order.
REVENUE_DECIMAL = "decimal(38,10)"


def has_ids() -> Column:
    """Row keeps its place in silver: both event_id and user_id are present (empty text counts)."""
    return F.col("event_id").isNotNull() & F.col("user_id").isNotNull()


def clean_price(price: str | Column = "price") -> Column:
    """Price with NULL and NaN as 0.0."""
    p = F.col(price) if isinstance(price, str) else price
    return F.when(p.isNull() | F.isnan(p), F.lit(0.0)).otherwise(p)


def or_unknown(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(UNKNOWN))


def session_id(user_id: str = "user_id", ip: str = "ip_address", ts: str = "timestamp") -> Column:
    """Hex SHA-256 of user, address and the UTC event date joined by '-', NULL parts left out."""
    return F.sha2(F.concat_ws("-", F.col(user_id), F.col(ip), utc_date(ts).cast("string")), 256)


def revenue_sum(price: str | Column = "price") -> Column:
    """Sum of cleaned prices as a double, computed exactly (as a decimal) whenever the prices allow.

    Where a price or the total doesn't fit a decimal, the group's sum is the plain floating-point one,
    so it comes out as a double sum would, instead of failing or dropping the row.
    """
    p = clean_price(price)
    exact = p.try_cast(REVENUE_DECIMAL)
    total = F.when(F.count_if(exact.isNull()) == 0, F.try_sum(exact).cast("double"))
    return F.coalesce(total, F.sum(p))


def ratio_or_zero(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """scale * num / den as a double, 0.0 when the denominator is 0 or missing."""
    n = F.col(num) if isinstance(num, str) else num
    d = F.col(den) if isinstance(den, str) else den
    return F.coalesce(F.try_divide(n.cast("double") * F.lit(scale), d.cast("double")), F.lit(0.0))


def is_type(event_type: str) -> Column:
    """Exact, case-sensitive event type match.

    A NULL type gives NULL, which filters and ``count_if`` treat as no match; kept as a plain
    equality so that filters on it reach the Parquet scan.
    """
    return F.col("event_type") == F.lit(event_type)
