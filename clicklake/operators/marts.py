"""The three daily gold marts, built from silver.

Every mart groups by landing day (``year, month, day``) and the UTC event date, so a multi-day run
equals the union of single-day runs and late events form extra rows under their landing day.

Scale notes: each mart is one hash aggregation with a map-side partial step, so a hot user or product
is combined inside each task before the shuffle. The exact distinct count shuffles on
(group, user_id) first, which spreads a busy day across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions import FUNNEL_EVENT_TYPES, PURCHASE, is_type, ratio_or_zero, revenue_sum, utc_date
from clicklake.schemas import LANDING_COLS

# Register precision of the approximate distinct count (2^14 registers, about 0.8% standard error).
# Small groups stay in the sketch's exact list mode.
HLL_LG_CONFIG_K = 14


def with_event_date(silver: DataFrame) -> DataFrame:
    """Adds ``date``: the UTC calendar date of the event time, NULL without a readable time."""
    return silver.withColumn("date", utc_date("timestamp"))


def events_of_type(df: DataFrame, event_type: str) -> DataFrame:
    """Rows of exactly this event type (case-sensitive, no trimming)."""
    return df.where(is_type(event_type))


def daily_active_users(silver: DataFrame, keys: tuple[str, ...] = (*LANDING_COLS, "date")) -> DataFrame:
    """Exact distinct users and event count per landing day and event date, over every event type."""
    return (
        with_event_date(silver)
        .groupBy(*keys)
        .agg(
            F.count_distinct("user_id").alias("unique_users"),
            F.count(F.lit(1)).alias("total_events"),
        )
    )


def approx_daily_active_users(silver: DataFrame, keys: tuple[str, ...] = (*LANDING_COLS, "date")) -> DataFrame:
    """Like :func:`daily_active_users` with a sketch-based distinct count, cheaper at scale.

    The estimate is capped by the exact event count, which it can never truly exceed. Ids get a prefix
    because a sketch ignores empty text, which is a valid id.
    """
    agg = (
        with_event_date(silver)
        .groupBy(*keys)
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), HLL_LG_CONFIG_K)).alias("est"),
            F.count(F.lit(1)).alias("total_events"),
        )
    )
    return agg.select(
        *keys, F.least(F.col("est"), F.col("total_events")).alias("unique_users_est"), "total_events"
    )


def product_sales(silver: DataFrame, keys: tuple[str, ...] = (*LANDING_COLS, "date")) -> DataFrame:
    """Units sold and revenue per landing day, event date, product and category, from purchases.

    One purchase event is one unit; revenue sums prices exactly (NULL and NaN count as 0).
    """
    return (
        events_of_type(with_event_date(silver), PURCHASE)
        .groupBy(*keys, "product_id", "category")
        .agg(F.count(F.lit(1)).alias("units_sold"), revenue_sum("price").alias("revenue"))
    )


def with_conversion_rate(df: DataFrame) -> DataFrame:
    """purchases / page_views as a fraction, 0.0 without page views; it may exceed 1."""
    return df.withColumn("conversion_rate", ratio_or_zero("purchases", "page_views"))


def funnel_metrics(silver: DataFrame, keys: tuple[str, ...] = (*LANDING_COLS, "date")) -> DataFrame:
    """Counts of page views, clicks, cart adds and purchases per landing day, event date and device.

    These count events, with no per-user or ordering logic. A NULL device is its own group, and rows
    of other event types still create their group, which may hold only zeros.
    """
    counts = [F.count_if(is_type(t)).alias(col) for t, col in FUNNEL_EVENT_TYPES]
    return with_event_date(silver).groupBy(*keys, "device").agg(*counts).transform(with_conversion_rate)


def build_marts(silver: DataFrame) -> dict[str, DataFrame]:
    """The three marts over the same silver input."""
    return {
        "daily_active_users": daily_active_users(silver),
        "product_sales": product_sales(silver),
        "funnel_metrics": funnel_metrics(silver),
    }
