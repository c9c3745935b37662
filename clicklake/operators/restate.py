"""Figures by true event date across all landing days, folding late arrivals into the day they happened.

The marts are grouped by landing day; these restatements drop the landing day from the key, so one
date's events from several landing days add up. They read silver only and need one aggregation each.
Where rows without a readable time are left out, the NULL-date group is dropped after aggregating, so
the event time is parsed once per row rather than once for a filter and again for the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake.functions import PURCHASE, landing_date, ratio_or_zero, utc_date, utc_hour
from clicklake.operators import marts
from clicklake.operators.marts import HLL_LG_CONFIG_K


def _dated_only(agg: DataFrame) -> DataFrame:
    return agg.where(F.col("date").isNotNull())


def activity_by_event_date(silver: DataFrame) -> DataFrame:
    """Distinct users, events and late events per event date (a user active in two landing days counts once)."""
    agg = (
        marts.with_event_date(silver)
        .groupBy("date")
        .agg(
            F.count_distinct("user_id").alias("unique_users"),
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(landing_date() > F.col("date")).alias("late_events"),
        )
    )
    return _dated_only(agg)


def sales_by_event_date(silver: DataFrame) -> DataFrame:
    """Product sales per event date, product and category; rows without a date are left out."""
    return _dated_only(marts.product_sales(silver, keys=("date",)))


def funnel_by_event_date(silver: DataFrame) -> DataFrame:
    """Device funnel per event date; rows without a date are left out."""
    return _dated_only(marts.funnel_metrics(silver, keys=("date",)))


def sales_by_category(silver: DataFrame) -> DataFrame:
    """Units and revenue per event date and category from purchases; NULL date is its own group."""
    return (
        marts.events_of_type(marts.with_event_date(silver), PURCHASE)
        .groupBy("date", "category")
        .agg(F.count(F.lit(1)).alias("units_sold"), marts.revenue_sum("price").alias("revenue"))
    )


def hourly_activity(silver: DataFrame) -> DataFrame:
    """Events and distinct users per UTC event date and hour; no time is one (NULL, NULL) group."""
    return (
        silver.select(utc_date("timestamp").alias("date"), utc_hour("timestamp").alias("hour"), "user_id")
        .groupBy("date", "hour")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("unique_users"))
    )


def daily_sessions(silver: DataFrame) -> DataFrame:
    """Distinct sessions, events and events per session per landing day and event date."""
    return (
        marts.with_event_date(silver)
        .groupBy("year", "month", "day", "date")
        .agg(F.count_distinct("session_id").alias("sessions"), F.count(F.lit(1)).alias("events"))
        .withColumn("events_per_session", ratio_or_zero("events", "sessions"))
    )


def approx_sessions_by_event_date(silver: DataFrame) -> DataFrame:
    """Sketch-estimated sessions and exact events per event date over all landing days."""
    agg = (
        marts.with_event_date(silver)
        .groupBy("date")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("session_id", HLL_LG_CONFIG_K)).alias("est"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    return agg.select("date", F.least(F.col("est"), F.col("events")).alias("sessions_est"), "events")
