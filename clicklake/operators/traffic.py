"""Traffic reports from silver: how sessions convert and which users dominate a day's events.

Both are two-level aggregations: rows first collapse per session or per user (map-side combined,
so one busy session or user costs one row per task), and only those rows are shuffled again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions import PURCHASE, is_type, ratio_or_zero, revenue_sum, utc_date
from clicklake.schemas import LANDING_COLS


def session_conversion(silver: DataFrame) -> DataFrame:
    """Sessions, sessions with a purchase and the share of sessions that bought, per landing day and date.

    A session is the silver session id (one user on one address on one UTC date).
    """
    per_session = (
        silver.select(*LANDING_COLS, utc_date("timestamp").alias("date"), "session_id", "event_type")
        .groupBy(*LANDING_COLS, "date", "session_id")
        .agg(F.max(F.coalesce(is_type(PURCHASE), F.lit(False)).cast("int")).alias("bought"))
    )
    return (
        per_session.groupBy(*LANDING_COLS, "date")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("bought").cast("long").alias("purchasing_sessions"))
        .withColumn("session_conversion_pct", ratio_or_zero("purchasing_sessions", "sessions", 100.0))
    )


def top_active_users(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the most events per landing day, with their share of the day and their addresses.

    Ranks by events descending, ties to the lower user id. A user sending a large share of a day's
    events from many addresses is likely automated traffic.
    """
    per_user = silver.groupBy(*LANDING_COLS, "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("ip_address").alias("addresses")
    )
    w = Window.partitionBy(*LANDING_COLS).orderBy(F.col("events").desc(), F.col("user_id"))
    top = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    # A plain row count that reads no other column. Adaptive execution broadcasts its one row per
    # landing day once the measured size is known to be small, and shuffles otherwise.
    day_totals = silver.groupBy(*LANDING_COLS).agg(F.count(F.lit(1)).alias("day_events"))
    return top.join(day_totals, list(LANDING_COLS)).select(
        *LANDING_COLS,
        F.col("rank").cast("int"),
        "user_id",
        F.col("events").cast("long"),
        ratio_or_zero("events", "day_events", 100.0).alias("share_pct"),
        F.col("addresses").cast("long"),
    )


def repeat_buyers(silver: DataFrame) -> DataFrame:
    """Buyers per event date, and how many of them had already bought on an earlier date.

    Purchases first collapse to one row per (user, date), so a busy buyer has one row per date when
    the first purchase date is looked up. Rows without a readable time are left out.
    """
    bought = (
        silver.where(is_type(PURCHASE))
        .select("user_id", utc_date("timestamp").alias("date"))
        .where(F.col("date").isNotNull())
        .groupBy("user_id", "date")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return (
        bought.withColumn("first_date", F.min("date").over(Window.partitionBy("user_id")))
        .groupBy("date")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("first_date") < F.col("date")).alias("repeat_buyers"),
            F.sum("purchases").cast("long").alias("purchases"),
        )
        .withColumn("repeat_pct", ratio_or_zero("repeat_buyers", "buyers", 100.0))
    )


def category_share_by_device(silver: DataFrame) -> DataFrame:
    """Revenue per event date, device and category, with the category's share of that device's revenue.

    One aggregation over purchases; the device totals come from a window over the few aggregated
    category rows of each (date, device). A NULL device and a NULL date are groups of their own.
    """
    per_cat = (
        silver.where(is_type(PURCHASE))
        .select(utc_date("timestamp").alias("date"), "device", "category", "price")
        .groupBy("date", "device", "category")
        .agg(F.count(F.lit(1)).alias("units_sold"), revenue_sum("price").alias("revenue"))
    )
    device_revenue = F.sum("revenue").over(Window.partitionBy("date", "device"))
    return per_cat.select(
        "date",
        "device",
        "category",
        F.col("units_sold").cast("long"),
        "revenue",
        ratio_or_zero(F.col("revenue"), device_revenue, 100.0).alias("share_pct"),
    )
