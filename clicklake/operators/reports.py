"""Reporting queries over the warehouse tables, as a dashboard asks them.

Inputs are the warehouse tables (``daily_active_users``, ``product_sales``, ``funnel_metrics`` in their
warehouse shape). They are aggregates, so every report is small; the plans still avoid single-task
windows and cross joins, and per-date work is partitioned by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions import ratio_or_zero

FUNNEL_STAGES = (
    (1, "Page Views", "page_views"),
    (2, "Clicks", "clicks"),
    (3, "Add to Cart", "adds_to_cart"),
    (4, "Purchases", "purchases"),
)


def for_date(df: DataFrame, date: str) -> DataFrame:
    """One day's rows of any warehouse table; the filter reaches the scan."""
    return df.where(F.col("date") == F.lit(date).cast("date"))


def _daily_totals(sales: DataFrame, funnel: DataFrame) -> tuple[DataFrame, DataFrame]:
    revenue = sales.groupBy("date").agg(F.sum("revenue").alias("total_revenue"))
    funnel_sums = funnel.groupBy("date").agg(
        F.sum("purchases").cast("long").alias("total_purchases"),
        F.sum("page_views").cast("long").alias("total_page_views"),
    )
    return revenue, funnel_sums


def kpi_summary(activity: DataFrame, sales: DataFrame, funnel: DataFrame) -> DataFrame:
    """Headline figures per activity date; conversion is a ratio of sums, as a percentage."""
    revenue, funnel_sums = _daily_totals(sales, funnel)
    df = activity.join(funnel_sums, "date", "left").join(revenue, "date", "left")
    purchases = F.coalesce(F.col("total_purchases"), F.lit(0)).cast("long")
    views = F.coalesce(F.col("total_page_views"), F.lit(0)).cast("long")
    return df.select(
        "date",
        F.col("unique_users").cast("long").alias("unique_users"),
        F.col("total_events").cast("long").alias("total_events"),
        purchases.alias("total_purchases"),
        views.alias("total_page_views"),
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        ratio_or_zero(purchases, views, 100.0).alias("conversion_pct"),
    )


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """Four ordered stages per date, summed over devices, each as a percentage of page views."""
    sums = funnel.groupBy("date").agg(*[F.sum(c).cast("long").alias(c) for _, _, c in FUNNEL_STAGES])
    stages = F.array(
        *[
            F.struct(F.lit(order).alias("stage_order"), F.lit(name).alias("stage"), F.col(c).alias("events"))
            for order, name, c in FUNNEL_STAGES
        ]
    )
    return sums.select("date", "page_views", F.explode(stages).alias("s")).select(
        "date",
        F.col("s.stage_order").cast("int").alias("stage_order"),
        F.col("s.stage").alias("stage"),
        F.col("s.events").alias("events"),
        ratio_or_zero(F.col("s.events"), F.col("page_views"), 100.0).alias("pct_of_initial"),
    )


def device_share(funnel: DataFrame) -> DataFrame:
    """Each device's share of its date's page views (other events do not count)."""
    per_date = Window.partitionBy("date")
    return funnel.select(
        "date",
        "device",
        F.col("page_views").cast("long").alias("page_views"),
        ratio_or_zero(F.col("page_views"), F.sum("page_views").over(per_date), 100.0).alias("share_pct"),
    )


def category_revenue(sales: DataFrame) -> DataFrame:
    """Revenue per date and category, ordered by date, revenue ascending, then category."""
    return (
        sales.groupBy("date", "category")
        .agg(F.sum("revenue").alias("revenue"))
        .orderBy("date", "revenue", "category")
    )


def available_dates(activity: DataFrame) -> DataFrame:
    """Distinct loaded dates, newest first; the newest is the default report date."""
    dates = activity.select("date").distinct()
    newest = dates.agg(F.max("date").alias("newest"))
    return (
        dates.join(newest, F.col("date") == F.col("newest"), "left")
        .select("date", F.col("newest").isNotNull().alias("is_default"))
        .orderBy(F.col("date").desc())
    )


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """The k best products by revenue per date; ties go to the lower product_id, then category."""
    w = Window.partitionBy("date").orderBy(F.col("revenue").desc(), F.col("product_id"), F.col("category"))
    return (
        sales.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(
            "date",
            F.col("rank").cast("int"),
            "product_id",
            "category",
            F.col("units_sold").cast("int"),
            "revenue",
        )
    )


def activity_trend(activity: DataFrame) -> DataFrame:
    """Users and events per date as two series, oldest first."""
    return (
        activity.select(
            "date",
            F.col("unique_users").cast("long").alias("unique_users"),
            F.col("total_events").cast("long").alias("total_events"),
        )
        .unpivot("date", ["unique_users", "total_events"], "metric", "value")
        .orderBy("date", "metric")
    )


def preview(df: DataFrame, n: int = 5, key: tuple[str, ...] = ("date",)) -> DataFrame:
    """The first n rows in key order."""
    return df.orderBy(*key).limit(n)


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, one row per table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_day_over_day(activity: DataFrame, sales: DataFrame, funnel: DataFrame) -> DataFrame:
    """Headline figures per activity date with their change against the calendar day before.

    The change is NULL when the day before has no activity row or its figure is 0.
    """
    revenue, funnel_sums = _daily_totals(sales, funnel)
    today = activity.join(revenue, "date", "left").join(funnel_sums, "date", "left").select(
        "date",
        F.col("unique_users").cast("long").alias("unique_users"),
        F.col("total_events").cast("long").alias("total_events"),
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.col("total_purchases"), F.lit(0)).cast("long").alias("total_purchases"),
    )
    figures = ["unique_users", "total_events", "total_revenue", "total_purchases"]
    prev = today.select(
        F.date_add("date", 1).alias("date"), *[F.col(c).alias(f"prev_{c}") for c in figures]
    )
    joined = today.join(prev, "date", "left")

    def change(c: str):
        p = F.col(f"prev_{c}").cast("double")
        return F.when(p.isNotNull() & (p != 0), (F.col(c).cast("double") - p) * F.lit(100.0) / p)

    return joined.select("date", *figures, *[change(c).alias(f"{c}_change_pct") for c in figures])


def warehouse_reconciliation(warehouse_activity: DataFrame, rebuilt_activity: DataFrame) -> DataFrame:
    """Compare warehouse activity with rebuilt activity and classify every date of either."""
    wh = warehouse_activity.select(
        "date", F.col("unique_users").cast("long").alias("wh_users"), F.col("total_events").cast("long").alias("wh_events")
    )
    new = rebuilt_activity.select(
        "date", F.col("unique_users").cast("long").alias("new_users"), F.col("total_events").cast("long").alias("new_events")
    )
    joined = wh.join(new, "date", "full_outer")
    in_wh = F.col("wh_users").isNotNull() | F.col("wh_events").isNotNull()
    in_new = F.col("new_users").isNotNull() | F.col("new_events").isNotNull()
    same = (F.col("wh_users") == F.col("new_users")) & (F.col("wh_events") == F.col("new_events"))
    status = (
        F.when(~in_new, F.lit("only_warehouse"))
        .when(~in_wh, F.lit("only_rebuilt"))
        .when(same, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select("date", "wh_users", "wh_events", "new_users", "new_events", status.alias("status"))
