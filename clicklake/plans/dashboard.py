"""The dashboard's views over the warehouse: one day's page and the whole history.

A day's page reads only that date's folder of each table; the history reads the activity table.
Every view is a lazy DataFrame, so a caller shows, collects or writes it as it needs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicklake.functions import ratio_or_zero
from clicklake.operators import reports
from clicklake.sources.warehouse import Warehouse


def default_date(warehouse: Warehouse) -> str | None:
    """The newest loaded date (the page's default), or None when nothing is loaded."""
    rows = reports.available_dates(warehouse.read("daily_active_users")).where("is_default").collect()
    return str(rows[0]["date"]) if rows else None


def day_view(warehouse: Warehouse, date: str) -> dict[str, DataFrame]:
    """Headline figures, funnel stages, device share, category revenue and top products of one date."""
    activity = warehouse.read("daily_active_users", [date])
    sales = warehouse.read("product_sales", [date])
    funnel = warehouse.read("funnel_metrics", [date])
    return {
        "kpi_summary": reports.kpi_summary(activity, sales, funnel),
        "funnel_stages": reports.funnel_stages(funnel),
        "device_share": reports.device_share(funnel),
        "category_revenue": reports.category_revenue(sales),
        "top_products": reports.top_products(sales),
    }


def history(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Loaded dates, the activity trend and a preview of the activity table."""
    activity = warehouse.read("daily_active_users")
    return {
        "available_dates": reports.available_dates(activity),
        "activity_trend": reports.activity_trend(activity),
        "activity_preview": reports.preview(activity),
    }


def _section(df: DataFrame, section: str, order: str | list[Column], label: str | Column, value: str, pct: str | None = None) -> DataFrame:
    """Rows of one page section, numbered from 1. Each holds one date's figures or one row per date."""
    number = F.row_number().over(Window.partitionBy(F.lit(section)).orderBy(order))
    share = F.col(pct) if pct else F.lit(None)
    return df.select(
        F.lit(section).alias("section"), number.alias("position"), F.col(label) if isinstance(label, str) else label, F.col(value).cast("double"), share.cast("double")
    ).toDF("section", "position", "label", "value", "pct")


def whole_page(activity: DataFrame, sales: DataFrame, funnel: DataFrame, report_date: str | None = None) -> DataFrame:
    """Every figure of the page for one date, by default the newest, one row per section and position.

    Headline figures are 0 where their table lacks the date; other sections of that table have no rows
    then. Without any activity there is no page.
    """
    newest = activity.agg(F.max("date").alias("date")).first()["date"]
    if newest is None:
        return _section(activity, "trend_users", "date", F.col("date").cast("string"), "unique_users")
    date = report_date or str(newest)
    day, sold, steps = (reports.for_date(df, date) for df in (activity, sales, funnel))

    totals = (
        day.agg(F.sum("unique_users").alias("users"))
        .join(steps.agg(F.sum("purchases").alias("purchases"), F.sum("page_views").alias("views")))
        .join(sold.agg(F.sum("revenue").alias("revenue")))
    )
    figures = {
        "unique_users": F.col("users"),
        "total_purchases": F.col("purchases"),
        "total_revenue": F.col("revenue"),
        "conversion_pct": ratio_or_zero("purchases", "views", 100.0),
    }
    rows = [
        F.struct(F.lit(i).alias("order"), F.lit(name).alias("name"), F.coalesce(figure.cast("double"), F.lit(0.0)).alias("value"))
        for i, (name, figure) in enumerate(figures.items())
    ]
    top = reports.top_products(sold)
    date_text = F.col("date").cast("string")
    sections = [
        _section(totals.select(F.inline(F.array(*rows))), "kpi", "order", "name", "value"),
        _section(reports.funnel_stages(steps), "funnel", "stage_order", "stage", "events", "pct_of_initial"),
        _section(reports.device_share(steps), "device", "device", "device", "page_views", "share_pct"),
        _section(reports.category_revenue(sold), "category", [F.col("revenue"), F.col("category")], "category", "revenue"),
        _section(top, "product_revenue", "rank", "product_id", "revenue"),
        _section(top, "product_units", "rank", "product_id", "units_sold"),
        _section(activity, "trend_users", "date", date_text, "unique_users"),
        _section(activity, "trend_events", "date", date_text, "total_events"),
    ]
    return reduce(DataFrame.unionByName, sections)
