"""Reports and warehouse rules on hand-made rows: ties, zero views, oversized values, corrupt marts."""

import datetime as dt

import pytest

from clicklake import schemas
from clicklake.operators import quality, reports
from clicklake.operators.quality import days_frame
from clicklake.plans import publish
from clicklake.sources import lake
from clicklake.sources.warehouse import Warehouse

D = dt.date(2024, 3, 5)


def test_top_products_breaks_ties_by_product_id(spark):
    # Eleven made-up products with equal revenue, listed in reverse order.
    rows = [(D, f"p{i:02d}", "books", 1, 10.0) for i in reversed(range(11))]
    sales = spark.createDataFrame(rows, schemas.WAREHOUSE_SCHEMAS["product_sales"])
    got = reports.top_products(sales).orderBy("rank").collect()
    assert [r["product_id"] for r in got] == [f"p{i:02d}" for i in range(10)]
    assert [r["rank"] for r in got] == list(range(1, 11))


def test_zero_page_views_give_zero_percentages(spark):
    funnel = spark.createDataFrame(
        [(D, "desktop", 0, 3, 1, 2, 0.0), (D, "mobile", 0, 1, 0, 1, 0.0)], schemas.WAREHOUSE_SCHEMAS["funnel_metrics"]
    )
    activity = spark.createDataFrame([(D, 5, 9)], schemas.WAREHOUSE_SCHEMAS["daily_active_users"])
    sales = spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS["product_sales"])
    kpi = reports.kpi_summary(activity, sales, funnel).first()
    assert (kpi["total_purchases"], kpi["total_page_views"], kpi["total_revenue"], kpi["conversion_pct"]) == (3, 0, 0.0, 0.0)
    stages = {r["stage"]: (r["events"], r["pct_of_initial"]) for r in reports.funnel_stages(funnel).collect()}
    assert stages == {"Page Views": (0, 0.0), "Clicks": (4, 0.0), "Add to Cart": (1, 0.0), "Purchases": (3, 0.0)}
    assert {r["share_pct"] for r in reports.device_share(funnel).collect()} == {0.0}


def test_day_over_day_needs_the_calendar_day_before(spark):
    act = spark.createDataFrame(
        [(D, 10, 100), (D + dt.timedelta(days=1), 20, 50), (D + dt.timedelta(days=3), 5, 5)],
        schemas.WAREHOUSE_SCHEMAS["daily_active_users"],
    )
    empty_sales = spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS["product_sales"])
    empty_funnel = spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS["funnel_metrics"])
    got = {r["date"]: r for r in reports.kpi_day_over_day(act, empty_sales, empty_funnel).collect()}
    assert got[D + dt.timedelta(days=1)]["unique_users_change_pct"] == 100.0
    assert got[D + dt.timedelta(days=1)]["total_events_change_pct"] == -50.0
    assert got[D + dt.timedelta(days=1)]["total_revenue_change_pct"] is None  # yesterday's revenue is 0
    assert got[D + dt.timedelta(days=3)]["unique_users_change_pct"] is None  # no row the day before
    assert got[D]["unique_users_change_pct"] is None


def test_constraint_violations_report_every_rule(spark):
    mart = spark.createDataFrame(
        [
            ("2024", "03", "05", D, "p" * 51, "books", 1, 1.0),
            ("2024", "03", "05", D, "p" * 51, "home", 3_000_000_000, 2.0),
            ("2024", "03", "05", D + dt.timedelta(days=1), "p1", "c" * 51, 1, 1.0),
            ("2024", "03", "05", None, "p1", "books", 1, 1.0),
        ],
        schemas.PRODUCT_SALES_SCHEMA,
    )
    got = {(r["rule"], r["column_name"]): r["violations"] for r in quality.constraint_violations(mart, "product_sales").collect()}
    assert got[("max_length", "product_id")] == 2
    assert got[("max_length", "category")] == 1
    assert got[("int32", "units_sold")] == 1
    assert got[("not_null", "date")] == 1
    assert got[("run_date", "date")] == 2
    assert got[("unique_key", "date,product_id")] == 2
    assert got[("not_null", "revenue")] == 0


def test_a_corrupt_mart_fails_before_any_table_changes(spark, scratch):
    from rows import event, raw_frame
    from clicklake.operators import clean, marts

    gold = marts.build_marts(clean.to_silver(raw_frame(spark, [event("a")])))
    for name, df in gold.items():
        lake.write_partitions(df, f"{scratch}/gold/{name}")
    # Made-up damage: a file that is not Parquet inside the funnel mart's day folder.
    with open(f"{scratch}/gold/funnel_metrics/year=2024/month=03/day=05/part-broken.parquet", "w") as f:
        f.write("not parquet")
    wh = Warehouse(spark, f"{scratch}/wh")
    for name in schemas.MART_NAMES:
        wh.seed(name, spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS[name]))
    versions = {name: wh.table(name).version() for name in schemas.MART_NAMES}
    with pytest.raises(Exception):
        publish.publish_from_lake(spark, f"{scratch}/gold", wh, days_frame(spark, ["2024-03-05"]), ["2024-03-05"])
    assert {name: wh.table(name).version() for name in schemas.MART_NAMES} == versions


def test_dashboard_day_view_reads_one_date(spark, sf0001, scratch):
    from clicklake.plans import dashboard
    from clicklake.sources import tables

    wh = Warehouse(spark, f"{scratch}/wh")
    for name, table in schemas.PUBLISHED_TABLES.items():
        wh.adopt(name, tables.table_path(sf0001, table))
    date = dashboard.default_date(wh)
    view = dashboard.day_view(wh, date)
    kpi = view["kpi_summary"].collect()
    assert len(kpi) == 1 and str(kpi[0]["date"]) == date
    assert {str(r["date"]) for r in view["top_products"].collect()} <= {date}
    full = reports.kpi_summary(*(tables.read_published(spark, sf0001, m) for m in schemas.MART_NAMES))
    assert tuple(full.where(f"date = '{date}'").first()) == tuple(kpi[0])
    assert dashboard.history(wh)["available_dates"].count() == tables.read_published(spark, sf0001, "daily_active_users").count()
