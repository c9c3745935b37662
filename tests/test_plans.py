"""Physical-plan checks: pushdown, pruning, no Python evaluation, no needless shuffles."""

import pytest

from clicklake.operators import clean, marts, reports
from clicklake.plans import jobs
from clicklake.sources import tables


def plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_silver_is_one_scan_without_shuffle(spark, sf0001):
    p = plan(clean.to_silver(tables.read_web_events(spark, sf0001)))
    assert "Exchange" not in p
    assert "PushedFilters: [IsNotNull(event_id), IsNotNull(user_id)]" in p


def test_sales_pushes_the_purchase_filter_and_prunes_columns(spark, sf0001):
    p = plan(marts.product_sales(clean.to_silver(tables.read_web_events(spark, sf0001))))
    assert "EqualTo(event_type,purchase)" in p
    assert "device" not in p.split("ReadSchema:")[1].split("\n")[0]


def test_activity_reads_only_the_columns_it_needs(spark, sf0001):
    p = plan(marts.daily_active_users(clean.to_silver(tables.read_web_events(spark, sf0001))))
    schema = p.split("ReadSchema:")[1].split("\n")[0]
    for unused in ("price", "device", "category", "product_id", "ip_address"):
        assert unused not in schema


def test_top_products_limits_inside_the_window(spark, sf0001):
    p = plan(reports.top_products(tables.read_published(spark, sf0001, "product_sales")))
    assert "WindowGroupLimit" in p


def test_preview_is_a_top_n(spark, sf0001):
    p = plan(reports.preview(tables.read_published(spark, sf0001, "daily_active_users")))
    assert "TakeOrderedAndProject" in p


@pytest.mark.parametrize(
    "name",
    [
        "ingest_landed_events",
        "daily_active_users",
        "approx_daily_active_users",
        "retention_report",
        "landed_line_quality",
        "duplicate_event_ids",
        "hourly_activity",
        "kpi_day_over_day",
        "mart_invariants_check",
        "mart_constraint_violations",
    ],
)
def test_no_python_evaluation(spark, sf0001, name):
    p = plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in p and "PythonUDF" not in p


def test_lake_reads_prune_landing_days(spark, sf0001, scratch):
    from clicklake import schemas
    from clicklake.sources import lake

    lake.write_partitions(tables.read_web_events(spark, sf0001), f"{scratch}/bronze")
    df = lake.read_partitions(spark, f"{scratch}/bronze", schemas.BRONZE_SCHEMA, ["2025-09-03"])
    files = df.inputFiles()
    assert files and all("/year=2025/month=09/day=03/" in f for f in files)
    assert {r["day"] for r in df.select("day").distinct().collect()} == {"03"}


def test_mart_scans_read_only_the_day_asked_for(spark, sf0001, scratch):
    from clicklake import schemas
    from clicklake.sources import lake

    lake.write_partitions(clean.to_silver(tables.read_web_events(spark, sf0001)), f"{scratch}/silver")
    silver = lake.read_partitions(spark, f"{scratch}/silver", schemas.SILVER_SCHEMA, ["2025-09-03"])
    sales = marts.product_sales(silver)
    files = sales.inputFiles()
    assert files and all("/year=2025/month=09/day=03/" in f for f in files)
    assert "EqualTo(event_type,purchase)" in plan(sales)
