"""Dates reopened by late events, on hand-made events and a small warehouse."""

import datetime as dt

from rows import at, event, raw_frame

from clicklake import schemas
from clicklake.plans import jobs, late
from clicklake.sources.warehouse import Warehouse


def test_late_events_reopen_their_dates(spark, scratch):
    raw = raw_frame(
        spark,
        [
            event("a", "u1", "purchase", price=2.0),
            event("b", "u2", "purchase", price=3.0, day="06"),  # a day late
            event("c", "u3", timestamp=at("10:00:00", "2024-03-01")),  # nothing landed on 1 March
            event("d", "u3", timestamp=at("10:00:00", "2024-03-06"), day="06"),  # in time
            event("e", "u1", timestamp=at("10:00:00", "2024-03-04"), day="04"),
            event("f", "u1", "purchase", at("10:00:00", "2024-03-04"), category="x" * 51),  # late, and too long for the warehouse
        ],
    )
    wh = Warehouse(spark, f"{scratch}/wh")
    old = [(dt.date(2024, 3, d), 1, 1) for d in (1, 4, 5, 6)]
    wh.seed("daily_active_users", spark.createDataFrame(old, schemas.WAREHOUSE_SCHEMAS["daily_active_users"]))
    for run in ("first", "second"):
        report = late.publish_late_arrivals(spark, raw, wh, f"{scratch}/{run}").collect()
        got = {(r["table_name"], r["date"].day): (r["rows"], r["status"]) for r in report}
        assert got == {
            ("daily_active_users", 1): (1, "not_landed"), ("product_sales", 1): (0, "not_landed"), ("funnel_metrics", 1): (1, "not_landed"),
            ("daily_active_users", 4): (1, "loaded"), ("product_sales", 4): (1, "rejected"), ("funnel_metrics", 4): (1, "loaded"),
            ("daily_active_users", 5): (1, "loaded"), ("product_sales", 5): (1, "loaded"), ("funnel_metrics", 5): (1, "loaded"),
        }
        activity = {r["date"].day: (r["unique_users"], r["total_events"]) for r in wh.read("daily_active_users").collect()}
        assert activity == {1: (1, 1), 4: (1, 2), 5: (2, 2), 6: (1, 1)}
        assert [(r["date"].day, r["revenue"]) for r in wh.read("product_sales").collect()] == [(5, 5.0)]
    only_fourth = late.publish_late_arrivals(spark, raw, wh, f"{scratch}/third", ["2024-03-04"])
    assert only_fourth.count() == 0


def test_every_late_date_of_the_tables_is_reported(spark, sf0001):
    report = jobs.publish_late_arrivals(spark, sf0001)
    late_days = jobs.off_day_events(spark, sf0001).where("lag_days > 0").select("date").distinct().count()
    assert report.count() == 3 * late_days
