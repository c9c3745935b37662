"""Visits, carts, cohorts, product pairs, delays and repeats on hand-made events, with results worked out by hand."""

import datetime as dt

from rows import at, event, raw_frame

from clicklake import schemas
from clicklake.operators import clean, journeys
from clicklake.plans import dashboard


def _silver(spark, *rows):
    return clean.to_silver(raw_frame(spark, list(rows)))


def _rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_a_visit_lasts_until_a_pause_of_more_than_thirty_minutes(spark):
    silver = _silver(
        spark,
        event("a", timestamp=at("23:45:00")),
        event("b", "u1", "purchase", at("00:15:00", "2024-03-06"), price=2.5),  # 30 minutes later, next day: same visit
        event("c", timestamp="2024-03-06T00:45:00.001Z"),  # one millisecond too late
        event("d", timestamp="no time"),
        event("e", "u2", timestamp=at("23:50:00")),
    )
    got = _rows(journeys.user_visits(silver), "user_id", "events", "page_views", "purchases", "revenue")
    assert got == [("u1", 1, 1, 0, 0.0), ("u1", 2, 1, 1, 2.5), ("u2", 1, 1, 0, 0.0)]


def test_visits_before_1970_are_split_alike(spark):
    silver = _silver(spark, event("a", timestamp="1969-12-31T23:35:00Z"), event("b", timestamp="1970-01-01T00:25:00Z"))
    assert journeys.user_visits(silver).count() == 2


def test_a_cart_is_open_until_the_product_is_bought(spark):
    silver = _silver(
        spark,
        event("a", "u1", "add_to_cart", at("10:00:00")),
        event("b", "u1", "purchase", at("10:05:00")),
        event("c", "u1", "add_to_cart", at("11:00:00"), price=3.0),
        event("d", "u1", "add_to_cart", at("11:00:00"), price=4.0),
        event("e", "u2", "add_to_cart", at("12:00:00")),
        event("f", "u2", "purchase", at("12:00:00")),  # bought in the same second
        event("g", "u3", "add_to_cart", at("12:00:00"), product_id=None),
    )
    assert _rows(journeys.abandoned_carts(silver), "user_id", "product_id", "adds", "price") == [("u1", "p1", 2, 4.0)]


def test_cohorts_count_users_by_days_since_their_first_event(spark):
    silver = _silver(
        spark,
        event("a", "u1"), event("b", "u1"), event("c", "u2"),
        event("d", "u1", timestamp=at("08:00:00", "2024-03-07")),
        event("e", "u3", timestamp=at("08:00:00", "2024-03-07")),
    )
    first, third = dt.date(2024, 3, 5), dt.date(2024, 3, 7)
    assert _rows(journeys.cohort_retention(silver), "*") == [(first, 0, 2, 2, 100.0), (first, 2, 2, 1, 50.0), (third, 0, 1, 1, 100.0)]


def test_product_pairs_count_sessions_once(spark):
    silver = _silver(
        spark,
        event("a", "u1", product_id="p2"), event("b", "u1", product_id="p1"), event("c", "u1", product_id="p1"),
        event("d", "u2", product_id="p1"), event("e", "u2", "click", product_id="p2"),
    )
    assert _rows(journeys.products_viewed_together(silver), "*") == [("p1", "p2", 1, 2, 1)]


def test_delays_are_covered_from_early_to_late(spark):
    silver = _silver(spark, event("a"), event("b", timestamp=at("10:00:00", "2024-03-03")), event("c", timestamp=at("10:00:00", "2024-03-06")), event("d", timestamp="no time"))
    got = {r["lag_days"]: (r["events"], r["share_pct"], r["covered_pct"]) for r in journeys.late_arrival_profile(silver).collect()}
    assert got == {None: (1, 25.0, None), -1: (1, 25.0, 100 / 3), 0: (1, 25.0, 200 / 3), 2: (1, 25.0, 100.0)}


def test_repeats_across_landing_days_become_one_event(spark):
    silver = _silver(spark, event("a", day="06"), event("a", day="05"), event("a", day="05"), event("a", price=11.0), event("b", device=None), event("b", device=None))
    got = _rows(journeys.deduplicate_events(silver), "event_id", "price", "day", "deliveries")
    assert got == [("a", 10.0, "05", 3), ("a", 11.0, "05", 1), ("b", 10.0, "05", 2)]


def test_the_whole_page_of_the_newest_date(spark):
    day, before = dt.date(2024, 3, 5), dt.date(2024, 3, 4)
    activity = spark.createDataFrame([(day, 3, 9), (before, 2, 5)], schemas.WAREHOUSE_SCHEMAS["daily_active_users"])
    sales = spark.createDataFrame([(day, "p1", "books", 2, 8.0), (day, "p2", "art", 1, 9.0)], schemas.WAREHOUSE_SCHEMAS["product_sales"])
    funnel = spark.createDataFrame([(before, "mobile", 4, 2, 1, 1, 0.25)], schemas.WAREHOUSE_SCHEMAS["funnel_metrics"])
    page = {}
    for r in dashboard.whole_page(activity, sales, funnel).orderBy("section", "position").collect():
        page.setdefault(r["section"], []).append((r["position"], r["label"], r["value"], r["pct"]))
    assert page == {
        "kpi": [(1, "unique_users", 3.0, None), (2, "total_purchases", 0.0, None), (3, "total_revenue", 17.0, None), (4, "conversion_pct", 0.0, None)],
        "category": [(1, "books", 8.0, None), (2, "art", 9.0, None)],
        "product_revenue": [(1, "p2", 9.0, None), (2, "p1", 8.0, None)],
        "product_units": [(1, "p2", 1.0, None), (2, "p1", 2.0, None)],
        "trend_users": [(1, "2024-03-04", 2.0, None), (2, "2024-03-05", 3.0, None)],
        "trend_events": [(1, "2024-03-04", 5.0, None), (2, "2024-03-05", 9.0, None)],
    }
    older = dashboard.whole_page(activity, sales, funnel, "2024-03-04").where("section in ('funnel', 'device')")
    assert _rows(older, "section", "position", "value", "pct") == [
        ("device", 1, 4.0, 100.0), ("funnel", 1, 4.0, 100.0), ("funnel", 2, 2.0, 50.0), ("funnel", 3, 1.0, 25.0), ("funnel", 4, 1.0, 25.0)
    ]
    assert dashboard.whole_page(activity.limit(0), sales, funnel).count() == 0
