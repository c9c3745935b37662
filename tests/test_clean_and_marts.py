"""Cleaning and the three marts on hand-made rows with known answers."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from clicklake.functions import parse_event_time, utc_date, utc_hour
from clicklake.operators import clean, marts
from rows import SET_A, SET_B, event, raw_frame

D = dt.date(2024, 3, 5)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2025-09-01T00:06:44.000Z", dt.datetime(2025, 9, 1, 0, 6, 44)),
        ("2025-09-01T00:06:44.000+02:00", dt.datetime(2025, 8, 31, 22, 6, 44)),
        ("2025-09-01T00:06:44.000-05:00", dt.datetime(2025, 9, 1, 5, 6, 44)),
        ("2025-09-01T10:00:00.5+01:00", dt.datetime(2025, 9, 1, 9, 0, 0, 500000)),
        ("2025-09-01 10:00", dt.datetime(2025, 9, 1, 10, 0)),
        ("2025-09-01T10:00Z", dt.datetime(2025, 9, 1, 10, 0)),
        ("2025-09-01T10:00+02:00", dt.datetime(2025, 9, 1, 8, 0)),
        ("2025-09-01", dt.datetime(2025, 9, 1)),
        ("2025-09-01T10:00:00", dt.datetime(2025, 9, 1, 10, 0)),
        ("2025-09-31T10:00:00.000Z", None),
        ("31-09-2025T12:00", None),
        ("2025/09/03 10:00:00", None),
        ("1756700000", None),
        ("NaN", None),
        ("", None),
        ("not-a-time", None),
        ("2025-9-01T10:00:00Z", None),
        ("2025", None),
        (" 2025-09-01T10:00:00Z", None),
        (None, None),
    ],
)
def test_event_time_forms(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_event_time("s").alias("ts")).first()["ts"]
    assert got == expected


def test_date_and_hour_do_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-03-05T23:30:00-02:00",)], "s string").select(parse_event_time("s").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = df.select(utc_date("ts").alias("d"), utc_hour("ts").alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (r["d"], r["h"]) == (dt.date(2024, 3, 6), 1)


def test_silver_drops_only_missing_ids_and_fills_defaults(spark):
    rows = SET_A + [event("", "u8", price=float("nan")), event("e20", "u8 ", price=None, product_id=None)]
    silver = clean.to_silver(raw_frame(spark, rows))
    got = {r["event_id"]: r for r in silver.collect()}
    assert len(silver.collect()) == 9  # 11 rows, two without an id; the repeated e4 stays
    assert got[""]["price"] == 0.0
    assert got["e20"]["price"] == 0.0 and got["e20"]["product_id"] == "unknown" and got["e20"]["user_id"] == "u8 "
    assert got["e5"]["product_id"] == "unknown" and got["e5"]["category"] == "unknown" and got["e5"]["ip_address"] is None
    assert got["e1"]["hour"] == 0 and got["e4"]["hour"] == 23
    assert (got["e1"]["year"], got["e1"]["month"], got["e1"]["day"]) == ("2024", "03", "05")


def test_session_ids_follow_user_address_and_date(spark):
    silver = clean.to_silver(raw_frame(spark, SET_A)).collect()
    by_id = {r["event_id"]: r["session_id"] for r in silver}

    def sha(s):
        return hashlib.sha256(s.encode()).hexdigest()

    assert by_id["e1"] == by_id["e2"] == by_id["e4"] == sha("u1-1.1.1.1-2024-03-05")
    assert by_id["e3"] == sha("u1-1.1.1.2-2024-03-05")
    assert by_id["e5"] == sha("u2-2024-03-05")  # NULL address left out with its separator
    assert by_id["e1"].startswith("e4941afc5810")


def test_session_id_without_time_skips_the_date(spark):
    silver = clean.to_silver(raw_frame(spark, [event("x", "u1", timestamp="junk", ip_address="1.2.3.4")])).first()
    assert silver["session_id"] == hashlib.sha256(b"u1-1.2.3.4").hexdigest()
    assert silver["timestamp"] is None and silver["hour"] is None


def test_marts_on_set_a(spark):
    silver = clean.to_silver(raw_frame(spark, SET_A))
    built = marts.build_marts(silver)
    dau = built["daily_active_users"].collect()
    assert [(r["date"], r["unique_users"], r["total_events"]) for r in dau] == [(D, 3, 7)]
    sales = {(r["product_id"], r["category"]): (r["units_sold"], r["revenue"]) for r in built["product_sales"].collect()}
    assert sales == {("p1", "books"): (2, 20.0), ("unknown", "unknown"): (1, 0.0)}
    funnel = {r["device"]: r for r in built["funnel_metrics"].collect()}
    assert [funnel["desktop"][c] for c in ("page_views", "clicks", "adds_to_cart", "purchases")] == [1, 1, 1, 2]
    assert funnel["desktop"]["conversion_rate"] == 2.0
    assert [funnel["mobile"][c] for c in ("page_views", "purchases", "conversion_rate")] == [0, 1, 0.0]
    assert [funnel["tablet"][c] for c in ("page_views", "clicks", "adds_to_cart", "purchases")] == [0, 0, 0, 0]


def test_marts_on_sets_a_and_b(spark):
    silver = clean.to_silver(raw_frame(spark, SET_A + SET_B))
    built = marts.build_marts(silver)
    dau = sorted(
        ((r["date"], r["unique_users"], r["total_events"]) for r in built["daily_active_users"].collect()),
        key=lambda t: (t[0] is not None, t[0]),
    )
    assert dau == [(None, 1, 1), (D, 4, 9), (dt.date(2024, 3, 6), 1, 1)]
    sales = {(r["product_id"], r["category"]): (r["units_sold"], r["revenue"]) for r in built["product_sales"].collect()}
    assert sales[("p1", "home")] == (1, 5.5)
    funnel = built["funnel_metrics"].collect()
    assert len(funnel) == 6
    assert sum(1 for r in funnel if r["device"] is None) == 1


def test_marts_laws(spark, sf0001):
    from clicklake.sources import tables

    silver = clean.to_silver(tables.read_web_events(spark, sf0001))
    built = marts.build_marts(silver)
    n = silver.count()
    assert built["daily_active_users"].agg(F.sum("total_events")).first()[0] == n
    units = built["product_sales"].agg(F.sum("units_sold")).first()[0]
    assert units == built["funnel_metrics"].agg(F.sum("purchases")).first()[0]
    assert units == silver.where(F.col("event_type") == "purchase").count()
    # One landing day at a time gives the same rows as all days at once.
    days = [r[0] for r in silver.select(F.concat_ws("-", "year", "month", "day")).distinct().collect()][:3]
    parts = None
    for d in days:
        y, m, dd = d.split("-")
        one = marts.daily_active_users(silver.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == dd)))
        parts = one if parts is None else parts.unionByName(one)
    whole = built["daily_active_users"].where(F.concat_ws("-", "year", "month", "day").isin(days))
    assert sorted(map(tuple, parts.collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)


def test_result_does_not_depend_on_partitioning(spark, sf0001):
    from clicklake.sources import tables

    raw = tables.read_web_events(spark, sf0001)
    a = marts.product_sales(clean.to_silver(raw.repartition(1))).collect()
    b = marts.product_sales(clean.to_silver(raw.repartition(13, "event_id"))).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_dropped_rows_and_silver_make_up_the_input(spark):
    raw = raw_frame(spark, SET_A + [event(None, None)])
    dropped = clean.dropped_event_rows(raw).collect()
    assert sorted(r["reason"] for r in dropped) == ["missing_both", "missing_event_id", "missing_user_id"]
    assert len(dropped) + clean.to_silver(raw).count() == raw.count()


def test_revenue_with_infinite_or_huge_prices(spark):
    rows = [
        event("a", event_type="purchase", price=1.25),
        event("b", event_type="purchase", price=float("inf")),
        event("c", event_type="purchase", product_id="p2", price=1e30),
        event("d", event_type="purchase", product_id="p2", price=2.5),
        event("e", event_type="purchase", product_id="p3", price=0.1),
        event("f", event_type="purchase", product_id="p3", price=0.2),
    ]
    sales = {r["product_id"]: r["revenue"] for r in marts.product_sales(clean.to_silver(raw_frame(spark, rows))).collect()}
    assert sales["p1"] == float("inf")
    assert sales["p2"] == 1e30 + 2.5
    assert sales["p3"] == 0.3  # exact decimal sum, not 0.30000000000000004
