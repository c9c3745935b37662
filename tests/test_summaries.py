"""Ordered funnels, last views, and answers from daily summaries, against plain Python on random made-up events."""

import datetime as dt
import random
import time
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from rows import event, raw_frame

from clicklake.operators import clean, journeys

TYPES = ["page_view", "click", "add_to_cart", "purchase"]
START = dt.datetime(2024, 3, 5, 20)


@pytest.fixture(scope="module")
def events():
    """Rows of four users over three days, many at the same moment; user u0 has half of them."""
    draw = random.Random(7)
    rows = []
    for i in range(600):
        time = START + dt.timedelta(hours=draw.choice([0, 1, 2, 23, 24, 25, 47, 48]), minutes=draw.choice([0, 0, 30]))
        rows.append({
            "event_id": f"e{i}", "user_id": draw.choice(["u0", "u0", "u0", "u1", "u2", "u3"]), "event_type": draw.choices([*TYPES, "refund"], [5, 3, 3, 3, 1])[0],
            "timestamp": draw.choices([time, None], [30, 1])[0], "product_id": draw.choice(["p1", "p2", "p3", None]), "price": draw.choice([1.5, 2.0, 9.0, 0.0, None]),
            "device": draw.choice(["a", "b", None]), "category": draw.choice(["x", "y"]),
        })
    return rows


@pytest.fixture(scope="module")
def silver(spark, events):
    rows = [event(**(e | {"timestamp": e["timestamp"] and e["timestamp"].isoformat() + ".000Z"})) for e in events]
    return clean.to_silver(raw_frame(spark, rows)).repartition(3).cache()


def test_ordered_funnel_equals_following_every_page_view(silver, events):
    reached = defaultdict(int)
    dated = sorted((e for e in events if e["timestamp"]), key=lambda e: e["timestamp"])
    for view in (e for e in dated if e["event_type"] == "page_view"):
        at, step = view["timestamp"], 1
        while step < 4:
            later = [e["timestamp"] for e in dated if e["user_id"] == view["user_id"] and e["event_type"] == TYPES[step] and e["timestamp"] >= at]
            if not later or later[0] - view["timestamp"] > dt.timedelta(hours=24):
                break
            at, step = later[0], step + 1
        key = view["timestamp"].date(), view["user_id"]
        reached[key] = max(reached[key], step)
    expected = {(date, k): sum(n >= k for (d, _), n in reached.items() if d == date) for date in {d for d, _ in reached} for k in range(1, 5)}
    found = journeys.ordered_funnel(silver).collect()
    assert {(r["date"], r["stage_order"]): r["users"] for r in found} == expected and len(found) == len(expected)
    assert all(r["pct_of_initial"] == 100.0 * r["users"] / expected[r["date"], 1] for r in found)


def test_last_view_equals_looking_at_all_views(silver, events):
    expected = []
    for bought in (e for e in events if e["event_type"] == "purchase"):
        views = [e for e in events if e["event_type"] == "page_view" and e["user_id"] == bought["user_id"] and e["product_id"] == bought["product_id"] and e["timestamp"]]
        before = [e["timestamp"] for e in views if bought["timestamp"] and bought["product_id"] and e["timestamp"] <= bought["timestamp"]]
        at = max(before, default=None)
        expected.append((bought["event_id"], at, min((e["device"] for e in views if e["timestamp"] == at and e["device"]), default=None)))
    found = journeys.last_view_before_purchase(silver).collect()
    assert sorted((r["event_id"], r["viewed_at"], r["view_device"]) for r in found) == sorted(expected)


def test_ordered_funnel_of_a_very_busy_user(spark):
    """A user with 200,000 moments on one date takes time in proportion to them, not to their pairs."""
    moments = 200_000
    silver = spark.range(moments).select(
        F.lit("busy").alias("user_id"), F.element_at(F.lit(TYPES), (F.col("id") % 4 + 1).cast("int")).alias("event_type"),
        F.timestamp_micros(F.lit(1_709_596_800_000_000) + F.col("id") * 100_000).alias("timestamp"),
    )
    started = time.monotonic()
    found = journeys.ordered_funnel(silver).collect()
    assert sorted(tuple(r)[1:4:2] for r in found) == [(k, 1) for k in range(1, 5)]
    assert time.monotonic() - started < 60
