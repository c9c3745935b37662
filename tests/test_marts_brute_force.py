"""The three marts against a plain-Python computation over generated rows, odd values included."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from clicklake.operators import clean, marts
from compare import assert_same_rows
from rows import event, raw_frame
from test_event_time_random import python_reading

TYPES = ["page_view", "click", "add_to_cart", "purchase", "purchase ", "Click", "refund", None]
DEVICES = ["desktop", "mobile", "tablet", None, "Mobile", "kiosk"]
TIMES = [
    "2024-03-05T10:00:00.000Z",
    "2024-03-05T23:30:00-02:00",
    "2024-03-04T22:00:00.000Z",
    "2024-03-05 08:15",
    "2024-03-06",
    "not-a-time",
    "",
    None,
]


def generated_rows(seed, n=400):
    # Made-up events: a small pool of users and products, one hot user, odd types, devices and times.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        user = "user_42" if rnd.random() < 0.3 else rnd.choice(["u1", "u2", "u3 ", "", None, "U1"])
        eid = None if rnd.random() < 0.05 else rnd.choice([f"e{i}", "dup", ""])
        product = rnd.choice(["p1", "p2", None])
        category = None if product is None else rnd.choice(["books", "home", None])
        price = rnd.choice([1.1, 2.25, 0.0, None, float("nan"), 19.99])
        day = rnd.choice(["05", "06"])
        rows.append(event(eid, user, rnd.choice(TYPES), rnd.choice(TIMES), product, category, price,
                          rnd.choice(DEVICES), rnd.choice(["1.1.1.1", None]), "2024", "03", day))
    return rows


def expected_marts(rows):
    dau_users, dau_events = defaultdict(set), defaultdict(int)
    sales = defaultdict(lambda: [0, Decimal(0)])
    funnel = defaultdict(lambda: [0, 0, 0, 0])
    for r in rows:
        eid, uid, etype, ts, product, category, price, device, ip, y, m, d = r
        if eid is None or uid is None:
            continue
        t = python_reading(ts)
        date = t.date() if t else None
        key = (y, m, d, date)
        dau_users[key].add(uid)
        dau_events[key] += 1
        p = 0.0 if price is None or math.isnan(price) else price
        if etype == "purchase":
            s = sales[key + (
                "unknown" if product is None else product,
                "unknown" if category is None else category,
            )]
            s[0] += 1
            s[1] += Decimal(repr(p))
        f = funnel[key + (device,)]
        for i, name in enumerate(["page_view", "click", "add_to_cart", "purchase"]):
            if etype == name:
                f[i] += 1
    dau = [k + (len(dau_users[k]), dau_events[k]) for k in dau_users]
    sal = [k + (v[0], float(v[1])) for k, v in sales.items()]
    fun = [k + tuple(v) + ((v[3] / v[0]) if v[0] else 0.0,) for k, v in funnel.items()]
    return dau, sal, fun


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_marts_match_brute_force(spark, seed):
    rows = generated_rows(seed)
    built = marts.build_marts(clean.to_silver(raw_frame(spark, rows)))
    dau, sal, fun = expected_marts(rows)
    assert_same_rows([tuple(r) for r in built["daily_active_users"].collect()], dau)
    assert_same_rows([tuple(r) for r in built["product_sales"].collect()], sal)
    assert_same_rows([tuple(r) for r in built["funnel_metrics"].collect()], fun)
    assert any(r[3] is None for r in dau) and any(r[3] == dt.date(2024, 3, 4) for r in dau)
