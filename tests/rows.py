"""Small hand-made event rows for tests. Every value here is made up for the tests."""

from __future__ import annotations

from clicklake import schemas

FIELDS = [f.name for f in schemas.BRONZE_SCHEMA.fields]


def event(
    event_id="e1",
    user_id="u1",
    event_type="page_view",
    timestamp="2024-03-05T10:00:00.000Z",
    product_id="p1",
    category="books",
    price=10.0,
    device="desktop",
    ip_address="1.1.1.1",
    year="2024",
    month="03",
    day="05",
):
    return (event_id, user_id, event_type, timestamp, product_id, category, price, device, ip_address, year, month, day)


def at(time: str, day: str = "2024-03-05") -> str:
    return f"{day}T{time}.000Z"


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.BRONZE_SCHEMA)


# Edge set A: one landing day 2024-03-05 (see the cleaning tests for what each row covers).
SET_A = [
    event("e1", "u1", "page_view", at("00:00:00")),
    event("e2", "u1", "click", at("09:15:00")),
    event("e3", "u1", "add_to_cart", at("09:16:00"), ip_address="1.1.1.2"),
    event("e4", "u1", "purchase", at("23:59:59")),
    event("e4", "u1", "purchase", at("23:59:59")),
    event("e5", "u2", "purchase", at("12:00:00"), None, None, None, "mobile", None),
    event("e6", "u3", "refund", at("13:00:00"), "p2", "home", 4.5, "tablet", "3.3.3.3"),
    event(None, "u9", "click", at("14:00:00"), "p2", "home", 4.5, "mobile", "9.9.9.9"),
    event("e7", None, "click", at("15:00:00"), "p2", "home", 4.5, "mobile", "9.9.9.9"),
]

# Edge set B: same landing day; unreadable time, next UTC day, a product under two categories, NULL device.
SET_B = [
    event("e8", "u4", "page_view", "not-a-time", "p2", "home", 4.5, "mobile", "4.4.4.4"),
    event("e9", "u4", "page_view", "2024-03-05T23:30:00-02:00", "p2", "home", 4.5, "mobile", "4.4.4.4"),
    event("e10", "u2", "purchase", at("16:00:00"), "p1", "home", 5.5, "mobile", "2.2.2.2"),
    event("e11", "u5", "click", at("17:00:00"), "p2", "home", 4.5, None, "5.5.5.5"),
]
