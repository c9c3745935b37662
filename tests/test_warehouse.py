"""Snapshot tables and the warehouse: atomic replaces, idempotent loads, rule checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.operators import clean, marts
from clicklake.operators.quality import days_frame
from clicklake.plans import publish
from clicklake.sources.snapshots import ConcurrentCommitError, SnapshotTable, date_partition
from clicklake.sources.warehouse import Warehouse
from rows import SET_A, SET_B, event, raw_frame

D5, D6 = dt.date(2024, 3, 5), dt.date(2024, 3, 6)
ACT = schemas.WAREHOUSE_SCHEMAS["daily_active_users"]


def _activity(spark, rows):
    return spark.createDataFrame(rows, ACT)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_dates_touches_only_those_dates(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.seed("daily_active_users", _activity(spark, [(D5, 1, 1), (D6, 2, 2)]))
    wh.replace_dates("daily_active_users", _activity(spark, [(D6, 9, 9), (D5, 7, 7)]), ["2024-03-06"])
    assert _sorted(wh.read("daily_active_users")) == [(D5, 1, 1), (D6, 9, 9)]
    # Replacing twice equals replacing once.
    wh.replace_dates("daily_active_users", _activity(spark, [(D6, 9, 9)]), ["2024-03-06"])
    assert _sorted(wh.read("daily_active_users")) == [(D5, 1, 1), (D6, 9, 9)]
    # A replaced date without rows ends up empty.
    wh.replace_dates("daily_active_users", _activity(spark, []), ["2024-03-05"])
    assert _sorted(wh.read("daily_active_users")) == [(D6, 9, 9)]


def test_failed_write_leaves_the_table_unchanged(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.seed("daily_active_users", _activity(spark, [(D5, 1, 1)]))
    before = wh.table("daily_active_users").version()
    # The division by zero fails inside the write job, after the old rows were already deleted in a
    # delete-then-insert load; here nothing is committed.
    bad = _activity(spark, [(D5, 5, 5)]).withColumn("unique_users", (F.col("unique_users") / F.lit(0)).cast("int"))
    with pytest.raises(Exception):
        wh.replace_dates("daily_active_users", bad, ["2024-03-05"])
    assert wh.table("daily_active_users").version() == before
    assert _sorted(wh.read("daily_active_users")) == [(D5, 1, 1)]


def test_a_second_writer_of_the_same_version_is_refused(spark, scratch):
    t = SnapshotTable(spark, f"{scratch}/t", ACT, date_partition())
    t.overwrite(_activity(spark, [(D5, 1, 1)]))
    base = t.version()
    t._commit(base, {}, "first")
    with pytest.raises(ConcurrentCommitError):
        t._commit(base, {}, "second")


def test_upsert_replaces_by_key_with_null_keys_equal(spark, scratch):
    schema = schemas.DAILY_ACTIVE_USERS_SCHEMA
    from clicklake.sources.lake import landing_key

    t = SnapshotTable(spark, f"{scratch}/u", schema, landing_key())
    first = spark.createDataFrame([("2024", "03", "05", None, 1, 1), ("2024", "03", "05", D5, 2, 2)], schema)
    t.upsert(first, ("year", "month", "day", "date"))
    t.upsert(spark.createDataFrame([("2024", "03", "05", None, 3, 3)], schema), ("year", "month", "day", "date"))
    assert sorted(map(tuple, t.read().collect()), key=repr) == sorted(
        [("2024", "03", "05", None, 3, 3), ("2024", "03", "05", D5, 2, 2)], key=repr
    )


def _gold(spark, rows):
    return marts.build_marts(clean.to_silver(raw_frame(spark, rows)))


def test_publish_holds_back_off_day_rows_and_checks_rules(spark, scratch):
    wh = Warehouse(spark, scratch)
    for name in schemas.MART_NAMES:
        wh.seed(name, spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS[name]))
    # Sets A and B: the funnel has a NULL device and sales repeat product p1 under two categories.
    gold = _gold(spark, SET_A + SET_B)
    report = publish.publish_marts(spark, gold, wh, days_frame(spark, ["2024-03-05", "2024-03-07"]))
    got = {(r["table_name"], str(r["run_date"])): (r["rows"], r["held_back"], r["status"]) for r in report.collect()}
    assert got[("daily_active_users", "2024-03-05")] == (1, 2, "loaded")
    assert got[("product_sales", "2024-03-05")][2] == "rejected"
    assert got[("funnel_metrics", "2024-03-05")][2] == "rejected"
    assert got[("daily_active_users", "2024-03-07")] == (0, 0, "skipped")
    assert _sorted(wh.read("daily_active_users")) == [(D5, 4, 9)]
    assert wh.read("product_sales").count() == 0 and wh.read("funnel_metrics").count() == 0


def test_oversized_values_are_rejected(spark, scratch):
    wh = Warehouse(spark, scratch)
    for name in schemas.MART_NAMES:
        wh.seed(name, spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS[name]))
    rows = [event("a", event_type="purchase", product_id="p" * 51), event("b", device="d" * 21)]
    report = publish.publish_marts(spark, _gold(spark, rows), wh, days_frame(spark, ["2024-03-05"]))
    status = {r["table_name"]: r["status"] for r in report.collect()}
    assert status == {"daily_active_users": "loaded", "product_sales": "rejected", "funnel_metrics": "rejected"}


def test_replace_checked_dates_clears_days_without_candidates(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.seed("daily_active_users", _activity(spark, [(D5, 1, 1), (D6, 2, 2), (dt.date(2024, 3, 7), 3, 3)]))
    # Landing day 03-06 holds only a row dated 03-05, so it has no candidate and loses its old row.
    rows = [event("a"), event("b", day="06"), event(None, "x", day="07")]
    mart = _gold(spark, rows)["daily_active_users"]
    replaced = publish.replace_checked_dates(wh, "daily_active_users", mart, days_frame(spark, ["2024-03-05", "2024-03-06", "2024-03-07"]))
    assert sorted(replaced) == ["2024-03-05", "2024-03-06", "2024-03-07"]
    assert _sorted(wh.read("daily_active_users")) == [(D5, 1, 1)]


def test_adopted_table_is_read_in_place_until_replaced(spark, scratch):
    src = f"{scratch}/export"
    _activity(spark, [(D5, 1, 1), (D6, 2, 2)]).write.parquet(src)
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.adopt("daily_active_users", src)
    assert _sorted(wh.read("daily_active_users")) == [(D5, 1, 1), (D6, 2, 2)]
    wh.replace_dates("daily_active_users", _activity(spark, [(D6, 5, 5)]), ["2024-03-06"])
    assert _sorted(wh.read("daily_active_users")) == [(D5, 1, 1), (D6, 5, 5)]
    assert "external:" not in str(wh.table("daily_active_users").manifest()["2024-03-06"])


def test_publish_from_lake_skips_a_missing_mart(spark, scratch):
    from clicklake.sources import lake as lake_mod

    gold = _gold(spark, [event("a"), event("b", event_type="purchase")])
    lake_mod.write_partitions(gold["daily_active_users"], f"{scratch}/gold/daily_active_users")
    lake_mod.write_partitions(gold["funnel_metrics"], f"{scratch}/gold/funnel_metrics")
    wh = Warehouse(spark, f"{scratch}/wh")
    for name in schemas.MART_NAMES:
        wh.seed(name, spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS[name]))
    report = publish.publish_from_lake(spark, f"{scratch}/gold", wh, days_frame(spark, ["2024-03-05"]), ["2024-03-05"])
    status = {r["table_name"]: r["status"] for r in report.collect()}
    assert status == {"daily_active_users": "loaded", "product_sales": "skipped", "funnel_metrics": "loaded"}
