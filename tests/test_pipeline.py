"""The daily run and the backfill: retention gate, idempotent re-runs and untouched failing days."""

import datetime as dt
import json

import pytest

from clicklake import schemas
from clicklake.operators import clean
from clicklake.operators.quality import RetentionCheckFailed, assert_retention, landed_retention_report
from clicklake.plans import audit, daily
from clicklake.sources import lake
from clicklake.sources.warehouse import Warehouse
from rows import event, raw_frame


def _line(event_id, user_id="u1", event_type="page_view", ts="2024-03-05T10:00:00.000Z", product="p1", price=10.0):
    # Made-up landed event as NDJSON text.
    return json.dumps(
        {"event_id": event_id, "user_id": user_id, "event_type": event_type, "timestamp": ts,
         "product_id": product, "category": "books", "price": price, "device": "desktop", "ip_address": "1.1.1.1"}
    )


def _lines(spark, per_day):
    rows, i = [], 0
    for day, texts in per_day.items():
        y, m, d = day.split("-")
        for n, t in enumerate(texts, start=1):
            i += 1
            rows.append((i, y, m, d, "events-0001.json", n, t))
    return spark.createDataFrame(rows, schemas.LANDED_LINES_SCHEMA)


def _day(d, n_good, n_bad, purchase=True):
    texts = [_line(f"{d}-{k}", ts=f"{d}T10:00:00.000Z", event_type="purchase" if purchase and k == 0 else "page_view")
             for k in range(n_good)]
    return texts + ["{broken"] * n_bad


def _warehouse(spark, root):
    wh = Warehouse(spark, root)
    for name in schemas.MART_NAMES:
        wh.seed(name, spark.createDataFrame([], schemas.WAREHOUSE_SCHEMAS[name]))
    return wh


def _snapshot(spark, wh, lake_root):
    out = {name: sorted(map(tuple, wh.read(name).collect()), key=repr) for name in schemas.MART_NAMES}
    for name, df in daily.read_gold(spark, f"{lake_root}/gold").items():
        out[f"gold_{name}"] = sorted(map(tuple, df.collect()), key=repr)
    out["silver"] = sorted(
        map(tuple, lake.read_partitions(spark, f"{lake_root}/silver", schemas.SILVER_SCHEMA).collect()), key=repr
    )
    return out


def test_retention_boundaries(spark):
    lines = _lines(spark, {"2024-03-05": _day("2024-03-05", 19, 1), "2024-03-06": _day("2024-03-06", 18, 2),
                           "2024-03-07": ["{broken", "  "]})
    from clicklake.operators.quality import days_frame

    report = landed_retention_report(lines, days_frame(spark, ["2024-03-05", "2024-03-06", "2024-03-07", "2024-03-08"]))
    got = {r["day"]: (r["bronze_count"], r["silver_count"], r["match_pct"], r["status"]) for r in report.collect()}
    assert got["05"] == (20, 19, 95.0, "ok")
    assert got["06"] == (20, 18, 90.0, "below_threshold")
    assert got["07"] == (2, 0, 0.0, "silver_empty")
    assert got["08"] == (0, 0, None, "bronze_empty")


def test_array_lines_can_push_retention_above_100(spark):
    arr = "[" + ", ".join(_line(f"a{k}") for k in range(3)) + "]"
    report = landed_retention_report(_lines(spark, {"2024-03-05": [arr]}))
    r = report.first()
    assert (r["bronze_count"], r["silver_count"], r["match_pct"], r["status"]) == (1, 3, 300.0, "ok")


def test_failing_day_leaves_gold_and_warehouse_untouched(spark, scratch):
    wh = _warehouse(spark, f"{scratch}/wh")
    lines = _lines(spark, {"2024-03-05": _day("2024-03-05", 19, 1), "2024-03-06": _day("2024-03-06", 18, 2)})
    report = daily.daily_run(spark, lines, wh, f"{scratch}/lake")
    got = {str(r["run_date"]): (r["status"], r["published"]) for r in report.collect()}
    assert got == {"2024-03-05": ("ok", True), "2024-03-06": ("below_threshold", False)}
    dates = {r["date"] for r in wh.read("daily_active_users").collect()}
    assert dates == {dt.date(2024, 3, 5)}
    gold_days = {r["day"] for r in daily.read_gold(spark, f"{scratch}/lake/gold")["daily_active_users"].collect()}
    assert gold_days == {"05"}
    # Silver is written for every requested day, passing or not.
    silver_days = {r["day"] for r in lake.read_partitions(spark, f"{scratch}/lake/silver", schemas.SILVER_SCHEMA).collect()}
    assert silver_days == {"05", "06"}


def test_rerun_gives_identical_lake_and_warehouse(spark, scratch):
    wh = _warehouse(spark, f"{scratch}/wh")
    lines = _lines(spark, {"2024-03-05": _day("2024-03-05", 20, 0), "2024-03-06": _day("2024-03-06", 20, 0)})
    daily.daily_run(spark, lines, wh, f"{scratch}/lake")
    first = _snapshot(spark, wh, f"{scratch}/lake")
    daily.daily_run(spark, lines, wh, f"{scratch}/lake")
    assert _snapshot(spark, wh, f"{scratch}/lake") == first


def test_rerunning_one_day_changes_only_that_day(spark, scratch):
    wh = _warehouse(spark, f"{scratch}/wh")
    lines = _lines(spark, {"2024-03-05": _day("2024-03-05", 20, 0), "2024-03-06": _day("2024-03-06", 20, 0)})
    daily.daily_run(spark, lines, wh, f"{scratch}/lake")
    before = {r["date"]: r for r in wh.read("daily_active_users").collect()}
    # The 06 input now has fewer events and no purchase.
    again = _lines(spark, {"2024-03-06": _day("2024-03-06", 10, 0, purchase=False)})
    daily.daily_run(spark, again, wh, f"{scratch}/lake")
    after = {r["date"]: r for r in wh.read("daily_active_users").collect()}
    assert after[dt.date(2024, 3, 5)] == before[dt.date(2024, 3, 5)]
    assert after[dt.date(2024, 3, 6)]["total_events"] == 10
    sales_days = {r["day"] for r in daily.read_gold(spark, f"{scratch}/lake/gold")["product_sales"].collect()}
    assert sales_days == {"05"}  # the 06 sales partition was cleared, not left stale


def test_backfill_runs_each_valid_day_once_and_restarts_cleanly(spark, scratch):
    reqs = spark.createDataFrame(
        [
            (1, "2024-03-05", dt.datetime(2024, 3, 6, 0, 5), "scheduled", None),
            (2, "2024-03-05", dt.datetime(2024, 3, 6, 0, 7), "retry", None),
            (3, "2024-3-06", dt.datetime(2024, 3, 7, 0, 5), "manual", "analyst"),
            (4, "2024-03-07", dt.datetime(2024, 3, 8, 0, 5), "scheduled", None),
            (5, "2024-02-30", dt.datetime(2024, 3, 8, 0, 6), "manual", "analyst"),
            (6, "2024-03-08", dt.datetime(2024, 3, 9, 0, 6), "scheduled", None),
        ],
        "request_id long, run_date string, requested_at timestamp, trigger string, requested_by string",
    )
    raw = raw_frame(spark, [event("a"), event("b"), event(None, "x", day="07")])
    wh = _warehouse(spark, f"{scratch}/wh")
    report = daily.backfill_requested_runs(spark, reqs, raw, wh, f"{scratch}/lake")
    got = {str(r["run_date"]): (r["landed_rows"], r["silver_rows"], r["status"]) for r in report.collect()}
    assert got == {"2024-03-05": (2, 2, "ok"), "2024-03-07": (1, 0, "silver_empty"), "2024-03-08": (0, 0, "no_data")}
    first = _snapshot(spark, wh, f"{scratch}/lake")
    daily.backfill_requested_runs(spark, reqs, raw, wh, f"{scratch}/lake")
    assert _snapshot(spark, wh, f"{scratch}/lake") == first

    resolved = {r["run_date"]: (r["requests"], r["last_trigger"], r["status"]) for r in daily.resolve_run_dates(reqs, raw).collect()}
    assert resolved["2024-03-05"] == (2, "retry", "ready")
    assert resolved["2024-3-06"][2] == "invalid" and resolved["2024-02-30"][2] == "invalid"
    assert resolved["2024-03-08"][2] == "no_data"


def test_command_line_runs_the_daily_job_from_the_raw_lake(spark, scratch, capsys):
    from clicklake.__main__ import main

    raw = raw_frame(spark, [event("a"), event("b"), event(None, "c"), event("d", day="06")])
    lake.write_bronze(raw, f"{scratch}/bronze")
    with pytest.raises(RetentionCheckFailed, match="2024-03-05: below_threshold"):
        main(["daily-run", "--bronze", f"{scratch}/bronze", "--lake", f"{scratch}/lake", "--warehouse", f"{scratch}/wh",
              "--date", "2024-03-05", "--date", "2024-03-06"])
    out = capsys.readouterr().out
    assert "below_threshold" in out  # 2 of 3 lines on 03-05 keep both ids
    wh = Warehouse(spark, f"{scratch}/wh")
    assert [r["date"] for r in wh.read("daily_active_users").collect()] == []
    silver = lake.read_partitions(spark, f"{scratch}/lake/silver", schemas.SILVER_SCHEMA).collect()
    assert sorted(r["event_id"] for r in silver) == ["a", "b", "d"]


def test_audit_follows_each_day_through_the_layers(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    earlier = [(dt.date(2024, 3, 6), 7, 70)]
    for name in schemas.MART_NAMES:
        wh.seed(name, spark.createDataFrame(earlier if name == "daily_active_users" else [], schemas.WAREHOUSE_SCHEMAS[name]))
    late = _line("late", ts="2024-03-04T10:00:00.000Z")
    lines = _lines(spark, {"2024-03-05": [*_day("2024-03-05", 3, 0), late], "2024-03-06": _day("2024-03-06", 1, 1), "2024-03-07": [late]})
    report = daily.daily_run(spark, lines, wh, f"{scratch}/lake", ["2024-03-05", "2024-03-06", "2024-03-07", "2024-03-08"])
    found = audit.audit_stored_layers(spark, report, lines, wh, f"{scratch}/lake").collect()
    assert sorted((r["run_date"].day, *tuple(r)[1:]) for r in found) == [
        (5, 4, 4, 4, 1, 3, "ok"), (6, 2, 1, 0, 0, 70, "below_threshold"), (7, 1, 1, 1, 1, None, "ok"), (8, 0, 0, 0, 0, None, "bronze_empty"),
    ]
    with pytest.raises(RetentionCheckFailed, match="2024-03-06: below_threshold, 2024-03-08: bronze_empty"):
        assert_retention(report)


def test_marts_are_not_built_from_nothing(spark, scratch):
    from clicklake.__main__ import main

    daily.write_silver(spark, clean.to_silver(raw_frame(spark, [event("a")])), f"{scratch}/silver")
    with pytest.raises(SystemExit, match="no rows"):
        main(["build-marts", "--silver", f"{scratch}/silver", "--gold", f"{scratch}/gold", "--date", "2024-03-06"])


def test_edge_set_a_fails_the_gate(spark):
    from rows import SET_A

    names = [f.name for f in schemas.RAW_EVENT_SCHEMA.fields]
    texts = [json.dumps({k: v for k, v in zip(names, r[:9]) if v is not None}) for r in SET_A]
    texts += ["{broken", ""]  # each landed file ends with a broken and a blank line
    report = landed_retention_report(_lines(spark, {"2024-03-05": texts})).first()
    assert (report["bronze_count"], report["silver_count"]) == (11, 7)
    assert round(report["match_pct"], 2) == 63.64 and report["status"] == "below_threshold"
    parsed = lake.parse_landed_lines(_lines(spark, {"2024-03-05": texts}))
    assert parsed.count() == 10
