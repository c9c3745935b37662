"""Landed lines that hold anything but one JSON value, values at the edge, and interrupted commits."""

import pytest
from pyspark.sql import functions as F

from clicklake.functions.time import parse_event_time
from clicklake.operators.marts import approx_daily_active_users
from clicklake.sources import fs, lake
from clicklake.sources.snapshots import SnapshotTable, date_partition

# Made-up lines: (line, kind, event ids of its rows).
LINES = [
    ('\t[{"event_id":"a"},{"event_id":"b"}]', "array", ["a", "b"]),
    ('{"event_id":"a"} junk', "broken", [None]),
    ('{"event_id":"a"}{"event_id":"b"}', "broken", [None]),
    ('[{"event_id":"a"}] junk', "broken", [None]),
    ("{'event_id':'a'}", "broken", [None]),
    ('{"event_id":"a","price":NaN}', "object", ["a"]),
    ('{"event_id":"a"', "broken", [None]),
    (" ", "blank", []),
]


@pytest.mark.parametrize(("line", "kind", "ids"), LINES)
def test_a_line_is_one_json_value(spark, line, kind, ids):
    row = spark.createDataFrame([(line,)], "line string").select(lake.line_kind(), lake.parsed_ids(), lake.parsed_events()).first()
    assert row[0] == kind
    assert [r["event_id"] for r in row[1]] == [r["event_id"] for r in row[2]] == ids


def test_quoted_infinity_is_no_price(spark):
    lines = spark.createDataFrame([('{"event_id":"a","price":"Infinity"}',), ('{"event_id":"a","price":"-INF"}',), ('{"event_id":"a","price":2.5}',)], "line string")
    assert [r[0][0]["price"] for r in lines.select(lake.parsed_events()).collect()] == [None, None, 2.5]


def test_event_time_ends_where_the_text_ends(spark):
    times = spark.createDataFrame([("2025-09-01\n",), ("2025-09-01T10:00:00Z\n",), ("2025-09-01",)], "t string")
    assert [r[0] is None for r in times.select(parse_event_time("t")).collect()] == [True, True, False]


def test_empty_user_id_is_counted(spark):
    events = spark.createDataFrame([(u, "2025", "09", "01") for u in ("", "a", "b")], "user_id string, year string, month string, day string")
    events = events.withColumn("timestamp", F.lit("2025-09-01T10:00:00Z").cast("timestamp"))
    assert approx_daily_active_users(events).first()["unique_users_est"] == 3


def test_a_stopped_commit_leaves_the_table_usable(spark, scratch, monkeypatch):
    table = SnapshotTable(spark, f"{scratch}/t", spark.createDataFrame([], "date date, n int").schema, date_partition())
    rows = spark.sql("select date'2025-09-01' date, 1 n")
    table.overwrite(rows)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(fs, "_rename_new", stop)
        with pytest.raises(KeyboardInterrupt):
            table.overwrite(rows.withColumn("n", F.lit(2)))
    assert [r["n"] for r in table.read().collect()] == [1]
    table.overwrite(rows.withColumn("n", F.lit(3)))
    assert [r["n"] for r in table.read().collect()] == [3]
    assert not fs.create_new(spark, f"{scratch}/t/_commits/{1:020d}.json", "{}")
