"""Raw and Parquet lake: NDJSON round trips, day-scoped replacement, line parsing."""

import json
import math
import os

from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.sources import lake, tables
from compare import assert_same_rows
from conftest import data_root
from rows import event, raw_frame


def _rows(df):
    return [tuple(r) for r in df.select(*[f.name for f in schemas.BRONZE_SCHEMA.fields]).collect()]


def test_bronze_round_trip_keeps_every_row(spark, scratch):
    # Made-up rows: NULLs, NaN, empty text, non-ASCII, trailing spaces and an exact repeat.
    rows = [
        event("e1", "u1", price=float("nan")),
        event("e1", "u1", price=float("nan")),
        event("", "user_42 ", "Click", "not-a-time", None, None, None, None, None),
        event("é€", "Zürich", "purchase ", "2024-03-05T10:00:00+02:00", "p" * 60, "home", 0.0, "kiosk", "::1"),
        event(None, None, None, None, None, None, None, None, None, "2024", "03", "06"),
    ]
    root = f"{scratch}/bronze"
    lake.write_bronze(raw_frame(spark, rows), root)
    back = _rows(lake.read_bronze(spark, root))
    assert_same_rows(back, rows)
    assert [n for n in os.listdir(root) if not n.startswith(("_", "."))] == ["year=2024"]
    assert sorted(os.listdir(f"{root}/year=2024")) == ["month=03"]


def test_landing_again_replaces_only_that_day(spark, scratch):
    root = f"{scratch}/bronze"
    lake.write_bronze(raw_frame(spark, [event("a", day="05"), event("b", day="06")]), root)
    lake.write_bronze(raw_frame(spark, [event("c", day="06"), event("d", day="06")]), root)
    got = sorted((r["event_id"], r["day"]) for r in lake.read_bronze(spark, root).collect())
    assert got == [("a", "05"), ("c", "06"), ("d", "06")]
    # Landing the same input twice gives the same read-back.
    lake.write_bronze(raw_frame(spark, [event("c", day="06"), event("d", day="06")]), root)
    assert sorted((r["event_id"], r["day"]) for r in lake.read_bronze(spark, root).collect()) == got


def test_month_folder_stays_zero_padded(spark, scratch):
    root = f"{scratch}/silver"
    df = raw_frame(spark, [event("a")])
    lake.write_partitions(df, root)
    back = lake.read_partitions(spark, root, schemas.BRONZE_SCHEMA)
    assert back.first()["month"] == "03"
    lake.write_partitions(back, f"{scratch}/again")
    assert os.listdir(f"{scratch}/again/year=2024") == ["month=03"]


def test_clearing_a_day_removes_its_old_rows(spark, scratch):
    root = f"{scratch}/gold"
    lake.write_partitions(raw_frame(spark, [event("a", day="05"), event("b", day="06")]), root)
    lake.clear_partitions(spark, root, schemas.BRONZE_SCHEMA, ["2024-03-06"])
    assert [r["event_id"] for r in lake.read_partitions(spark, root, schemas.BRONZE_SCHEMA).collect()] == ["a"]


def _expected_from_python(line: str):
    """Brute-force reading of one landed line with Python's json module."""
    if line.strip() == "" and all(c in " \t\n\r\x0b\x0c" for c in line):
        return []
    try:
        value = json.loads(line)
    except ValueError:
        return [tuple([None] * 9)]
    if isinstance(value, list) and line.lstrip().startswith("["):
        if all(isinstance(v, dict) for v in value):
            return [_fields(v) for v in value]
        return [tuple([None] * 9)]
    if isinstance(value, dict):
        return [_fields(value)]
    return [tuple([None] * 9)]


def _fields(obj: dict):
    out = []
    for name in schemas.EVENT_FIELDS:
        v = obj.get(name)
        if name == "price":
            if isinstance(v, bool) or v is None:
                out.append(None)
            elif isinstance(v, (int, float)):
                out.append(float(v))
            elif v == "NaN":
                out.append(float("nan"))
            else:
                out.append(None)
        elif v is None:
            out.append(None)
        elif isinstance(v, str):
            out.append(v)
        elif isinstance(v, bool):
            out.append("true" if v else "false")
        elif isinstance(v, (int, float)):
            out.append(json.dumps(v))
        else:
            out.append(json.dumps(v, separators=(",", ":"), ensure_ascii=False))
    return tuple(out)


def test_landed_lines_parse_like_a_json_reader(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    lines = tables.read_landed_lines(spark, data_dir)
    expected = []
    for r in lines.collect():
        for fields in _expected_from_python(r["line"]):
            expected.append(fields + (r["year"], r["month"], r["day"], r["file_name"], r["line_no"]))
    got = [tuple(r) for r in lake.parse_landed_lines(lines).collect()]
    assert len(got) == len(expected)
    assert_same_rows(got, expected)


def test_special_lines(spark):
    # Made-up lines: a numeric id, quoted prices, an array, broken text and blanks.
    texts = [
        '{"event_id": "a", "user_id": 1201, "price": "16.99", "utm": {"s": 1}}',
        '{"event_id": "b", "user_id": "u", "price": "NaN"}',
        '[{"event_id": "c1"}, {"event_id": "c2", "price": 2}]',
        "{broken",
        "<html><body>502 Bad Gateway</body></html>",
        "event_id,user_id,event_type",
        "",
        "   ",
    ]
    df = spark.createDataFrame(
        [(i, "2024", "03", "05", "events-x.json", i + 1, t) for i, t in enumerate(texts)], schemas.LANDED_LINES_SCHEMA
    )
    got = lake.parse_landed_lines(df).orderBy("line_no", "event_id").collect()
    assert len(got) == 7
    assert (got[0]["user_id"], got[0]["price"]) == ("1201", None)
    assert math.isnan(got[1]["price"])
    assert [r["event_id"] for r in got[2:4]] == ["c1", "c2"]
    assert all(all(r[f] is None for f in schemas.EVENT_FIELDS) for r in got[4:])
    kinds = df.select(lake.line_kind("line").alias("k")).collect()
    assert [r["k"] for r in kinds] == ["object", "object", "array", "broken", "broken", "broken", "blank", "blank"]


def test_landed_raw_lines_are_counted_from_files(spark, scratch):
    root = f"{scratch}/bronze"
    lake.write_bronze(raw_frame(spark, [event("a"), event("b")]), root)
    counts = lake.read_raw_lines(spark, root).groupBy("year", "month", "day").agg(F.count("*").alias("n")).collect()
    assert [(r["day"], r["n"]) for r in counts] == [("05", 2)]


def test_write_days_clears_requested_days_without_rows(spark, scratch):
    root = f"{scratch}/days"
    lake.write_partitions(raw_frame(spark, [event("a", day="05"), event("b", day="06"), event("c", day="07")]), root)
    cleared = lake.write_days(
        spark, raw_frame(spark, [event("d", day="05"), event("x", day="07")]), root, schemas.BRONZE_SCHEMA,
        ["2024-03-05", "2024-03-06"],
    )
    assert cleared == ["2024-03-06"]
    got = sorted((r["event_id"], r["day"]) for r in lake.read_partitions(spark, root, schemas.BRONZE_SCHEMA).collect())
    assert got == [("c", "07"), ("d", "05")]


def test_raw_file_line_counts_count_every_physical_line(spark, scratch):
    from clicklake.operators.quality import raw_file_line_counts

    root = f"{scratch}/bronze/year=2024/month=03/day=05"
    os.makedirs(root)
    with open(f"{root}/events.json", "w") as f:
        # Made-up landed file: two events, a broken line, a blank line and an array of two events.
        f.write('{"event_id": "a"}\n{"event_id": "b"}\n{broken\n\n[{"event_id": "c"}, {"event_id": "d"}]\n')
    got = raw_file_line_counts(spark, f"{scratch}/bronze").collect()
    assert [(r["day"], r["bronze_count"]) for r in got] == [("05", 5)]
    assert lake.read_bronze(spark, f"{scratch}/bronze").count() == 5  # a, b, the broken line, c, d
