"""Landed JSON lines: numbers in text fields, and which fields there are. All lines are made up."""

import pytest

from clicklake import schemas
from clicklake.operators.quality import landed_field_profile
from clicklake.sources.lake import line_kind, parsed_events

NUMBERS = {
    '{"event_id": 1.50, "user_id": 1e3, "device": 12345678901234567890.123, "price": 2.50}': {"event_id": "1.50", "user_id": "1e3", "device": "12345678901234567890.123", "price": 2.5},
    r'{"event_id": "say \"user_id\": 5.0", "user_id" : -0.0 }': {"event_id": 'say "user_id": 5.0', "user_id": "-0.0"},
    r'{"category": ":", "device": "\\", "user_id": 7.10, "utm": {"user_id": 8.10}}': {"category": ":", "device": "\\", "user_id": "7.10"},
    '{"event_id": 1.5.6}': {},
    '{"event_id": 01}': {},
}


@pytest.mark.parametrize("line", NUMBERS)
def test_a_number_in_a_text_field_keeps_its_text(spark, line):
    row = spark.createDataFrame([(line,)], "line string").select(parsed_events("line")[0].alias("e")).first()["e"]
    assert {k: v for k, v in row.asDict().items() if v is not None} == NUMBERS[line]


def test_long_texts_with_many_escapes_are_read(spark):
    text = r"quote \" and \\ " * 20_000
    row = spark.createDataFrame([(f'{{"event_id": "{text}", "user_id": 1.0}}',)], "line string").select(line_kind(), parsed_events("line")[0]["user_id"]).first()
    assert tuple(row) == ("object", "1.0")


def test_fields_are_counted_by_kind(spark):
    lines = [
        r'{"user\u005fid": 5, "user_id": "u1", "price": "1.5", "utm": {"a": 1}, "new": null}',  # user_id twice, once escaped
        '[{"user_id": 5.5}, {"user_id": null, "new": [1]}]', '{"user_id": true}', "{broken", " ", "[]", "{}", '{"user_id": 1} {"user_id": 2}',
    ]
    rows = [(i, "2024", "03", "05", "f", i, line) for i, line in enumerate(lines)] + [(99, "2024", "03", "06", "f", 1, '{"New": 1e400}')]
    found = landed_field_profile(spark.createDataFrame(rows, schemas.LANDED_LINES_SCHEMA)).collect()
    assert sorted(tuple(r)[2:] for r in found) == [
        ("05", "new", False, 2, 1, 0, 0, 1), ("05", "price", True, 1, 0, 1, 0, 0), ("05", "user_id", True, 4, 1, 1, 1, 1), ("05", "utm", False, 1, 0, 0, 0, 1), ("06", "New", False, 1, 0, 0, 1, 0),
    ]
