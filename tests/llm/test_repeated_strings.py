"""Removal of repeated strings against a plain search, on small made-up texts."""

import random

import numpy as np
import pytest

from clicklake.llm.repeated_strings import remove_repeated_strings
from clicklake.llm.suffix_order import suffix_order


def test_suffix_order_equals_sorting():
    draw = random.Random(1)
    for _ in range(2000):
        symbols = draw.choices(range(1, draw.choice([2, 3, 6])), k=draw.randint(0, 40)) + [0]
        assert suffix_order(np.array(symbols)) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def searched(rows):
    """doc_id -> what is left, by looking at every string of 100 bytes."""
    seen, left = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        removed = [False] * len(data)
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                removed[i : i + 100] = [True] * 100
            seen.add(data[i : i + 100])
        left[doc_id] = bytes(b for b, gone in zip(data, removed, strict=True) if not gone)
    return left


def made_up_texts():
    draw = random.Random(2)
    word = ["ab", "ö", "word ", "\n", "the ", "x"]
    parts = ["".join(draw.choices(word, k=draw.choice([20, 60, 200]))) for _ in range(12)]
    rows = [(i, "".join(draw.choices(parts, k=draw.randint(1, 6)))) for i in range(0, 160, 2)]
    line = "".join(draw.choices(word, k=34))[:90]  # common, but too short to be removed by itself
    rows += [(i, "".join(draw.choices(word, k=30)) + line + "".join(draw.choices(word, k=30))) for i in range(1, 81, 2)]
    rows += [(200, None), (201, ""), (202, "z" * 5000), (203, "z" * 99), (204, "z" * 100), (205, "ab" * 4000), (206, rows[0][1] * 60), (-5, rows[0][1])]
    draw.shuffle(rows)
    return rows


@pytest.mark.parametrize("crowd", [16_384, 3])
def test_removes_what_a_plain_search_removes(spark, crowd):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, anchor string, version int").repartition(5)
    found = remove_repeated_strings(docs, crowd).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in found} == searched(rows)
    texts = dict(rows)
    for r in found:
        data = (texts[r["doc_id"]] or "").encode()
        assert r["n_bytes"] == len(data)
        ends = [0, *(s["end"] for s in r["spans"])]
        assert b"".join(data[a:b] for a, b in zip(ends, [*(s["start"] for s in r["spans"]), len(data)], strict=True)) == r["kept"]
        assert all(a < s["start"] or a == 0 for a, s in zip(ends[:-1], r["spans"], strict=True))


def test_odd_rows(spark):
    text = "".join(random.Random(3).choices("abcdefgh ", k=300))
    rows = [(1, text), (1, text), (2, text[:200]), (2, text[100:]), (None, text[150:260])]
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = sorted((r["doc_id"] or 0, bytes(r["kept"]).decode()) for r in found)
    # The row without an id comes first, so the rows of document 1 lose its text, and those of document 2 all that is in 1.
    assert left == [(0, text[150:260]), (1, text[:150] + text[260:]), (1, text[:150] + text[260:]), (2, ""), (2, "")]
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
