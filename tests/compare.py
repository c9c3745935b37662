"""Multiset comparison of query results with a tolerance for floating-point columns."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "web_events",
    "landed_lines",
    "run_requests",
    "published_activity",
    "published_sales",
    "published_funnel",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{round(v, 4):.4f}") if isinstance(v, float) else (1, repr(v)) for v in row
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), f"column counts differ: {ra} vs {re_}"
        for va, ve in zip(ra, re_):
            if isinstance(va, float) and isinstance(ve, float):
                assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_tol), f"{ra} != {re_}"
            elif isinstance(va, (int, float)) and isinstance(ve, (int, float)) and not isinstance(va, bool):
                assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=abs_tol), f"{ra} != {re_}"
            else:
                assert va == ve, f"{ra} != {re_}"


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]
