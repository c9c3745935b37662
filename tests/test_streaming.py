"""Streaming queries equal the batch jobs, whatever the batch sizes, also across a restart."""

import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.operators import clean, marts
from clicklake.operators.journeys import user_visits
from clicklake.plans import publish
from clicklake.operators.quality import days_frame
from clicklake.sources import lake, tables
from clicklake.sources.warehouse import Warehouse
from clicklake.streaming import queries as sq
from compare import assert_same_rows
from conftest import data_root


def _rows(df, schema):
    return [tuple(r) for r in df.select(*[f.name for f in schema.fields]).collect()]


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory):
    """web_events of sf0.001 split into one Parquet folder per landing day, landing in two waves."""
    src = os.path.join(data_root(), "sf0.001")
    raw = tables.read_web_events(spark, src)
    base = str(tmp_path_factory.mktemp("landing"))
    days = sorted(r[0] for r in raw.select(F.concat_ws("-", "year", "month", "day")).distinct().collect())
    first, second = days[: len(days) // 2], days[len(days) // 2 :]
    wave1, wave2 = f"{base}/wave1", f"{base}/wave2"
    for d in days:
        part = lake.on_days(raw, [d]).coalesce(1)
        part.write.parquet(f"{wave1 if d in first else wave2}/{d}")
    return raw, wave1, wave2, base


def _land_files(staged: str, src: str) -> None:
    """Copy the Parquet files of each staged folder into the flat source folder, in order.

    Files are stamped with increasing modification times, the order a file source reads them in.
    """
    stamp = time.time() + len(os.listdir(src))
    for d in sorted(os.listdir(staged)):
        for f in sorted(os.listdir(f"{staged}/{d}")):
            if f.endswith(".parquet"):
                target = f"{src}/{d}-{f}"
                shutil.copy(f"{staged}/{d}/{f}", target)
                stamp += 1
                os.utime(target, (stamp, stamp))


def _feed(base, wave1, wave2):
    """A source folder that first holds wave 1 and later also wave 2."""
    src = f"{base}/source-{len(os.listdir(base))}"
    os.makedirs(src)
    _land_files(wave1, src)
    return src, lambda: _land_files(wave2, src)


def _two_runs(spark, landing, start):
    """Run a query on wave 1, stop, add wave 2 and run again from the same checkpoint."""
    raw, wave1, wave2, base = landing
    src, add_rest = _feed(base, wave1, wave2)
    start(sq.event_stream(spark, src, glob="*.parquet", max_files_per_trigger=3))
    add_rest()
    start(sq.event_stream(spark, src, glob="*.parquet", max_files_per_trigger=2))
    return raw


def test_stream_clean_equals_batch(spark, landing, scratch):
    out, ck = f"{scratch}/silver", f"{scratch}/ck"
    raw = _two_runs(spark, landing, lambda s: sq.stream_clean(s, out, ck))
    got = _rows(spark.read.schema(schemas.SILVER_SCHEMA).parquet(out), schemas.SILVER_SCHEMA)
    assert_same_rows(got, _rows(clean.to_silver(raw), schemas.SILVER_SCHEMA))


@pytest.mark.parametrize(
    "name,runner",
    [
        ("daily_active_users", sq.stream_active_users),
        ("product_sales", sq.stream_product_sales),
        ("funnel_metrics", sq.stream_funnel_metrics),
    ],
)
def test_running_marts_equal_batch(spark, landing, scratch, name, runner):
    schema = schemas.MART_SCHEMAS[name]
    table = sq.mart_table(spark, f"{scratch}/{name}", schema)
    raw = _two_runs(spark, landing, lambda s: runner(clean.to_silver(s), table, f"{scratch}/ck"))
    expected = marts.build_marts(clean.to_silver(raw))[name]
    assert_same_rows(_rows(table.read(), schema), _rows(expected, schema))


def test_stream_publish_equals_batch_replace(spark, landing, scratch):
    src = os.path.join(data_root(), "sf0.001")
    raw = landing[0]
    published = tables.read_published(spark, src, "daily_active_users")
    wh_stream = Warehouse(spark, f"{scratch}/wh1")
    wh_stream.seed("daily_active_users", published)
    _two_runs(spark, landing, lambda s: sq.stream_publish_activity(s, wh_stream, f"{scratch}/ck"))

    wh_batch = Warehouse(spark, f"{scratch}/wh2")
    wh_batch.seed("daily_active_users", published)
    days = [r[0] for r in raw.select(F.concat_ws("-", "year", "month", "day")).distinct().collect()]
    mart = marts.build_marts(clean.to_silver(raw))["daily_active_users"]
    publish.replace_checked_dates(wh_batch, "daily_active_users", mart, days_frame(spark, days))
    schema = schemas.WAREHOUSE_SCHEMAS["daily_active_users"]
    assert_same_rows(_rows(wh_stream.read("daily_active_users"), schema), _rows(wh_batch.read("daily_active_users"), schema))


def test_stream_parse_lines_equals_batch(spark, scratch):
    src = os.path.join(data_root(), "sf0.001")
    lines = tables.read_landed_lines(spark, src)
    staged, folder = f"{scratch}/staged", f"{scratch}/lines"
    os.makedirs(folder)
    for i, part in enumerate([lines.where(F.col("line_id") % 2 == 0), lines.where(F.col("line_id") % 2 == 1)]):
        part.coalesce(1).write.parquet(f"{staged}/wave{i}")
    _land_files(staged, folder)
    out, ck = f"{scratch}/parsed", f"{scratch}/ck"
    sq.stream_parse_lines(sq.line_stream(spark, folder, glob="*.parquet", max_files_per_trigger=1), out, ck)
    # A second run from the same checkpoint finds nothing new and adds no rows.
    sq.stream_parse_lines(sq.line_stream(spark, folder, glob="*.parquet", max_files_per_trigger=1), out, ck)
    got = _rows(spark.read.schema(schemas.PARSED_LINES_SCHEMA).parquet(out), schemas.PARSED_LINES_SCHEMA)
    assert_same_rows(got, _rows(lake.parse_landed_lines(lines), schemas.PARSED_LINES_SCHEMA))


def test_hourly_windows_drop_late_events(spark, scratch):
    from rows import event, raw_frame

    staged, folder = f"{scratch}/staged", f"{scratch}/events"
    os.makedirs(folder)
    early = [event(f"a{i}", timestamp=f"2024-03-05T{h:02d}:10:00.000Z") for i, h in enumerate(range(0, 12))]
    raw_frame(spark, early).coalesce(1).write.parquet(f"{staged}/b1")
    raw_frame(spark, [event("new", timestamp="2024-03-05T15:00:00.000Z")]).coalesce(1).write.parquet(f"{staged}/b2")
    raw_frame(spark, [event("late", timestamp="2024-03-05T01:30:00.000Z")]).coalesce(1).write.parquet(f"{staged}/b3")
    _land_files(staged, folder)
    out = f"{scratch}/hourly"
    sq.stream_hourly_counts(clean.to_silver(sq.event_stream(spark, folder, glob="*.parquet", max_files_per_trigger=1)), out, f"{scratch}/ck")
    got = {r["window_start"].hour: r["events"] for r in spark.read.parquet(out).collect()}
    # The 01:30 event lands two batches after the watermark passed 09:10, so it is dropped.
    assert got.get(1) == 1
    assert 15 not in got  # its window is still open


def test_running_users_with_rocksdb_state(spark, landing, scratch):
    from clicklake.session import DEFAULT_CONF

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, DEFAULT_CONF[key])
    try:
        schema = schemas.MART_SCHEMAS["daily_active_users"]
        table = sq.mart_table(spark, f"{scratch}/dau", schema)
        raw = _two_runs(spark, landing, lambda s: sq.stream_active_users(clean.to_silver(s), table, f"{scratch}/ck"))
    finally:
        spark.conf.set(key, before)
    expected = marts.daily_active_users(clean.to_silver(raw))
    assert_same_rows(_rows(table.read(), schema), _rows(expected, schema))


def test_stream_clean_from_landed_ndjson(spark, scratch):
    from rows import event, raw_frame

    bronze = f"{scratch}/bronze"
    lake.write_bronze(raw_frame(spark, [event("a"), event(None, "b"), event("c", day="06")]), bronze)
    out, ck = f"{scratch}/silver", f"{scratch}/ck"
    sq.stream_clean(sq.ndjson_event_stream(spark, bronze, max_files_per_trigger=1), out, ck)
    got = sorted((r["event_id"], r["day"]) for r in spark.read.schema(schemas.SILVER_SCHEMA).parquet(out).collect())
    assert got == [("a", "05"), ("c", "06")]


def _drop_last_commit(checkpoint):
    """Forget that the last batch finished, so the next start replays it (files made by this test)."""
    commits = f"{checkpoint}/commits"
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    return int(last)


def test_replayed_batch_changes_nothing(spark, landing, scratch):
    src = os.path.join(data_root(), "sf0.001")
    raw, wave1, wave2, base = landing
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.seed("daily_active_users", tables.read_published(spark, src, "daily_active_users"))
    source, add_rest = _feed(base, wave1, wave2)
    add_rest()
    ck = f"{scratch}/ck"
    sq.stream_publish_activity(sq.event_stream(spark, source, glob="*.parquet", max_files_per_trigger=4), wh, ck)
    before = sorted(map(tuple, wh.read("daily_active_users").collect()))
    version = wh.table("daily_active_users").version()
    _drop_last_commit(ck)
    sq.stream_publish_activity(sq.event_stream(spark, source, glob="*.parquet", max_files_per_trigger=4), wh, ck)
    assert wh.table("daily_active_users").version() == version + 1  # the batch ran again and committed
    assert sorted(map(tuple, wh.read("daily_active_users").collect())) == before


def test_bounded_state_keeps_recent_days_exact(spark, landing, scratch):
    schema = schemas.MART_SCHEMAS["daily_active_users"]
    table = sq.mart_table(spark, f"{scratch}/dau", schema)
    raw = _two_runs(
        spark, landing, lambda s: sq.stream_active_users(clean.to_silver(s), table, f"{scratch}/ck", retain_days=40)
    )
    expected = marts.daily_active_users(clean.to_silver(raw))
    # Landing days arrive in order and within the retention, so nothing is dropped.
    assert_same_rows(_rows(table.read(), schema), _rows(expected, schema))


def test_bounded_state_drops_rows_for_days_past_retention(spark, scratch):
    from rows import event, raw_frame

    staged, folder = f"{scratch}/staged", f"{scratch}/events"
    os.makedirs(folder)
    raw_frame(spark, [event("a", "u1"), event("b", "u2")]).coalesce(1).write.parquet(f"{staged}/b1")
    raw_frame(spark, [event("c", "u1", timestamp="2024-03-08T10:00:00.000Z", day="08")]).coalesce(1).write.parquet(f"{staged}/b2")
    raw_frame(spark, [event("e", "u4", timestamp="2024-03-08T11:00:00.000Z", day="08")]).coalesce(1).write.parquet(f"{staged}/b3")
    # A late delivery for landing day 05, once the watermark has moved two batches past it.
    raw_frame(spark, [event("d", "u3")]).coalesce(1).write.parquet(f"{staged}/b4")
    _land_files(staged, folder)
    schema = schemas.MART_SCHEMAS["daily_active_users"]
    table = sq.mart_table(spark, f"{scratch}/dau", schema)
    stream = sq.event_stream(spark, folder, glob="*.parquet", max_files_per_trigger=1)
    sq.stream_active_users(clean.to_silver(stream), table, f"{scratch}/ck", retain_days=1)
    got = {r["day"]: (r["unique_users"], r["total_events"]) for r in table.read().collect()}
    assert got == {"05": (2, 2), "08": (2, 2)}


def test_replayed_batch_adds_no_rows_to_a_file_sink(spark, landing, scratch):
    raw, wave1, wave2, base = landing
    source, add_rest = _feed(base, wave1, wave2)
    add_rest()
    out, ck = f"{scratch}/silver", f"{scratch}/ck"
    sq.stream_clean(sq.event_stream(spark, source, glob="*.parquet", max_files_per_trigger=5), out, ck)
    before = spark.read.schema(schemas.SILVER_SCHEMA).parquet(out).count()
    _drop_last_commit(ck)
    sq.stream_clean(sq.event_stream(spark, source, glob="*.parquet", max_files_per_trigger=5), out, ck)
    after = spark.read.schema(schemas.SILVER_SCHEMA).parquet(out).count()
    assert after == before == clean.to_silver(raw).count()


def _stream_of(spark, folder, batches):
    """Each list of events arrives as a batch of its own."""
    from rows import raw_frame

    os.makedirs(f"{folder}/events")
    for i, events in enumerate(batches):
        raw_frame(spark, events).coalesce(1).write.parquet(f"{folder}/staged/b{i}")
    _land_files(f"{folder}/staged", f"{folder}/events")
    return clean.to_silver(sq.event_stream(spark, f"{folder}/events", glob="*.parquet", max_files_per_trigger=1))
