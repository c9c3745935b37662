"""Composed jobs: building the marts, the daily run and the backfill of requested days.

Every job works on any set of landing days in one Spark job (one scan, partition-pruned to the
requested days) and every write is idempotent: lake writes replace exactly the days they build and
warehouse loads replace exactly the dates they load. A job stopped at any point can therefore simply
be run again and ends with the same lake and warehouse as one uninterrupted run.
"""

from __future__ import annotations

import datetime as _dt
from functools import partial
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake import schemas
from clicklake.functions import has_ids, is_iso_date_text, landing_date
from clicklake.operators import marts as mart_ops
from clicklake.operators.clean import to_silver
from clicklake.operators.quality import (
    RETENTION_MIN_PCT,
    days_frame,
    partition_row_counts,
    raw_line_counts,
    retention_report,
)
from clicklake.schemas import LANDING_COLS
from clicklake.sources import fs, lake
from clicklake.sources.warehouse import Warehouse
from clicklake.plans.concurrent import run_all
from clicklake.plans.publish import publish_marts

BUILD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("mart", T.StringType(), False),
        T.StructField("year", T.StringType(), False),
        T.StructField("month", T.StringType(), False),
        T.StructField("day", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def _day_text(row) -> str:
    return f"{row['year']}-{row['month']}-{row['day']}"


def write_silver(spark: SparkSession, silver: DataFrame, silver_root: str, empty_days: Iterable[str] = ()) -> None:
    """Write silver partitioned by landing day; requested days that came out empty are cleared.

    Silver is row-level and its input is clustered by landing day, so it is written without a shuffle
    unless the input is too coarse to keep the cluster busy.
    """
    lake.write_partitions(silver, silver_root)
    lake.clear_partitions(spark, silver_root, schemas.SILVER_SCHEMA, empty_days)


def build_daily_marts(spark: SparkSession, silver: DataFrame, gold_root: str) -> DataFrame:
    """Build and write the three marts for every landing day in ``silver``; report rows per mart and day.

    A built day whose mart comes out empty (a day without purchases has no sales rows) is cleared, so
    no stale rows of an earlier build survive. Days without silver rows are not written. The three
    marts are independent jobs and run side by side.
    """

    def build(name: str, mart: DataFrame) -> dict[str, int]:
        # The mart is an aggregate (small next to silver): keep it for the write and the count.
        mart = mart.persist()
        try:
            lake.write_partitions(mart, f"{gold_root}/{name}")
            per_day = mart.groupBy(*LANDING_COLS).agg(F.count(F.lit(1)).alias("n")).collect()
            return {_day_text(r): int(r["n"]) for r in per_day}
        finally:
            mart.unpersist()

    built = mart_ops.build_marts(silver)
    counts = run_all({name: partial(build, name, mart) for name, mart in built.items()})
    # Every landing day with silver rows has at least one activity row.
    built_days = sorted(counts["daily_active_users"])
    report = []
    for name in built:
        empty = [d for d in built_days if d not in counts[name]]
        lake.clear_partitions(spark, f"{gold_root}/{name}", schemas.MART_SCHEMAS[name], empty)
        for d in built_days:
            y, m, dd = d.split("-")
            report.append((name, y, m, dd, counts[name].get(d, 0)))
    return spark.createDataFrame(report, BUILD_REPORT_SCHEMA)


def read_gold(spark: SparkSession, gold_root: str, days: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """The three marts as written to the lake, optionally only some landing days."""
    return {
        name: lake.read_partitions(spark, f"{gold_root}/{name}", schema, days)
        for name, schema in schemas.MART_SCHEMAS.items()
    }


DAILY_RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType(), False),
        T.StructField("bronze_count", T.LongType(), False),
        T.StructField("silver_count", T.LongType(), False),
        T.StructField("match_pct", T.DoubleType(), True),
        T.StructField("status", T.StringType(), False),
        T.StructField("published", T.BooleanType(), False),
    ]
)


def daily_run(
    spark: SparkSession,
    lines: DataFrame,
    warehouse: Warehouse,
    lake_root: str,
    days: Iterable[str] | None = None,
    threshold: float = RETENTION_MIN_PCT,
) -> DataFrame:
    """The whole daily job for landing days: parse lines, clean, check retention, build and publish.

    1. Silver is written for every requested day (days without silver rows are cleared).
    2. Retention per requested day: landed lines against the silver rows that were written.
    3. Gold is built and written for passing days only, from the silver just written.
    4. Passing days are published, each table replaced in one atomic commit.
    Failing days write no gold and change no warehouse row. Returns one row per requested day.
    """
    if days is None:
        days = [_day_text(r) for r in lines.select(*LANDING_COLS).distinct().collect()]
    days = sorted(set(days))
    lines = lake.on_days(lines, days)
    silver_root, gold_root = f"{lake_root}/silver", f"{lake_root}/gold"
    parsed = lake.parse_landed_lines(lines).drop("file_name", "line_no")

    # An earlier run's silver would count as this run's on days that come out empty now.
    stale = [d for d in days if fs.exists(spark, lake.partition_path(silver_root, d))]
    lake.clear_partitions(spark, silver_root, schemas.SILVER_SCHEMA, stale)
    lake.write_partitions(to_silver(parsed), silver_root)
    written = partition_row_counts(lake.read_partitions(spark, silver_root, schemas.SILVER_SCHEMA, days))
    report = retention_report(raw_line_counts(lines), written, days_frame(spark, days), threshold).orderBy(*LANDING_COLS).collect()

    ok_days = [_day_text(r) for r in report if r["status"] == "ok"]
    if ok_days:
        silver = lake.read_partitions(spark, silver_root, schemas.SILVER_SCHEMA, ok_days)
        build_daily_marts(spark, silver, gold_root)
        publish_marts(spark, read_gold(spark, gold_root, ok_days), warehouse, days_frame(spark, ok_days))

    out = [
        (
            landing_day_of(r),
            int(r["bronze_count"]),
            int(r["silver_count"]),
            r["match_pct"],
            r["status"],
            r["status"] == "ok",
        )
        for r in report
    ]
    return spark.createDataFrame(out, DAILY_RUN_SCHEMA)


def landing_day_of(row) -> _dt.date:
    return _dt.date(int(row["year"]), int(row["month"]), int(row["day"]))


# ----- run requests -------------------------------------------------------------------------
def resolve_run_dates(requests: DataFrame, raw: DataFrame) -> DataFrame:
    """Distinct requested run dates, flagged 'invalid', 'no_data' or 'ready'.

    Malformed dates are rejected before any event data is read: only valid dates are looked up, and
    the lookup is a semi-join on landing days, pruned to those days.
    """
    grouped = requests.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("requests"),
        F.max("requested_at").alias("last_requested_at"),
        F.max_by("trigger", F.struct("requested_at", "request_id")).alias("last_trigger"),
    )
    valid = is_iso_date_text("run_date")
    resolved = grouped.withColumn("run_day", F.when(valid, F.try_to_date("run_date", "yyyy-MM-dd")))
    valid_days = resolved.where(F.col("run_day").isNotNull()).select("run_day")
    landed = (
        raw.select(landing_date().alias("run_day"))
        .join(valid_days, "run_day", "left_semi")
        .distinct()
        .withColumn("landed", F.lit(True))
    )
    status = (
        F.when(F.col("run_day").isNull(), F.lit("invalid"))
        .when(F.col("landed").isNull(), F.lit("no_data"))
        .otherwise(F.lit("ready"))
    )
    return resolved.join(landed, "run_day", "left").select(
        "run_date",
        "run_day",
        F.col("requests").cast("long"),
        "last_requested_at",
        "last_trigger",
        status.alias("status"),
    )


BACKFILL_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType(), False),
        T.StructField("landed_rows", T.LongType(), False),
        T.StructField("silver_rows", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)


def backfill_requested_runs(
    spark: SparkSession, requests: DataFrame, raw: DataFrame, warehouse: Warehouse, lake_root: str
) -> DataFrame:
    """Run the daily job once for every valid requested day and publish the days with silver rows.

    Each valid date runs once however many requests name it; all of them run in the same Spark jobs,
    partition-pruned to the requested days. Re-running, or resuming after a stop, gives the same
    result because every write replaces exactly the days it builds.
    """
    valid = [
        r["run_date"] for r in requests.select("run_date").distinct().where(is_iso_date_text("run_date")).collect()
    ]
    valid = sorted(set(valid))
    if not valid:
        return spark.createDataFrame([], BACKFILL_SCHEMA)
    day_raw = lake.on_days(raw, valid)
    silver_root, gold_root = f"{lake_root}/silver", f"{lake_root}/gold"

    def count_days():
        per_day = day_raw.groupBy(*LANDING_COLS).agg(
            F.count(F.lit(1)).alias("landed"), F.count_if(has_ids()).alias("silver")
        )
        return {_day_text(r): (int(r["landed"]), int(r["silver"])) for r in per_day.collect()}

    # Silver of the valid days holds exactly the days that will pass (those with silver rows), so
    # the counts and the silver write are independent and run side by side.
    done = run_all({"counts": count_days, "silver": lambda: write_silver(spark, to_silver(day_raw), silver_root)})
    counts = done["counts"]
    out, ok_days = [], []
    for d in valid:
        landed, silver_rows = counts.get(d, (0, 0))
        status = "no_data" if landed == 0 else ("silver_empty" if silver_rows == 0 else "ok")
        if status == "ok":
            ok_days.append(d)
        y, m, dd = d.split("-")
        out.append((landing_day_of({"year": y, "month": m, "day": dd}), landed, silver_rows, status))

    if ok_days:
        silver = lake.read_partitions(spark, silver_root, schemas.SILVER_SCHEMA, ok_days)
        build_daily_marts(spark, silver, gold_root)
        publish_marts(spark, read_gold(spark, gold_root, ok_days), warehouse, days_frame(spark, ok_days))
    return spark.createDataFrame(out, BACKFILL_SCHEMA)
