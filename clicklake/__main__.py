"""Command line for the daily job, for ``spark-submit`` or ``python -m clicklake``.

Examples::

    python -m clicklake daily-run --bronze s3a://lake/bronze --lake s3a://lake --warehouse s3a://lake/warehouse \\
        --date 2025-09-01
    python -m clicklake backfill --requests /data/run_requests.parquet --events /data/web_events.parquet \\
        --lake /data/lake --warehouse /data/warehouse
    python -m clicklake build-marts --silver /data/lake/silver --gold /data/lake/gold --date 2025-09-01

Each command prints its per-day report. ``daily-run`` prints what each layer holds of every day, and ends with an
error that names the days that failed the retention check; the others are published all the same.
``build-marts`` builds nothing where silver has no rows.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.operators.quality import assert_retention, has_rows
from clicklake.plans import audit, daily
from clicklake.session import build_session
from clicklake.sources import lake
from clicklake.sources.warehouse import Warehouse


def lines_from_bronze(spark, root: str, days):
    """Landed lines of the raw NDJSON lake, in the shape the daily run reads.

    The text reader does not number lines within a file, so ``line_no`` is left NULL; the daily run
    only counts and parses the lines.
    """
    raw = lake.read_raw_lines(spark, root, days)
    return raw.select(
        F.lit(None).cast("long").alias("line_id"),
        "year",
        "month",
        "day",
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clicklake")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("daily-run", help="parse, clean, gate, build and publish landing days")
    src = run.add_mutually_exclusive_group(required=True)
    src.add_argument("--bronze", help="root of the raw NDJSON lake (year=/month=/day= folders)")
    src.add_argument("--lines", help="Parquet table of landed lines")
    run.add_argument("--lake", required=True)
    run.add_argument("--warehouse", required=True)
    run.add_argument("--date", action="append", required=True, help="landing day YYYY-MM-DD (repeatable)")
    run.add_argument("--threshold", type=float, default=95.0)

    back = sub.add_parser("backfill", help="run every valid requested day once")
    back.add_argument("--requests", required=True)
    back.add_argument("--events", required=True)
    back.add_argument("--lake", required=True)
    back.add_argument("--warehouse", required=True)

    build = sub.add_parser("build-marts", help="build and write the gold marts from silver")
    build.add_argument("--silver", required=True)
    build.add_argument("--gold", required=True)
    build.add_argument("--date", action="append", help="landing day YYYY-MM-DD (repeatable; default all)")

    args = parser.parse_args(argv)
    spark = build_session("clicklake-" + args.command)

    if args.command == "daily-run":
        for d in args.date:
            lake.day_parts(d)
        if args.bronze:
            lines = lines_from_bronze(spark, args.bronze, args.date)
        else:
            lines = spark.read.parquet(args.lines)
        warehouse = Warehouse(spark, args.warehouse)
        ran = daily.daily_run(spark, lines, warehouse, args.lake, args.date, args.threshold)
        report = audit.audit_stored_layers(spark, ran, lines, warehouse, args.lake)
    elif args.command == "backfill":
        requests = spark.read.parquet(args.requests)
        events = spark.read.schema(schemas.BRONZE_SCHEMA).parquet(args.events)
        report = daily.backfill_requested_runs(spark, requests, events, Warehouse(spark, args.warehouse), args.lake)
    else:
        silver = lake.read_partitions(spark, args.silver, schemas.SILVER_SCHEMA, args.date)
        if not has_rows(silver):
            raise SystemExit("silver has no rows for the given days")
        report = daily.build_daily_marts(spark, silver, args.gold)
    rows = report.orderBy(*report.columns[:1]).collect()  # one a day, or one a day and mart
    print("\t".join(report.columns))
    for row in rows:
        print("\t".join(str(value) for value in row))
    if args.command == "daily-run":
        assert_retention(ran)


if __name__ == "__main__":
    main()
