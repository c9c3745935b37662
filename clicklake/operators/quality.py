"""Data-quality operators: retention, warehouse rules, empty inputs and diagnostics of dirty data.

Each check is an aggregation whose output is one row per landing day, rule or key, so only small
summaries ever reach the driver (the retention gate collects one row per requested day).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.functions import KNOWN_EVENT_TYPES, PURCHASE, has_ids, is_type, landing_date, utc_date
from clicklake.schemas import LANDING_COLS
from clicklake.sources.lake import day_parts, line_kind, parsed_fields, parsed_ids, read_raw_lines

RETENTION_MIN_PCT = 95.0


class RetentionCheckFailed(RuntimeError):
    """Some requested landing day did not pass the retention check."""


# ----- landing days as parameters ------------------------------------------------------------
def days_frame(spark: SparkSession, days: Iterable[str]) -> DataFrame:
    """One row per requested landing day (YYYY-MM-DD) with its zero-padded parts."""
    rows = sorted({day_parts(d) for d in days})
    return spark.createDataFrame(rows, schemas.LANDING_SCHEMA)


# ----- line and row counts --------------------------------------------------------------------
def raw_line_counts(lines: DataFrame) -> DataFrame:
    """Physical lines per landing day, every kind (valid, broken, blank) counting once."""
    return lines.groupBy(*LANDING_COLS).agg(F.count(F.lit(1)).alias("bronze_count"))


def raw_file_line_counts(spark: SparkSession, bronze_root: str, days: Iterable[str] | None = None) -> DataFrame:
    """Physical lines per landing day of the NDJSON files in the raw lake; an unreadable file fails."""
    return raw_line_counts(read_raw_lines(spark, bronze_root, days))


def partition_row_counts(silver: DataFrame, name: str = "silver_count") -> DataFrame:
    """Rows per landing day."""
    return silver.groupBy(*LANDING_COLS).agg(F.count(F.lit(1)).alias(name))


def silver_row_counts(raw: DataFrame) -> DataFrame:
    """Silver rows (both ids present, repeats counted) per landing day with at least one."""
    return partition_row_counts(raw.where(has_ids()), "silver_count")


def retention_report(
    bronze_counts: DataFrame,
    silver_counts: DataFrame,
    days: DataFrame | None = None,
    min_pct: float = RETENTION_MIN_PCT,
) -> DataFrame:
    """Silver rows against raw lines per requested day, with pass or the reason for failure.

    ``days`` lists the requested landing days (default: every day with lines). A requested day
    without lines is reported as 'bronze_empty', never passed silently. Exactly ``min_pct`` passes.
    """
    per_day = bronze_counts.join(silver_counts, list(LANDING_COLS), "full_outer")
    return _retention(per_day, days, min_pct)


def _retention(per_day: DataFrame, days: DataFrame | None, min_pct: float) -> DataFrame:
    """Status per day from one frame holding both counts per landing day."""
    joined = per_day if days is None else days.join(per_day, list(LANDING_COLS), "left")
    bronze = F.coalesce(F.col("bronze_count"), F.lit(0)).cast("long")
    silver = F.coalesce(F.col("silver_count"), F.lit(0)).cast("long")
    pct = F.when(bronze > 0, silver.cast("double") * F.lit(100.0) / bronze.cast("double"))
    status = (
        F.when(bronze == 0, F.lit("bronze_empty"))
        .when(silver == 0, F.lit("silver_empty"))
        .when(pct < F.lit(float(min_pct)), F.lit("below_threshold"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        *LANDING_COLS,
        bronze.alias("bronze_count"),
        silver.alias("silver_count"),
        pct.alias("match_pct"),
        status.alias("status"),
    )


def landed_retention_report(
    lines: DataFrame, days: DataFrame | None = None, min_pct: float = RETENTION_MIN_PCT
) -> DataFrame:
    """Retention of landed lines: lines per day against the silver rows parsed from them.

    One pass over the lines: both counts come from the same aggregation, and only the two id fields
    are parsed, which is all the count needs.
    """
    per_day = lines.groupBy(*LANDING_COLS).agg(
        F.count(F.lit(1)).alias("bronze_count"),
        F.sum(F.size(F.filter(parsed_ids("line"), lambda e: e["event_id"].isNotNull() & e["user_id"].isNotNull())))
        .cast("long")
        .alias("silver_count"),
    )
    return _retention(per_day, days, min_pct)


def assert_retention(report: DataFrame) -> None:
    """Raise an error that names every day of a daily run's report (run_date, status, ...) that isn't 'ok'."""
    failed = [f"{r['run_date']}: {r['status']}" for r in report.where("status <> 'ok'").orderBy("run_date").collect()]
    if failed:
        raise RetentionCheckFailed("retention check failed for " + ", ".join(failed))


# ----- warehouse rules ------------------------------------------------------------------------
def constraint_violations(mart: DataFrame, table: str) -> DataFrame:
    """Violations per warehouse rule for one mart, every rule listed (0 included).

    Rules: every column NOT NULL; the key unique (NULLs compare equal); bounded text lengths; counts
    within 32 bits; and ``date`` equal to the landing day (a NULL or other date cannot be loaded
    under that day).
    """
    cols = [f.name for f in schemas.WAREHOUSE_SCHEMAS[table].fields]
    key = list(schemas.WAREHOUSE_KEYS[table])
    lengths = schemas.WAREHOUSE_MAX_LENGTHS[table]
    counts = schemas.WAREHOUSE_COUNT_COLUMNS[table]

    checks = []
    for c in cols:
        checks.append(("not_null", c, F.col(c).isNull()))
    for c, limit in lengths.items():
        checks.append(("max_length", c, F.length(F.col(c)) > limit))
    for c in counts:
        checks.append(("int32", c, F.col(c) > F.lit(schemas.INT32_MAX)))
    checks.append(("run_date", "date", F.col("date").isNull() | (F.col("date") != landing_date())))

    # One pass: rows group by key (a key of one row adds 0 to the key rule), and every other rule is
    # counted inside the same groups and summed after.
    per_key = mart.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(cond).alias(f"v{i}") for i, (_, _, cond) in enumerate(checks)]
    )
    totals = per_key.agg(
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("dup"),
        *[F.coalesce(F.sum(f"v{i}"), F.lit(0)).alias(f"v{i}") for i in range(len(checks))],
    )
    rules = [(rule, col, f"v{i}") for i, (rule, col, _) in enumerate(checks)]
    rules.append(("unique_key", ",".join(key), "dup"))
    stacked = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name"), F.col(v).alias("v"))
                    for rule, col, v in rules
                ]
            )
        ).alias("r")
    ).select("r.*")
    return stacked.select(
        F.lit(table).alias("table_name"), "rule", "column_name", F.col("v").cast("long").alias("violations")
    )


# ----- empty inputs ---------------------------------------------------------------------------
def has_rows(df: DataFrame) -> bool:
    """Whether a DataFrame holds any row; stops a build or load on empty input. Reads at most one row."""
    return not df.isEmpty()


def _day_range_of(dated: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest landing day present, inclusive."""
    bounds = dated.agg(F.min("run_date").alias("lo"), F.max("run_date").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi")).alias("run_date")).where(F.col("run_date").isNotNull())


def empty_input_check(raw: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Per requested day: are there raw rows, silver rows and silver purchases?

    ``days`` has one ``run_date`` column (default: every day between the first and last landing day,
    taken from the same per-day counts, so the input is read once).
    """
    flags = raw.groupBy(landing_date().alias("run_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(has_ids()).alias("s"),
        F.count_if(has_ids() & is_type(PURCHASE)).alias("p"),
    )
    requested = days if days is not None else _day_range_of(flags)
    return requested.join(flags, "run_date", "left").select(
        "run_date",
        (F.coalesce(F.col("n"), F.lit(0)) > 0).alias("has_bronze"),
        (F.coalesce(F.col("s"), F.lit(0)) > 0).alias("has_silver"),
        (F.coalesce(F.col("p"), F.lit(0)) > 0).alias("has_purchases"),
    )


# ----- fields as they land ---------------------------------------------------------------------
def landed_field_profile(lines: DataFrame) -> DataFrame:
    """Which fields the landed objects of each day have, and with what kinds of values.

    The fixed schema ignores new fields and turns values of a new kind into text or NULL, so a change at
    the source shows here first. Only top-level fields count. Where an object repeats a key, its last value does.
    """
    found = lines.select(*LANDING_COLS, F.explode(parsed_fields("line")).alias("fields")).select(*LANDING_COLS, F.map_entries("fields").alias("fields"))
    later = F.transform("fields", lambda e: e["key"])
    last = F.filter("fields", lambda e, i: ~F.array_contains(F.slice(later, i + 2, F.size(later)), e["key"]))
    kind = F.coalesce(F.schema_of_variant("f.value"), F.lit("VOID"))
    each = found.select(*LANDING_COLS, F.explode(last).alias("f")).select(*LANDING_COLS, F.col("f.key").alias("field"), kind.alias("kind"))
    null, text, number = F.col("kind") == "VOID", F.col("kind") == "STRING", F.col("kind").rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    return each.groupBy(*LANDING_COLS, "field").agg(
        F.col("field").isin(*schemas.EVENT_FIELDS).alias("known"),
        F.count(F.lit(1)).alias("objects"),
        F.count_if(null).alias("nulls"),
        F.count_if(text).alias("strings"),
        F.count_if(number).alias("numbers"),
        F.count_if(~(null | text | number)).alias("others"),
    )


# ----- diagnostics of dirty data --------------------------------------------------------------
def off_day_events(silver: DataFrame) -> DataFrame:
    """Silver events whose UTC event date is not their landing day: late, early or without a time.

    Rows are counted per (landing day, date) first and the few groups are classified afterwards, so
    the event time is parsed once per row.
    """
    per_date = (
        silver.select(*LANDING_COLS, utc_date("timestamp").alias("date"))
        .groupBy(*LANDING_COLS, "date")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("landing", landing_date())
    )
    off = per_date.where(F.coalesce(F.col("date") != F.col("landing"), F.lit(True)))
    kind = (
        F.when(F.col("date").isNull(), F.lit("no_date"))
        .when(F.col("date") < F.col("landing"), F.lit("late"))
        .otherwise(F.lit("early"))
    )
    return off.select(
        *LANDING_COLS,
        "date",
        kind.alias("kind"),
        F.datediff(F.col("landing"), F.col("date")).cast("int").alias("lag_days"),
        "events",
    )


def landed_line_quality(lines: DataFrame) -> DataFrame:
    """Lines per landing day by kind (blank, array, object, broken) and the rows they parse into."""
    kind = line_kind("line")
    rows_of_line = F.size(parsed_ids("line"))
    df = lines.select(*LANDING_COLS, "line", kind.alias("k"))
    return (
        df.withColumn("rows", rows_of_line)
        .groupBy(*LANDING_COLS)
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("k") == "blank").alias("blank_lines"),
            F.count_if(F.col("k") == "array").alias("array_lines"),
            F.count_if(F.col("k") == "object").alias("object_lines"),
            F.count_if(F.col("k") == "broken").alias("broken_lines"),
            F.sum("rows").cast("long").alias("parsed_rows"),
        )
    )


def duplicate_event_ids(raw: DataFrame) -> DataFrame:
    """Event ids on more than one silver row, with copies, distinct payloads and landing days.

    Two-level aggregation: rows first collapse to distinct payloads per id (map-side combined, so a
    hot id costs one row per task), then payloads roll up per id.
    """
    cols = [f.name for f in schemas.BRONZE_SCHEMA.fields]
    payloads = raw.where(has_ids()).groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        payloads.groupBy("event_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("payloads"),
            F.count_distinct(*LANDING_COLS).alias("landing_days"),
        )
        .where(F.col("copies") > 1)
        .select("event_id", F.col("copies").cast("long"), F.col("payloads").cast("long"), F.col("landing_days").cast("long"))
    )


def event_type_mix(raw: DataFrame) -> DataFrame:
    """Share of each exact event type per landing day in silver; unknown spellings stand out."""
    per_type = raw.where(has_ids()).groupBy(*LANDING_COLS, "event_type").agg(F.count(F.lit(1)).alias("events"))
    # A day's total over its few type rows: a window over the aggregated rows, no second scan.
    day_events = F.sum("events").over(Window.partitionBy(*LANDING_COLS))
    known = F.coalesce(F.col("event_type").isin(*KNOWN_EVENT_TYPES), F.lit(False))
    return per_type.select(
        *LANDING_COLS,
        "event_type",
        "events",
        (F.col("events") * F.lit(100.0) / day_events).alias("share_pct"),
        known.alias("known"),
    )


def product_category_conflicts(silver: DataFrame) -> DataFrame:
    """Products bought under more than one category on the same event date (all landing days).

    Rows first collapse to (date, product, category) counts, so a product's categories are a short
    list whatever the number of purchases.
    """
    per_cat = (
        silver.where(is_type(PURCHASE))
        .select(utc_date("timestamp").alias("date"), "product_id", "category")
        .where(F.col("date").isNotNull())
        .groupBy("date", "product_id", "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_cat.groupBy("date", "product_id")
        .agg(F.array_sort(F.collect_list("category")).alias("categories"), F.sum("n").cast("long").alias("purchases"))
        .where(F.size("categories") > 1)
    )


def mart_invariants(silver: DataFrame, built: dict[str, DataFrame]) -> DataFrame:
    """Per landing day with silver rows: do the three marts agree with silver and with each other?

    ``built`` holds the marts as built (or as read back from the lake). Silver rows must equal the
    activity events, purchase rows the units sold and the funnel purchases, and revenue summed per
    product must equal revenue summed per category first (within 1e-9 relative).
    """
    keys = list(LANDING_COLS)
    base = silver.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.count_if(is_type(PURCHASE)).alias("purchase_rows"),
    )
    dau = built["daily_active_users"].groupBy(*keys).agg(F.sum("total_events").alias("dau_events"))
    sales = built["product_sales"]
    sales_sum = sales.groupBy(*keys).agg(F.sum("units_sold").alias("units_sold"), F.sum("revenue").alias("revenue"))
    by_cat = (
        sales.groupBy(*keys, "category")
        .agg(F.sum("revenue").alias("r"))
        .groupBy(*keys)
        .agg(F.sum("r").alias("category_revenue"))
    )
    funnel = built["funnel_metrics"].groupBy(*keys).agg(F.sum("purchases").alias("funnel_purchases"))
    df = base.join(dau, keys, "left").join(sales_sum, keys, "left").join(by_cat, keys, "left").join(funnel, keys, "left")

    def count(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    def amount(c: str):
        return F.coalesce(F.col(c), F.lit(0.0))

    close = F.abs(amount("revenue") - amount("category_revenue")) <= F.lit(1e-9) * F.greatest(
        F.abs(amount("revenue")), F.abs(amount("category_revenue"))
    )
    ok = (
        (count("silver_rows") == count("dau_events"))
        & (count("purchase_rows") == count("units_sold"))
        & (count("units_sold") == count("funnel_purchases"))
        & close
    )
    return df.select(
        *keys,
        count("silver_rows").alias("silver_rows"),
        count("dau_events").alias("dau_events"),
        count("purchase_rows").alias("purchase_rows"),
        count("units_sold").alias("units_sold"),
        count("funnel_purchases").alias("funnel_purchases"),
        amount("revenue").alias("revenue"),
        amount("category_revenue").alias("category_revenue"),
        ok.alias("ok"),
    )
