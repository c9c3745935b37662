"""One entry point per query, each taking ``(spark, data_dir)`` and returning a DataFrame.

``data_dir`` is a folder of input tables (``web_events``, ``landed_lines``, ``run_requests`` and the
``published_*`` warehouse exports). Jobs that write (the lake, the warehouse, quarantine) do so under a
fresh run folder inside the shared folder named by ``spark.checkpoint.dir`` and return what they
wrote, read back; the warehouse starts as a copy of the published tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake import schemas
from clicklake.functions import landing_date
from clicklake.operators import clean, journeys, marts, quality, reports, restate, summaries, traffic
from clicklake.plans import audit, daily, dashboard, late, publish
from clicklake.plans.concurrent import run_all
from clicklake.schemas import LANDING_COLS
from clicklake.session import new_run_folder, pin_utc
from clicklake.sources import lake, tables
from clicklake.sources.warehouse import Warehouse


# ----- helpers ------------------------------------------------------------------------------
def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.to_silver(tables.read_web_events(spark, data_dir))


def seeded_warehouse(
    spark: SparkSession, data_dir: str, run: str, names: tuple[str, ...] = schemas.MART_NAMES
) -> Warehouse:
    """A warehouse under the run folder starting from the published tables, which it reads in place."""
    wh = Warehouse(spark, f"{run}/warehouse")
    run_all({name: partial(wh.adopt, name, tables.table_path(data_dir, schemas.PUBLISHED_TABLES[name])) for name in names})
    return wh


def _published(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        tables.read_published(spark, data_dir, "daily_active_users"),
        tables.read_published(spark, data_dir, "product_sales"),
        tables.read_published(spark, data_dir, "funnel_metrics"),
    )


def _all_landing_days(df: DataFrame) -> list[str]:
    return sorted(f"{r['year']}-{r['month']}-{r['day']}" for r in df.select(*LANDING_COLS).distinct().collect())


def _ordered(df: DataFrame, schema) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


# ----- sources and the silver layer -----------------------------------------------------------
def ingest_landed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed NDJSON line parsed into raw event rows under the fixed nine-field schema."""
    return lake.parse_landed_lines(tables.read_landed_lines(spark, data_dir))


def land_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land web_events as NDJSON by landing day and return the landed files read back."""
    root = f"{new_run_folder(spark, 'land_raw_events')}/bronze"
    lake.write_bronze(tables.read_web_events(spark, data_dir), root)
    return _ordered(lake.read_bronze(spark, root), schemas.BRONZE_SCHEMA)


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean web_events into silver, write it by landing day and return it read back (times in UTC)."""
    pin_utc(spark)
    root = f"{new_run_folder(spark, 'clean_events')}/silver"
    daily.write_silver(spark, _silver(spark, data_dir), root)
    return _ordered(lake.read_partitions(spark, root, schemas.SILVER_SCHEMA), schemas.SILVER_SCHEMA)


def dropped_event_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of the raw rows cleaning drops, written by landing day and read back."""
    root = f"{new_run_folder(spark, 'dropped_event_rows')}/quarantine"
    dropped = clean.dropped_event_rows(tables.read_web_events(spark, data_dir))
    lake.write_partitions(dropped, root)
    schema = _quarantine_schema()
    return _ordered(lake.read_partitions(spark, root, schema), schema)


def _quarantine_schema() -> T.StructType:
    return T.StructType(
        schemas.RAW_EVENT_SCHEMA.fields + schemas.LANDING_SCHEMA.fields + [T.StructField("reason", T.StringType())]
    )


# ----- gold marts -----------------------------------------------------------------------------
def _mart_job(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    root = f"{new_run_folder(spark, name)}/{name}"
    mart = marts.build_marts(_silver(spark, data_dir))[name]
    lake.write_partitions(mart, root)
    schema = schemas.MART_SCHEMAS[name]
    return _ordered(lake.read_partitions(spark, root, schema), schema)


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and events per landing day and event date, written and read back."""
    return _mart_job(spark, data_dir, "daily_active_users")


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue from purchases per landing day, event date, product and category."""
    return _mart_job(spark, data_dir, "product_sales")


def funnel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device funnel counts and conversion rate per landing day and event date."""
    return _mart_job(spark, data_dir, "funnel_metrics")


def build_daily_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the three marts for every landing day; rows written per mart and day."""
    run = new_run_folder(spark, "build_daily_marts")
    return daily.build_daily_marts(spark, _silver(spark, data_dir), f"{run}/gold")


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active users with a sketch-based distinct count."""
    return marts.approx_daily_active_users(_silver(spark, data_dir))


# ----- pipeline -------------------------------------------------------------------------------
def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job over every landing day of landed_lines, publishing into a copy of the warehouse."""
    run = new_run_folder(spark, "daily_run")
    wh = seeded_warehouse(spark, data_dir, run)
    return daily.daily_run(spark, tables.read_landed_lines(spark, data_dir), wh, f"{run}/lake")


def backfill_requested_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job once per valid requested day, publishing into a copy of the warehouse."""
    run = new_run_folder(spark, "backfill_requested_runs")
    wh = seeded_warehouse(spark, data_dir, run)
    return daily.backfill_requested_runs(
        spark, tables.read_run_requests(spark, data_dir), tables.read_web_events(spark, data_dir), wh, f"{run}/lake"
    )


def resolve_run_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct requested run dates flagged invalid, no_data or ready (times in UTC)."""
    pin_utc(spark)
    return daily.resolve_run_dates(tables.read_run_requests(spark, data_dir), tables.read_web_events(spark, data_dir))


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marts for every landing day and load them into a copy of the warehouse."""
    run = new_run_folder(spark, "publish_marts")
    wh = seeded_warehouse(spark, data_dir, run)
    raw = tables.read_web_events(spark, data_dir)
    days = _all_landing_days(raw)
    gold_root = f"{run}/gold"
    daily.build_daily_marts(spark, clean.to_silver(raw), gold_root)
    return publish.publish_marts(spark, daily.read_gold(spark, gold_root), wh, quality.days_frame(spark, days))


def publish_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the dates that late events belong to in a copy of the warehouse; each table's outcome per date."""
    run = new_run_folder(spark, "publish_late_arrivals")
    wh = seeded_warehouse(spark, data_dir, run)
    return late.publish_late_arrivals(spark, tables.read_web_events(spark, data_dir), wh, f"{run}/restated")


def _replace_job(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    run = new_run_folder(spark, f"replace_{table}")
    wh = seeded_warehouse(spark, data_dir, run, (table,))
    raw = tables.read_web_events(spark, data_dir)
    days = _all_landing_days(raw)
    mart = marts.build_marts(clean.to_silver(raw))[table]
    publish.replace_checked_dates(wh, table, mart, quality.days_frame(spark, days))
    return wh.read(table)


def replace_activity_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse activity after replacing every landing day with newly built daily active users."""
    return _replace_job(spark, data_dir, "daily_active_users")


def replace_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse product sales after replacing every landing day with newly built sales."""
    return _replace_job(spark, data_dir, "product_sales")


def replace_funnel_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse funnel after replacing every landing day with newly built device funnels."""
    return _replace_job(spark, data_dir, "funnel_metrics")


# ----- reports over the warehouse -----------------------------------------------------------
def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per warehouse date: users, events, purchases, page views, revenue, conversion %."""
    return reports.kpi_summary(*_published(spark, data_dir))


def kpi_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures per warehouse date with their change against the calendar day before."""
    return reports.kpi_day_over_day(*_published(spark, data_dir))


def funnel_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four ordered funnel stages per warehouse date, each as a percentage of page views."""
    return reports.funnel_stages(tables.read_published(spark, data_dir, "funnel_metrics"))


def device_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's share of its date's page views in the warehouse funnel."""
    return reports.device_share(tables.read_published(spark, data_dir, "funnel_metrics"))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per warehouse date and category, ordered by date and ascending revenue."""
    return reports.category_revenue(tables.read_published(spark, data_dir, "product_sales"))


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded warehouse dates, newest first, the newest marked as the default report date."""
    return reports.available_dates(tables.read_published(spark, data_dir, "daily_active_users"))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best products by revenue for every warehouse date."""
    return reports.top_products(tables.read_published(spark, data_dir, "product_sales"), k=10)


def activity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily users and events over the warehouse history as two series, oldest first."""
    return reports.activity_trend(tables.read_published(spark, data_dir, "daily_active_users"))


def activity_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of the warehouse activity table in date order."""
    return reports.preview(tables.read_published(spark, data_dir, "daily_active_users"), n=5)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each warehouse table."""
    activity, sales, funnel = _published(spark, data_dir)
    return reports.table_counts(
        {"daily_active_users": activity, "product_sales": sales, "funnel_metrics": funnel}
    )


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse activity against activity rebuilt from the landed events (date = landing day only)."""
    dau = marts.daily_active_users(_silver(spark, data_dir))
    rebuilt = dau.where(F.col("date") == landing_date()).select("date", "unique_users", "total_events")
    return reports.warehouse_reconciliation(tables.read_published(spark, data_dir, "daily_active_users"), rebuilt)


def daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of the sales dashboard for the newest date, one row per section and position."""
    return dashboard.whole_page(*_published(spark, data_dir))


# ----- quality ----------------------------------------------------------------------------------
def raw_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physical landed lines per landing day, every kind of line counted."""
    return quality.raw_line_counts(tables.read_landed_lines(spark, data_dir))


def silver_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows (both ids present) per landing day."""
    return quality.silver_row_counts(tables.read_web_events(spark, data_dir))


def retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention per landing day: silver rows against landed lines, with pass or the reason."""
    return quality.landed_retention_report(tables.read_landed_lines(spark, data_dir))


def mart_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of every warehouse rule in the three marts built from web_events."""
    built = marts.build_marts(_silver(spark, data_dir))
    out = None
    for name in schemas.MART_NAMES:
        part = quality.constraint_violations(built[name], name)
        out = part if out is None else out.unionByName(part)
    return out


def empty_input_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per calendar day between the first and last landing day: raw, silver and purchase input present?"""
    return quality.empty_input_check(tables.read_web_events(spark, data_dir))


def off_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver events whose event date is not their landing day: late, early or without a time."""
    return quality.off_day_events(_silver(spark, data_dir))


def landed_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines per day by kind (blank, array, object, broken) and the rows they parse into."""
    return quality.landed_line_quality(tables.read_landed_lines(spark, data_dir))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event ids on more than one silver row, with copies, distinct payloads and landing days."""
    return quality.duplicate_event_ids(tables.read_web_events(spark, data_dir))


def event_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each exact event type per landing day, with unknown spellings flagged."""
    return quality.event_type_mix(tables.read_web_events(spark, data_dir))


def product_category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products bought under more than one category on the same event date."""
    return quality.product_category_conflicts(_silver(spark, data_dir))


def mart_invariants_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: the marts agree with silver and with each other."""
    silver = _silver(spark, data_dir)
    return quality.mart_invariants(silver, marts.build_marts(silver))


# ----- restatements by event date ------------------------------------------------------------
def restate_activity_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users by true event date across landing days, with late events counted."""
    return restate.activity_by_event_date(_silver(spark, data_dir))


def restate_sales_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product sales by true event date across landing days."""
    return restate.sales_by_event_date(_silver(spark, data_dir))


def restate_funnel_by_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device funnel by true event date across landing days."""
    return restate.funnel_by_event_date(_silver(spark, data_dir))


def daily_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue per event date and category from purchases."""
    return restate.sales_by_category(_silver(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per UTC event date and hour."""
    return restate.hourly_activity(_silver(spark, data_dir))


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sessions and events per session per landing day and event date."""
    return restate.daily_sessions(_silver(spark, data_dir))


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-estimated sessions per event date over all landing days."""
    return restate.approx_sessions_by_event_date(_silver(spark, data_dir))


# ----- traffic ------------------------------------------------------------------------------------
def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and the share that bought, per landing day and event date."""
    return traffic.session_conversion(_silver(spark, data_dir))


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest users per landing day, with their share of events and distinct addresses."""
    return traffic.top_active_users(_silver(spark, data_dir), k=10)


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers per event date and the share who had bought on an earlier date."""
    return traffic.repeat_buyers(_silver(spark, data_dir))


def category_share_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per event date, device and category, with its share of the device's revenue."""
    return traffic.category_share_by_device(_silver(spark, data_dir))


# ----- journeys -----------------------------------------------------------------------------------
def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per user, split at 30 minutes without an event, with activity and revenue (times in UTC)."""
    pin_utc(spark)
    return journeys.user_visits(_silver(spark, data_dir))


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that users put in the cart and didn't buy afterwards (times in UTC)."""
    pin_utc(spark)
    return journeys.abandoned_carts(_silver(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users by the date of their first event, and how many are active again on each later day."""
    return journeys.cohort_retention(_silver(spark, data_dir))


def products_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sessions view two products, for every pair that some session views."""
    return journeys.products_viewed_together(_silver(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per landing day and days of delay, with the share that so many reopened days cover."""
    return journeys.late_arrival_profile(_silver(spark, data_dir))


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a silver table that holds every event once and return it read back (times in UTC)."""
    pin_utc(spark)
    root = f"{new_run_folder(spark, 'deduplicate_events')}/silver_once"
    lake.write_partitions(journeys.deduplicate_events(_silver(spark, data_dir)), root)
    schema = T.StructType([*schemas.SILVER_SCHEMA.fields, T.StructField("deliveries", T.LongType())])
    return _ordered(lake.read_partitions(spark, root, schema), schema)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per date who go from viewing to buying step by step within 24 hours."""
    return journeys.ordered_funnel(_silver(spark, data_dir))


def last_view_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase with the buyer's last view of the product (times in UTC)."""
    pin_utc(spark)
    return journeys.last_view_before_purchase(_silver(spark, data_dir))


# ----- stored summaries ---------------------------------------------------------------------------
def _stored(summaries_: DataFrame, label: str) -> DataFrame:
    """Daily summaries as written under a fresh run folder; what follows reads only these."""
    spark = summaries_.sparkSession
    root = f"{new_run_folder(spark, label)}/summaries"
    summaries_.write.parquet(root)
    return spark.read.schema(summaries_.schema).parquet(root)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active on each date and in the 7 and 30 days that end with it, from one stored summary per date."""
    return summaries.rolling_active_users(_stored(summaries.daily_user_summaries(_silver(spark, data_dir)), "rolling_active_users"))


def purchase_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile, median and high purchase prices per category, by day and month, from stored daily summaries."""
    return summaries.price_quantiles(_stored(summaries.daily_price_summaries(_silver(spark, data_dir)), "purchase_price_quantiles"))


def traffic_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, addresses and products that about a thousandth of all events belong to, or more."""
    return summaries.traffic_hot_spots(_silver(spark, data_dir))


# ----- what is stored -----------------------------------------------------------------------------
def landed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the landed JSON objects per day, with the kinds of their values."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return quality.landed_field_profile(tables.read_landed_lines(spark, data_dir))


def audit_stored_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job over every landing day of landed_lines, and what each layer holds of the day afterwards."""
    run = new_run_folder(spark, "audit_stored_layers")
    warehouse = seeded_warehouse(spark, data_dir, run)
    lines = tables.read_landed_lines(spark, data_dir)
    report = daily.daily_run(spark, lines, warehouse, f"{run}/lake")
    return audit.audit_stored_layers(spark, report, lines, warehouse, f"{run}/lake")
