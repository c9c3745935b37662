"""Correcting warehouse dates whose events arrived on a later landing day.

The daily load publishes only events that landed on their own date. Here every date with late events
is built again from all landing days and replaces its warehouse rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake import schemas
from clicklake.functions import landing_date, utc_date
from clicklake.operators import restate
from clicklake.operators.clean import to_silver
from clicklake.operators.quality import days_frame
from clicklake.plans.concurrent import run_all
from clicklake.plans.daily import read_gold
from clicklake.plans.publish import day_statuses, publish_marts
from clicklake.sources import lake
from clicklake.sources.warehouse import Warehouse

RESTATED = {
    "daily_active_users": restate.activity_by_event_date,
    "product_sales": restate.sales_by_event_date,
    "funnel_metrics": restate.funnel_by_event_date,
}
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)


def _filed_by_date(restated: DataFrame, table: str) -> DataFrame:
    """Restated rows in the mart's columns, each as if all its events had landed on their date."""
    text = F.col("date").cast("string")
    parts = dict(zip(schemas.LANDING_COLS, (F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2))))
    return restated.withColumns(parts).select(*schemas.MART_SCHEMAS[table].names)


def publish_late_arrivals(
    spark: SparkSession, raw: DataFrame, warehouse: Warehouse, work_root: str, days: Iterable[str] | None = None
) -> DataFrame:
    """Replace the warehouse rows of every date that late events of the landing ``days`` (default: all) belong to.

    The new totals cover all landing days of ``raw``. A date on which nothing landed is reported as
    'not_landed' and left alone, since its totals would lack the events that came in time. The others
    are checked and loaded as by the daily run, all tables before the first one changes. Running twice
    equals running once. ``work_root`` takes the rebuilt marts. Only dates reach the driver.
    """
    silver = to_silver(raw)
    event_date = utc_date("timestamp")
    late = lake.on_days(silver, days).where(landing_date() > event_date).select(event_date.alias("date"))
    reopened = sorted(str(r["date"]) for r in late.distinct().collect())
    if not reopened:
        return spark.createDataFrame([], REPORT_SCHEMA)
    landed = {str(r["date"]) for r in raw.select(landing_date().alias("date")).distinct().collect()}

    affected = silver.where(event_date.isin([F.lit(d).cast("date") for d in reopened]))
    run_all({t: partial(lake.write_partitions, _filed_by_date(build(affected), t), f"{work_root}/{t}") for t, build in RESTATED.items()})
    marts = read_gold(spark, work_root)

    missing = days_frame(spark, [d for d in reopened if d not in landed])
    report = publish_marts(spark, marts, warehouse, days_frame(spark, [d for d in reopened if d in landed]))
    for table, mart in marts.items():
        report = report.unionByName(day_statuses(mart, table, missing).withColumn("status", F.lit("not_landed")))
    return report.select("table_name", F.col("run_date").alias("date"), "rows", "status")
