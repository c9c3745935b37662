"""Following each landing day through what is stored of it: raw lines, silver, gold and the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.functions import landing_date
from clicklake.operators.quality import partition_row_counts, raw_line_counts
from clicklake.sources import fs, lake
from clicklake.sources.warehouse import Warehouse

ACTIVITY = "daily_active_users"


def audit_stored_layers(spark: SparkSession, report: DataFrame, lines: DataFrame, warehouse: Warehouse, lake_root: str) -> DataFrame:
    """How far each day of a daily run's ``report`` (run_date, status, ...) came, counted in the stored layers.

    On a day that passed, the gold events equal the silver rows, and the warehouse has those of them that happened on
    the landing day. On others there is no gold, and the warehouse keeps what it had. Only the report's days are read.
    """
    days = sorted(str(r["run_date"]) for r in report.select("run_date").collect())

    def stored(name: str, schema) -> DataFrame:
        root = f"{lake_root}/{name}"
        return lake.read_partitions(spark, root, schema, days) if fs.exists(spark, root) else spark.createDataFrame([], schema)

    raw = raw_line_counts(lake.on_days(lines, days)).select(landing_date().alias("run_date"), F.col("bronze_count").alias("bronze_lines"))
    silver = partition_row_counts(stored("silver", schemas.SILVER_SCHEMA)).select(landing_date().alias("run_date"), F.col("silver_count").alias("silver_rows"))
    other_date = ~F.col("date").eqNullSafe(F.col("run_date"))
    gold = (
        stored(f"gold/{ACTIVITY}", schemas.MART_SCHEMAS[ACTIVITY])
        .withColumn("run_date", landing_date())
        .groupBy("run_date")
        .agg(F.sum("total_events").alias("gold_events"), F.sum(F.when(other_date, F.col("total_events"))).alias("off_day_events"))
    )
    loaded = warehouse.read(ACTIVITY).select(F.col("date").alias("run_date"), F.col("total_events").cast("long").alias("warehouse_events"))
    traced = report.select("run_date", "status")
    for layer in (raw, silver, gold, loaded):
        traced = traced.join(layer, "run_date", "left")
    counts = ("bronze_lines", "silver_rows", "gold_events", "off_day_events")
    return traced.select("run_date", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], "warehouse_events", "status")
