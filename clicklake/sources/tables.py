"""Reading the input tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``. Readers declare the
schema they rely on and select only the columns they use, so scans prune columns and push filters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events of the landing zone with the fixed nine fields and their landing day."""
    df = read_table(spark, data_dir, "web_events")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.BRONZE_SCHEMA.fields])


def read_landed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw NDJSON lines as landed, one row per physical line."""
    df = read_table(spark, data_dir, "landed_lines")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LANDED_LINES_SCHEMA.fields])


def read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "run_requests").select(
        "request_id", "run_date", "requested_at", "trigger", "requested_by"
    )


def read_published(spark: SparkSession, data_dir: str, mart: str) -> DataFrame:
    """A warehouse table as earlier loads left it, in the warehouse column types."""
    df = read_table(spark, data_dir, schemas.PUBLISHED_TABLES[mart])
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.WAREHOUSE_SCHEMAS[mart].fields])
