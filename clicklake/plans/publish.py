"""Loading gold marts into the warehouse, one atomic replace per table.

For landing day D the candidates of a mart are its rows of landing day D whose event date is D; the
day's other rows (late events, unreadable times) are held back and never loaded, so a stray row can
never overwrite another day's totals. A day is loaded only if its candidates keep every warehouse
rule; all three marts are checked before any table is touched.

Only the per-table, per-day status rows (three per day) are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake import schemas
from clicklake.functions import landing_date
from clicklake.schemas import LANDING_COLS
from clicklake.plans.concurrent import run_all
from clicklake.sources import fs, lake
from clicklake.sources.lake import landing_key
from clicklake.sources.warehouse import Warehouse, to_warehouse_shape

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("run_date", T.DateType(), True),
        T.StructField("rows", T.LongType(), False),
        T.StructField("held_back", T.LongType(), False),
        T.StructField("status", T.StringType(), False),
    ]
)


def breaks_rules(table: str) -> Column:
    """True for a row that the warehouse would refuse (NULL, oversized text, count over 32 bits)."""
    cols = [f.name for f in schemas.WAREHOUSE_SCHEMAS[table].fields]
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    for c, limit in schemas.WAREHOUSE_MAX_LENGTHS[table].items():
        cond = cond | F.coalesce(F.length(F.col(c)) > limit, F.lit(False))
    for c in schemas.WAREHOUSE_COUNT_COLUMNS[table]:
        cond = cond | F.coalesce(F.col(c) > F.lit(schemas.INT32_MAX), F.lit(False))
    return cond


def is_candidate() -> Column:
    """Row's event date equals its landing day."""
    return F.coalesce(F.col("date") == landing_date(), F.lit(False))


def day_statuses(mart: DataFrame, table: str, days: DataFrame) -> DataFrame:
    """Per requested landing day: candidate rows, held-back rows and the load decision.

    ``days`` holds the requested landing days as year, month, day. Status is 'skipped' without
    candidates, 'rejected' when a candidate breaks a rule or repeats the key, else 'loaded'.
    """
    key = list(schemas.WAREHOUSE_KEYS[table])
    # ``days`` is a local list of requested days: Spark knows its exact size and broadcasts it only
    # when it is under the broadcast threshold.
    m = mart.join(days, list(LANDING_COLS), "left_semi")
    # One pass over the mart: count per (landing day, key), then roll the counts up per day; a key
    # with more than one candidate row breaks the warehouse key.
    per_key = m.groupBy(*LANDING_COLS, *key).agg(
        F.count_if(is_candidate()).alias("c"),
        F.count_if(~is_candidate()).alias("h"),
        F.count_if(is_candidate() & breaks_rules(table)).alias("b"),
    )
    stats = per_key.groupBy(*LANDING_COLS).agg(
        F.sum("c").alias("rows"),
        F.sum("h").alias("held_back"),
        F.sum("b").alias("bad"),
        F.max(F.col("c") > 1).alias("dup"),
    )
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    status = (
        F.when(rows == 0, F.lit("skipped"))
        .when((F.coalesce(F.col("bad"), F.lit(0)) > 0) | F.coalesce(F.col("dup"), F.lit(False)), F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return days.join(stats, list(LANDING_COLS), "left").select(
        F.lit(table).alias("table_name"),
        landing_date().alias("run_date"),
        rows.alias("rows"),
        F.coalesce(F.col("held_back"), F.lit(0)).cast("long").alias("held_back"),
        status.alias("status"),
    )


def candidates(mart: DataFrame, table: str, days: Iterable[str]) -> DataFrame:
    """Warehouse-shaped candidate rows of the given landing days."""
    days = sorted(set(days))
    m = mart.where(landing_key().isin(days) & is_candidate())
    return to_warehouse_shape(m, table)


def publish_marts(
    spark: SparkSession, marts: dict[str, DataFrame], warehouse: Warehouse, days: DataFrame
) -> DataFrame:
    """Check all three marts for the requested days, then replace each table's loadable days.

    Skipped and rejected days leave the warehouse unchanged. Each table changes in one commit, so a
    failure part-way leaves every table either fully old or fully new. Loading twice equals loading
    once. Returns one status row per table and requested day.
    """
    checked = run_all(
        {table: partial(lambda t: day_statuses(marts[t], t, days).collect(), table) for table in schemas.MART_NAMES}
    )
    statuses = [row for table in schemas.MART_NAMES for row in checked[table]]

    def load(table: str) -> None:
        loaded = [str(r["run_date"]) for r in checked[table] if r["status"] == "loaded"]
        if loaded:
            warehouse.replace_dates(table, candidates(marts[table], table, loaded), loaded)

    # Tables commit independently; each one is still a single atomic step.
    run_all({table: partial(load, table) for table in schemas.MART_NAMES})
    return spark.createDataFrame(statuses, STATUS_SCHEMA)


def replace_checked_dates(
    warehouse: Warehouse, table: str, mart: DataFrame, days: DataFrame
) -> list[str]:
    """Replace the warehouse rows of every requested day whose candidates keep the rules.

    Unlike :func:`publish_marts`, a requested day without candidates is replaced with nothing (its old
    rows go). Days whose candidates break a rule keep their old rows. Returns the replaced days.
    """
    mart = mart.persist()
    try:
        statuses = day_statuses(mart, table, days).collect()
        replace = [str(r["run_date"]) for r in statuses if r["status"] in ("loaded", "skipped")]
        if replace:
            warehouse.replace_dates(table, candidates(mart, table, replace), replace)
    finally:
        mart.unpersist()
    return replace


def publish_from_lake(
    spark: SparkSession, gold_root: str, warehouse: Warehouse, days: DataFrame, day_list: Iterable[str]
) -> DataFrame:
    """Publish the marts of some landing days as written under ``gold_root``.

    A mart whose folder does not exist is reported as 'skipped' for every requested day; any other
    read error is raised before any table is touched.
    """
    day_list = sorted(set(day_list))
    present, missing = {}, []
    for table, schema in schemas.MART_SCHEMAS.items():
        root = f"{gold_root}/{table}"
        if fs.exists(spark, root):
            present[table] = lake.read_partitions(spark, root, schema, day_list)
        else:
            missing.append(table)
    for table in missing:
        present[table] = spark.createDataFrame([], schemas.MART_SCHEMAS[table])
    return publish_marts(spark, present, warehouse, days)
