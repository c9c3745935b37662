"""Structured Streaming versions of cleaning, the marts and the warehouse upsert.

Sources are folders of files that grow as events land (Parquet tables of raw events or of landed
NDJSON lines). Every query checkpoints its progress, so a stop and restart neither loses nor repeats
input, and every result equals the batch job over the same input, whatever the batch sizes.

- Row-by-row layers (raw lines parsed, silver) append to a file sink, whose commit log makes each
  batch's files visible exactly once.
- Running marts keep their aggregates in Spark's state store and write each batch's updated rows
  into a :class:`~clicklake.sources.snapshots.SnapshotTable` partitioned by landing day; only the
  landing days a batch touched are rewritten, in one atomic commit. A replayed batch re-emits the
  same rows and leaves the table as it was.
- Exact distinct users: streaming aggregation cannot count distinct values, so first-seen
  (landing day, date, user) keys are found by a stateful de-duplication, tagged, unioned with the
  event rows and summed. The de-duplication state is spread by user key, so a hot user costs one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clicklake import schemas
from clicklake.functions import has_ids, landing_date, parse_event_time, utc_date
from clicklake.operators import marts
from clicklake.operators.clean import to_silver
from clicklake.schemas import INT32_MAX, LANDING_COLS
from clicklake.sources.lake import landing_key, parse_landed_lines
from clicklake.sources.snapshots import SnapshotTable
from clicklake.sources.warehouse import Warehouse, to_warehouse_shape

MART_KEY = (*LANDING_COLS, "date")


# ----- sources --------------------------------------------------------------------------------
def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A Parquet folder read as a stream in arrival order, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def event_stream(spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw events (nine fields and landing day) as a stream."""
    return file_stream(spark, path, schemas.BRONZE_SCHEMA, glob, max_files_per_trigger)


def ndjson_event_stream(spark: SparkSession, bronze_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw events as NDJSON files land under ``year=/month=/day=`` folders, read with the fixed schema.

    Broken lines become all-NULL rows and unknown fields are ignored, as in the batch reader; the
    landing day comes from the folder names, as zero-padded text.
    """
    reader = spark.readStream.schema(schemas.BRONZE_SCHEMA).option("basePath", bronze_root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(bronze_root)


def line_stream(spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed NDJSON lines as a stream."""
    return file_stream(spark, path, schemas.LANDED_LINES_SCHEMA, glob, max_files_per_trigger)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Run a query from its checkpoint on until it has read all that has arrived."""
    _run(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ----- append-only layers -----------------------------------------------------------------------
def stream_parse_lines(lines: DataFrame, out_root: str, checkpoint: str) -> None:
    """Parse landed lines as they arrive into raw event rows, appended by landing day."""
    query = (
        parse_landed_lines(lines)
        .writeStream.format("parquet")
        .partitionBy(*LANDING_COLS)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_root)
    )
    _run(query)


def stream_clean(raw: DataFrame, silver_root: str, checkpoint: str) -> None:
    """Clean raw events as they arrive into silver, appended by landing day."""
    query = (
        to_silver(raw)
        .writeStream.format("parquet")
        .partitionBy(*LANDING_COLS)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(silver_root)
    )
    _run(query)


# ----- running marts ----------------------------------------------------------------------------
def mart_table(spark: SparkSession, root: str, schema: T.StructType) -> SnapshotTable:
    """A result table partitioned by landing day."""
    return SnapshotTable(spark, root, schema, landing_key())


def _upsert_sink(table: SnapshotTable, key: tuple[str, ...]):
    """foreachBatch sink: upsert the batch's updated aggregate rows, one commit per batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The batch is read twice (touched days, then the merge): keep it for both.
        rows = batch.persist()
        try:
            table.upsert(rows, key, operation=f"batch {batch_id}")
        finally:
            rows.unpersist()

    return sink


def _start_update(agg: DataFrame, sink, checkpoint: str) -> None:
    query = (
        agg.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def retain_landing_days(silver: DataFrame, days: int | None) -> tuple[DataFrame, tuple[str, ...]]:
    """Optionally bound streaming state by landing day.

    With ``days`` set, a watermark on the landing day lets Spark drop the state of landing days more
    than ``days`` behind the newest one, and rows still arriving for such a day are dropped. Without
    it (the default) nothing is ever dropped and state grows with the number of distinct keys.
    Returns the stream and the extra key column to group by.
    """
    if days is None:
        return silver, ()
    marked = silver.withColumn("landing_ts", landing_date().cast("timestamp"))
    return marked.withWatermark("landing_ts", f"{int(days)} days"), ("landing_ts",)


def exact_users_and_events(
    silver: DataFrame, keys: tuple[str, ...], count_event=None, user_filter=None, retain_days: int | None = None
) -> DataFrame:
    """Running exact (distinct users, events) per key on a stream.

    ``count_event`` decides which rows count as events (default all); ``user_filter`` which rows
    count towards distinct users (default the same rows); ``retain_days`` bounds state as
    :func:`retain_landing_days` describes.
    """
    count_event = F.lit(True) if count_event is None else count_event
    user_filter = count_event if user_filter is None else user_filter
    silver, extra = retain_landing_days(silver, retain_days)
    keys = (*keys, *extra)
    events = silver.select(
        *keys, "user_id", F.when(count_event, F.lit(1)).otherwise(F.lit(0)).alias("e"), F.lit(0).alias("u")
    )
    first_seen = (
        silver.where(user_filter)
        .select(*keys, "user_id")
        .dropDuplicates([*keys, "user_id"])
        .select(*keys, "user_id", F.lit(0).alias("e"), F.lit(1).alias("u"))
    )
    agg = (
        events.unionByName(first_seen)
        .groupBy(*keys)
        .agg(F.sum("u").cast("long").alias("unique_users"), F.sum("e").cast("long").alias("total_events"))
    )
    return agg.drop(*extra)


def stream_active_users(
    silver: DataFrame, table: SnapshotTable, checkpoint: str, retain_days: int | None = None
) -> None:
    """Keep daily active users (exact) per landing day and event date up to date."""
    dated = marts.with_event_date(silver)
    agg = exact_users_and_events(dated, MART_KEY, retain_days=retain_days)
    _start_update(agg, _upsert_sink(table, MART_KEY), checkpoint)


def stream_product_sales(silver: DataFrame, table: SnapshotTable, checkpoint: str) -> None:
    """Keep product sales per landing day, event date, product and category up to date."""
    agg = marts.product_sales(silver)
    _start_update(agg, _upsert_sink(table, (*MART_KEY, "product_id", "category")), checkpoint)


def stream_funnel_metrics(silver: DataFrame, table: SnapshotTable, checkpoint: str) -> None:
    """Keep the device funnel per landing day and event date up to date."""
    agg = marts.funnel_metrics(silver)
    _start_update(agg, _upsert_sink(table, (*MART_KEY, "device")), checkpoint)


# ----- warehouse upsert -------------------------------------------------------------------------
def stream_publish_activity(raw: DataFrame, warehouse: Warehouse, checkpoint: str) -> None:
    """Replace the warehouse activity of every landing day a batch touches with its running figures.

    A day's figures count only silver rows whose event date is the landing day; a touched day with
    none loses its row, and a day whose counts outgrow 32 bits keeps its old row. Each batch is one
    atomic commit, and a replayed batch writes the same rows again.
    """
    dated = raw.withColumn("date", utc_date(parse_event_time("timestamp")))
    candidate = has_ids() & F.coalesce(F.col("date") == landing_date(), F.lit(False))
    agg = exact_users_and_events(dated, tuple(LANDING_COLS), count_event=candidate)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            touched = rows.select(*LANDING_COLS, "unique_users", "total_events").collect()
            replace = [
                f"{r['year']}-{r['month']}-{r['day']}"
                for r in touched
                if r["total_events"] <= INT32_MAX and r["unique_users"] <= INT32_MAX
            ]
            if not replace:
                return
            loadable = rows.where(landing_key().isin(replace) & (F.col("total_events") > 0))
            new_rows = to_warehouse_shape(loadable.withColumn("date", landing_date()), "daily_active_users")
            warehouse.replace_dates("daily_active_users", new_rows, replace)
        finally:
            rows.unpersist()

    _start_update(agg, sink, checkpoint)


# ----- event-time windows -------------------------------------------------------------------------
def stream_hourly_counts(
    silver: DataFrame, out_root: str, checkpoint: str, watermark: str = "2 hours", window: str = "1 hour"
) -> None:
    """Hourly event-time window counts, closing windows by a watermark; later events are dropped.

    Windows are appended once the watermark passes their end; rows without a readable time never
    enter a window.
    """
    counted = (
        silver.where(F.col("timestamp").isNotNull())
        .withWatermark("timestamp", watermark)
        .groupBy(F.window("timestamp", window).alias("w"))
        .agg(F.count(F.lit(1)).alias("events"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events")
    )
    query = (
        counted.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_root)
    )
    _run(query)
