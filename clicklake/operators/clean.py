"""Cleaning raw events into the silver table.

Silver keeps every raw row that has both an event id and a user id (empty text and repeated rows
stay), types the event time, fills defaults and adds the hour and session id. Nothing here shuffles:
it is one scan and one projection, so it runs at the speed of the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.functions import (
    UNKNOWN,
    clean_price,
    has_ids,
    parse_event_time,
    session_id,
    utc_hour,
)


def require_ids(df: DataFrame) -> DataFrame:
    """Rows with both event_id and user_id present; the only cleaning step that drops rows."""
    return df.where(has_ids())


def parse_timestamp(df: DataFrame) -> DataFrame:
    """The ``timestamp`` text as a timestamp; unreadable text becomes NULL and the row stays."""
    return df.withColumn("timestamp", parse_event_time("timestamp"))


def fill_defaults(df: DataFrame) -> DataFrame:
    """Missing product and category become 'unknown'; a missing or NaN price becomes 0.0."""
    return df.withColumns(
        {
            "product_id": F.coalesce(F.col("product_id"), F.lit(UNKNOWN)),
            "category": F.coalesce(F.col("category"), F.lit(UNKNOWN)),
            "price": clean_price("price"),
        }
    )


def with_hour(df: DataFrame) -> DataFrame:
    """UTC hour of the event time, 0 to 23; NULL without a time."""
    return df.withColumn("hour", utc_hour("timestamp"))


def with_session_id(df: DataFrame) -> DataFrame:
    """Session id: one user on one address on one UTC date, with no inactivity gap."""
    return df.withColumn("session_id", session_id())


def with_run_partition(df: DataFrame, run_date: str | None = None) -> DataFrame:
    """Stamp a landing day (YYYY-MM-DD) as year, month, day; keeps the existing columns when None."""
    if run_date is None:
        return df
    y, m, d = run_date.split("-")
    return df.withColumns({"year": F.lit(y), "month": F.lit(m), "day": F.lit(d)})


def to_silver(raw: DataFrame, run_date: str | None = None) -> DataFrame:
    """Clean and enrich raw events (nine fields plus landing day) into silver rows."""
    df = (
        raw.transform(require_ids)
        .transform(parse_timestamp)
        .transform(fill_defaults)
        .transform(with_hour)
        .transform(with_session_id)
        .transform(lambda d: with_run_partition(d, run_date))
    )
    return df.select(*[f.name for f in schemas.SILVER_SCHEMA.fields])


def dropped_event_rows(raw: DataFrame) -> DataFrame:
    """Raw rows cleaning drops, unchanged, with the reason: nothing vanishes unseen.

    These rows and the silver rows together are exactly the input rows.
    """
    eid_missing = F.col("event_id").isNull()
    uid_missing = F.col("user_id").isNull()
    reason = (
        F.when(eid_missing & uid_missing, F.lit("missing_both"))
        .when(eid_missing, F.lit("missing_event_id"))
        .otherwise(F.lit("missing_user_id"))
    )
    return raw.where(eid_missing | uid_missing).select(
        *[f.name for f in schemas.BRONZE_SCHEMA.fields], reason.alias("reason")
    )
