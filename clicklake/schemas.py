"""Table schemas and the warehouse rules every loaded row must keep."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine fields of a raw event, in the order the landing format defines them.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "event_type",
    "timestamp",
    "product_id",
    "category",
    "price",
    "device",
    "ip_address",
)

# Landing-day partition columns, zero-padded text such as 2025 / 09 / 01.
LANDING_COLS = ("year", "month", "day")

RAW_EVENT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "price" else T.StringType(), True)
        for name in EVENT_FIELDS
    ]
)

LANDING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LANDING_COLS])

# Raw events with their landing day, as landed and as read back from the raw lake.
BRONZE_SCHEMA = T.StructType(RAW_EVENT_SCHEMA.fields + LANDING_SCHEMA.fields)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType(), True),
        T.StructField("user_id", T.StringType(), True),
        T.StructField("event_type", T.StringType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("ip_address", T.StringType(), True),
        T.StructField("hour", T.IntegerType(), True),
        T.StructField("session_id", T.StringType(), True),
    ]
    + LANDING_SCHEMA.fields
)

# Gold marts as written to the lake (landing-day columns are the partition columns).
DAILY_ACTIVE_USERS_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields
    + [
        T.StructField("date", T.DateType(), True),
        T.StructField("unique_users", T.LongType(), True),
        T.StructField("total_events", T.LongType(), True),
    ]
)

PRODUCT_SALES_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields
    + [
        T.StructField("date", T.DateType(), True),
        T.StructField("product_id", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("units_sold", T.LongType(), True),
        T.StructField("revenue", T.DoubleType(), True),
    ]
)

FUNNEL_METRICS_SCHEMA = T.StructType(
    LANDING_SCHEMA.fields
    + [
        T.StructField("date", T.DateType(), True),
        T.StructField("device", T.StringType(), True),
        T.StructField("page_views", T.LongType(), True),
        T.StructField("clicks", T.LongType(), True),
        T.StructField("adds_to_cart", T.LongType(), True),
        T.StructField("purchases", T.LongType(), True),
        T.StructField("conversion_rate", T.DoubleType(), True),
    ]
)

MART_SCHEMAS = {
    "daily_active_users": DAILY_ACTIVE_USERS_SCHEMA,
    "product_sales": PRODUCT_SALES_SCHEMA,
    "funnel_metrics": FUNNEL_METRICS_SCHEMA,
}

MART_NAMES = tuple(MART_SCHEMAS)

# Warehouse tables: the marts without landing-day columns, counts as 32-bit integers.
WAREHOUSE_SCHEMAS = {
    "daily_active_users": T.StructType(
        [
            T.StructField("date", T.DateType(), True),
            T.StructField("unique_users", T.IntegerType(), True),
            T.StructField("total_events", T.IntegerType(), True),
        ]
    ),
    "product_sales": T.StructType(
        [
            T.StructField("date", T.DateType(), True),
            T.StructField("product_id", T.StringType(), True),
            T.StructField("category", T.StringType(), True),
            T.StructField("units_sold", T.IntegerType(), True),
            T.StructField("revenue", T.DoubleType(), True),
        ]
    ),
    "funnel_metrics": T.StructType(
        [
            T.StructField("date", T.DateType(), True),
            T.StructField("device", T.StringType(), True),
            T.StructField("page_views", T.IntegerType(), True),
            T.StructField("clicks", T.IntegerType(), True),
            T.StructField("adds_to_cart", T.IntegerType(), True),
            T.StructField("purchases", T.IntegerType(), True),
            T.StructField("conversion_rate", T.DoubleType(), True),
        ]
    ),
}

# Warehouse rules, one entry per table: the primary key, the bounded text columns with their
# limits, and the count columns that must fit a 32-bit integer. Every column is NOT NULL.
WAREHOUSE_KEYS = {
    "daily_active_users": ("date",),
    "product_sales": ("date", "product_id"),
    "funnel_metrics": ("date", "device"),
}
WAREHOUSE_MAX_LENGTHS = {
    "daily_active_users": {},
    "product_sales": {"product_id": 50, "category": 50},
    "funnel_metrics": {"device": 20},
}
WAREHOUSE_COUNT_COLUMNS = {
    "daily_active_users": ("unique_users", "total_events"),
    "product_sales": ("units_sold",),
    "funnel_metrics": ("page_views", "clicks", "adds_to_cart", "purchases"),
}
INT32_MAX = 2147483647

# The published tables that hold the warehouse as earlier loads left it.
PUBLISHED_TABLES = {
    "daily_active_users": "published_activity",
    "product_sales": "published_sales",
    "funnel_metrics": "published_funnel",
}

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("year", T.StringType(), True),
        T.StructField("month", T.StringType(), True),
        T.StructField("day", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

# Event rows parsed from landed lines: the raw fields, the landing day and where the line came from.
PARSED_LINES_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
    ]
)
