"""The data lake: raw NDJSON and day-partitioned Parquet layers.

Every layer is partitioned by landing day as ``year=YYYY/month=MM/day=DD``. The partition columns are
declared as strings on read, so ``09`` stays ``09`` instead of being inferred as the number 9 and
written back under another folder name. Writes replace only the landing days they carry
(dynamic partition overwrite) and leave the other days alone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake import schemas
from clicklake.sources import fs


# ----- landing days --------------------------------------------------------------------------
def day_parts(day: str) -> tuple[str, str, str]:
    """Split a YYYY-MM-DD landing day into its zero-padded partition values."""
    y, m, d = day.split("-")
    if not (len(y) == 4 and len(m) == 2 and len(d) == 2 and (y + m + d).isdigit()):
        raise ValueError(f"landing day must be YYYY-MM-DD, got {day!r}")
    return y, m, d


def landing_key() -> Column:
    """Landing day as YYYY-MM-DD text, from the partition columns."""
    return F.concat_ws("-", F.col("year"), F.col("month"), F.col("day"))


def on_days(df: DataFrame, days: Iterable[str] | None) -> DataFrame:
    """Rows landed on the given days (all rows when ``days`` is None).

    The predicate reads only the partition columns, so on a day-partitioned lake it prunes folders
    before any file is opened.
    """
    if days is None:
        return df
    wanted = sorted(set(days))
    for day in wanted:
        day_parts(day)
    return df.where(landing_key().isin(wanted)) if wanted else df.limit(0)


def partition_path(root: str, day: str) -> str:
    y, m, d = day_parts(day)
    return f"{root.rstrip('/')}/year={y}/month={m}/day={d}"


# ----- writers -------------------------------------------------------------------------------
def _writer(df: DataFrame):
    # Cluster rows by landing day so each day gets few, large files. The rebalance hint lets
    # adaptive execution split a day holding a large share of the rows across several tasks.
    return (
        df.hint("rebalance", *schemas.LANDING_COLS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*schemas.LANDING_COLS)
    )


def write_partitions(df: DataFrame, root: str) -> None:
    """Write day-partitioned Parquet, replacing the landing days present in ``df`` only."""
    _writer(df).parquet(root)


def write_days(
    spark: SparkSession,
    df: DataFrame,
    root: str,
    schema: T.StructType,
    days: Iterable[str],
) -> list[str]:
    """Write day-partitioned Parquet for exactly the requested landing days.

    Requested days with rows are replaced by them; requested days without rows are cleared, so a
    re-run that produces nothing for a day leaves nothing stale. Other days are untouched. Which
    days have rows is read from ``df`` itself (only its landing-day columns), before the write.
    Returns the days that were cleared.
    """
    days = sorted(set(days))
    scoped = on_days(df, days)
    present = {
        f"{r['year']}-{r['month']}-{r['day']}" for r in scoped.select(*schemas.LANDING_COLS).distinct().collect()
    }
    write_partitions(scoped, root)
    empty = [d for d in days if d not in present]
    clear_partitions(spark, root, schema, empty)
    return empty


def clear_partitions(spark: SparkSession, root: str, schema: T.StructType, days: Iterable[str]) -> None:
    """Make the given landing days empty, for days whose rebuilt output has no rows.

    A dynamic overwrite never touches a day without rows, so stale rows would survive; an empty
    overwrite of the day's folder replaces them with nothing.
    """
    data_schema = T.StructType([f for f in schema.fields if f.name not in schemas.LANDING_COLS])
    empty = spark.createDataFrame([], data_schema)
    for day in sorted(set(days)):
        empty.write.mode("overwrite").parquet(partition_path(root, day))


def read_partitions(
    spark: SparkSession, root: str, schema: T.StructType, days: Iterable[str] | None = None
) -> DataFrame:
    """Read day-partitioned Parquet with a declared schema, optionally only some landing days."""
    return _read_days(spark, "parquet", root, schema, days)


def _read_days(
    spark: SparkSession, kind: str, root: str, schema: T.StructType, days: Iterable[str] | None
) -> DataFrame:
    """Only the wanted days' folders are listed; a day without a folder has no rows."""
    reader = spark.read.format(kind).schema(schema)
    if days is None:
        return reader.load(root)
    paths = [p for p in (partition_path(root, d) for d in sorted(set(days))) if fs.exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], schema)
    return reader.option("basePath", root).load(paths)


def write_bronze(df: DataFrame, root: str) -> None:
    """Land raw events as NDJSON, one folder per landing day, replacing those days' earlier upload.

    NULL fields are left out of the JSON object, which reads back as NULL; NaN prices are written as
    the ``NaN`` token, which the reader accepts.
    """
    cols = [*schemas.EVENT_FIELDS, *schemas.LANDING_COLS]
    _writer(df.select(*cols)).option("ignoreNullFields", "true").json(root)


def read_bronze(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    """Read landed NDJSON under the fixed nine-field schema; nothing is inferred.

    A broken line becomes an all-NULL row, unknown fields are ignored and blank lines give no row.
    """
    return _read_days(spark, "json", root, schemas.BRONZE_SCHEMA, days)


def read_raw_lines(spark: SparkSession, root: str, days: Iterable[str] | None = None) -> DataFrame:
    """Physical lines of the landed raw files with their landing day (every kind of line)."""
    schema = T.StructType([T.StructField("value", T.StringType(), True)] + schemas.LANDING_SCHEMA.fields)
    return _read_days(spark, "text", root, schema, days)


def object_store_options(endpoint: str, access_key: str, secret_key: str, ssl: bool = True) -> dict[str, str]:
    """Spark settings that point ``s3a://`` paths at an S3-compatible store with path-style access.

    Credentials come from the caller; pass the result to ``SparkSession.builder.config(map=...)``.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.access.key": access_key,
        "spark.hadoop.fs.s3a.secret.key": secret_key,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": "true" if ssl else "false",
    }


# ----- landed NDJSON lines -------------------------------------------------------------------
_BLANK = r"^\s*$"

# The two fields that decide whether a parsed row reaches silver; parsing only these is enough to
# classify lines and count rows, and much cheaper than the full schema.
_ID_SCHEMA = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("user_id", T.StringType())])


# Quoted keys and values only; a line must hold exactly one JSON value.
_STRICT = {"allowSingleQuotes": "false"}

# A text field with a bare number that would be written anew (1.50 as 1.5), and, from where the last one ended,
# whatever stands before the next: other characters and whole JSON strings that such a number doesn't follow.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_TEXT_FIELD = '"(?:' + "|".join(f.name for f in schemas.RAW_EVENT_SCHEMA.fields if f.dataType == T.StringType()) + r')"\s*+:\s*+'
_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+(?=[\s,}])"
_BEFORE_NUMBER = rf'\G((?:[^"]++|(?!{_TEXT_FIELD}-?[0-9]){_STRING})*+{_TEXT_FIELD})({_NUMBER})'


def _numbers_as_text(line: Column) -> Column:
    """The line with bare numbers in text fields quoted, so that they keep their JSON text."""
    return F.when(line.rlike(_TEXT_FIELD + "-?[0-9]"), F.regexp_replace(line, _BEFORE_NUMBER, '$1"$2"')).otherwise(line)


def _parsed(line: str | Column, element: T.DataType, exact_numbers: bool = False) -> tuple[Column, Column, Column]:
    """(blank, array, values): the JSON objects of a line, and whether it is an array of them. NULL if broken.

    The line is parsed as the only element of an array, so text after its value makes it a broken line. A single
    object is parsed as an array of one.
    """
    s = F.col(line) if isinstance(line, str) else line
    array = s.rlike(r"^\s*\[")
    text = _numbers_as_text(s) if exact_numbers else s
    whole = F.when(array, F.concat(F.lit("["), text, F.lit("]"))).when(s.rlike(r"^\s*\{"), F.concat(F.lit("[["), text, F.lit("]]")))
    parsed = F.from_json(whole, T.ArrayType(T.ArrayType(element)), _STRICT)

    def only_value(p: Column) -> Column:
        return F.when((F.size(p) == 1) & (array | (F.size(F.get(p, F.lit(0))) == 1)), F.get(p, F.lit(0)))

    # The parsed line is named by a lambda, so that it is parsed once for all its uses.
    return s.rlike(_BLANK), array, F.get(F.transform(F.array(parsed), only_value), F.lit(0))


def _rows(line: str | Column, element: T.StructType, exact_numbers: bool = False) -> Column:
    blank, _, values = _parsed(line, element, exact_numbers)
    all_null = F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in element.fields])
    return F.when(blank, F.array().cast(T.ArrayType(element))).otherwise(F.coalesce(values, F.array(all_null)))


def parsed_fields(line: str | Column = "line") -> Column:
    """All top-level fields of each JSON object in a line, as an array of maps to variants; NULL without any object.

    A key that an object repeats is in its map as often. Repeated keys deeper down need
    ``spark.sql.variant.allowDuplicateKeys``, or the line counts as broken.
    """
    return _parsed(line, T.MapType(T.StringType(), T.VariantType()))[2]


def parsed_ids(line: str | Column = "line") -> Column:
    """(event_id, user_id) of every row the line parses into, as an array; see :func:`parsed_events`."""
    return _rows(line, _ID_SCHEMA)


def line_kind(line: str | Column = "line") -> Column:
    """Kind of a landed line: 'blank', 'array' (a JSON array of objects), 'object' or 'broken'."""
    blank, array, values = _parsed(line, _ID_SCHEMA)
    return F.when(blank, F.lit("blank")).when(values.isNull(), F.lit("broken")).when(array, F.lit("array")).otherwise(F.lit("object"))


def parsed_events(line: str | Column = "line") -> Column:
    """Event structs a landed line holds under the fixed schema, as an array.

    One struct for an object line, one per element for an array of objects, an all-NULL struct for a
    broken line and none for a blank line. Unknown keys are ignored, a number in a text field keeps
    its JSON text, a quoted or infinite price is NULL (the text "NaN" is NaN) and the rest of the row
    stays.
    """

    def without_infinity(event: Column) -> Column:
        price = event["price"]
        return event.withField("price", F.when(~(F.abs(price) == F.lit(float("inf"))), price))

    return F.transform(_rows(line, schemas.RAW_EVENT_SCHEMA, exact_numbers=True), without_infinity)


def parse_landed_lines(lines: DataFrame) -> DataFrame:
    """Raw event rows from landed NDJSON lines, with landing day, file name and line number copied."""
    exploded = lines.select(
        F.explode(parsed_events("line")).alias("e"), "year", "month", "day", "file_name", "line_no"
    )
    return exploded.select(
        *[F.col(f"e.{name}").alias(name) for name in schemas.EVENT_FIELDS],
        "year",
        "month",
        "day",
        "file_name",
        F.col("line_no").cast("int").alias("line_no"),
    )
