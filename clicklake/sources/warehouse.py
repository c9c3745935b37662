"""The reporting warehouse: the three marts without landing-day columns, keyed by date.

Each warehouse table is a :class:`~clicklake.sources.snapshots.SnapshotTable` partitioned by ``date``,
so replacing the rows of some dates is one atomic commit per table and leaves every other date as it
was. Loading the same rows twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicklake import schemas
from clicklake.sources.snapshots import SnapshotTable, date_partition


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> SnapshotTable:
        if name not in schemas.WAREHOUSE_SCHEMAS:
            raise KeyError(f"unknown warehouse table {name!r}")
        return SnapshotTable(
            self.spark, f"{self.root}/{name}", schemas.WAREHOUSE_SCHEMAS[name], date_partition("date")
        )

    def read(self, name: str, dates: Iterable[str] | None = None) -> DataFrame:
        """Current rows of a warehouse table (empty when nothing was ever loaded).

        With ``dates`` (YYYY-MM-DD text) only those dates' data folders are listed and read.
        """
        return self.table(name).read(partitions=dates)

    def seed(self, name: str, rows: DataFrame) -> int:
        """Start a table from existing rows, such as an export of the current warehouse."""
        return self.table(name).overwrite(rows, operation="seed")

    def adopt(self, name: str, path: str) -> int:
        """Start a table from an existing Parquet export of the warehouse table, read in place."""
        return self.table(name).adopt(path)

    def replace_dates(self, name: str, rows: DataFrame, dates: Iterable[str]) -> int:
        """Delete the rows of ``dates`` (YYYY-MM-DD text) and insert ``rows`` of those dates, atomically."""
        return self.table(name).replace_partitions(rows, dates, operation="replace_dates")


def to_warehouse_shape(df: DataFrame, name: str) -> DataFrame:
    """Mart rows in the warehouse columns: landing-day columns dropped, ``date`` a date, counts 32-bit."""
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.WAREHOUSE_SCHEMAS[name].fields]
    )
