"""Partitioned Parquet tables whose changes commit atomically.

A table lives under one root folder::

    <root>/_commits/<version>.json         one file per committed version
    <root>/data/<write-id>/part=<value>/   Parquet files written by one commit

Each commit file lists, for every partition value the table holds at that version, the data folder
that holds its rows (or, for a table adopted from an existing Parquet dataset, that dataset, read
with a filter on the value until the value is first replaced). Replacing some partitions writes only their new rows to a fresh folder and then
creates the next commit file, which names the new folders for those values and keeps the others as
they were. Creating that one file (without overwrite) is the atomic step: readers see either the old
version or the new one, never a mix, and a job that dies before it leaves the table unchanged. Two
writers racing for the same version cannot both commit; the loser gets ``ConcurrentCommitError``.

The cost of a change is the size of the partitions it replaces, not the size of the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklake.sources import fs

PART_COL = "part"
_VERSION_WIDTH = 20
_EXTERNAL = "external:"
# Folder name Spark gives rows whose partition value is NULL.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentCommitError(RuntimeError):
    """Another writer committed the version this writer was about to commit."""


class SnapshotTable:
    """A table partitioned by one key whose replacements are atomic.

    ``partition`` is an expression over the table's columns giving the partition value as text
    (for example the ``date`` column as ``YYYY-MM-DD``).
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, partition: Column):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition = partition

    # ----- reading -------------------------------------------------------------------------
    def _commits_dir(self) -> str:
        return f"{self.root}/_commits"

    def version(self) -> int | None:
        versions = [
            int(name.split(".")[0])
            for name in fs.list_names(self.spark, self._commits_dir())
            if name.endswith(".json") and name.split(".")[0].isdigit()
        ]
        return max(versions) if versions else None

    def manifest(self, version: int | None = None) -> dict[str, str]:
        """Partition value -> data folder (relative to the root) at a version, latest by default."""
        return dict(self._commit_file(version).get("parts", {}))

    def last_operation(self) -> str | None:
        """What the latest commit says it was made by."""
        return self._commit_file(None).get("operation")

    def _commit_file(self, version: int | None) -> dict:
        v = self.version() if version is None else version
        if v is None:
            return {}
        return json.loads(fs.read_text(self.spark, f"{self._commits_dir()}/{v:0{_VERSION_WIDTH}d}.json"))

    def exists(self) -> bool:
        return self.version() is not None

    def read(self, version: int | None = None, partitions: Iterable[str] | None = None) -> DataFrame:
        """Rows at a version (latest by default), optionally only some partition values.

        Only the data folders of the wanted partitions are listed and scanned.
        """
        parts = self.manifest(version)
        if partitions is not None:
            wanted = set(partitions)
            parts = {k: v for k, v in parts.items() if k in wanted}
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        owned = sorted(f"{self.root}/{loc}" for loc in parts.values() if not loc.startswith(_EXTERNAL))
        external: dict[str, list[str]] = {}
        for value, loc in parts.items():
            if loc.startswith(_EXTERNAL):
                external.setdefault(loc[len(_EXTERNAL):], []).append(value)
        frames = [self.spark.read.schema(self.schema).parquet(*owned)] if owned else []
        for path, values in sorted(external.items()):
            df = self.spark.read.parquet(path)
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])
            frames.append(df.where(self.partition.isin(sorted(values))))
        out = frames[0]
        for df in frames[1:]:
            out = out.unionByName(df)
        return out

    # ----- writing -------------------------------------------------------------------------
    def _commit(self, base_version: int | None, parts: dict[str, str], operation: str) -> int:
        new_version = 0 if base_version is None else base_version + 1
        body = json.dumps({"version": new_version, "operation": operation, "parts": parts}, sort_keys=True)
        created = fs.create_new(self.spark, f"{self._commits_dir()}/{new_version:0{_VERSION_WIDTH}d}.json", body)
        if not created:
            raise ConcurrentCommitError(f"{self.root}: version {new_version} was committed by another writer")
        return new_version

    def _write_rows(self, rows: DataFrame) -> dict[str, str]:
        """Write rows under a fresh folder, one sub-folder per partition value; return value -> folder."""
        write_id = uuid.uuid4().hex
        target = f"{self.root}/data/{write_id}"
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).withColumn(
            PART_COL, self.partition
        )
        # Cluster rows by partition value; adaptive execution splits an oversized value across tasks.
        (
            out.hint("rebalance", PART_COL)
            .write.mode("errorifexists")
            .partitionBy(PART_COL)
            .parquet(target)
        )
        written = {}
        for name in fs.list_names(self.spark, target, dirs_only=True):
            if name.startswith(f"{PART_COL}="):
                value = unquote(name.split("=", 1)[1])
                if value == _NULL_PARTITION:
                    raise ValueError(f"{self.root}: rows without a partition value cannot be stored")
                written[value] = f"data/{write_id}/{name}"
        return written

    def replace_partitions(self, rows: DataFrame, values: Iterable[str], operation: str = "replace") -> int:
        """Make the given partition values hold exactly ``rows``' rows of those values, atomically.

        Values with no rows end up empty; rows of other values are ignored; partitions not named keep
        their rows. Returns the committed version.
        """
        values = sorted(set(values))
        base = self.version()
        parts = self.manifest(base)
        if values:
            wanted = rows.where(self.partition.isin(values))
            written = self._write_rows(wanted)
        else:
            written = {}
        new_parts = {k: v for k, v in parts.items() if k not in set(values)}
        new_parts.update(written)
        return self._commit(base, new_parts, operation)

    def upsert(self, updates: DataFrame, key: Iterable[str], operation: str = "upsert") -> int:
        """Insert or replace rows by key (NULL keys compare equal), rewriting only touched partitions.

        The touched partition values (a short list: the partitions present in ``updates``) are
        collected to pick the folders to rewrite; the rows themselves stay on the executors.
        """
        key = list(key)
        touched = sorted(
            r[0] for r in updates.select(self.partition.alias("p")).distinct().collect() if r[0] is not None
        )
        if not touched:
            return self.version() if self.version() is not None else self.replace_partitions(updates, [], operation)
        current = self.read(partitions=touched)
        cond = None
        for k in key:
            c = current[k].eqNullSafe(updates[k])
            cond = c if cond is None else cond & c
        kept = current.join(updates, cond, "left_anti")
        merged = kept.unionByName(updates.select(*[f.name for f in self.schema.fields]))
        return self.replace_partitions(merged, touched, operation)

    def adopt(self, path: str, operation: str = "adopt") -> int:
        """Take an existing Parquet dataset as the whole table, without copying it.

        Only the list of partition values is computed (a short list, collected); the dataset's rows
        stay where they are and are read in place until their values are replaced. The dataset must
        not change afterwards.
        """
        values = sorted(
            r[0]
            for r in self.spark.read.parquet(path).select(self.partition.alias("p")).distinct().collect()
            if r[0] is not None
        )
        return self._commit(self.version(), {v: f"{_EXTERNAL}{path}" for v in values}, operation)

    def overwrite(self, rows: DataFrame, operation: str = "overwrite") -> int:
        """Replace the whole table with ``rows`` atomically."""
        base = self.version()
        written = self._write_rows(rows)
        return self._commit(base, written, operation)


def date_partition(column: str = "date") -> Column:
    """Partition value of a date column: its YYYY-MM-DD text."""
    return F.col(column).cast("string")
