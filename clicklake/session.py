"""Session settings and the shared folder jobs write their outputs under."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession

# Settings every clicklake job expects. Event times carry their own zone and all date and hour
# logic is zone-independent; UTC is pinned anyway so displayed timestamps read as the raw text.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Target size of coalesced shuffle partitions, and so of the files a partitioned write produces.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
    # Streaming state (distinct users per day and date) grows with the data: keep it in RocksDB,
    # off the JVM heap, rather than in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "clicklake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings above, plus any overrides (such as shuffle partitions)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def pin_utc(spark: SparkSession) -> None:
    """Show timestamps in UTC, the zone event times are reported in.

    Parsing, dates and hours never depend on the session zone; this only fixes how timestamp
    columns print and convert for the caller.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share, as the cluster names it in ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder every executor can reach")
    return folder.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's outputs under the shared folder; never reused."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_folder(spark)}/clicklake/{label}/{stamp}-{uuid.uuid4().hex[:12]}"
