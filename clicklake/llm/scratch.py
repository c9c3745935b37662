"""Intermediate tables in the folder that all executors share.

Writing a table cuts the lineage: what follows survives a lost executor without repeating what went
before. A run removes only the tables it wrote itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicklake.session import new_run_folder


class Scratch:
    """Tables of one run, each under a name of its own."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.folder = new_run_folder(spark, label)
        self._written: dict[str, str] = {}

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self._written[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables of this run that nothing reads any more."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
