"""File-system calls through Hadoop's FileSystem API, so they work on any store Spark can write.

Only the small metadata steps go through here: listing commit files, creating one atomically and
reading it back. Data always moves through Spark readers and writers.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _path(spark: SparkSession, p: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(p)
    return jpath, jpath.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, p: str) -> bool:
    jpath, fs = _path(spark, p)
    return bool(fs.exists(jpath))


def list_names(spark: SparkSession, p: str, dirs_only: bool = False) -> list[str]:
    """Names of the entries directly under a folder; empty when the folder does not exist."""
    jpath, fs = _path(spark, p)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if not dirs_only or s.isDirectory()]


def create_new(spark: SparkSession, p: str, text: str) -> bool:
    """Create a file holding ``text`` only if it does not exist yet; False when it already did.

    The text is written under another name first. Renaming it without overwriting is the single atomic
    step a commit relies on: a stop before it leaves no file of the final name, and readers never see
    a part of one.
    """
    jpath, fs = _path(spark, p)
    if fs.exists(jpath):
        return False
    unfinished = spark._jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f"_{jpath.getName()}.{uuid.uuid4().hex}")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    try:
        _rename_new(spark, unfinished, jpath)
    except Py4JJavaError as exc:
        if "FileAlreadyExists" not in exc.java_exception.getClass().getName():
            raise
        fs.delete(unfinished, False)
        return False
    return True


def _rename_new(spark: SparkSession, source, target) -> None:
    """Rename a file; fails if the target exists."""
    jvm = spark._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(getattr(jvm, "org.apache.hadoop.fs.Options$Rename"), 0)
    context.rename(source, target, options)


def is_folder(spark: SparkSession, p: str) -> bool:
    jpath, fs = _path(spark, p)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def read_text(spark: SparkSession, p: str) -> str:
    jpath, fs = _path(spark, p)
    stream = fs.open(jpath)
    try:
        return str(spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
