"""File-system helpers over the Hadoop FileSystem API (local, HDFS or object stores).

Only metadata (names, sizes, existence) is handled on the driver; data is
always read and written by Spark tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes under ``path`` (a file or a folder), 0 when missing."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())


def list_names(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, is_folder) of the entries directly under ``path``."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(s.getPath().getName(), bool(s.isDirectory())) for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (markers and notes), replacing it in one step: readers see the old or the new text."""
    p, fs = _fs(spark, path)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    fresh = hadoop.Path(p.getParent(), f"_{uuid.uuid4().hex}.tmp")
    out = fs.create(fresh, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(fresh), fs.makeQualified(p), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
