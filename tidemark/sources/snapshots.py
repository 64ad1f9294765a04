"""Dated Parquet snapshots of source tables, with one copy-log row per table.

A snapshot run copies each table to ``<root>/<dataset>/<yyyyMMdd>/<table>.parquet``
(one folder of Snappy Parquet part files, written in parallel by Spark) and
logs a copy-log row per table: rows read (observed while writing), rows in
the written snapshot, megabytes read and written (unrounded, so a small
table still shows its size), duration and throughput.  One
snapshot day is fixed for the whole run.  A table that fails is logged with
zero counters and its error, and the other tables go on.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit
from tidemark.sources import files
from tidemark.sources.logs import COPY_LOG, LOG_SCHEMAS, append_log

MB = 1024 * 1024


def snapshot_day(as_of: str) -> str:
    return dt.datetime.fromisoformat(as_of).strftime("%Y%m%d")


def _copy_one(spark: SparkSession, table: str, reader: Callable[[], DataFrame], source_bytes: Callable[[], int],
              root: str, dataset: str, day: str, run_id: str, pipeline: str, database: str, schema: str,
              as_of: dt.datetime) -> tuple:
    target = f"{dataset}/{day}/{table}.parquet"
    path = f"{root.rstrip('/')}/{target}"
    log_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{run_id}/{schema}/{table}"))
    started = time.monotonic()
    try:
        df = reader()
        obs = Observation(f"copy_{table}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        rows_read = int(obs.get["rows"])
        rows_copied = spark.read.parquet(path).count()
        seconds = int(round(time.monotonic() - started))
        read_mb = source_bytes() / MB
        written_mb = files.total_bytes(spark, path) / MB
        throughput = round(written_mb / seconds, 2) if seconds > 0 else 0.0
        status, error = "Success", None
    except Exception as exc:  # a failing table is logged and the run goes on
        rows_read = rows_copied = 0
        seconds = int(round(time.monotonic() - started))
        read_mb = written_mb = throughput = 0.0
        status, error = "Failed", f"{type(exc).__name__}: {exc}"
    end = as_of
    start = as_of - dt.timedelta(seconds=seconds)
    return (log_id, run_id, pipeline, schema, table, rows_read, rows_copied, float(read_mb), float(written_mb),
            seconds, float(throughput), status, error, database, target, start, end, as_of)


def snapshot_ingest(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], root: str, as_of: str,
                    run_id: str, log_root: str | None = None, dataset: str = "erp", pipeline: str = "pl_bronze_snapshot",
                    database: str = "erp_prod", schema: str = "dbo",
                    source_bytes: dict[str, Callable[[], int]] | None = None, parallel: int = 4) -> DataFrame:
    """Copy every table to the dated snapshot folder and return (and log) one copy-log row per table.

    ``tables`` maps a table name to a function returning its DataFrame, so
    a source that cannot even be opened fails only its own copy.  Up to
    ``parallel`` tables copy at once, each as its own Spark job.
    """
    day = snapshot_day(as_of)
    stamp = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    sizes = source_bytes or {}
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [pool.submit(_copy_one, spark, name, reader, sizes.get(name, lambda: 0), root, dataset, day,
                               run_id, pipeline, database, schema, stamp)
                   for name, reader in tables.items()]
        rows = [f.result() for f in futures]
    log_rows = spark.createDataFrame(rows, LOG_SCHEMAS[COPY_LOG])
    if log_root is not None:
        append_log(log_rows, log_root, COPY_LOG)
    return log_rows.withColumn("CreatedDate", ts_lit(as_of))


def file_inventory(spark: SparkSession, folder: str, suffix: str = ".parquet") -> DataFrame:
    """The entries of one snapshot day folder whose name ends in ``suffix`` (case ignored), with sizes.

    Files are listed by Spark's parallel file index (contents are not read);
    a table written as a folder of part files counts as one entry whose
    size is the sum of its parts.
    """
    base = folder.rstrip("/")
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
              .select("path", "length"))
    rel = F.regexp_replace(F.col("path"), r"^.*?" + re.escape(base.split("://")[-1].removeprefix("file:")) + "/", "")
    entries = (listed.withColumn("file_name", F.split(rel, "/").getItem(0))
               .filter(F.lower(F.col("file_name")).endswith(suffix.lower()))
               .groupBy("file_name").agg(F.sum("length").cast("bigint").alias("bytes")))
    # one row per landed table: the count over all of them is a window over a handful of rows
    everything = Window.partitionBy(F.lit(1))
    return entries.select(
        "file_name", F.expr(f"substring(file_name, 1, length(file_name) - {len(suffix)})").alias("table_name"),
        "bytes", F.count(F.lit(1)).over(everything).alias("file_count"))


def run_snapshot_ingest(spark: SparkSession, root: str, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Snapshot the seven ERP tables of a warehouse folder into a fresh work folder and log the copies."""
    from tidemark.session import new_work_dir
    from tidemark.sources.tables import ERP_TABLES, read_table, table_path

    work = new_work_dir(spark, "snapshot")
    run_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{work}/snapshot"))
    tables = {name: (lambda n=name: read_table(spark, root, n)) for name in ERP_TABLES}
    sizes = {name: (lambda n=name: files.total_bytes(spark, table_path(root, n))) for name in ERP_TABLES}
    return snapshot_ingest(spark, tables, f"{work}/lake", as_of, run_id, log_root=f"{work}/logs",
                           pipeline="pl_bronze_snapshot_erp", source_bytes=sizes)


def read_snapshot(spark: SparkSession, root: str, table: str, day: str | None = None, dataset: str = "erp",
                  as_of: str | None = None) -> DataFrame:
    """One table of a dated snapshot; without ``day`` the snapshot of ``as_of``'s date is read."""
    if day is None:
        if as_of is None:
            raise ValueError("give a snapshot day or the time whose day to read")
        day = snapshot_day(as_of)
    return spark.read.parquet(f"{root.rstrip('/')}/{dataset}/{day}/{table}.parquet")
