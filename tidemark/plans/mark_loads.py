"""Incremental loads past marks of any type, each logged with its type and marks.

A load stages the rows above the stored mark, merges them into the target and
only then moves the mark.  A load stopped in between repeats the same merge,
which changes nothing the second time.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import key_list
from tidemark.operators.incremental import resolve_column
from tidemark.operators.marks import LOWEST_TIME, Mark, MarkState, mark_text, newest_mark, rows_between
from tidemark.plans import REPORT_AS_OF
from tidemark.plans.loads import erp_sources, mark_columns_present
from tidemark.plans.quality import column_inventory, schema_drift
from tidemark.session import new_work_dir
from tidemark.sources.logs import COPY_LOG, LOG_SCHEMAS, append_log, read_log
from tidemark.sources.tables import read_table
from tidemark.sources.targets import PartitionedTarget, VersionedTarget, stage_batch

#: What the copy log keeps about incremental loads besides its usual columns.
LOAD_COLUMNS = ("LoadType string, WatermarkColumn string, OldWatermarkValue string, NewWatermarkValue string, "
                "IncrementalRowsProcessed bigint")


def load_past_mark(source: DataFrame, target: VersionedTarget | PartitionedTarget, keys: Sequence[str], old: Mark,
                   stage_path: str, tie_break: Sequence[str] = ("dbt_valid_from",)) -> tuple[Mark, int] | None:
    """Merge the source's rows above ``old`` into the target; the new mark and the rows staged, or None if none are new.

    Within the increment each key keeps its row with the latest mark, then the latest ``tie_break`` columns.
    """
    new = newest_mark(source, old)
    if new is None:
        return None
    rows = stage_batch(rows_between(source, old, new), stage_path)
    order = [old.column, *(c for c in (resolve_column(source, t) for t in tie_break) if c)]
    target.merge(source.sparkSession.read.parquet(stage_path), list(keys), order_by=order)
    return new, rows


def merge_changed_columns(batch: DataFrame, target: PartitionedTarget, table: str, schema_history: str, as_of: str,
                          order_by: Sequence[str]) -> None:
    """Merge a batch whose columns may differ from the target's, and log gained and dropped ones first.

    The target gains the batch's new columns, NULL in its other rows, and keeps the values of columns that the batch
    lacks.
    """
    spark = batch.sparkSession
    drift = schema_drift(column_inventory(spark, {table: target.read()}), column_inventory(spark, {table: batch}), as_of)
    drift.filter(F.col("ChangeType") != "Modified").write.mode("append").parquet(schema_history)
    target.merge(batch, order_by=order_by)


@dataclass
class LoadedTable:
    """One table's load for the log."""

    table: str
    schema: str
    column: str
    old: str
    new: str | None = None
    rows: int = 0
    seconds: int = 0
    error: str | None = None

    def log_row(self, run_id: str, pipeline: str, at: dt.datetime) -> tuple:
        kind = "Full" if self.old == LOWEST_TIME else "Incremental"
        status = "Failed" if self.error else "Success"
        log_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{run_id}/{self.schema}/{self.table}"))
        return (log_id, run_id, pipeline, self.schema, self.table, self.rows, self.rows, None, None, self.seconds, None,
                status, self.error, None, None, at - dt.timedelta(seconds=self.seconds), at, at, kind, self.column,
                self.old, self.new, self.rows if kind == "Incremental" else 0)


def load_and_log(spark: SparkSession, registry: DataFrame, sources: dict[str, DataFrame],
                 targets: dict[str, VersionedTarget | PartitionedTarget], marks: MarkState, work: str, log_root: str,
                 run_id: str, as_of: str, pipeline: str = "pl_incremental_load", concurrency: int = 10) -> DataFrame:
    """Load every active registered table with new rows and log each load in the copy log.

    Tables load by ``LoadPriority``, those of one priority at once.  A table whose mark or key column is missing is
    logged as failed and stops no other.  A table without new rows is neither loaded nor logged.  Returns the run's
    log rows.
    """
    rows = (registry.filter(F.col("IsActive") & F.col("SourceTable").isin(list(sources)))
            .select("SourceSchema", "SourceTable", "WatermarkColumn", "LoadPriority",
                    mark_text("WatermarkValue", "timestamp_ntz").alias("mark"), key_list("PrimaryKeyColumns").alias("keys"))
            .orderBy("LoadPriority", "SourceTable").collect())

    def load(row) -> tuple[LoadedTable, Mark | None]:
        source, table = sources[row["SourceTable"]], row["SourceTable"]
        done = LoadedTable(table, row["SourceSchema"], row["WatermarkColumn"], row["mark"] or LOWEST_TIME)
        started = time.monotonic()
        try:
            column, keys = mark_columns_present(source, row["WatermarkColumn"], row["keys"])
            old = Mark(column, dict(source.dtypes)[column], row["mark"])
            found = load_past_mark(source, targets[table], keys, old, f"{work}/stage/{table}")
        except Exception as exc:  # a failing table is logged, the others go on
            done.error = f"{type(exc).__name__}: {exc}"
            return done, None
        done.seconds = round(time.monotonic() - started)
        if found is None:
            return done, None
        done.new, done.rows = found[0].text, found[1]
        return done, found[0]

    at = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    loaded = []
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        for _, level in groupby(rows, key=lambda row: row["LoadPriority"]):
            for done, mark in pool.map(load, list(level)):
                if mark is not None:
                    marks.put(done.table, mark)
                if done.new or done.error:
                    loaded.append(done.log_row(run_id, pipeline, at))
    log_rows = spark.createDataFrame(loaded, f"{LOG_SCHEMAS[COPY_LOG]}, {LOAD_COLUMNS}")
    append_log(log_rows, log_root, COPY_LOG)
    return log_rows


# ---------------------------------------------------------------- runners over a warehouse folder

def run_incremental_load_log(spark: SparkSession, root: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Load all changed ERP tables of a folder and append the loads to a copy of its log; the run's log rows."""
    work = new_work_dir(spark, "logged-loads")
    logs, run_id = f"{work}/logs", str(uuid.uuid5(uuid.NAMESPACE_URL, work))
    append_log(read_table(spark, root, "copy_log"), logs, COPY_LOG)
    sources = erp_sources(spark, root)
    targets = {name: VersionedTarget(spark, f"{work}/targets/{name}") for name in sources}
    load_and_log(spark, read_table(spark, root, "load_config"), sources, targets, MarkState(spark, f"{work}/marks"),
                 work, logs, run_id, as_of)
    return read_log(spark, logs, COPY_LOG).filter(F.col("PipelineRunID") == run_id).select(
        "PipelineRunID", "TableName", "LoadType", "WatermarkColumn", "OldWatermarkValue", "NewWatermarkValue",
        "RowsCopied", "IncrementalRowsProcessed", "ExecutionStatus", "CreatedDate")
