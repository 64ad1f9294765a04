"""A night's snapshot from start to gate: copy every table, log, count again, decide."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans import validation
from tidemark.plans.validation_reports import ValidationFailed, require_pass, validation_summary
from tidemark.sources.logs import COPY_LOG, ROWCOUNT_LOG, append_log
from tidemark.sources.snapshots import read_snapshot, snapshot_ingest


def nightly_snapshot(spark: SparkSession, tables: dict[str, Callable[[], DataFrame]], lake: str, logs: str, run_id: str,
                     as_of: str) -> DataFrame:
    """Copy the tables to the day's folder, log copies and row-count checks, then pass or fail the run.

    One row per table with its copy, its check and the run's verdict.  A table that cannot be read fails by itself;
    the others are still copied.  When any check did not pass, :class:`~tidemark.plans.validation.RunFailed` is raised
    with these rows, after they are logged.  Running the same night again replaces its copies and logs nothing twice.
    """
    copies = snapshot_ingest(spark, tables, lake, as_of, run_id)
    append_log(copies, logs, COPY_LOG, once=["LogID", "ExecutionStatus"])
    landed = {row["TableName"] for row in copies.filter(F.col("ExecutionStatus") == "Success").select("TableName").collect()}

    def landed_copy(name: str) -> DataFrame:
        if name not in landed:
            raise FileNotFoundError(f"{name} was not copied in this run")
        return read_snapshot(spark, lake, name, as_of=as_of)

    pairs = {name: (reader, lambda name=name: landed_copy(name)) for name, reader in tables.items()}
    checks = validation.validate_row_counts(spark, pairs, run_id, as_of, gate=False)
    append_log(checks, logs, ROWCOUNT_LOG, once=["ValidationID", "ValidationStatus"])
    verdict = validation_summary(checks)
    results = (copies.select("PipelineRunID", "TableName", "ExecutionStatus", "RowsCopied", "ErrorMessage")
               .join(checks.select("TableName", "SourceRowCount", "BronzeRowCount", "RowCountMatch", "ValidationStatus"),
                     "TableName")
               .join(verdict.select("PipelineRunID", F.col("AllPassed").alias("RunPassed")), "PipelineRunID")
               .select("PipelineRunID", "TableName", "ExecutionStatus", "RowsCopied", "SourceRowCount", "BronzeRowCount",
                       "RowCountMatch", "ValidationStatus", "ErrorMessage", "RunPassed"))
    try:
        require_pass(verdict)
    except ValidationFailed as failed:
        raise validation.RunFailed(str(failed), results) from failed
    return results
