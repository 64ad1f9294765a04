"""The logs side by side: an audit trail of copies, the day's alerts, and one run's dashboard as typed views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import before, ts_lit
from tidemark.operators.relational import newest_by_key
from tidemark.plans import REPORT_AS_OF
from tidemark.plans.copy_reports import newest_run, throughput_degradation, trailing
from tidemark.sources.tables import read_table

_RUN_TABLE = ["PipelineRunID", "TableName"]


def copy_audit_trail(copy_log: DataFrame, counts: DataFrame, checksums: DataFrame, status: str | None = None) -> DataFrame:
    """Every logged copy, newest first, with its run's latest row-count check and checksums of that table.

    Copies of any status are listed, or those of one ``status``.  Repeats of one ``LogID`` count once.
    """
    copies = copy_log if status is None else copy_log.filter(F.col("ExecutionStatus") == status)
    copies = copies.dropDuplicates(["LogID"]).select(
        "LogID", *_RUN_TABLE, "RowsCopied", "DataWrittenMB", "ThroughputMBps", "ExecutionStatus", "CreatedDate")
    checked = newest_by_key(counts.select(*_RUN_TABLE, "ValidationDateTime", "ValidationID", "ValidationStatus", "MismatchCount"),
                            _RUN_TABLE, ["ValidationDateTime", "ValidationID"])
    sums = newest_by_key(checksums.select(*_RUN_TABLE, "ColumnName", "ValidationDateTime", "ChecksumID", "ChecksumMatch"),
                         [*_RUN_TABLE, "ColumnName"], ["ValidationDateTime", "ChecksumID"])
    sums = sums.groupBy(*_RUN_TABLE).agg(F.count(F.lit(1)).alias("ChecksumsTotal"),
                                         F.count_if(~F.coalesce("ChecksumMatch", F.lit(False))).alias("ChecksumsFailed"))
    return (copies.join(checked, _RUN_TABLE, "left").join(sums, _RUN_TABLE, "left")
            .select("LogID", *_RUN_TABLE, "RowsCopied", "DataWrittenMB", "ThroughputMBps", "ExecutionStatus", "CreatedDate",
                    F.col("ValidationDateTime").alias("CheckedAt"), "ValidationStatus", "MismatchCount",
                    F.coalesce("ChecksumsTotal", F.lit(0)).alias("ChecksumsTotal"),
                    F.coalesce("ChecksumsFailed", F.lit(0)).alias("ChecksumsFailed"))
            .orderBy(F.col("CreatedDate").desc(), "LogID"))


def daily_alerts(copy_log: DataFrame, counts: DataFrame, checksums: DataFrame, registry: DataFrame,
                 as_of: str) -> DataFrame:
    """What needs action, per kind of alert and table: how often it occurred and when last.

    Failed copies, row-count checks and checksums of the last day, tables whose throughput dropped over the last three
    days, and active tables whose last load failed.
    """
    def alerts(rows: DataFrame, kind: str, seen: str, table: str = "TableName") -> DataFrame:
        return rows.groupBy(F.lit(kind).alias("AlertType"), F.col(table).alias("TableName")).agg(
            F.count(F.lit(1)).alias("Occurrences"), F.max(F.col(seen).cast("timestamp")).alias("LastSeen"))

    copies = trailing(copy_log, "CreatedDate", as_of, 14).dropDuplicates(["LogID"])
    slower = throughput_degradation(copies, as_of).select("TableName")
    recent = copies.filter((F.col("CreatedDate") >= ts_lit(before(as_of, 3))) & (F.col("ExecutionStatus") == "Success"))
    day = [trailing(log, seen, as_of, 1).dropDuplicates([key]) for log, seen, key in (
        (copies, "CreatedDate", "LogID"), (counts, "ValidationDateTime", "ValidationID"),
        (checksums, "ValidationDateTime", "ChecksumID"))]
    return (alerts(day[0].filter("ExecutionStatus = 'Failed'"), "copy_failed", "CreatedDate")
            .unionByName(alerts(day[1].filter("ValidationStatus IN ('Fail', 'Error')"), "check_failed", "ValidationDateTime"))
            .unionByName(alerts(day[2].filter("NOT ChecksumMatch"), "checksum_failed", "ValidationDateTime"))
            .unionByName(alerts(recent.join(slower, "TableName", "left_semi"), "throughput_drop", "CreatedDate"))
            .unionByName(alerts(registry.filter("IsActive AND LoadStatus = 'Failed'"), "load_failed", "LastLoadDateTime",
                                "SourceTable")))


def run_views(copy_log: DataFrame, counts: DataFrame, checksums: DataFrame, run: str | None = None) -> dict[str, DataFrame]:
    """One run's dashboard as five views, each with its own columns; without ``run`` that of the newest copy.

    An unknown run has only its totals, with zero counts.
    """
    run = newest_run(copy_log) if run is None else run
    copies, checked, summed = (log.filter(F.col("PipelineRunID") == F.lit(run)) for log in (copy_log, counts, checksums))
    status = F.col("ExecutionStatus")
    return {
        "header": copies.orderBy(F.col("CreatedDate").desc(), "LogID").limit(1).select("PipelineRunID", "PipelineName", "CreatedDate"),
        "copies": copies.select(*_RUN_TABLE, "RowsCopied", "DataWrittenMB", "CopyDurationSeconds", "ThroughputMBps",
                                "ExecutionStatus"),
        "validations": checked.select(*_RUN_TABLE, "SourceRowCount", "BronzeRowCount", "RowCountMatch", "ValidationStatus"),
        "totals": copies.agg(F.count(F.lit(1)).alias("TotalTables"), F.sum("RowsCopied").alias("TotalRows"),
                             F.sum("DataWrittenMB").alias("TotalDataMB"), F.avg("ThroughputMBps").alias("AvgThroughputMBps"),
                             F.count_if(status == "Success").alias("SuccessCount"),
                             F.count_if(status == "Failed").alias("FailureCount")).withColumn("PipelineRunID", F.lit(run)),
        "checksums": summed.select(*_RUN_TABLE, "ColumnName", "SourceSum", "BronzeSum", "ChecksumMatch"),
    }


def stacked_views(views: dict[str, DataFrame]) -> DataFrame:
    """All views in one table; ``View`` names each row's, and columns that it lacks are NULL."""
    columns = ["View", "PipelineRunID"]
    stacked = None
    for name, view in views.items():
        rows = view.withColumn("View", F.lit(name))
        columns += [c for c in view.columns if c not in columns]
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    return stacked.select(*columns)


# ---------------------------------------------------------------- runners over a warehouse folder

def _logs(spark: SparkSession, root: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in ("copy_log", "rowcount_log", "checksum_log")]


def run_copy_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    return copy_audit_trail(*_logs(spark, root))


def run_daily_alerts(spark: SparkSession, root: str) -> DataFrame:
    return daily_alerts(*_logs(spark, root), read_table(spark, root, "load_config"), REPORT_AS_OF)


def run_dashboard_views(spark: SparkSession, root: str) -> DataFrame:
    """The dashboards of the newest and of the oldest run."""
    logs = _logs(spark, root)
    oldest = logs[0].agg(F.min(F.struct("CreatedDate", "PipelineRunID"))["PipelineRunID"]).first()[0]
    rows = stacked_views(run_views(*logs))
    return rows if oldest == newest_run(logs[0]) else rows.unionByName(stacked_views(run_views(*logs, run=oldest)))


# ---------------------------------------------------------------- the same results in SQL

COPY_AUDIT_TRAIL_SQL = """
WITH checked AS (SELECT DISTINCT ON (PipelineRunID, TableName) * FROM rowcount_log
                 ORDER BY PipelineRunID, TableName, ValidationDateTime DESC, ValidationID DESC),
     latest AS (SELECT DISTINCT ON (PipelineRunID, TableName, ColumnName) * FROM checksum_log
                ORDER BY PipelineRunID, TableName, ColumnName, ValidationDateTime DESC, ChecksumID DESC),
     summed AS (SELECT PipelineRunID, TableName, COUNT(*) AS total, COUNT(*) FILTER (ChecksumMatch IS NOT TRUE) AS failed
                FROM latest GROUP BY ALL),
     copies AS (SELECT DISTINCT ON (LogID) * FROM copy_log)
SELECT c.LogID, c.PipelineRunID, c.TableName, c.RowsCopied, c.DataWrittenMB, c.ThroughputMBps, c.ExecutionStatus,
       c.CreatedDate, k.ValidationDateTime, k.ValidationStatus, k.MismatchCount, COALESCE(s.total, 0), COALESCE(s.failed, 0)
FROM copies c LEFT JOIN checked k USING (PipelineRunID, TableName) LEFT JOIN summed s USING (PipelineRunID, TableName)
ORDER BY c.CreatedDate DESC, c.LogID
"""

DAILY_ALERTS_SQL = """
WITH copies AS (SELECT DISTINCT ON (LogID) *, TIMESTAMPTZ '2027-01-01 00:00:00+00' - CreatedDate AS age FROM copy_log),
     slower AS (SELECT TableName FROM copies WHERE ExecutionStatus = 'Success' GROUP BY TableName
                HAVING SUM(CAST(ThroughputMBps AS DECIMAL(18,2))) FILTER (age <= INTERVAL 3 DAY)
                       * COUNT(ThroughputMBps) FILTER (age > INTERVAL 7 DAY AND age <= INTERVAL 14 DAY) * 5
                     < SUM(CAST(ThroughputMBps AS DECIMAL(18,2))) FILTER (age > INTERVAL 7 DAY AND age <= INTERVAL 14 DAY)
                       * COUNT(ThroughputMBps) FILTER (age <= INTERVAL 3 DAY) * 4)
SELECT 'copy_failed', TableName, COUNT(*), MAX(CreatedDate) FROM copies
WHERE ExecutionStatus = 'Failed' AND age <= INTERVAL 1 DAY GROUP BY TableName
UNION ALL SELECT 'check_failed', TableName, COUNT(DISTINCT ValidationID), MAX(ValidationDateTime) FROM rowcount_log
WHERE ValidationStatus IN ('Fail', 'Error') AND ValidationDateTime >= TIMESTAMPTZ '2026-12-31 00:00:00+00' GROUP BY TableName
UNION ALL SELECT 'checksum_failed', TableName, COUNT(DISTINCT ChecksumID), MAX(ValidationDateTime) FROM checksum_log
WHERE NOT ChecksumMatch AND ValidationDateTime >= TIMESTAMPTZ '2026-12-31 00:00:00+00' GROUP BY TableName
UNION ALL SELECT 'throughput_drop', TableName, COUNT(*), MAX(CreatedDate) FROM copies
WHERE ExecutionStatus = 'Success' AND age <= INTERVAL 3 DAY AND TableName IN (FROM slower) GROUP BY TableName
UNION ALL SELECT 'load_failed', SourceTable, COUNT(*), MAX(CAST(LastLoadDateTime AS TIMESTAMPTZ)) FROM load_config
WHERE IsActive AND LoadStatus = 'Failed' GROUP BY SourceTable
"""
