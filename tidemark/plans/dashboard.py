"""The run dashboard: everything about the run that owns the newest copy-log row.

Five views of one run: a header (run, pipelines, first and last copy), the
per-table copies, the row-count validations, six totals and the checksum
results.  The run's id is found with a top-1 over the copy log, and every
view filters its log by that literal, which Parquet scans can skip by.  An empty copy log gives empty views.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.copy_reports import newest_run
from tidemark.sources.tables import read_table


def _of_run(log: DataFrame, run: str | None) -> DataFrame:
    return log.filter(F.col("PipelineRunID") == F.lit(run))


def run_dashboard(copy_log: DataFrame, counts: DataFrame, checksums: DataFrame) -> dict[str, DataFrame]:
    """The five dashboard views for the run owning the newest copy (ties to the smallest run id)."""
    run = newest_run(copy_log)
    copies = _of_run(copy_log, run)
    status = F.col("ExecutionStatus")
    header = copies.groupBy("PipelineRunID").agg(
        F.concat_ws(", ", F.array_sort(F.collect_set("PipelineName"))).alias("Pipelines"),
        F.min("StartDateTime").alias("RunStart"), F.max("CreatedDate").alias("RunEnd"))
    per_table = copies.select("TableName", "ExecutionStatus", "RowsRead", "RowsCopied", "DataWrittenMB",
                              "CopyDurationSeconds", "ThroughputMBps", "ErrorMessage", "CreatedDate")
    validations = _of_run(counts, run).select("TableName", "SourceRowCount", "BronzeRowCount", "MismatchCount",
                                              "ValidationStatus", "ValidationDateTime")
    totals = copies.agg(F.count(F.lit(1)).alias("TablesCopied"),
                        F.count_if(status == "Success").alias("Succeeded"),
                        F.count_if(status == "Failed").alias("Failed"),
                        F.sum("RowsCopied").alias("RowsCopied"),
                        F.round(F.sum("DataWrittenMB"), 2).alias("DataWrittenMB"),
                        F.round(F.avg("ThroughputMBps"), 2).alias("AvgThroughputMBps"))
    sums = _of_run(checksums, run).select("TableName", "ColumnName", F.round("SourceSum", 2).alias("SourceSum"),
                                          F.round("BronzeSum", 2).alias("BronzeSum"),
                                          F.round("Difference", 2).alias("Difference"), "ChecksumMatch")
    return {"header": header, "copies": per_table, "validations": validations, "totals": totals,
            "checksums": sums}


def _rows(df: DataFrame, section: str, item: Column | None, metrics: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(m).alias("Metric"), F.col(m).cast("string").alias("Value")) for m in metrics])
    return df.select(F.lit(section).alias("Section"), (item if item is not None else F.lit(None).cast("string"))
                     .alias("Item"), F.inline(pairs))


def dashboard_rows(views: dict[str, DataFrame]) -> DataFrame:
    """All five views as (Section, Item, Metric, Value) text rows, for one table or one screen."""
    v = views
    parts = [
        _rows(v["header"], "Header", F.col("PipelineRunID"), ["Pipelines", "RunStart", "RunEnd"]),
        _rows(v["copies"], "Copies", F.col("TableName"),
              ["ExecutionStatus", "RowsRead", "RowsCopied", "DataWrittenMB", "CopyDurationSeconds", "ThroughputMBps",
               "ErrorMessage", "CreatedDate"]),
        _rows(v["validations"], "Validations", F.col("TableName"),
              ["SourceRowCount", "BronzeRowCount", "MismatchCount", "ValidationStatus", "ValidationDateTime"]),
        _rows(v["totals"], "Totals", None,
              ["TablesCopied", "Succeeded", "Failed", "RowsCopied", "DataWrittenMB", "AvgThroughputMBps"]),
        _rows(v["checksums"], "Checksums", F.concat_ws(".", "TableName", "ColumnName"),
              ["SourceSum", "BronzeSum", "Difference", "ChecksumMatch"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_run_dashboard(spark: SparkSession, root: str) -> DataFrame:
    views = run_dashboard(read_table(spark, root, "copy_log"), read_table(spark, root, "rowcount_log"),
                          read_table(spark, root, "checksum_log"))
    return dashboard_rows(views)
