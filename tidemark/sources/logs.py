"""The four audit logs: copies, row-count checks, layer checks and checksums.

Each log is an append-only Parquet dataset under a log root.  Appends
accept additive schema change (new columns), and reads merge the schemas of
all appended files, so older rows show NULL in newer columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.sources import files

COPY_LOG = "copy_log"
ROWCOUNT_LOG = "rowcount_log"
LAYER_LOG = "layer_log"
CHECKSUM_LOG = "checksum_log"

LOG_SCHEMAS = {
    COPY_LOG: ("LogID string, PipelineRunID string, PipelineName string, TableSchema string, TableName string, "
               "RowsRead bigint, RowsCopied bigint, DataReadMB double, DataWrittenMB double, "
               "CopyDurationSeconds int, ThroughputMBps double, ExecutionStatus string, ErrorMessage string, "
               "SourceDatabase string, TargetPath string, StartDateTime timestamp, EndDateTime timestamp, "
               "CreatedDate timestamp"),
    ROWCOUNT_LOG: ("ValidationID string, PipelineRunID string, TableName string, SourceRowCount bigint, "
                   "BronzeRowCount bigint, RowCountMatch boolean, MismatchCount bigint, "
                   "ValidationDateTime timestamp, ValidationStatus string"),
    LAYER_LOG: ("ValidationID string, PipelineRunID string, TableName string, BronzeRowCount bigint, "
                "SilverRowCount bigint, GoldRowCount bigint, BronzeToSilverMatch boolean, "
                "SilverToGoldMatch boolean, ValidationDateTime timestamp"),
    CHECKSUM_LOG: ("ChecksumID string, PipelineRunID string, TableName string, ColumnName string, "
                   "SourceSum double, BronzeSum double, Difference double, ChecksumMatch boolean, "
                   "ValidationDateTime timestamp"),
}


def log_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def init_logs(spark: SparkSession, root: str) -> None:
    """Create any of the four logs that does not exist yet, empty, with its fixed schema."""
    for name, schema in LOG_SCHEMAS.items():
        path = log_path(root, name)
        if not files.exists(spark, path):
            spark.createDataFrame([], schema).write.mode("append").parquet(path)


def append_log(df: DataFrame, root: str, name: str, once: Sequence[str] | None = None) -> None:
    """Append rows to a log; new columns are kept and merged on read.

    With ``once``, rows whose values in these columns the log already has are left out, so a repeated run logs nothing
    twice.
    """
    if once and files.exists(df.sparkSession, log_path(root, name)):
        df = df.join(read_log(df.sparkSession, root, name).select(*once), list(once), "left_anti").select(*df.columns)
    df.write.mode("append").option("mergeSchema", "true").parquet(log_path(root, name))


def read_log(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A log with all appended schemas merged; an absent log reads as empty."""
    path = log_path(root, name)
    if not files.exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMAS[name])
    return spark.read.option("mergeSchema", "true").parquet(path)
