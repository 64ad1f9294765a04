"""Normalising raw copy counters into copy-log rows.

A copy activity reports its counters as text: ``123``, ``123.0``,
``1.2300E+02``, `` 123 ``, ``-1``, ``NaN``, ``n/a`` or nothing at all.  Each
counter is read leniently (a finite decimal number, truncated toward zero;
anything else is 0), byte counts become megabytes, and throughput is the
unrounded megabytes written per second.  Megabytes and throughput are rounded
half to even.  The whole table is normalised in one projection, so it scales
with the number of partitions, not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import blank_to_null, lenient_long, row_id
from tidemark.sources.logs import COPY_LOG, LOG_SCHEMAS, append_log

MB = 1024 * 1024


def _megabytes(bytes_: Column) -> Column:
    return F.when(bytes_ > 0, bytes_.cast("double") / F.lit(float(MB))).otherwise(F.lit(0.0))


def _half_even2(value: Column) -> Column:
    """Round to two decimals half to even on the binary value, as Python's ``round`` does.

    Scaling by 100 first keeps values such as 2.675 (stored just below the
    half) from being treated as an exact half.
    """
    return F.bround(value * F.lit(100.0), 0) / F.lit(100.0)


def copy_metrics(raw: DataFrame, database: str = "erp_prod", dataset: str = "erp") -> DataFrame:
    """One copy-log row per raw counter row (repeated rows stay repeated, each with its own id)."""
    seconds = lenient_long("copy_duration")
    written = _megabytes(lenient_long("data_written"))
    logged = F.col("logged_at")
    rows = raw.select(
        row_id("pipeline_run_id", "table_name", "logged_at", F.monotonically_increasing_id()).alias("LogID"),
        F.col("pipeline_run_id").alias("PipelineRunID"),
        blank_to_null("pipeline_name").alias("PipelineName"),
        blank_to_null("table_schema").alias("TableSchema"),
        F.col("table_name").alias("TableName"),
        lenient_long("rows_read").alias("RowsRead"),
        lenient_long("rows_copied").alias("RowsCopied"),
        _half_even2(_megabytes(lenient_long("data_read"))).alias("DataReadMB"),
        _half_even2(written).alias("DataWrittenMB"),
        F.coalesce(seconds.try_cast("int"), F.lit(0)).alias("CopyDurationSeconds"),
        _half_even2(F.when(seconds > 0, written / seconds.cast("double")).otherwise(F.lit(0.0)))
        .alias("ThroughputMBps"),
        F.col("execution_status").alias("ExecutionStatus"),
        blank_to_null("error_message").alias("ErrorMessage"),
        F.lit(database).alias("SourceDatabase"),
        F.concat(F.lit(f"{dataset}/"), F.date_format(logged, "yyyyMMdd"), F.lit("/"), F.col("table_name"),
                 F.lit(".parquet")).alias("TargetPath"),
        logged.alias("StartDateTime"), logged.alias("EndDateTime"), logged.alias("CreatedDate"))
    return rows


def log_copy_metrics(spark: SparkSession, raw: DataFrame, stage_path: str, log_root: str, **kwargs) -> DataFrame:
    """Normalise raw counters, stage them once, append them to the copy log and return the staged rows.

    Staging fixes the generated ids, so the rows appended and the rows
    returned are the same rows.
    """
    copy_metrics(raw, **kwargs).write.mode("overwrite").parquet(stage_path)
    staged = spark.read.parquet(stage_path)
    append_log(staged, log_root, COPY_LOG)
    return staged


def run_copy_metrics_log(spark: SparkSession, root: str) -> DataFrame:
    """Normalise the folder's raw counters and append them to a working copy of its copy log."""
    from tidemark.session import new_work_dir
    from tidemark.sources.tables import read_table

    work = new_work_dir(spark, "copy-metrics")
    existing = read_table(spark, root, "copy_log")
    append_log(existing.select(*[F.col(f.name).cast(f.dataType) for f in
                                 spark.createDataFrame([], LOG_SCHEMAS[COPY_LOG]).schema.fields]),
               f"{work}/logs", COPY_LOG)
    return log_copy_metrics(spark, read_table(spark, root, "copy_counters"), f"{work}/stage", f"{work}/logs")


# ---------------------------------------------------------------- the same result in SQL (ids aside)

_NUM = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _lenient_sql(col: str) -> str:
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"COALESCE(CASE WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) "
            f"END, 0)")


def _mb_sql(col: str) -> str:
    b = _lenient_sql(col)
    return f"(CASE WHEN {b} > 0 THEN {b} / 1048576.0 ELSE 0.0 END)"


COPY_METRICS_SQL = f"""
SELECT pipeline_run_id AS PipelineRunID, NULLIF(pipeline_name, '') AS PipelineName,
       NULLIF(table_schema, '') AS TableSchema, table_name AS TableName,
       {_lenient_sql('rows_read')} AS RowsRead, {_lenient_sql('rows_copied')} AS RowsCopied,
       round_even({_mb_sql('data_read')} * 100, 0) / 100 AS DataReadMB, round_even({_mb_sql('data_written')} * 100, 0) / 100 AS DataWrittenMB,
       CAST({_lenient_sql('copy_duration')} AS INTEGER) AS CopyDurationSeconds,
       round_even(CASE WHEN {_lenient_sql('copy_duration')} > 0
                       THEN {_mb_sql('data_written')} / {_lenient_sql('copy_duration')} ELSE 0.0 END * 100, 0) / 100
         AS ThroughputMBps,
       execution_status AS ExecutionStatus, NULLIF(error_message, '') AS ErrorMessage,
       'erp_prod' AS SourceDatabase,
       'erp/' || strftime(timezone('UTC', logged_at), '%Y%m%d') || '/' || table_name || '.parquet' AS TargetPath,
       logged_at AS StartDateTime, logged_at AS EndDateTime, logged_at AS CreatedDate
FROM copy_counters
"""
