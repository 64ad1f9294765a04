"""Structured Streaming jobs: logs and tables read as streams of appended files.

Every job keeps its progress in a checkpoint folder. Most write through
``foreachBatch`` into a versioned results table with an idempotent upsert,
so a restart replays at most the last micro-batch and counts no row twice.
Jobs run with ``trigger(availableNow=True)``: they process every file
present, then stop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import utc_date
from tidemark.operators.incremental import merge_upsert
from tidemark.operators.relational import attach_scalars
from tidemark.sources.targets import PartitionedTarget, VersionedTarget


def _file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _upsert_sink(results: VersionedTarget, keys: Sequence[str], schema: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        current = results.read(schema=schema)
        results.write(merge_upsert(current, batch, keys))
    return write


def run_to_end(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "update") -> None:
    """Run a streaming query over all available input, then stop."""
    query = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()


DAILY_COPY_STATS = ("Date date, Copies bigint, Successes bigint, Failures bigint, RowsCopied bigint, "
                    "DataWrittenMB double")


def daily_copy_stats(copies: DataFrame) -> DataFrame:
    """Per UTC day of ``CreatedDate``: copies, successes, failures, rows and MB written (batch or stream)."""
    status = F.col("ExecutionStatus")
    return copies.groupBy(utc_date("CreatedDate").alias("Date")).agg(
        F.count(F.lit(1)).alias("Copies"),
        F.count_if(status == "Success").alias("Successes"),
        F.count_if(status == "Failed").alias("Failures"),
        F.sum("RowsCopied").alias("RowsCopied"),
        F.sum("DataWrittenMB").alias("DataWrittenMB"))


def stream_daily_copy_stats(spark: SparkSession, landing: str, schema, checkpoint: str, results_path: str,
                            files_per_batch: int | None = None) -> DataFrame:
    """Keep daily copy statistics up to date while copy-log files land in ``landing``.

    The running aggregate keeps one state row per day; each micro-batch
    emits the days it changed, which replace their rows in the results
    table.  Late rows update their own day.  Returns the results table.
    """
    results = VersionedTarget(spark, results_path)
    stream = daily_copy_stats(_file_stream(spark, landing, schema, files_per_batch))
    run_to_end(stream, _upsert_sink(results, ["Date"], DAILY_COPY_STATS), checkpoint)
    return results.read(schema=DAILY_COPY_STATS)


def unchecked_copies(copies: DataFrame, checks: DataFrame, hours: int = 24) -> DataFrame:
    """Successful copies that no row-count check of their run and table followed within ``hours``.

    A copy waits, and is left out, while its hours end after the newest copy of the log.  Rows logged twice count once.
    """
    limit = F.col("CreatedDate") + F.expr(f"INTERVAL {hours} HOURS")
    newest = copies.agg(F.max("CreatedDate").alias("Newest"))
    due = attach_scalars(copies.filter(F.col("ExecutionStatus") == "Success"), newest).filter(limit <= F.col("Newest"))
    due = due.select("LogID", "PipelineRunID", "TableName", "RowsCopied", "CreatedDate").dropDuplicates(["LogID"])
    done = checks.select(F.col("PipelineRunID").alias("Run"), F.col("TableName").alias("Checked"), "ValidationDateTime")
    in_time = F.col("ValidationDateTime").between(F.col("CreatedDate"), limit)
    return due.join(done, (F.col("PipelineRunID") == F.col("Run")) & (F.col("TableName") == F.col("Checked")) & in_time,
                    "left_anti")


def stream_unchecked_copies(spark: SparkSession, copies_landing: str, copies_schema, checks_landing: str, checks_schema,
                            work: str, files_per_batch: int | None = None) -> DataFrame:
    """Follow copies and row-count checks as two streams and list the copies left unchecked.

    Each stream stores the columns needed in its own folder of ``work`` through Spark's file sink, which
    together with the checkpoint takes every row exactly once, also after a restart.  The comparison runs over what both
    have stored, so neither the order of arrival nor late rows matter.
    """
    parts = {"copies": (copies_landing, copies_schema, ["LogID", "PipelineRunID", "TableName", "RowsCopied", "CreatedDate",
                                                        "ExecutionStatus"]),
             "checks": (checks_landing, checks_schema, ["PipelineRunID", "TableName", "ValidationDateTime"])}
    running = [(_file_stream(spark, landing, schema, files_per_batch).select(*columns).writeStream.format("parquet")
                .option("path", f"{work}/{name}").option("checkpointLocation", f"{work}/checkpoint/{name}")
                .trigger(availableNow=True).start()) for name, (landing, schema, columns) in parts.items()]
    for query in running:
        query.awaitTermination()
    stored = [spark.read.schema(_file_stream(spark, landing, schema, None).select(*columns).schema).parquet(f"{work}/{name}")
              for name, (landing, schema, columns) in parts.items()]
    return unchecked_copies(*stored)


VALIDATION_FAILURES = "TableName string, Failures bigint, Errors bigint, LastFailureTime timestamp"


def validation_failure_counts(checks: DataFrame) -> DataFrame:
    """Per table with any Fail or Error check: their counts and the newest such check (batch or stream)."""
    status = F.col("ValidationStatus")
    bad = checks.filter(status.isin("Fail", "Error"))
    return bad.groupBy("TableName").agg(F.count_if(status == "Fail").alias("Failures"),
                                        F.count_if(status == "Error").alias("Errors"),
                                        F.max("ValidationDateTime").alias("LastFailureTime"))


def stream_validation_failures(spark: SparkSession, landing: str, schema, checkpoint: str, results_path: str,
                               files_per_batch: int | None = None) -> DataFrame:
    """Keep per-table failure and error counts up to date while row-count checks land in ``landing``."""
    results = VersionedTarget(spark, results_path)
    stream = validation_failure_counts(_file_stream(spark, landing, schema, files_per_batch))
    run_to_end(stream, _upsert_sink(results, ["TableName"], VALIDATION_FAILURES), checkpoint)
    return results.read(schema=VALIDATION_FAILURES)


def stream_upsert(spark: SparkSession, landing: str, schema, checkpoint: str, target_path: str, keys: Sequence[str],
                  order_cols: Sequence[str], files_per_batch: int | None = None) -> DataFrame:
    """Keep a target holding the newest row per key while table files land in ``landing``.

    Each micro-batch keeps its newest row per key, which replaces the
    target's row unless that one is newer (NULL orders lowest).  The target
    is partitioned on its key, so a micro-batch rewrites only the
    partitions it touches.  The result does not depend on how files are cut
    into batches, and a replayed batch changes nothing.  Returns the target.
    """
    target = PartitionedTarget(spark, target_path, keys)

    def write(batch: DataFrame, epoch: int) -> None:
        target.merge(batch, order_by=order_cols, newer_wins=True)

    run_to_end(_file_stream(spark, landing, schema, files_per_batch), write, checkpoint, output_mode="append")
    return target.read() if target.exists() else spark.createDataFrame([], schema)
