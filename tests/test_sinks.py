"""Sinks and logs: staging, snapshots, retention and log round trips (rows made up for the tests)."""

import datetime as dt
import tempfile

import pytest

from tidemark.plans.quality import apply_retention
from tidemark.sources.logs import COPY_LOG, LOG_SCHEMAS, append_log, init_logs, read_log
from tidemark.sources.snapshots import file_inventory, read_snapshot, snapshot_ingest
from tidemark.sources.targets import stage_batch

UTC = dt.timezone.utc


def test_stage_batch_replaces_the_stage_and_rejects_rows_that_do_not_fit(spark):
    path = tempfile.mkdtemp(prefix="stage-") + "/s"
    first = spark.createDataFrame([("1",), ("2",), ("3",)], "v string")
    assert stage_batch(first, path, schema="v int") == 3
    assert stage_batch(first.limit(1), path, schema="v int") == 1
    assert spark.read.parquet(path).count() == 1
    with pytest.raises(Exception):
        stage_batch(spark.createDataFrame([("x",)], "v string"), path, schema="v int")


def test_snapshot_logs_every_table_and_survives_a_failing_one(spark):
    root = tempfile.mkdtemp(prefix="lake-")

    def broken():
        raise OSError("source unreachable")

    tables = {"good": lambda: spark.range(5).toDF("RECID"), "bad": broken}
    rows = {r["TableName"]: r for r in snapshot_ingest(spark, tables, root, "2027-01-01 00:00:00", "run-1",
                                                       log_root=f"{root}/logs").collect()}
    assert rows["good"]["ExecutionStatus"] == "Success" and rows["good"]["RowsCopied"] == 5
    assert rows["good"]["DataWrittenMB"] > 0 and rows["good"]["TargetPath"] == "erp/20270101/good.parquet"
    assert rows["bad"]["ExecutionStatus"] == "Failed" and rows["bad"]["RowsRead"] == 0 and rows["bad"]["ErrorMessage"]
    assert read_snapshot(spark, root, "good", as_of="2027-01-01 00:00:00").count() == 5
    assert read_log(spark, f"{root}/logs", COPY_LOG).count() == 2
    inventory = {r["table_name"]: r for r in file_inventory(spark, f"{root}/erp/20270101").collect()}
    assert set(inventory) == {"good"} and inventory["good"]["file_count"] == 1


def test_logs_round_trip_with_additive_schema_change(spark):
    root = tempfile.mkdtemp(prefix="logs-")
    init_logs(spark, root)
    assert read_log(spark, root, COPY_LOG).count() == 0
    row = spark.createDataFrame([("id", "run", None, None, "t", 1, 1, 0.0, 0.0, 1, 0.0, "Success", None, "db", "p",
                                  None, None, dt.datetime(2026, 12, 1, tzinfo=UTC))], LOG_SCHEMAS[COPY_LOG])
    append_log(row, root, COPY_LOG)
    append_log(row.withColumn("LoadType", row["PipelineRunID"]), root, COPY_LOG)
    log = read_log(spark, root, COPY_LOG)
    assert log.count() == 2 and "LoadType" in log.columns


def test_retention_moves_old_rows_and_keeps_the_rest(spark):
    work = tempfile.mkdtemp(prefix="retention-")
    rows = [(f"id{i}", dt.datetime(2026, 9, 1, tzinfo=UTC) + dt.timedelta(days=i)) for i in range(60)]
    log = spark.createDataFrame(rows, "LogID string, CreatedDate timestamp")
    out = apply_retention(spark, log, f"{work}/active", f"{work}/archive", "2027-01-01 00:00:00")
    archived = spark.read.parquet(f"{work}/archive/202701").count()
    active = spark.read.parquet(f"{work}/active").count()
    assert archived + active == 60 and archived == out.filter("archived").count()
    apply_retention(spark, log, f"{work}/active2", f"{work}/archive", "2027-01-01 00:00:00")
    assert spark.read.parquet(f"{work}/archive/202701").count() == archived
    late = spark.createDataFrame([("late", rows[0][1]), (None, rows[0][1])], log.schema)
    apply_retention(spark, late, f"{work}/active3", f"{work}/archive", "2027-01-01 00:00:00")
    assert spark.read.parquet(f"{work}/archive/202701").count() == archived + 2
