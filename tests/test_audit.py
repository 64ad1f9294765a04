"""Audit trail, alerts and dashboard views: against SQL, with row order, and from hand-made logs."""

import datetime as dt

import pytest

from tidemark.plans import audit, nightly, validation
from tidemark.sources.logs import COPY_LOG, LOG_SCHEMAS, ROWCOUNT_LOG, read_log
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("runner,sql", [(audit.run_copy_audit_trail, audit.COPY_AUDIT_TRAIL_SQL),
                                        (audit.run_daily_alerts, audit.DAILY_ALERTS_SQL)])
def test_logs_side_by_side_match_sql(spark, runner, sql, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(runner(spark, root)), duck_rows(duck(root), sql))


def test_audit_trail_is_newest_first(spark):
    root = data_dir()
    found = [row["LogID"] for row in audit.run_copy_audit_trail(spark, root).collect()]
    assert found == [row[0] for row in duck_rows(duck(root), audit.COPY_AUDIT_TRAIL_SQL)]


def test_views_of_a_chosen_run(spark):
    """A made-up log of two runs, one failed copy and no checks."""
    at = dt.datetime(2026, 12, 31, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([("a", "r1", "p", "t", 5, 1.5, 10, 2.0, "Success", at), ("b", "r1", "p", "u", 0, None, 1, None, "Failed", at),
                                 ("c", "r2", "q", "t", 7, 1.0, 5, 4.0, "Success", at + dt.timedelta(days=1))],
                                "LogID string, PipelineRunID string, PipelineName string, TableName string, RowsCopied long, "
                                "DataWrittenMB double, CopyDurationSeconds int, ThroughputMBps double, ExecutionStatus string, "
                                "CreatedDate timestamp")
    checks = spark.createDataFrame([], LOG_SCHEMAS[ROWCOUNT_LOG])
    sums = spark.createDataFrame([], LOG_SCHEMAS["checksum_log"])
    assert audit.run_views(log, checks, sums)["header"].first()["PipelineRunID"] == "r2"
    views = audit.run_views(log, checks, sums, "r1")
    assert views["totals"].drop("PipelineRunID").first() == (2, 5, 1.5, 2.0, 1, 1)
    assert views["copies"].count() == 2 and views["validations"].count() == 0
    unknown = audit.stacked_views(audit.run_views(log, checks, sums, "none")).collect()
    assert [(row.View, row.TotalTables, row.TotalRows, row.FailureCount) for row in unknown] == [("totals", 0, None, 0)]


def test_a_repeated_night_logs_nothing_twice(spark, tmp_path):
    def missing():
        raise OSError("made-up failure of a source " + "x" * 5000)

    tables = {"good": lambda: spark.range(4).toDF("id"), "bad": missing}
    night = (f"{tmp_path}/lake", f"{tmp_path}/logs", "run-1", "2027-01-01 00:00:00")
    results = []
    for _ in range(2):
        with pytest.raises(validation.RunFailed) as failed:
            nightly.nightly_snapshot(spark, tables, *night)
        results.append(sorted(map(tuple, failed.value.results.collect())))
    assert results[0] == results[1] and [row[2:8] for row in results[0]] == [
        ("Failed", 0, 0, 0, False, "Error"), ("Success", 4, 4, 4, True, "Pass")]
    assert len(results[0][0][8]) > 5000 and not any(row[9] for row in results[0])
    assert read_log(spark, night[1], COPY_LOG).count() == read_log(spark, night[1], ROWCOUNT_LOG).count() == 2
    passed = nightly.nightly_snapshot(spark, {"good": tables["good"]}, *night[:2], "run-2", night[3])
    assert passed.first()["RunPassed"] is True
