"""Physical-plan checks: filters reach the scan, no Python evaluation, no Cartesian products."""

import inspect

import pytest

from tidemark.plans import copy_metrics, copy_reports, ledger, loads, quality, state_reports, validation_reports
from tests.oracle import data_dir

RUNNERS = [getattr(m, n) for m in (copy_reports, validation_reports, state_reports, ledger, quality)
           for n in dir(m) if n.startswith("run_") and n not in ("run_apply_retention", "run_column_inventory")
           and list(inspect.signature(getattr(m, n)).parameters)[:2] == ["spark", "root"]]
RUNNERS += [loads.run_extract_increment, loads.run_extract_with_deletes, loads.run_duplicate_keys,
            loads.run_missed_late_rows, loads.run_high_watermark, loads.run_detect_changes]

BANNED = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("runner", RUNNERS, ids=[r.__name__ for r in RUNNERS])
def test_no_python_or_cartesian_nodes(spark, runner):
    plan = _plan(runner(spark, data_dir()))
    assert not [b for b in BANNED if b in plan], plan


def test_mark_and_window_filters_reach_the_scan(spark):
    plan = _plan(loads.run_extract_increment(spark, data_dir()))
    assert "PushedFilters: [IsNotNull(MODIFIEDDATETIME), GreaterThan(MODIFIEDDATETIME" in plan
    plan = _plan(copy_reports.run_failed_copies(spark, data_dir()))
    assert "GreaterThanOrEqual(CreatedDate" in plan


def test_newest_rows_are_found_by_a_pushed_filter(spark):
    assert "EqualTo(CreatedDate" in _plan(copy_reports.run_latest_run_summary(spark, data_dir()))
    assert "EqualTo(ValidationDateTime" in _plan(validation_reports.run_latest_validation(spark, data_dir()))
    assert "EqualTo(PipelineRunID" in _plan(copy_reports.run_run_summary(spark, data_dir()))


def test_small_batch_does_not_shuffle_the_target(spark, tmp_path):
    from tidemark.operators.incremental import merge_upsert

    spark.range(1000).selectExpr("id", "id AS v").write.parquet(str(tmp_path / "target"))
    spark.range(995, 1005).selectExpr("id", "-id AS v").write.parquet(str(tmp_path / "batch"))
    target, batch = spark.read.parquet(str(tmp_path / "target")), spark.read.parquet(str(tmp_path / "batch"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(4 * 1024))  # the batch fits, the target does not
    try:
        merged = merge_upsert(target, batch, ["id"])
        plan = _plan(merged)
        assert "LeftSemi, BuildRight" in plan and "LeftOuter, BuildRight" in plan
        assert merged.count() == 1005 and merged.filter("v < 0").count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scans_read_only_needed_columns(spark):
    plan = _plan(copy_reports.run_hourly_pattern(spark, data_dir()))
    schema = [line for line in plan.split("\n") if "ReadSchema" in line][0]
    assert "ErrorMessage" not in schema and "CreatedDate" in schema


def test_copy_metrics_is_one_projection(spark):
    raw = spark.read.parquet(f"{data_dir()}/copy_counters.parquet")
    plan = _plan(copy_metrics.copy_metrics(raw))
    assert "Exchange" not in plan and not [b for b in BANNED if b in plan]


def test_derived_lookup_is_broadcast_after_measuring(spark, tmp_path):
    from pyspark.sql import functions as F

    from tidemark.operators.relational import broadcast_measured, estimated_bytes, lookup

    fact = spark.range(1000).select(F.col("id").alias("k"), (F.col("id") % 7).alias("g"))
    # a lookup built from in-memory rows and a join has no usable size estimate
    names = spark.createDataFrame([(i, f"n{i}") for i in range(7)], "g long, name string")
    groups = spark.createDataFrame([(i, i % 3) for i in range(7)], "g2 long, bucket long")
    derived = names.join(groups, F.col("g") == F.col("g2")).select(F.col("g").alias("__g"), "name", "bucket")
    assert estimated_bytes(derived) > 64 * 1024 * 1024
    plain = _plan(lookup(fact, derived, [("g", "__g")]))
    assert "SortMergeJoin" in plain
    measured = broadcast_measured(derived, str(tmp_path / "lookup"))
    out = lookup(fact, measured, [("g", "__g")])
    plan = _plan(out)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert out.count() == 1000 and out.filter(F.col("name").isNull()).count() == 0
    # a lookup whose estimate is already small is broadcast without being stored
    small = broadcast_measured(spark.read.parquet(str(tmp_path / "lookup")), str(tmp_path / "unused"))
    assert "BroadcastHashJoin" in _plan(lookup(fact, small, [("g", "__g")]))
    assert not (tmp_path / "unused").exists()
