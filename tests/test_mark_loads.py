"""Loads past marks of any type, with hand-made rows."""

import datetime as dt
import tempfile

from tidemark.operators.marks import Mark, MarkState
from tidemark.plans import copy_reports, mark_loads
from tidemark.sources.logs import COPY_LOG, LOG_SCHEMAS, read_log
from tidemark.sources.targets import PartitionedTarget, VersionedTarget

T0 = dt.datetime(2026, 1, 1)
ROWS = "RecId long, v string, dbt_valid_from timestamp_ntz"


def test_marks_of_all_types_survive_exactly(spark):
    marks = MarkState(spark, tempfile.mkdtemp(prefix="marks-") + "/m")
    big, late = str(2 ** 63 - 1), "2026-12-31 23:59:59.999999"
    marks.put("headers", Mark("RecId", "bigint", big))
    marks.put("lines", Mark("changed", "timestamp_ntz", late))
    marks.put("headers", Mark("RecId", "bigint", big))
    assert marks.get("headers", "RecId", "bigint").text == big and marks.get("lines", "changed", "timestamp_ntz").text == late
    assert marks.get("new", "RecId", "bigint").text == "0" and marks.read().count() == 2
    number, time = spark.range(1).select(Mark("a", "bigint", big).literal(), Mark("b", "timestamp_ntz", late).literal()).first()
    assert number == 2 ** 63 - 1 and time == dt.datetime(2026, 12, 31, 23, 59, 59, 999999)


def test_load_past_a_sequence_number(spark):
    root = tempfile.mkdtemp(prefix="sequence-")
    high = 2 ** 62
    # made-up source: a newer version of an old number, two versions of a new one
    source = spark.createDataFrame([(1, "newer", T0), (high, "a", T0), (high + 1, "b", T0),
                                    (high + 1, "c", T0 + dt.timedelta(days=1)), (None, "n", T0)], ROWS)
    target = VersionedTarget(spark, f"{root}/t")
    target.write(spark.createDataFrame([(1, "old", T0)], ROWS))
    mark, rows = mark_loads.load_past_mark(source, target, ["RecId"], Mark("RecId", "bigint", "1"), f"{root}/stage")
    assert (mark.text, rows) == (str(high + 1), 3)
    loaded = {row.RecId: row.v for row in target.read().collect()}
    assert loaded == {1: "old", high: "a", high + 1: "c"}
    version = target.current_version()
    assert mark_loads.load_past_mark(source, target, ["RecId"], mark, f"{root}/stage") is None
    assert target.current_version() == version


def test_loads_are_logged_with_type_and_marks(spark):
    root = tempfile.mkdtemp(prefix="logged-")
    registry = spark.createDataFrame(
        [("dbo", "headers", "recid", None, "RecId", True, 1), ("dbo", "lines", "dbt_valid_from", T0, "RecId", True, 2),
         ("dbo", "broken", "missing", T0, "RecId", True, 1), ("dbo", "off", "RecId", None, "RecId", False, 1)],
        "SourceSchema string, SourceTable string, WatermarkColumn string, WatermarkValue timestamp_ntz, "
        "PrimaryKeyColumns string, IsActive boolean, LoadPriority int")
    table = spark.createDataFrame([(5, "a", T0), (6, "b", T0 + dt.timedelta(hours=1))], ROWS)
    sources = dict.fromkeys(("headers", "lines", "broken", "off"), table)
    targets = {name: PartitionedTarget(spark, f"{root}/{name}", ["RecId"]) for name in sources}
    marks = MarkState(spark, f"{root}/marks")

    def load(run):
        rows = mark_loads.load_and_log(spark, registry, sources, targets, marks, root, f"{root}/logs", run, "2027-01-01 00:00:00")
        return {row.TableName: (row.LoadType, row.RowsCopied, row.NewWatermarkValue, row.IncrementalRowsProcessed,
                                row.ExecutionStatus) for row in rows.collect()}
    assert load("run-1") == {"headers": ("Full", 2, "6", 0, "Success"), "broken": ("Incremental", 0, None, 0, "Failed"),
                             "lines": ("Incremental", 1, "2026-01-01 01:00:00.000000", 1, "Success")}
    assert marks.get("headers", "RecId", "bigint").text == "6" and targets["lines"].read().count() == 1
    log = read_log(spark, f"{root}/logs", COPY_LOG)
    old = spark.createDataFrame([], LOG_SCHEMAS[COPY_LOG]).unionByName(log.limit(0), allowMissingColumns=True)
    report = {row.TableName: (row.FullLoads, row.IncrementalLoads)
              for row in copy_reports.load_efficiency(log.unionByName(old)).collect()}
    assert report == {"headers": (1, 0), "lines": (0, 1)}


def test_efficiency_of_older_rows_goes_by_the_pipeline(spark):
    rows = [("a", "pl_snapshot", None, 60, 10), ("a", "pl_incremental", None, 20, 1), ("a", "pl_incremental", "Full", 30, 5)]
    log = spark.createDataFrame([(*row, "Success") for row in rows],
                                "TableName string, PipelineName string, LoadType string, CopyDurationSeconds int, "
                                "RowsCopied long, ExecutionStatus string")
    assert [tuple(row) for row in copy_reports.load_efficiency(log).collect()] == [("a", 2, 1, 15, 1, 45.0, 20.0, 2.25)]


def test_gained_and_dropped_columns_are_logged_and_merged(spark):
    root = tempfile.mkdtemp(prefix="changed-")
    target = PartitionedTarget(spark, f"{root}/t", ["company", "id"])
    # made-up target and batch: ``old`` is gone from the source, ``new`` has come
    target.replace(spark.createDataFrame([("a", 1, "x", T0), ("a", 2, "y", T0)], "company string, id long, old string, at timestamp_ntz"))
    batch = spark.createDataFrame([("a", 2, 5, T0), ("b", 2, 6, T0)], "company string, id long, new int, at timestamp_ntz")
    for _ in range(2):
        mark_loads.merge_changed_columns(batch, target, "t", f"{root}/history", "2027-01-01 00:00:00", ["at"])
        assert sorted(map(tuple, target.read().select("company", "id", "old", "new").collect())) == [
            ("a", 1, "x", None), ("a", 2, "y", 5), ("b", 2, None, 6)]
    logged = spark.read.parquet(f"{root}/history").collect()
    assert ("new", "Added") in {(row.ColumnName, row.ChangeType) for row in logged}
    assert ("old", "Removed") in {(row.ColumnName, row.ChangeType) for row in logged}
