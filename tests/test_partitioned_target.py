import datetime as dt
import os
import tempfile

from tidemark.sources.targets import PARTITION_COLUMN, PartitionedTarget

SCHEMA = "RECID long, v string, ts timestamp_ntz"


def _files(target):
    """The files that readers see, by partition."""
    out = {}
    for name in target.read().inputFiles():
        version, part, file = name.split("/")[-3:]
        out.setdefault(part, set()).add(f"{version}/{file}")
    return out


def test_merge_rewrites_only_touched_ranges(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="target-"), "t")
    target = PartitionedTarget(spark, path, ["RECID"], width=10)
    t0 = dt.datetime(2026, 1, 1)
    target.replace(spark.createDataFrame([(i, "old", t0) for i in range(40)], SCHEMA))
    before = _files(target)
    # made-up batch: one update in range 1 and one new key in a new range
    batch = spark.createDataFrame([(15, "new", t0), (15, "newer", t0 + dt.timedelta(days=1)), (95, "ins", t0)],
                                  SCHEMA)
    touched = target.merge(batch, order_by=["ts"])
    after = _files(target)
    assert touched == [1, 9]
    assert after[f"{PARTITION_COLUMN}=0"] == before[f"{PARTITION_COLUMN}=0"]
    assert after[f"{PARTITION_COLUMN}=2"] == before[f"{PARTITION_COLUMN}=2"]
    rows = {r["RECID"]: r["v"] for r in target.read().collect()}
    assert len(rows) == 41 and rows[15] == "newer" and rows[95] == "ins" and rows[14] == "old"
    target.merge(batch, order_by=["ts"])
    assert {r["RECID"]: r["v"] for r in target.read().collect()} == rows


def test_refresh_rewrites_only_requested_partitions_and_clears_empty_ones(spark):
    import pytest
    from tidemark.sources.targets import refresh_partitions
    path = os.path.join(tempfile.mkdtemp(prefix="fact-"), "fact")
    stored = spark.createDataFrame([(1, "202610"), (2, "202611"), (3, "202612")], "RECID long, period string")
    stored.write.partitionBy("period").parquet(path)
    untouched = sorted(os.listdir(os.path.join(path, "period=202610")))
    fresh = spark.createDataFrame([(20, "202611"), (99, "202610")], "RECID long, period string")
    refresh_partitions(spark, fresh, path, "period", ["202611", "202612"], mode="full")
    assert sorted(os.listdir(os.path.join(path, "period=202610"))) == untouched
    rows = sorted((r["RECID"], r["period"]) for r in spark.read.parquet(path).collect())
    assert rows == [(1, 202610), (20, 202611)] or rows == [(1, "202610"), (20, "202611")]
    with pytest.raises(ValueError):
        refresh_partitions(spark, fresh, path, "period", [], mode="full")
    with pytest.raises(ValueError):
        refresh_partitions(spark, fresh, path, "period", ["202611"], mode="sometimes")


def test_stage_observes_rows_and_touched_partitions(spark):
    root = tempfile.mkdtemp(prefix="target-")
    target = PartitionedTarget(spark, os.path.join(root, "t"), ["RECID"], width=10)
    t0 = dt.datetime(2026, 1, 1)
    target.replace(spark.createDataFrame([(i, "old", t0) for i in range(30)], SCHEMA))
    # made-up batch with a repeated key, a NULL key and keys in two ranges
    batch = spark.createDataFrame([(3, "a", t0), (3, "b", t0 + dt.timedelta(hours=1)), (None, "n", t0),
                                   (42, "c", t0)], SCHEMA)
    rows, touched = target.stage(batch, os.path.join(root, "stage"))
    assert (rows, touched) == (4, [0, 4])
    staged = spark.read.parquet(os.path.join(root, "stage"))
    observed, counts = target.merge_with_counts(staged, order_by=["ts"], touched=touched)
    assert observed == touched
    assert (counts["batch_rows"], counts["rows_updated"], counts["rows_inserted"]) == (4, 1, 2)
    values = {r["RECID"]: r["v"] for r in target.read().collect()}
    assert values[3] == "b" and values[42] == "c" and values[None] == "n" and len(values) == 32


def test_null_key_rows_accumulate_across_merges(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="target-"), "t")
    target = PartitionedTarget(spark, path, ["RECID"], width=10)
    t0 = dt.datetime(2026, 1, 1)
    # made-up rows: NULL keys never match, so every merge adds its NULL-key rows
    target.replace(spark.createDataFrame([(1, "a", t0), (None, "n1", t0)], SCHEMA))
    target.merge(spark.createDataFrame([(None, "n2", t0), (2, "b", t0)], SCHEMA), order_by=["ts"])
    target.merge(spark.createDataFrame([(3, "c", t0)], SCHEMA), order_by=["ts"])
    assert sorted((r["RECID"] or -1, r["v"]) for r in target.read().collect()) == [
        (-1, "n1"), (-1, "n2"), (1, "a"), (2, "b"), (3, "c")]


def test_target_replaced_with_no_rows_takes_a_first_merge(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="target-"), "t")
    target = PartitionedTarget(spark, path, ["RECID"], width=10)
    t0 = dt.datetime(2026, 1, 1)
    target.replace(spark.createDataFrame([], SCHEMA))
    assert not target.exists()
    # made-up first batch with a repeated key
    batch = spark.createDataFrame([(5, "a", t0), (5, "b", t0 + dt.timedelta(hours=1)), (25, "c", t0)], SCHEMA)
    touched, counts = target.merge_with_counts(batch, order_by=["ts"])
    assert touched == [0, 2] and (counts["rows_inserted"], counts["rows_updated"]) == (2, 0)
    assert target.exists()
    assert sorted((r["RECID"], r["v"]) for r in target.read().collect()) == [(5, "b"), (25, "c")]


def test_stop_before_the_switch_leaves_the_table_and_a_rerun_completes_it(spark, monkeypatch):
    import pytest
    from tidemark.sources import files
    path = os.path.join(tempfile.mkdtemp(prefix="target-"), "t")
    target = PartitionedTarget(spark, path, ["RECID"], width=10)
    t0 = dt.datetime(2026, 1, 1)
    target.replace(spark.createDataFrame([(i, "old", t0) for i in range(20)], SCHEMA))
    batch = spark.createDataFrame([(5, "new", t0), (25, "ins", t0)], SCHEMA)  # made-up batch

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(files, "write_text", stop)
        target.merge(batch, order_by=["ts"])
    assert {r["v"] for r in target.read().collect()} == {"old"} and target.read().count() == 20
    target.merge(batch, order_by=["ts"])
    rows = {r["RECID"]: r["v"] for r in target.read().collect()}
    assert len(rows) == 21 and rows[5] == "new" and rows[25] == "ins" and rows[6] == "old"


def test_every_null_key_row_of_a_batch_is_kept(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="target-"), "t")
    target = PartitionedTarget(spark, path, ["RECID"], width=10)
    t0 = dt.datetime(2026, 1, 1)
    target.replace(spark.createDataFrame([(1, "a", t0)], SCHEMA))
    # made-up batch: two rows without a key
    target.merge(spark.createDataFrame([(None, "n1", t0), (None, "n2", t0)], SCHEMA), order_by=["ts"])
    assert sorted(r["v"] for r in target.read().collect()) == ["a", "n1", "n2"]


def test_a_column_that_a_batch_adds_is_kept(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="target-"), "t")
    target = PartitionedTarget(spark, path, ["RECID"], width=10)
    t0 = dt.datetime(2026, 1, 1)
    target.replace(spark.createDataFrame([(1, "old", t0), (2, "old", t0), (15, "old", t0)], SCHEMA))
    before = _files(target)
    # made-up batches: the source has gained a column, then lacks another
    target.merge(spark.createDataFrame([(2, "new", t0, "x")], f"{SCHEMA}, added string"), order_by=["ts"])
    assert _files(target)[f"{PARTITION_COLUMN}=1"] == before[f"{PARTITION_COLUMN}=1"]
    assert sorted(map(tuple, target.read().select("RECID", "v", "added").collect())) == [
        (1, "old", None), (2, "new", "x"), (15, "old", None)]
    target.merge(spark.createDataFrame([(15, t0, "y")], "RECID long, ts timestamp_ntz, added string"), order_by=["ts"])
    target.merge(spark.createDataFrame([(1, "z", t0, "z", 5)], f"{SCHEMA}, added string, more int"), order_by=["ts"],
                 newer_wins=True)
    assert sorted(map(tuple, target.read().select("RECID", "v", "added", "more").collect())) == [
        (1, "z", "z", 5), (2, "new", "x", None), (15, "old", "y", None)]


def test_several_keys_are_partitioned_by_the_widest_number(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="target-"), "t")
    target = PartitionedTarget(spark, path, ["company", "kind", "id"], buckets=20, range_rows=10)
    columns = "company string, kind int, id long, v string"
    target.replace(spark.createDataFrame([("a", i % 3, 5000 + i, "old") for i in range(1000)], columns))
    before = _files(target)
    assert 20 <= len(before) <= 21
    # made-up batch of recent rows: one known key, one new company with a known id, one new id
    touched = target.merge(spark.createDataFrame([("a", 0, 5999, "new"), ("b", 0, 5999, "ins"), ("a", 0, 6003, "ins")], columns))
    after = _files(target)
    assert len(touched) <= 2 and sum(after[part] != files for part, files in before.items()) <= 2
    values = {(row.company, row.id): row.v for row in target.read().collect()}
    assert len(values) == 1002 and values["a", 5999] == "new" and values["b", 5999] == "ins"
