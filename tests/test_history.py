"""Version histories, row-by-row reconciliation and review labels, with hand-made rows."""

import datetime as dt

from tidemark.plans.copy_reviews import anomaly_labels
from tidemark.plans.history import history_from_snapshots, updated_history
from tidemark.plans.quality import reconcile_rows

T0, T1, T2 = (dt.datetime(2026, month, 1) for month in (1, 2, 3))
HISTORY = "id long, v string, n int, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz"


def test_history_opens_and_closes_versions(spark):
    history = spark.createDataFrame([(1, "a", None, T0, None), (2, "b", 1, T0, None), (3, "c", 1, T0, None),
                                     (4, "d", 1, T0, T1), (5, "e", 1, T1, None)], HISTORY)
    # made-up source: 1 as it was, 2 differs by case, 3 is gone, 4 is back, 6 is new
    source = spark.createDataFrame([(1, "a", None), (2, "B", 1), (4, "d", 1), (5, "e", 1), (6, None, None)], "id long, v string, n int")
    after = updated_history(history, source, str(T2))
    assert sorted(map(tuple, after.collect()), key=str) == sorted([
        (1, "a", None, T0, None), (2, "b", 1, T0, T2), (2, "B", 1, T2, None), (3, "c", 1, T0, T2), (4, "d", 1, T0, T1),
        (4, "d", 1, T2, None), (5, "e", 1, T1, None), (6, None, None, T2, None)], key=str)
    again = updated_history(after, source, "2026-04-01 00:00:00")
    assert sorted(map(str, again.collect())) == sorted(map(str, after.collect()))
    assert updated_history(history.limit(0), source, str(T2)).count() == 5
    assert updated_history(history, source.limit(0), str(T2)).filter("dbt_valid_to IS NULL").count() == 0


def test_reconciliation_names_the_columns(spark):
    columns = "id long, a string, b int, c string"
    source = spark.createDataFrame([(1, "x", None, "p"), (2, "x", 1, "p"), (3, "x ", 1, None), (4, "x", 1, "p")], columns)
    target = spark.createDataFrame([(1, "x", None, "q"), (3, "x", 1, "p"), (4, "x", 2, "p"), (5, "x", 1, "p")], columns)
    found = sorted(map(tuple, reconcile_rows(source, target, "id", ignored=["b"]).collect()))
    assert found == [(1, "different", ["c"]), (2, "missing", None), (3, "different", ["a", "c"]), (5, "orphaned", None)]
    assert reconcile_rows(source, source, "id").count() == 0


def test_latest_clear_verdict_decides(spark):
    reviews = spark.createDataFrame([("a", 1, "Anomaly ", T0), ("a", 2, "unsure", T2), ("b", 3, "anomaly", T1), ("b", 4, "normal", T1),
                                     ("c", 5, "normal", T0), ("d", 6, "anomaly", T0), ("gone", 7, "anomaly", T0)],
                                    "LogID string, ReviewID long, Verdict string, ReviewedAt timestamp")
    log = spark.createDataFrame([(i, "t") for i in "aabcde"], "LogID string, TableName string")
    scores = spark.createDataFrame([("a", True), ("b", True), ("c", False), ("e", True), ("d", None)], "LogID string, IsAnomaly boolean")
    found = sorted(map(tuple, anomaly_labels(reviews, log, scores).collect()))
    assert found == [("a", "t", True, True, 0.5, 0.5), ("b", "t", False, True, 0.5, 0.5), ("c", "t", False, False, 0.5, 0.5),
                     ("d", "t", True, False, 0.5, 0.5)]
    (only,) = anomaly_labels(reviews.filter("LogID = 'c'"), log, scores).collect()
    assert only.Precision is None and only.Recall is None


def test_snapshots_imply_a_history(spark):
    """Made-up snapshots: row 1 never changes, 2 changes and changes back, 3 leaves and returns, 4 is NULL and repeated."""
    days = ["2026-01-01 00:00:00", "2026-02-01 00:00:00", "2026-03-01 00:00:00"]
    rows = [[(1, "a"), (2, "b"), (3, "c"), (4, None), (4, None)], [(1, "a"), (2, "B"), (4, None)], [(1, "a"), (2, "b"), (3, "c")]]
    copies = {day: spark.createDataFrame(own, "id long, v string") for day, own in zip(days, rows)}
    expected = [(1, "a", T0, None), (2, "b", T0, T1), (2, "B", T1, T2), (2, "b", T2, None), (3, "c", T0, T1), (3, "c", T2, None),
                (4, None, T0, T2)]
    found = history_from_snapshots(dict(reversed(copies.items())))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
