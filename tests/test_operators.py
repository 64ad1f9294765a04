"""Hand-built cases for the merge, extraction, lookup and column conventions (rows made up for the tests)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark.functions.columns import boundary_diff, int_mean, lenient_long, percent, surrogate_key
from tidemark.operators.incremental import (DuplicateKeyError, duplicate_keys, extract_increment, merge_counts,
                                            merge_newer, merge_upsert)
from tidemark.operators.relational import effective_join, lookup_current, newest_by_key
from tidemark.functions.columns import ntz_lit

TARGET = "k int, k2 string, v string, extra string, ts timestamp_ntz"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_merge_overwrites_with_null_and_keeps_target_only_columns(spark):
    target = spark.createDataFrame([(1, "a", "old", "keep", None), (2, "a", "two", "x", None)], TARGET)
    batch = spark.createDataFrame([(1, "a", None), (3, "a", "new")], "k int, k2 string, v string")
    out = merge_upsert(target, batch, ["k", "k2"])
    assert rows(out, "k", "v", "extra") == [(1, None, "keep"), (2, "two", "x"), (3, "new", None)]
    again = merge_upsert(out, batch, ["k", "k2"])
    assert rows(again, "k", "k2", "v", "extra") == rows(out, "k", "k2", "v", "extra")


def test_merge_null_keys_never_match_and_key_only_batches_insert(spark):
    target = spark.createDataFrame([(None, "a", "t", None, None)], TARGET)
    batch = spark.createDataFrame([(None, "a"), (5, "b")], "k int, k2 string")
    out = merge_upsert(target, batch, ["k", "k2"])
    assert len(out.collect()) == 3


def test_merge_rejects_duplicate_keys_without_an_order(spark):
    target = spark.createDataFrame([], TARGET)
    batch = spark.createDataFrame([(1, "a", "x"), (1, "a", "y")], "k int, k2 string, v string")
    with pytest.raises(DuplicateKeyError):
        merge_upsert(target, batch, ["k", "k2"])


def test_merge_with_order_keeps_the_newest_row(spark):
    target = spark.createDataFrame([], TARGET)
    batch = spark.createDataFrame([(1, "a", "x", dt.datetime(2026, 1, 1)), (1, "a", "y", dt.datetime(2026, 1, 2)),
                                   (1, "a", "z", None)], "k int, k2 string, v string, ts timestamp_ntz")
    out = merge_upsert(target, batch, ["k", "k2"], order_by=["ts"])
    assert rows(out, "k", "v") == [(1, "y")]


def test_merge_newer_keeps_a_newer_target_row(spark):
    target = spark.createDataFrame([(1, "a", "target", None, dt.datetime(2026, 5, 1))], TARGET)
    batch = spark.createDataFrame([(1, "a", "older", None, dt.datetime(2026, 1, 1)),
                                   (2, "a", "new", None, None)], TARGET)
    out = merge_newer(target, batch, ["k", "k2"], ["ts"])
    assert rows(out, "k", "v") == [(1, "target"), (2, "new")]


def test_merge_counts(spark):
    target = spark.createDataFrame([(1,), (2,)], "k int")
    batch = spark.createDataFrame([(2,), (2,), (3,)], "k int")
    r = merge_counts(target, batch, ["k"]).first()
    assert (r["batch_rows"], r["rows_updated"], r["rows_inserted"], r["rows_affected"], r["target_rows_after"]) == \
        (3, 1, 1, 2, 3)


def test_extract_windows_are_half_open_and_skip_null_marks(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 1, 1)), (2, dt.datetime(2026, 1, 2)), (3, None),
                                (4, dt.datetime(2026, 1, 3))], "k int, ts timestamp_ntz")
    a, b, c = (ntz_lit(x) for x in ("2026-01-01 00:00:00", "2026-01-02 00:00:00", "2026-01-03 00:00:00"))
    first = {r["k"] for r in extract_increment(df, "ts", a, b).collect()}
    second = {r["k"] for r in extract_increment(df, "ts", b, c).collect()}
    both = {r["k"] for r in extract_increment(df, "ts", a, c).collect()}
    assert first == {2} and second == {4} and first | second == both and not first & second


def test_duplicate_keys_counts_rows_and_distinct_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "a")], "k int, v string")
    assert rows(duplicate_keys(df, ["k"]), "k", "occurrences", "distinct_rows") == [(1, 3, 2)]


def test_lookup_current_drops_facts_whose_matches_are_all_closed(spark):
    fact = spark.createDataFrame([(1,), (2,), (3,)], "d int")
    dim = spark.createDataFrame([(1, "cur", None), (2, "old", dt.datetime(2025, 1, 1))],
                                "id int, name string, to_ timestamp_ntz")
    kept = lookup_current(fact, dim, [("d", "id")], "to_")
    assert rows(kept, "d", "name") == [(1, "cur"), (3, None)]
    keep_all = lookup_current(fact, dim, [("d", "id")], "to_", drop_expired=False)
    assert len(keep_all.collect()) == 3


def test_effective_join_is_inclusive_and_multiplies_on_overlap(spark):
    fact = spark.createDataFrame([(1, dt.date(2026, 1, 1)), (1, dt.date(2026, 1, 31)), (1, dt.date(2026, 3, 1))],
                                 "k int, at date")
    dim = spark.createDataFrame([(1, dt.date(2026, 1, 1), dt.date(2026, 1, 31), "a"),
                                 (1, dt.date(2026, 1, 31), dt.date(2026, 2, 28), "b"),
                                 (1, None, dt.date(2026, 12, 31), "c")], "id int, s date, e date, v string")
    out = effective_join(fact, dim, [("k", "id")], "at", "s", "e")
    assert rows(out, "at", "v") == [(dt.date(2026, 1, 1), "a"), (dt.date(2026, 1, 31), "a"),
                                    (dt.date(2026, 1, 31), "b"), (dt.date(2026, 3, 1), None)]


def test_newest_by_key_orders_nulls_lowest(spark):
    df = spark.createDataFrame([(1, None, "n"), (1, dt.datetime(2026, 1, 1), "x")], "k int, ts timestamp_ntz, v string")
    assert rows(newest_by_key(df, ["k"], ["ts"]), "k", "v") == [(1, "x")]


def test_column_conventions(spark):
    df = spark.createDataFrame([(1, 2, 1999, 100)], "a int, b int, big long, base long")
    assert df.agg(int_mean("a").alias("m")).first()["m"] == 1
    r = df.select(
        percent(F.col("big"), F.col("base")).alias("overflow"),
        percent(F.lit(1), F.lit(8)).alias("p"),
        boundary_diff("hour", F.lit("2026-01-01 10:59:00").cast("timestamp"),
                      F.lit("2026-01-01 11:01:00").cast("timestamp")).alias("h"),
        lenient_long(F.lit(" 1.2300E+02 ")).alias("l1"), lenient_long(F.lit("n/a")).alias("l2"),
        lenient_long(F.lit("123.9")).alias("l3"), lenient_long(F.lit("-1")).alias("l4"),
        surrogate_key(F.lit(None)).alias("k1"), surrogate_key(F.lit("-1")).alias("k2")).first()
    assert r["overflow"] is None and r["p"] == Decimal("12.50") and r["h"] == 1
    assert (r["l1"], r["l2"], r["l3"], r["l4"]) == (123, 0, 123, -1)
    assert r["k1"] == r["k2"]


def test_counters_are_cut_and_never_stop_the_job(spark):
    # made-up counter texts
    given = ["0.9999999", "-0.9999999", "1e40", "12.9e1", "99999999999999999999", "9007199254740993"]
    found = spark.createDataFrame([(t,) for t in given], "t string").select(lenient_long("t")).collect()
    assert [r[0] for r in found] == [0, 0, 0, 129, 0, 9007199254740993]
