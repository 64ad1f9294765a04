import pytest

from tidemark.plans import loads
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (loads.run_extract_increment, loads.EXTRACT_INCREMENT_SQL),
    (loads.run_extract_with_deletes, loads.EXTRACT_WITH_DELETES_SQL),
    (loads.run_duplicate_keys, loads.DUPLICATE_KEYS_SQL),
    (loads.run_stage_batch, loads.STAGE_BATCH_SQL),
    (loads.run_missed_late_rows, loads.MISSED_LATE_ROWS_SQL),
    (loads.run_full_reload, loads.FULL_RELOAD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_load_step_matches_sql(spark, runner, sql, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(runner(spark, root)), duck_rows(duck(root), sql))


def test_high_watermark_and_changes(spark):
    root = data_dir()
    marks = {r["SourceTable"]: r for r in loads.run_high_watermark(spark, root).collect()}
    con = duck(root)
    for table, row in marks.items():
        col = row["WatermarkColumn"]
        names = [r[0].lower() for r in con.sql(f"DESCRIBE {table}").fetchall()]
        assert row["column_found"] is (col.lower() in names)
        if not row["column_found"]:
            assert row["new_mark"] is None
            continue
        expected = con.sql(f"SELECT COALESCE(MAX({col}), TIMESTAMP '1900-01-01') FROM {table}").fetchall()[0][0]
        assert row["new_mark"] == expected
    changes = loads.run_detect_changes(spark, root).collect()
    assert changes and all((r["changed"] is True) == (r["new_mark"] is not None and r["new_mark"] > r["stored_mark"])
                           for r in changes)


def test_seed_watermark_only_touches_never_loaded(spark):
    root = data_dir()
    before = {r["TableID"]: r for r in spark.read.parquet(f"{root}/load_config.parquet").collect()}
    after = {r["TableID"]: r for r in loads.run_seed_watermark(spark, root).collect()}
    assert before.keys() == after.keys()
    for tid, row in after.items():
        if row["LoadStatus"] == "Initial Load Complete" and before[tid]["LoadStatus"] == "Not Started":
            assert row["WatermarkValue"] is not None
        elif before[tid]["LoadStatus"] != "Not Started":
            assert row == before[tid]


def test_load_backlog_counts_rows_past_the_stored_mark(spark):
    root = data_dir()
    got = {r["SourceTable"]: r for r in loads.run_load_backlog(spark, root).collect()}
    con = duck(root)
    config = con.sql("SELECT SourceTable, WatermarkColumn, COALESCE(WatermarkValue, TIMESTAMP '1900-01-01') "
                     "FROM load_config WHERE IsActive AND SourceTable IN ('journal_lines', 'journal_entries', "
                     "'tax_lines', 'tax_links', 'dimension_combos', 'ledgers', 'fiscal_periods')").fetchall()
    assert set(got) == {c[0] for c in config}
    for table, column, stored in config:
        names = [r[0] for r in con.sql(f"DESCRIBE {table}").fetchall()]
        if column not in names:
            assert got[table]["RowsWaiting"] is None
            continue
        waiting = con.sql(f"SELECT COUNT(*) FROM {table} WHERE {column} > TIMESTAMP '{stored}'").fetchall()[0][0]
        assert got[table]["RowsWaiting"] == waiting


def test_landing_lag_profile_matches_sql(spark):
    root = data_dir()
    got = [tuple(r)[:4] for r in loads.run_landing_lag_profile(spark, root).collect()]
    expected = duck_rows(duck(root), loads.LANDING_LAG_PROFILE_SQL)
    assert_same_rows(got, expected)
