import pytest

from tidemark.plans import state_reports as sr
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (sr.run_load_status, sr.LOAD_STATUS_SQL),
    (sr.run_failed_loads, sr.FAILED_LOADS_SQL),
    (sr.run_stale_loads, sr.STALE_LOADS_SQL),
    (sr.run_load_health, sr.LOAD_HEALTH_SQL),
    (sr.run_load_statistics, sr.LOAD_STATISTICS_SQL),
    (sr.run_load_freshness, sr.LOAD_FRESHNESS_SQL),
    (sr.run_pending_tables, sr.PENDING_TABLES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, runner, sql, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(runner(spark, root)), duck_rows(duck(root), sql))


def test_boundary_hours(spark):
    from pyspark.sql import functions as F
    from tidemark.functions.columns import boundary_diff
    df = spark.createDataFrame([("2026-01-01 10:59:00", "2026-01-01 11:01:00")], "a string, b string")
    row = df.select(boundary_diff("hour", F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))
                    .alias("h")).first()
    assert row["h"] == 1


def test_load_statistics_scopes(spark):
    import pytest
    state = spark.read.parquet(f"{data_dir()}/load_config.parquet")
    con = duck(data_dir())
    active = sr.load_statistics(state, scope="active").first()
    assert active["TotalTables"] == con.sql("SELECT COUNT(*) FROM load_config WHERE IsActive").fetchall()[0][0]
    recent = sr.load_statistics(state, scope="24h").first()
    n, mean = con.sql("SELECT COUNT(*), SUM(RowsLoaded) // COUNT(RowsLoaded) FROM load_config "
                      "WHERE LastLoadDateTime >= TIMESTAMP '2026-12-31 00:00:00'").fetchall()[0]
    assert (recent["TotalTables"], recent["AvgRowsLoaded"]) == (n, mean)
    with pytest.raises(ValueError):
        sr.load_statistics(state, scope="week")


def test_attach_scalars_without_a_join(spark):
    from tidemark.operators.relational import attach_scalars
    df = spark.createDataFrame([(1,), (2,)], "a int")
    out = attach_scalars(df, spark.createDataFrame([("x", 5)], "s string, n int"))
    assert sorted(tuple(r) for r in out.collect()) == [(1, "x", 5), (2, "x", 5)]
    assert "Join" not in out._jdf.queryExecution().executedPlan().toString()
