import pytest

from tidemark.plans import copy_reports as cr
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows

CASES = [
    (cr.run_copy_listing, cr.COPY_LISTING_SQL),
    (cr.run_failed_copies, cr.FAILED_COPIES_SQL),
    (cr.run_daily_performance, cr.DAILY_PERFORMANCE_SQL),
    (cr.run_success_rate_trend, cr.SUCCESS_RATE_TREND_SQL),
    (cr.run_throughput_trend, cr.THROUGHPUT_TREND_SQL),
    (cr.run_volume_growth, cr.VOLUME_GROWTH_SQL),
    (cr.run_cost_by_table, cr.COST_BY_TABLE_SQL),
    (cr.run_table_performance, cr.TABLE_PERFORMANCE_SQL),
    (cr.run_slowest_tables, cr.SLOWEST_TABLES_SQL),
    (cr.run_hourly_pattern, cr.HOURLY_PATTERN_SQL),
    (cr.run_throughput_degradation, cr.THROUGHPUT_DEGRADATION_SQL),
    (cr.run_latest_run_summary, cr.LATEST_RUN_SUMMARY_SQL),
    (cr.run_run_summary, cr.RUN_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("runner,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, runner, sql, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(runner(spark, root)), duck_rows(duck(root), sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_stay_within_the_rank_bound(spark, scale):
    import math
    root = data_dir(scale)
    got = {r["TableName"]: r for r in cr.run_approx_copy_duration_quantiles(spark, root).collect()}
    con = duck(root)
    durations = {}
    for table, d in con.sql("SELECT TableName, CopyDurationSeconds FROM copy_log "
                            "WHERE ExecutionStatus = 'Success' AND CopyDurationSeconds IS NOT NULL").fetchall():
        durations.setdefault(table, []).append(d)
    assert set(got) == set(durations)
    for table, values in durations.items():
        values.sort()
        n = len(values)
        assert got[table]["Copies"] == n
        slack = max(1, int(0.01 * n))
        for q, col in ((0.5, "P50"), (0.95, "P95")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[table][col]]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (table, col)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    root = data_dir(scale)
    got = {r["Date"]: r for r in cr.run_approx_daily_distinct(spark, root).collect()}
    exact = duck(root).sql("SELECT CAST(timezone('UTC', CreatedDate) AS DATE), COUNT(*), COUNT(DISTINCT PipelineRunID),"
                           " COUNT(DISTINCT TableName) FROM copy_log GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, copies, runs, tables in exact:
        r = got[day]
        assert r["Copies"] == copies
        assert abs(r["Runs"] - runs) <= 0.05 * runs and abs(r["Tables"] - tables) <= 0.05 * tables


def test_anomaly_scores_flag_injected_outliers(spark):
    import datetime as dt
    from tidemark.sources.logs import LOG_SCHEMAS
    # made-up copy history: steady copies of two tables plus three injected outliers
    rows = []
    for i in range(200):
        for t, base in (("a", 60), ("b", 600)):
            d = base + (i % 7) - 3
            rows.append((f"{t}{i}", "r", "p", "s", t, 1000, 1000, 10.0, 10.0, d, round(10.0 / d, 4), "Success",
                         None, "db", "x", None, None, dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)))
    for name, t, d, mb in (("slow", "a", 6000, 10.0), ("huge", "b", 600, 5000.0), ("tiny", "a", 60, 0.001)):
        rows.append((name, "r", "p", "s", t, 1000, 1000, mb, mb, d, round(mb / d, 4), "Success", None, "db", "x",
                     None, None, dt.datetime(2026, 12, 2, tzinfo=dt.timezone.utc)))
    log = spark.createDataFrame(rows, LOG_SCHEMAS["copy_log"])
    flagged = {r["LogID"] for r in cr.copy_anomaly_scores(log).filter("IsAnomaly").collect()}
    assert flagged == {"slow", "huge", "tiny"}
