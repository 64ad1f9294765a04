from tidemark.plans import dashboard
from tests.oracle import data_dir, duck


def test_dashboard_views_describe_the_newest_run(spark):
    root = data_dir()
    views = dashboard.run_dashboard(spark.read.parquet(f"{root}/copy_log.parquet"),
                                    spark.read.parquet(f"{root}/rowcount_log.parquet"),
                                    spark.read.parquet(f"{root}/checksum_log.parquet"))
    con = duck(root)
    run = con.sql("SELECT PipelineRunID FROM copy_log ORDER BY CreatedDate DESC, PipelineRunID LIMIT 1").fetchall()[0][0]
    n, ok, rows = con.sql(f"SELECT COUNT(*), COUNT(*) FILTER (WHERE ExecutionStatus = 'Success'), SUM(RowsCopied) "
                          f"FROM copy_log WHERE PipelineRunID = '{run}'").fetchall()[0]
    assert views["header"].first()["PipelineRunID"] == run
    assert views["copies"].count() == n
    t = views["totals"].first()
    assert (t["TablesCopied"], t["Succeeded"], t["RowsCopied"]) == (n, ok, rows)
    checks = con.sql(f"SELECT COUNT(*) FROM rowcount_log WHERE PipelineRunID = '{run}'").fetchall()[0][0]
    assert views["validations"].count() == checks
    flat = dashboard.dashboard_rows(views)
    assert set(r["Section"] for r in flat.collect()) >= {"Header", "Copies", "Totals"}
