import datetime as dt

import pytest

from tidemark.plans import copy_metrics as cm
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_copy_metrics_match_sql(spark, scale):
    root = data_dir(scale)
    raw = spark.read.parquet(f"{root}/copy_counters.parquet")
    got = cm.copy_metrics(raw).drop("LogID")
    assert_same_rows(spark_rows(got), duck_rows(duck(root), cm.COPY_METRICS_SQL))


def test_counter_texts_and_ids(spark):
    # counter texts as a copy activity might report them, made up for the test
    texts = ["123", "123.0", "1.2300E+02", " 123 ", "123.9", "-1", "NaN", "null", "n/a", "", "1d", "inf"]
    rows = [("run", "", "", "t", x, x, "2097152", "3145728", "2", "Success", "", dt.datetime(2026, 12, 1, 23, 30))
            for x in texts]
    raw = spark.createDataFrame(rows, "pipeline_run_id string, pipeline_name string, table_schema string, "
                                      "table_name string, rows_read string, rows_copied string, data_read string, "
                                      "data_written string, copy_duration string, execution_status string, "
                                      "error_message string, logged_at timestamp")
    out = cm.copy_metrics(raw).collect()
    assert [r["RowsRead"] for r in out] == [123, 123, 123, 123, 123, -1, 0, 0, 0, 0, 0, 0]
    assert {r["DataReadMB"] for r in out} == {2.0} and {r["ThroughputMBps"] for r in out} == {1.5}
    assert all(r["PipelineName"] is None and r["ErrorMessage"] is None for r in out)
    assert out[0]["TargetPath"] == "erp/20261201/t.parquet"
    assert len({r["LogID"] for r in out}) == len(out)


def test_run_appends_to_the_log(spark):
    root = data_dir()
    out = cm.run_copy_metrics_log(spark, root)
    assert out.count() == spark.read.parquet(f"{root}/copy_counters.parquet").count()
