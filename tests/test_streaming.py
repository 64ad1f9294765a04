"""Restart behaviour of the streaming jobs over landing files (rows made up for the tests)."""

import datetime as dt
import tempfile

from tidemark import streaming
from tidemark.sources.logs import LOG_SCHEMAS


def _copies(spark, start, n, late=False):
    rows = []
    for i in range(start, start + n):
        created = dt.datetime(2026, 12, 1 + i % 3, 10, tzinfo=dt.timezone.utc)
        if late:
            created -= dt.timedelta(days=5)
        status = "Failed" if i % 4 == 0 else "Success"
        rows.append((f"id{i}", "run", "pl", "dbo", f"t{i % 2}", i, i, 1.0, 0.5, 10, 0.05, status, None, "db", "p",
                     created, created, created))
    return spark.createDataFrame(rows, LOG_SCHEMAS["copy_log"])


def test_daily_stats_survive_a_restart_without_double_counting(spark):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing, ckpt, results = f"{work}/landing", f"{work}/ckpt", f"{work}/results"
    first = _copies(spark, 0, 12)
    first.write.mode("append").parquet(landing)
    schema = first.schema
    streaming.stream_daily_copy_stats(spark, landing, schema, ckpt, results)
    second = _copies(spark, 12, 9, late=True)
    second.write.mode("append").parquet(landing)
    streaming.stream_daily_copy_stats(spark, landing, schema, ckpt, results)
    out = streaming.stream_daily_copy_stats(spark, landing, schema, ckpt, results)
    expected = streaming.daily_copy_stats(first.unionByName(second))
    assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    assert sum(r["Copies"] for r in out.collect()) == 21
