"""How many rows a copy should have read, learned from earlier copies of its table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ts_lit
from tidemark.sources.tables import read_table

#: Copies from here on are compared with what the earlier ones let expect.
EXPECT_FROM = "2026-12-25 00:00:00"

#: A table with fewer earlier copies than this is expected to stay at their mean instead of following their trend.
TREND_COPIES = 8


def expected_row_counts(copy_log: DataFrame, since: str = EXPECT_FROM) -> DataFrame:
    """Successful copies since a time, with the rows that each was expected to read.

    Each table's rows follow a line through the logarithms of its earlier counts over time, so growth by a steady
    share is carried on.  The fit is one partial aggregate per table.  A table without earlier copies has no
    expectation.  Rows logged twice count once.
    """
    copies = (copy_log.filter((F.col("ExecutionStatus") == "Success") & (F.col("RowsRead") >= 0))
              .select("LogID", "TableName", "CreatedDate", "RowsRead").dropDuplicates(["LogID"]))
    start = ts_lit(since)
    days = (F.unix_micros("CreatedDate") - F.unix_micros(start)) / 86_400_000_000
    size = F.log1p("RowsRead")
    fits = copies.filter(F.col("CreatedDate") < start).groupBy("TableName").agg(
        F.count("*").alias("n"), F.avg(size).alias("mean"), F.regr_slope(size, days).alias("slope"),
        F.regr_intercept(size, days).alias("intercept"))
    line = F.col("intercept") + F.col("slope") * days
    expected = F.when(F.col("n") >= TREND_COPIES, F.coalesce(line, "mean")).otherwise(F.col("mean"))
    return (copies.filter(F.col("CreatedDate") >= start).join(fits, "TableName", "left")
            .select("LogID", "TableName", "CreatedDate", "RowsRead",
                    F.greatest(F.expm1(expected), F.when(expected.isNotNull(), 0.0)).alias("ExpectedRows")))


def run_expected_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Expected and real rows of the latest copies in a folder's copy log."""
    return expected_row_counts(read_table(spark, root, "copy_log"))
