"""Operational reports over the copy log.

The copy log holds one row per table copy of a snapshot or load run.  These
reports answer the daily questions of a load team: what failed, how fast
tables copy, how volumes and throughput move, and what one run did.

Conventions shared by all reports:

* ``as_of`` replaces the wall clock; a window of N days keeps rows with
  ``CreatedDate >= as_of - N days`` and has no upper bound.
* Rows count as stored: a copy appended twice counts twice.
* Integer means truncate (``sum div count``); rounding is half away from zero.

All aggregations are partial (map-side) aggregations followed by one
shuffle on the grouping key, so a hot table cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (before, boundary_diff, format_count, int_mean, mean2, percent, round2,
                                        sum2, ts_lit, utc_date)
from tidemark.plans import REPORT_AS_OF
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table


def trailing(df: DataFrame, ts: str, as_of: str, days: int) -> DataFrame:
    """Rows stamped within ``days`` before ``as_of``, with no upper bound.

    The bound is a literal, so the filter is pushed to the Parquet scan.
    """
    return df.filter(F.col(ts) >= ts_lit(before(as_of, days)))


def latest_batch(df: DataFrame, ts: str) -> DataFrame:
    """Rows stamped at the table's largest timestamp.

    The maximum is read first and compared as a literal, so the filter is
    pushed to the Parquet scan.
    """
    newest = df.agg(F.unix_micros(F.max(ts))).first()[0]
    return df.filter(F.col(ts) == F.timestamp_micros(F.lit(newest).cast("bigint")))


def _ok(df: DataFrame) -> DataFrame:
    return df.filter(F.col("ExecutionStatus") == "Success")


def _status_count(status: str) -> F.Column:
    return F.count_if(F.col("ExecutionStatus") == status)


# ---------------------------------------------------------------- listings

def copy_listing(copy_log: DataFrame, status: str = "Failed") -> DataFrame:
    """Every copy with the given status, of any age, newest first."""
    return (copy_log.filter(F.col("ExecutionStatus") == status)
            .select("LogID", "PipelineRunID", "PipelineName", "TableName", "ErrorMessage", "CreatedDate")
            .orderBy(F.col("CreatedDate").desc(), F.col("LogID")))


def failed_copies(copy_log: DataFrame, as_of: str = REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Failed copies of the last ``days`` with their error and hours since, newest first."""
    return (trailing(copy_log, "CreatedDate", as_of, days)
            .filter(F.col("ExecutionStatus") == "Failed")
            .select("PipelineRunID", "TableName", "ErrorMessage", "CreatedDate",
                    boundary_diff("hour", F.col("CreatedDate"), ts_lit(as_of)).alias("HoursAgo"))
            .orderBy(F.col("CreatedDate").desc()))


# ---------------------------------------------------------------- daily trends

def daily_performance(copy_log: DataFrame, as_of: str = REPORT_AS_OF, days: int = 30) -> DataFrame:
    """Per UTC day: runs, tables, rows, data written, mean duration and throughput, outcomes."""
    return (trailing(copy_log, "CreatedDate", as_of, days)
            .groupBy(utc_date("CreatedDate").alias("ExecutionDate"))
            .agg(F.count_distinct("PipelineRunID").alias("TotalRuns"),
                 F.count_distinct("TableName").alias("TablesProcessed"),
                 F.sum("RowsCopied").alias("TotalRowsCopied"),
                 sum2("DataWrittenMB").alias("TotalDataWrittenMB"),
                 int_mean("CopyDurationSeconds").alias("AvgDurationSeconds"),
                 mean2("ThroughputMBps").alias("AvgThroughputMBps"),
                 _status_count("Success").alias("SuccessfulCopies"),
                 _status_count("Failed").alias("FailedCopies"))
            .orderBy(F.col("ExecutionDate").desc()))


def success_rate_trend(copy_log: DataFrame, as_of: str = REPORT_AS_OF, days: int = 30) -> DataFrame:
    """Per UTC day: copies, successes, failures and the success rate as decimal(5,2)."""
    daily = (trailing(copy_log, "CreatedDate", as_of, days)
             .groupBy(utc_date("CreatedDate").alias("Date"))
             .agg(F.count(F.lit(1)).alias("TotalActivities"),
                  _status_count("Success").alias("SuccessCount"),
                  _status_count("Failed").alias("FailedCount")))
    return (daily.withColumn("SuccessRatePercent", percent(F.col("SuccessCount"), F.col("TotalActivities")))
            .orderBy(F.col("Date").desc()))


def throughput_trend(copy_log: DataFrame, as_of: str = REPORT_AS_OF, days: int = 30,
                     span: int = 7) -> DataFrame:
    """Daily mean throughput and its moving mean over the last ``span`` dated rows.

    The moving window runs over the daily aggregate (one row per day), so
    the unpartitioned window sees at most ``days`` rows.
    """
    daily = (trailing(copy_log, "CreatedDate", as_of, days)
             .groupBy(utc_date("CreatedDate").alias("Date"))
             .agg(F.avg("ThroughputMBps").alias("AvgThroughput")))
    moving = Window.orderBy("Date").rowsBetween(-(span - 1), 0)
    return (daily.withColumn("MovingAvg7Day", F.avg("AvgThroughput").over(moving))
            .orderBy("Date"))


def volume_growth(copy_log: DataFrame, as_of: str = REPORT_AS_OF, days: int = 30) -> DataFrame:
    """Per day and table, over successful copies: integer mean rows and mean MB written."""
    return (_ok(trailing(copy_log, "CreatedDate", as_of, days))
            .groupBy(utc_date("CreatedDate").alias("Date"), "TableName")
            .agg(int_mean("RowsCopied").alias("AvgRows"),
                 mean2("DataWrittenMB").alias("AvgDataMB"))
            .orderBy(F.col("Date").desc(), F.col("TableName")))


def cost_by_table(copy_log: DataFrame, rate: float = 10.0) -> DataFrame:
    """Estimated compute cost per table and day: copy seconds / 3600 x hourly rate."""
    return (copy_log
            .groupBy("TableName", utc_date("CreatedDate").alias("Date"))
            .agg(F.count(F.lit(1)).alias("Copies"),
                 F.sum(F.coalesce(F.col("CopyDurationSeconds").cast("bigint"), F.lit(0).cast("bigint")))
                 .alias("TotalSeconds"))
            .withColumn("EstimatedCost", F.col("TotalSeconds").cast("double") / 3600.0 * F.lit(float(rate)))
            .orderBy("TableName", "Date"))


# ---------------------------------------------------------------- per table

def table_performance(copy_log: DataFrame, as_of: str = REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Per table, over the last week's successful copies: counts, sizes, durations, throughput."""
    return (_ok(trailing(copy_log, "CreatedDate", as_of, days))
            .groupBy("TableName")
            .agg(F.count(F.lit(1)).alias("ExecutionCount"),
                 int_mean("RowsCopied").alias("AvgRowsCopied"),
                 F.max("RowsCopied").alias("MaxRowsCopied"),
                 F.min("RowsCopied").alias("MinRowsCopied"),
                 mean2("DataWrittenMB").alias("AvgDataWrittenMB"),
                 int_mean("CopyDurationSeconds").alias("AvgDurationSeconds"),
                 mean2("ThroughputMBps").alias("AvgThroughputMBps"),
                 F.max("CreatedDate").alias("LastExecutionDate"))
            .orderBy(F.col("AvgRowsCopied").desc_nulls_last(), F.col("TableName")))


def slowest_tables(copy_log: DataFrame, as_of: str = REPORT_AS_OF, days: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` tables with the longest mean copy duration over the last week's successes."""
    per_table = (_ok(trailing(copy_log, "CreatedDate", as_of, days))
                 .groupBy("TableName")
                 .agg(int_mean("CopyDurationSeconds").alias("AvgDurationSeconds"),
                      int_mean("RowsCopied").alias("AvgRowsCopied"),
                      mean2("ThroughputMBps").alias("AvgThroughputMBps"),
                      F.count(F.lit(1)).alias("ExecutionCount")))
    order = [F.col("AvgDurationSeconds").desc_nulls_last(), F.col("TableName").asc_nulls_first()]
    top = per_table.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "TableName", "AvgDurationSeconds", "AvgRowsCopied",
                         "AvgThroughputMBps", "ExecutionCount").orderBy("rank")


def hourly_pattern(copy_log: DataFrame, as_of: str = REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Copies by UTC hour of day over the last week: count, mean duration, mean throughput."""
    return (trailing(copy_log, "CreatedDate", as_of, days)
            .groupBy(F.hour("CreatedDate").alias("HourOfDay"))
            .agg(F.count(F.lit(1)).alias("ExecutionCount"),
                 int_mean("CopyDurationSeconds").alias("AvgDurationSeconds"),
                 mean2("ThroughputMBps").alias("AvgThroughputMBps"))
            .orderBy("HourOfDay"))


def throughput_degradation(copy_log: DataFrame, as_of: str = REPORT_AS_OF, ratio: float = 0.8) -> DataFrame:
    """Tables whose mean throughput of the last 3 days fell below ``ratio`` x that of days 14 to 7 ago.

    Means and the percent change are exact decimals, so the comparison and
    the two-decimal rounding do not depend on summation order.
    """
    recent_from = ts_lit(before(as_of, 3))
    previous_to = ts_lit(before(as_of, 7))
    tp, ts = F.col("ThroughputMBps").cast("decimal(38,10)"), F.col("CreatedDate")
    means = (_ok(trailing(copy_log, "CreatedDate", as_of, 14))
             .groupBy("TableName")
             .agg(F.avg(F.when(ts >= recent_from, tp)).alias("recent"),
                  F.avg(F.when(ts < previous_to, tp)).alias("previous")))
    flagged = means.filter(F.col("previous").isNotNull()
                           & (F.col("recent") < F.lit(ratio).cast("decimal(10,4)") * F.col("previous")))
    change = F.when(F.col("previous") != 0,
                    F.try_divide(F.lit(100).cast("decimal(3,0)") * (F.col("recent") - F.col("previous")),
                                 F.col("previous")))
    return (flagged.select("TableName",
                           round2("recent").cast("double").alias("Recent3DayAvgMBps"),
                           round2("previous").cast("double").alias("Previous7DayAvgMBps"),
                           round2(change).cast("double").alias("PercentChange"))
            .orderBy(F.col("PercentChange").asc_nulls_first(), F.col("TableName")))


# ---------------------------------------------------------------- runs

def latest_run_summary(copy_log: DataFrame) -> DataFrame:
    """Per pipeline and run, the copies stamped at the log's newest timestamp."""
    return (latest_batch(copy_log, "CreatedDate")
            .groupBy("PipelineName", "PipelineRunID")
            .agg(F.count(F.lit(1)).alias("TablesProcessed"),
                 F.sum("RowsCopied").alias("TotalRowsCopied"),
                 F.sum("DataWrittenMB").alias("TotalDataMB"),
                 F.avg("ThroughputMBps").alias("AvgThroughput"),
                 F.max("CreatedDate").alias("ExecutionTime"),
                 _status_count("Success").alias("SuccessCount"),
                 _status_count("Failed").alias("FailedCount")))


def newest_run(copy_log: DataFrame) -> str | None:
    """The id of the run owning the newest copy, ties to the smallest id; None for an empty log."""
    newest = (copy_log.select("PipelineRunID", "CreatedDate")
              .orderBy(F.col("CreatedDate").desc(), F.col("PipelineRunID").asc()).first())
    return newest["PipelineRunID"] if newest else None


def _two_decimals(col: F.Column) -> F.Column:
    return F.round(col, 2).cast("decimal(38,2)").cast("string")


def _exact(col: str) -> F.Column:
    return F.col(col).cast("decimal(38,10)")


def _metric(section: str, metric: str, value: F.Column) -> F.Column:
    return F.struct(F.lit(section).alias("Section"), F.lit(metric).cast("string").alias("Metric"),
                    value.cast("string").alias("Value"))


def run_summary(copy_log: DataFrame, run: str | None) -> DataFrame:
    """Section / metric / value rows for the run with the id ``run``.

    The four metric rows come from one aggregate over the run's copies, so an
    unknown run still yields them with zero tables and NULL values.
    """
    rows = copy_log.filter(F.col("PipelineRunID") == F.lit(run))
    starts = (rows.groupBy("PipelineName").agg(F.min("CreatedDate").alias("start"))
              .select(F.lit("Pipeline Summary").alias("Section"), F.col("PipelineName").alias("Metric"),
                      F.date_format("start", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("Value")))
    totals = rows.agg(F.count(F.lit(1)).alias("tables"), F.sum("RowsCopied").alias("rows"),
                      F.sum(_exact("DataWrittenMB")).alias("mb"), F.avg(_exact("ThroughputMBps")).alias("tp"))
    metrics = totals.select(F.inline(F.array(
        _metric("Execution Metrics", "Total Tables", F.col("tables").cast("string")),
        _metric("Execution Metrics", "Total Rows Copied", format_count("rows")),
        _metric("Execution Metrics", "Total Data Written (MB)", _two_decimals(F.col("mb"))),
        _metric("Performance", "Avg Throughput (MB/s)", _two_decimals(F.col("tp"))),
    )))
    return starts.unionByName(metrics)


def load_efficiency(copy_log: DataFrame) -> DataFrame:
    """Full against incremental loads per table.

    Loads log their type.  In older rows without one, a copy made by an
    incremental pipeline (name containing ``incremental``) counts as an
    incremental load, any other named pipeline as a full snapshot.  Per
    table: counts, rows, mean durations by type and the ratio of mean full to
    mean incremental duration.
    """
    name = F.lower(F.col("PipelineName"))
    kind = F.when(name.contains("incremental"), "Incremental").when(name.isNotNull(), "Full")
    if "LoadType" in copy_log.columns:
        kind = F.coalesce("LoadType", kind)
    ok = _ok(copy_log).withColumn("__kind", kind).filter(F.col("__kind").isNotNull())
    full, inc = F.col("__kind") == "Full", F.col("__kind") == "Incremental"
    dur = F.col("CopyDurationSeconds").cast("bigint")
    per_table = ok.groupBy("TableName").agg(
        F.count_if(full).alias("FullLoads"),
        F.count_if(inc).alias("IncrementalLoads"),
        F.sum(F.when(full, F.col("RowsCopied"))).alias("FullRowsCopied"),
        F.sum(F.when(inc, F.col("RowsCopied"))).alias("IncrementalRowsCopied"),
        F.avg(F.when(full, dur)).alias("__full_dur"),
        F.avg(F.when(inc, dur)).alias("__inc_dur"),
    )
    return (per_table
            .withColumn("AvgFullDurationSeconds", round2("__full_dur"))
            .withColumn("AvgIncrementalDurationSeconds", round2("__inc_dur"))
            .withColumn("DurationRatio", round2(F.try_divide(F.col("__full_dur"), F.col("__inc_dur"))))
            .drop("__full_dur", "__inc_dur")
            .orderBy("TableName"))


# ---------------------------------------------------------------- approximate statistics

def approx_copy_duration_quantiles(copy_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of copy duration per table.

    ``percentile_approx`` keeps a mergeable quantile summary per partition,
    so a table holding a third of all copies still aggregates in parallel.
    Its rank error is at most ``Copies / accuracy``.
    """
    dur = F.col("CopyDurationSeconds")
    return (_ok(copy_log).filter(dur.isNotNull())
            .groupBy("TableName")
            .agg(F.count(F.lit(1)).alias("Copies"),
                 F.percentile_approx(dur, [0.5, 0.95], accuracy).alias("__q"))
            .select("TableName", "Copies", F.col("__q")[0].cast("int").alias("P50"),
                    F.col("__q")[1].cast("int").alias("P95")))


def approx_daily_distinct(copy_log: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC day: exact copies and HyperLogLog++ estimates of distinct runs and tables."""
    return (copy_log.groupBy(utc_date("CreatedDate").alias("Date"))
            .agg(F.count(F.lit(1)).alias("Copies"),
                 F.approx_count_distinct("PipelineRunID", rsd).cast("double").alias("Runs"),
                 F.approx_count_distinct("TableName", rsd).cast("double").alias("Tables"))
            .orderBy("Date"))


def copy_anomaly_scores(copy_log: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Score each successful copy against its table's normal behaviour.

    Normal behaviour is learned per table from successful copies as robust
    centre and spread (median and median absolute deviation, from mergeable
    quantile summaries) of log duration, log MB written and log throughput.
    A copy's score is its largest robust z-score, or how far it is both long
    and slow if that is more; copies above ``threshold``
    are flagged.  Repeated log rows (same ``LogID``) count once; they are
    removed once, and the stored copies serve all later steps.
    """
    feats = {"Duration": F.log1p(F.greatest(F.col("CopyDurationSeconds").cast("double"), F.lit(0.0))),
             "Size": F.log1p(F.greatest(F.col("DataWrittenMB"), F.lit(0.0))),
             "Throughput": F.log1p(F.greatest(F.col("ThroughputMBps"), F.lit(0.0)))}
    copies = (_ok(copy_log).dropDuplicates(["LogID"])
              .select("LogID", "PipelineRunID", "TableName", "CreatedDate", "CopyDurationSeconds",
                      "DataWrittenMB", "ThroughputMBps", *[v.alias(f"__{k}") for k, v in feats.items()]))
    stored = f"{new_work_dir(copy_log.sparkSession, 'anomaly-scores')}/copies"
    copies.write.parquet(stored)
    copies = copy_log.sparkSession.read.parquet(stored)
    centres = copies.groupBy("TableName").agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.percentile_approx(f"__{k}", 0.5, 10000).alias(f"__{k}_med") for k in feats])
    with_centre = copies.join(centres, "TableName")
    spreads = with_centre.groupBy("TableName").agg(
        *[F.percentile_approx(F.abs(F.col(f"__{k}") - F.col(f"__{k}_med")), 0.5, 10000).alias(f"__{k}_mad")
          for k in feats])
    scored = with_centre.join(spreads, "TableName")
    zs = []
    for k in feats:
        # 1.4826 x MAD estimates a standard deviation; a floor keeps constant tables finite.
        scale = F.greatest(F.lit(1.4826) * F.col(f"__{k}_mad"), F.lit(0.05))
        z = ((F.col(f"__{k}") - F.col(f"__{k}_med")) / scale)
        scored = scored.withColumn(f"{k}Z", F.round(z, 3))
        zs.append(F.abs(F.col(f"{k}Z")))
    # A copy that takes long and moves little a second is slow twice over, though neither may stand out alone.
    scored = scored.withColumn("SlownessZ", F.round((F.col("DurationZ") - F.col("ThroughputZ")) / F.sqrt(F.lit(2.0)), 3))
    scored = scored.withColumn("AnomalyScore", F.greatest(*zs, "SlownessZ"))
    return scored.select("LogID", "PipelineRunID", "TableName", "CreatedDate", "CopyDurationSeconds",
                         "DataWrittenMB", "ThroughputMBps", "DurationZ", "SizeZ", "ThroughputZ",
                         "SlownessZ", "AnomalyScore", (F.col("AnomalyScore") > F.lit(threshold)).alias("IsAnomaly"))


# ---------------------------------------------------------------- runners over a warehouse folder

def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "copy_log")


def run_copy_listing(spark: SparkSession, root: str) -> DataFrame:
    return copy_listing(_log(spark, root))


def run_failed_copies(spark: SparkSession, root: str) -> DataFrame:
    return failed_copies(_log(spark, root))


def run_daily_performance(spark: SparkSession, root: str) -> DataFrame:
    return daily_performance(_log(spark, root))


def run_success_rate_trend(spark: SparkSession, root: str) -> DataFrame:
    return success_rate_trend(_log(spark, root))


def run_throughput_trend(spark: SparkSession, root: str) -> DataFrame:
    return throughput_trend(_log(spark, root))


def run_volume_growth(spark: SparkSession, root: str) -> DataFrame:
    return volume_growth(_log(spark, root))


def run_cost_by_table(spark: SparkSession, root: str) -> DataFrame:
    return cost_by_table(_log(spark, root))


def run_table_performance(spark: SparkSession, root: str) -> DataFrame:
    return table_performance(_log(spark, root))


def run_slowest_tables(spark: SparkSession, root: str) -> DataFrame:
    return slowest_tables(_log(spark, root))


def run_hourly_pattern(spark: SparkSession, root: str) -> DataFrame:
    return hourly_pattern(_log(spark, root))


def run_throughput_degradation(spark: SparkSession, root: str) -> DataFrame:
    return throughput_degradation(_log(spark, root))


def run_latest_run_summary(spark: SparkSession, root: str) -> DataFrame:
    return latest_run_summary(_log(spark, root))


def run_run_summary(spark: SparkSession, root: str) -> DataFrame:
    log = _log(spark, root)
    return run_summary(log, newest_run(log))


def run_load_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return load_efficiency(_log(spark, root))


def run_approx_copy_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_copy_duration_quantiles(_log(spark, root))


def run_approx_daily_distinct(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_distinct(_log(spark, root))


def run_copy_anomaly_scores(spark: SparkSession, root: str) -> DataFrame:
    return copy_anomaly_scores(_log(spark, root))


# ---------------------------------------------------------------- the same reports in SQL

_AS_OF = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
_DAY = "CAST(timezone('UTC', CreatedDate) AS DATE)"

COPY_LISTING_SQL = """
SELECT LogID, PipelineRunID, PipelineName, TableName, ErrorMessage, CreatedDate
FROM copy_log WHERE ExecutionStatus = 'Failed'
ORDER BY CreatedDate DESC, LogID
"""

FAILED_COPIES_SQL = f"""
SELECT PipelineRunID, TableName, ErrorMessage, CreatedDate,
       CAST(date_diff('hour', CreatedDate, {_AS_OF}) AS BIGINT) AS HoursAgo
FROM copy_log
WHERE CreatedDate >= {_AS_OF} - INTERVAL 7 DAY AND ExecutionStatus = 'Failed'
ORDER BY CreatedDate DESC
"""

DAILY_PERFORMANCE_SQL = f"""
SELECT {_DAY} AS ExecutionDate,
       COUNT(DISTINCT PipelineRunID) AS TotalRuns,
       COUNT(DISTINCT TableName) AS TablesProcessed,
       CAST(SUM(RowsCopied) AS BIGINT) AS TotalRowsCopied,
       CAST(ROUND(SUM(CAST(DataWrittenMB AS DECIMAL(38,10))), 2) AS DOUBLE) AS TotalDataWrittenMB,
       CAST(SUM(CopyDurationSeconds) // COUNT(CopyDurationSeconds) AS BIGINT) AS AvgDurationSeconds,
       CAST(ROUND(CAST(SUM(CAST(ThroughputMBps AS DECIMAL(38,10))) / COUNT(ThroughputMBps) AS DECIMAL(38,10)), 2) AS DOUBLE) AS AvgThroughputMBps,
       COUNT(*) FILTER (WHERE ExecutionStatus = 'Success') AS SuccessfulCopies,
       COUNT(*) FILTER (WHERE ExecutionStatus = 'Failed') AS FailedCopies
FROM copy_log WHERE CreatedDate >= {_AS_OF} - INTERVAL 30 DAY
GROUP BY 1 ORDER BY 1 DESC
"""

SUCCESS_RATE_TREND_SQL = f"""
SELECT {_DAY} AS Date, COUNT(*) AS TotalActivities,
       COUNT(*) FILTER (WHERE ExecutionStatus = 'Success') AS SuccessCount,
       COUNT(*) FILTER (WHERE ExecutionStatus = 'Failed') AS FailedCount,
       CAST(ROUND(100.0 * COUNT(*) FILTER (WHERE ExecutionStatus = 'Success') / COUNT(*), 2)
            AS DECIMAL(5,2)) AS SuccessRatePercent
FROM copy_log WHERE CreatedDate >= {_AS_OF} - INTERVAL 30 DAY
GROUP BY 1 ORDER BY 1 DESC
"""

THROUGHPUT_TREND_SQL = f"""
SELECT Date, AvgThroughput,
       AVG(AvgThroughput) OVER (ORDER BY Date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS MovingAvg7Day
FROM (SELECT {_DAY} AS Date, AVG(ThroughputMBps) AS AvgThroughput
      FROM copy_log WHERE CreatedDate >= {_AS_OF} - INTERVAL 30 DAY GROUP BY 1)
ORDER BY Date
"""

VOLUME_GROWTH_SQL = f"""
SELECT {_DAY} AS Date, TableName,
       CAST(SUM(RowsCopied) // COUNT(RowsCopied) AS BIGINT) AS AvgRows,
       CAST(ROUND(CAST(SUM(CAST(DataWrittenMB AS DECIMAL(38,10))) / COUNT(DataWrittenMB) AS DECIMAL(38,10)), 2) AS DOUBLE) AS AvgDataMB
FROM copy_log
WHERE CreatedDate >= {_AS_OF} - INTERVAL 30 DAY AND ExecutionStatus = 'Success'
GROUP BY 1, 2 ORDER BY 1 DESC, 2
"""

COST_BY_TABLE_SQL = f"""
SELECT TableName, {_DAY} AS Date, COUNT(*) AS Copies,
       CAST(SUM(COALESCE(CopyDurationSeconds, 0)) AS BIGINT) AS TotalSeconds,
       SUM(COALESCE(CopyDurationSeconds, 0)) / 3600.0 * 10 AS EstimatedCost
FROM copy_log GROUP BY 1, 2 ORDER BY 1, 2
"""

TABLE_PERFORMANCE_SQL = f"""
SELECT TableName, COUNT(*) AS ExecutionCount,
       CAST(SUM(RowsCopied) // COUNT(RowsCopied) AS BIGINT) AS AvgRowsCopied,
       MAX(RowsCopied) AS MaxRowsCopied, MIN(RowsCopied) AS MinRowsCopied,
       CAST(ROUND(CAST(SUM(CAST(DataWrittenMB AS DECIMAL(38,10))) / COUNT(DataWrittenMB) AS DECIMAL(38,10)), 2) AS DOUBLE) AS AvgDataWrittenMB,
       CAST(SUM(CopyDurationSeconds) // COUNT(CopyDurationSeconds) AS BIGINT) AS AvgDurationSeconds,
       CAST(ROUND(CAST(SUM(CAST(ThroughputMBps AS DECIMAL(38,10))) / COUNT(ThroughputMBps) AS DECIMAL(38,10)), 2) AS DOUBLE) AS AvgThroughputMBps,
       MAX(CreatedDate) AS LastExecutionDate
FROM copy_log
WHERE CreatedDate >= {_AS_OF} - INTERVAL 7 DAY AND ExecutionStatus = 'Success'
GROUP BY 1 ORDER BY AvgRowsCopied DESC
"""

SLOWEST_TABLES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY AvgDurationSeconds DESC NULLS LAST, TableName) AS INTEGER) AS rank,
       TableName, AvgDurationSeconds, AvgRowsCopied, AvgThroughputMBps, ExecutionCount
FROM (SELECT TableName,
             CAST(SUM(CopyDurationSeconds) // COUNT(CopyDurationSeconds) AS BIGINT) AS AvgDurationSeconds,
             CAST(SUM(RowsCopied) // COUNT(RowsCopied) AS BIGINT) AS AvgRowsCopied,
             CAST(ROUND(CAST(SUM(CAST(ThroughputMBps AS DECIMAL(38,10))) / COUNT(ThroughputMBps) AS DECIMAL(38,10)), 2) AS DOUBLE) AS AvgThroughputMBps, COUNT(*) AS ExecutionCount
      FROM copy_log
      WHERE CreatedDate >= {_AS_OF} - INTERVAL 7 DAY AND ExecutionStatus = 'Success'
      GROUP BY 1)
ORDER BY rank LIMIT 10
"""

HOURLY_PATTERN_SQL = f"""
SELECT CAST(hour(timezone('UTC', CreatedDate)) AS INTEGER) AS HourOfDay, COUNT(*) AS ExecutionCount,
       CAST(SUM(CopyDurationSeconds) // COUNT(CopyDurationSeconds) AS BIGINT) AS AvgDurationSeconds,
       CAST(ROUND(CAST(SUM(CAST(ThroughputMBps AS DECIMAL(38,10))) / COUNT(ThroughputMBps) AS DECIMAL(38,10)), 2) AS DOUBLE) AS AvgThroughputMBps
FROM copy_log WHERE CreatedDate >= {_AS_OF} - INTERVAL 7 DAY
GROUP BY 1 ORDER BY 1
"""

THROUGHPUT_DEGRADATION_SQL = f"""
WITH m AS (
  SELECT TableName,
         SUM(CAST(ThroughputMBps AS DECIMAL(38,10))) FILTER (WHERE CreatedDate >= {_AS_OF} - INTERVAL 3 DAY) AS rs,
         COUNT(ThroughputMBps) FILTER (WHERE CreatedDate >= {_AS_OF} - INTERVAL 3 DAY) AS rn,
         SUM(CAST(ThroughputMBps AS DECIMAL(38,10))) FILTER (WHERE CreatedDate < {_AS_OF} - INTERVAL 7 DAY) AS ps,
         COUNT(ThroughputMBps) FILTER (WHERE CreatedDate < {_AS_OF} - INTERVAL 7 DAY) AS pn
  FROM copy_log
  WHERE CreatedDate >= {_AS_OF} - INTERVAL 14 DAY AND ExecutionStatus = 'Success'
  GROUP BY 1)
SELECT TableName,
       CAST(ROUND(CAST(rs / rn AS DECIMAL(38,10)), 2) AS DOUBLE) AS Recent3DayAvgMBps,
       CAST(ROUND(CAST(ps / pn AS DECIMAL(38,10)), 2) AS DOUBLE) AS Previous7DayAvgMBps,
       CAST(ROUND(CAST(CASE WHEN ps <> 0 THEN 100 * (rs * pn - ps * rn) / (ps * rn) END AS DECIMAL(38,10)), 2)
            AS DOUBLE) AS PercentChange
FROM m
WHERE pn > 0 AND rn > 0 AND rs * pn * 10 < 8 * ps * rn
ORDER BY PercentChange
"""

LATEST_RUN_SUMMARY_SQL = """
SELECT PipelineName, PipelineRunID, COUNT(*) AS TablesProcessed,
       CAST(SUM(RowsCopied) AS BIGINT) AS TotalRowsCopied, SUM(DataWrittenMB) AS TotalDataMB,
       AVG(ThroughputMBps) AS AvgThroughput, MAX(CreatedDate) AS ExecutionTime,
       COUNT(*) FILTER (WHERE ExecutionStatus = 'Success') AS SuccessCount,
       COUNT(*) FILTER (WHERE ExecutionStatus = 'Failed') AS FailedCount
FROM copy_log WHERE CreatedDate = (SELECT MAX(CreatedDate) FROM copy_log)
GROUP BY 1, 2
"""

RUN_SUMMARY_SQL = """
WITH run AS (SELECT PipelineRunID FROM copy_log ORDER BY CreatedDate DESC, PipelineRunID LIMIT 1),
rows AS (SELECT * FROM copy_log WHERE PipelineRunID = (SELECT PipelineRunID FROM run)),
t AS (SELECT COUNT(*) AS n, SUM(RowsCopied) AS r, SUM(CAST(DataWrittenMB AS DECIMAL(38,10))) AS mb,
             CAST(SUM(CAST(ThroughputMBps AS DECIMAL(38,10))) / COUNT(ThroughputMBps) AS DECIMAL(38,10)) AS tp
      FROM rows)
SELECT 'Pipeline Summary' AS Section, PipelineName AS Metric,
       strftime(timezone('UTC', MIN(CreatedDate)), '%Y-%m-%d %H:%M:%S.%f') AS Value
FROM rows GROUP BY PipelineName
UNION ALL SELECT 'Execution Metrics', 'Total Tables', CAST(n AS VARCHAR) FROM t
UNION ALL SELECT 'Execution Metrics', 'Total Rows Copied', format('{:,}', CAST(r AS BIGINT)) FROM t
UNION ALL SELECT 'Execution Metrics', 'Total Data Written (MB)', CAST(CAST(ROUND(mb, 2) AS DECIMAL(38,2)) AS VARCHAR) FROM t
UNION ALL SELECT 'Performance', 'Avg Throughput (MB/s)', CAST(CAST(ROUND(tp, 2) AS DECIMAL(38,2)) AS VARCHAR) FROM t
"""
