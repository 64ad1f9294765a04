"""Data-quality reports over the row-count, checksum and layer validation logs.

The row-count log holds one result per table check (source rows against
the bronze copy), the checksum log one result per summed column, and the
layer log one result per table with bronze, silver and gold counts.  These
reports show the latest results, failures, trends, per-table completeness,
how long validation lags behind copying, and an overall quality grade.

Windows, duplicate handling and rounding follow the copy-log reports:
``as_of`` replaces the clock, windows have no upper bound, stored rows
count as stored and rounding is half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import (band, before, boundary_diff, percent, percent_of_double, round2, ts_lit,
                                        utc_date)
from tidemark.plans import REPORT_AS_OF
from tidemark.plans.copy_reports import latest_batch, trailing
from tidemark.sources.tables import read_table


def _status() -> Column:
    return F.col("ValidationStatus")


def _pass_label(flag: str) -> Column:
    return F.when(F.col(flag), F.lit("Pass")).otherwise(F.lit("Fail"))


# ---------------------------------------------------------------- row-count checks

def latest_validation(counts: DataFrame) -> DataFrame:
    """Row-count checks stamped at the log's newest timestamp, labelled Pass or Fail."""
    return (latest_batch(counts, "ValidationDateTime")
            .select("TableName", "SourceRowCount", "BronzeRowCount", "MismatchCount",
                    _pass_label("RowCountMatch").alias("Status"), "ValidationDateTime", "ValidationStatus")
            .orderBy("TableName"))


def last_day_validations(counts: DataFrame, as_of: str = REPORT_AS_OF, days: int = 1) -> DataFrame:
    """Every row-count check of the last day, newest first."""
    return trailing(counts, "ValidationDateTime", as_of, days).orderBy(F.col("ValidationDateTime").desc())


def validation_failures(counts: DataFrame, as_of: str = REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Failed and errored checks of the last week with the mismatch as a percent of source rows."""
    return (trailing(counts, "ValidationDateTime", as_of, days)
            .filter(_status().isin("Fail", "Error"))
            .select("ValidationDateTime", "PipelineRunID", "TableName", "SourceRowCount", "BronzeRowCount",
                    "MismatchCount",
                    percent(F.col("MismatchCount"), F.col("SourceRowCount")).alias("MismatchPercent"),
                    "ValidationStatus")
            .orderBy(F.col("ValidationDateTime").desc(), F.col("MismatchCount").desc()))


def validation_trend(counts: DataFrame, as_of: str = REPORT_AS_OF, days: int = 30) -> DataFrame:
    """Per UTC day: checks, passes, failures, errors and the pass rate."""
    daily = (trailing(counts, "ValidationDateTime", as_of, days)
             .groupBy(utc_date("ValidationDateTime").alias("Date"))
             .agg(F.count(F.lit(1)).alias("TotalValidations"),
                  F.count_if(_status() == "Pass").alias("PassedCount"),
                  F.count_if(_status() == "Fail").alias("FailedCount"),
                  F.count_if(_status() == "Error").alias("ErrorCount")))
    return (daily.withColumn("SuccessRatePercent", percent(F.col("PassedCount"), F.col("TotalValidations")))
            .orderBy(F.col("Date").desc()))


def persistent_failures(counts: DataFrame, as_of: str = REPORT_AS_OF, days: int = 30) -> DataFrame:
    """Tables with at least one failed check in the window: failure rate and mean mismatch."""
    per_table = (trailing(counts, "ValidationDateTime", as_of, days)
                 .groupBy("TableName")
                 .agg(F.count(F.lit(1)).alias("TotalValidations"),
                      F.count_if(_status() == "Fail").alias("FailureCount"),
                      F.avg(F.col("MismatchCount").cast("double")).alias("AvgMismatchCount"),
                      F.max("ValidationDateTime").alias("LastValidationDate")))
    return (per_table.filter(F.col("FailureCount") > 0)
            .select("TableName", "TotalValidations", "FailureCount",
                    percent(F.col("FailureCount"), F.col("TotalValidations")).alias("FailureRatePercent"),
                    "AvgMismatchCount", "LastValidationDate")
            .orderBy(F.col("FailureRatePercent").desc(), F.col("FailureCount").desc(), F.col("TableName")))


def completeness_report(counts: DataFrame, as_of: str = REPORT_AS_OF, days: int = 30) -> DataFrame:
    """Per table: mean counts and mismatch, and the percent of checks whose counts matched."""
    per_table = (trailing(counts, "ValidationDateTime", as_of, days)
                 .groupBy("TableName")
                 .agg(F.avg(F.col("SourceRowCount").cast("double")).alias("AvgSourceRows"),
                      F.avg(F.col("BronzeRowCount").cast("double")).alias("AvgBronzeRows"),
                      F.avg(F.col("MismatchCount").cast("double")).alias("AvgMismatch"),
                      F.count_if(F.col("RowCountMatch")).alias("__matched"),
                      F.count(F.lit(1)).alias("ValidationCount")))
    return (per_table.select("TableName", "AvgSourceRows", "AvgBronzeRows", "AvgMismatch",
                             percent(F.col("__matched"), F.col("ValidationCount")).alias("CompletenessPercent"),
                             "ValidationCount")
            .orderBy(F.col("CompletenessPercent").asc_nulls_first(), F.col("TableName")))


def validation_summary(counts: DataFrame) -> DataFrame:
    """Per run: checks, passes, failures (Fail and Error), success rate and a gate flag."""
    per_run = counts.groupBy("PipelineRunID").agg(
        F.count(F.lit(1)).alias("TotalValidations"),
        F.count_if(_status() == "Pass").alias("Passed"),
        F.count_if(_status().isin("Fail", "Error")).alias("Failed"))
    return per_run.select(
        "PipelineRunID", "TotalValidations", "Passed", "Failed",
        (F.lit(100.0) * F.col("Passed") / F.col("TotalValidations")).alias("SuccessRate"),
        (F.col("Failed") == 0).alias("AllPassed"))


class ValidationFailed(RuntimeError):
    """Raised by a gate after the results it judged have been stored."""


def require_pass(summary: DataFrame) -> None:
    """Raise :class:`ValidationFailed` when any run in ``summary`` has failures.

    Only the count of failing runs reaches the driver.
    """
    failing = summary.filter(~F.col("AllPassed")).agg(F.count(F.lit(1)).alias("n"),
                                                     F.sum("Failed").alias("f")).first()
    if failing and failing["n"]:
        raise ValidationFailed(f"{failing['f']} failed validation(s) in {failing['n']} run(s)")


def validation_lag(counts: DataFrame, copy_log: DataFrame, as_of: str = REPORT_AS_OF,
                   days: int = 7) -> DataFrame:
    """Each recent check beside every copy of its run and table, with the lag in minutes.

    An inner equi-join on run and table: each side is hash-partitioned on
    both keys, and adaptive execution splits a skewed key if one appears.
    """
    checks = (trailing(counts, "ValidationDateTime", as_of, days)
              .select("PipelineRunID", "TableName", "ValidationDateTime", "SourceRowCount", "ValidationStatus"))
    copies = copy_log.select("PipelineRunID", "TableName", F.col("CreatedDate").alias("CopyCompletedTime"),
                             "RowsCopied")
    paired = checks.join(copies, ["PipelineRunID", "TableName"])
    return (paired.select("TableName", "CopyCompletedTime", "ValidationDateTime",
                          boundary_diff("minute", F.col("CopyCompletedTime"), F.col("ValidationDateTime"))
                          .alias("ValidationLagMinutes"),
                          "RowsCopied", "SourceRowCount", "ValidationStatus")
            .orderBy(F.col("ValidationLagMinutes").desc()))


def validation_coverage(copy_log: DataFrame, counts: DataFrame, as_of: str = REPORT_AS_OF,
                        days: int = 7) -> DataFrame:
    """For tables copied successfully in the window: is their last check missing, outdated or current?

    Both sides are aggregated to one row per table before the join, so
    repeated rows never multiply.
    """
    copied = (trailing(copy_log, "CreatedDate", as_of, days)
              .filter(F.col("ExecutionStatus") == "Success")
              .groupBy("TableName").agg(F.max("CreatedDate").alias("LastCopyDate")))
    checked = counts.groupBy("TableName").agg(F.max("ValidationDateTime").alias("LastValidationDate"))
    joined = copied.join(checked, "TableName", "left")
    coverage = (F.when(F.col("LastValidationDate").isNull(), "Never Validated")
                .when(F.col("LastValidationDate") < F.col("LastCopyDate"), "Validation Outdated")
                .otherwise("Up to Date"))
    return (joined.select("TableName", "LastCopyDate", "LastValidationDate", coverage.alias("ValidationCoverage"))
            .orderBy(F.col("ValidationCoverage"), F.col("LastCopyDate").desc()))


# ---------------------------------------------------------------- checksums

def latest_checksums(checksums: DataFrame) -> DataFrame:
    """Checksum results stamped at the log's newest timestamp, rounded, labelled."""
    return (latest_batch(checksums, "ValidationDateTime")
            .select("TableName", "ColumnName", round2("SourceSum").alias("SourceSum"),
                    round2("BronzeSum").alias("BronzeSum"), round2("Difference").alias("Difference"),
                    _pass_label("ChecksumMatch").alias("Status"), "ValidationDateTime")
            .orderBy("TableName", "ColumnName"))


def checksum_failures(checksums: DataFrame, as_of: str = REPORT_AS_OF, days: int = 7) -> DataFrame:
    """Checksum mismatches of the last week, with the difference as a percent of the source sum."""
    return (trailing(checksums, "ValidationDateTime", as_of, days)
            .filter(F.col("ChecksumMatch") == F.lit(False))
            .select("TableName", "ColumnName", round2("SourceSum").alias("SourceSum"),
                    round2("BronzeSum").alias("BronzeSum"), round2("Difference").alias("Difference"),
                    percent_of_double(F.col("Difference"), F.col("SourceSum"), 10, 4).alias("DifferencePercent"),
                    "ValidationDateTime",
                    boundary_diff("hour", F.col("ValidationDateTime"), ts_lit(as_of)).alias("HoursAgo"))
            .orderBy(F.col("Difference").desc_nulls_last()))


# ---------------------------------------------------------------- scores

def timeliness(newest: Column, as_of: str) -> Column:
    """100 / 75 / 50 / 25 when the newest check is within 2 / 6 / 12 / 24 hours of ``as_of``, else 0."""
    score = F.lit(0)
    for hours, value in ((24, 25), (12, 50), (6, 75), (2, 100)):
        score = F.when(newest >= ts_lit(before(as_of, hours=hours)), F.lit(value)).otherwise(score)
    return score.cast("decimal(5,0)")


def grade(score: Column) -> Column:
    """Excellent from 90, Good from 75, Fair from 50, else Poor."""
    return band(score, [(score >= 90, "Excellent"), (score >= 75, "Good"), (score >= 50, "Fair")], "Poor")


def _rate(part: Column, whole: Column) -> Column:
    """100 x ``part`` / ``whole`` as an exact decimal."""
    return F.try_divide(part.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"), whole.cast("decimal(20,0)"))


def _share(flag: Column) -> Column:
    """100 x the share of rows where ``flag`` is true, as an exact decimal."""
    return _rate(F.count_if(flag), F.count(F.lit(1)))


def quality_scorecard(counts: DataFrame, checksums: DataFrame, as_of: str = REPORT_AS_OF, days: int = 7,
                      unchecked_accuracy: float | None = None) -> DataFrame:
    """Per table: 0.4 x count pass rate + 0.4 x checksum pass rate + 0.2 x timeliness, graded.

    Each recent row-count check is paired with every checksum of its run and
    table (of any age); a check with no checksum stays once and scores 0 for
    accuracy, unless ``unchecked_accuracy`` gives it another score.  Pairs
    are counted by multiplying each run and table's totals, never built.
    Scores are exact decimals; the grade uses the unrounded overall score.
    """
    run = ["TableName", "PipelineRunID"]
    checks = trailing(counts, "ValidationDateTime", as_of, days).groupBy(*run).agg(
        F.count(F.lit(1)).alias("__checks"),
        F.count_if("RowCountMatch").alias("__complete"),
        F.max("ValidationDateTime").alias("__newest"))
    sums = checksums.groupBy(*run).agg(F.count(F.lit(1)).alias("__sums"), F.count_if("ChecksumMatch").alias("__accurate"))
    unchecked = 1 if unchecked_accuracy is not None and unchecked_accuracy >= 100 else 0
    partners = F.coalesce("__sums", F.lit(1))
    pairs = F.sum(F.col("__checks") * partners)
    per_table = checks.join(sums, run, "left").groupBy("TableName").agg(
        _rate(F.sum(F.col("__complete") * partners), pairs).alias("__c"),
        _rate(F.sum(F.col("__checks") * F.coalesce("__accurate", F.lit(unchecked))), pairs).alias("__a"),
        F.max("__newest").alias("__newest"))
    scored = (per_table.withColumn("__t", timeliness(F.col("__newest"), as_of))
              .withColumn("__o", F.lit(0.4).cast("decimal(2,1)") * F.col("__c")
                          + F.lit(0.4).cast("decimal(2,1)") * F.col("__a")
                          + F.lit(0.2).cast("decimal(2,1)") * F.col("__t")))
    return scored.select(
        "TableName",
        F.round("__c", 2).cast("double").alias("CompletenessScore"),
        F.round("__a", 2).cast("double").alias("AccuracyScore"),
        F.round("__t", 2).cast("double").alias("TimelinessScore"),
        F.round("__o", 2).cast("double").alias("OverallQualityScore"),
        grade(F.col("__o")).alias("QualityGrade"))


def extended_quality_score(counts: DataFrame, checksums: DataFrame, as_of: str = REPORT_AS_OF,
                           days: int = 7) -> DataFrame:
    """Per table: 0.3 x non-null share + 0.3 x checksum pass rate + 0.2 x timeliness + 0.2 x layer pass rate.

    Over the window's checks of each table:

    * non-null share: the percent of recorded measures (source and bronze
      row counts, source and bronze sums) that are present;
    * checksum pass rate: the percent of checksum results that matched,
      0 for a table without checksums;
    * timeliness: the bands of :func:`timeliness` on the newest check;
    * layer pass rate: the percent of row-count checks whose source and
      bronze layers agreed.

    Each log is aggregated per table before the two are joined.
    """
    rc = (trailing(counts, "ValidationDateTime", as_of, days)
          .groupBy("TableName")
          .agg(F.count(F.lit(1)).alias("__checks"),
               (F.count("SourceRowCount") + F.count("BronzeRowCount")).alias("__rc_present"),
               _share(F.col("RowCountMatch") == F.lit(True)).alias("__layer"),
               F.max("ValidationDateTime").alias("__newest_rc")))
    cs = (trailing(checksums, "ValidationDateTime", as_of, days)
          .groupBy("TableName")
          .agg(F.count(F.lit(1)).alias("__sums"),
               (F.count("SourceSum") + F.count("BronzeSum")).alias("__cs_present"),
               _share(F.col("ChecksumMatch") == F.lit(True)).alias("__acc"),
               F.max("ValidationDateTime").alias("__newest_cs")))
    joined = rc.join(cs, "TableName", "full")
    present = F.coalesce(F.col("__rc_present"), F.lit(0)) + F.coalesce(F.col("__cs_present"), F.lit(0))
    slots = 2 * (F.coalesce(F.col("__checks"), F.lit(0)) + F.coalesce(F.col("__sums"), F.lit(0)))
    nonnull = F.try_divide(present.cast("decimal(20,0)") * F.lit(100).cast("decimal(3,0)"),
                           slots.cast("decimal(20,0)"))
    zero = F.lit(0).cast("decimal(5,0)")
    scored = (joined
              .withColumn("__n", F.coalesce(nonnull, zero))
              .withColumn("__a", F.coalesce(F.col("__acc"), zero))
              .withColumn("__l", F.coalesce(F.col("__layer"), zero))
              .withColumn("__t", timeliness(F.greatest("__newest_rc", "__newest_cs"), as_of))
              .withColumn("__o", F.lit(0.3).cast("decimal(2,1)") * F.col("__n")
                          + F.lit(0.3).cast("decimal(2,1)") * F.col("__a")
                          + F.lit(0.2).cast("decimal(2,1)") * F.col("__t")
                          + F.lit(0.2).cast("decimal(2,1)") * F.col("__l")))
    return scored.select(
        "TableName",
        F.round("__n", 2).cast("double").alias("NonNullScore"),
        F.round("__a", 2).cast("double").alias("ChecksumScore"),
        F.round("__t", 2).cast("double").alias("TimelinessScore"),
        F.round("__l", 2).cast("double").alias("LayerScore"),
        F.round("__o", 2).cast("double").alias("OverallScore"),
        grade(F.col("__o")).alias("QualityGrade")).orderBy("TableName")


# ---------------------------------------------------------------- layers

def latest_layer_status(layers: DataFrame) -> DataFrame:
    """The newest bronze, silver and gold counts per table, with two adjacent-layer marks.

    The newest row per table is found with a per-table top-1 window, which
    Spark plans as a group limit before the shuffle.
    """
    from tidemark.operators.relational import latest_per_key
    newest = latest_per_key(layers, ["TableName"], [F.col("ValidationDateTime").desc(), F.col("ValidationID")])

    def mark(flag: str) -> Column:
        return F.when(F.col(flag), F.lit("Match")).otherwise(F.lit("Mismatch"))

    return (newest.select("TableName", "PipelineRunID", "BronzeRowCount", "SilverRowCount", "GoldRowCount",
                          mark("BronzeToSilverMatch").alias("BronzeToSilver"),
                          mark("SilverToGoldMatch").alias("SilverToGold"), "ValidationDateTime")
            .orderBy("TableName"))


# ---------------------------------------------------------------- runners over a warehouse folder

def _counts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rowcount_log")


def _sums(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "checksum_log")


def run_latest_validation(spark: SparkSession, root: str) -> DataFrame:
    return latest_validation(_counts(spark, root))


def run_last_day_validations(spark: SparkSession, root: str) -> DataFrame:
    return last_day_validations(_counts(spark, root))


def run_validation_failures(spark: SparkSession, root: str) -> DataFrame:
    return validation_failures(_counts(spark, root))


def run_validation_trend(spark: SparkSession, root: str) -> DataFrame:
    return validation_trend(_counts(spark, root))


def run_persistent_failures(spark: SparkSession, root: str) -> DataFrame:
    return persistent_failures(_counts(spark, root))


def run_completeness_report(spark: SparkSession, root: str) -> DataFrame:
    return completeness_report(_counts(spark, root))


def run_validation_summary(spark: SparkSession, root: str) -> DataFrame:
    return validation_summary(_counts(spark, root))


def run_validation_lag(spark: SparkSession, root: str) -> DataFrame:
    return validation_lag(_counts(spark, root), read_table(spark, root, "copy_log"))


def run_validation_coverage(spark: SparkSession, root: str) -> DataFrame:
    return validation_coverage(read_table(spark, root, "copy_log"), _counts(spark, root))


def run_latest_checksums(spark: SparkSession, root: str) -> DataFrame:
    return latest_checksums(_sums(spark, root))


def run_checksum_failures(spark: SparkSession, root: str) -> DataFrame:
    return checksum_failures(_sums(spark, root))


def run_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return quality_scorecard(_counts(spark, root), _sums(spark, root))


def run_extended_quality_score(spark: SparkSession, root: str) -> DataFrame:
    return extended_quality_score(_counts(spark, root), _sums(spark, root))


# ---------------------------------------------------------------- the same reports in SQL

_AS_OF = "TIMESTAMPTZ '2027-01-01 00:00:00+00'"
_VDAY = "CAST(timezone('UTC', ValidationDateTime) AS DATE)"


def _pct_sql(num: str, den: str, precision: int = 5, scale: int = 2) -> str:
    return (f"TRY_CAST(ROUND(CAST({num} AS DECIMAL(38,0)) * 100 / NULLIF(CAST({den} AS DECIMAL(38,0)), 0)"
            f"::DECIMAL(38,16), {scale}) AS DECIMAL({precision},{scale}))")


LATEST_VALIDATION_SQL = """
SELECT TableName, SourceRowCount, BronzeRowCount, MismatchCount,
       CASE WHEN RowCountMatch THEN 'Pass' ELSE 'Fail' END AS Status, ValidationDateTime, ValidationStatus
FROM rowcount_log WHERE ValidationDateTime = (SELECT MAX(ValidationDateTime) FROM rowcount_log)
ORDER BY TableName
"""

LAST_DAY_VALIDATIONS_SQL = f"""
SELECT * FROM rowcount_log WHERE ValidationDateTime >= {_AS_OF} - INTERVAL 1 DAY
ORDER BY ValidationDateTime DESC
"""

VALIDATION_FAILURES_SQL = f"""
SELECT ValidationDateTime, PipelineRunID, TableName, SourceRowCount, BronzeRowCount, MismatchCount,
       {_pct_sql('MismatchCount', 'SourceRowCount')} AS MismatchPercent, ValidationStatus
FROM rowcount_log
WHERE ValidationDateTime >= {_AS_OF} - INTERVAL 7 DAY AND ValidationStatus IN ('Fail', 'Error')
ORDER BY ValidationDateTime DESC, MismatchCount DESC
"""

VALIDATION_TREND_SQL = f"""
SELECT {_VDAY} AS Date, COUNT(*) AS TotalValidations,
       COUNT(*) FILTER (WHERE ValidationStatus = 'Pass') AS PassedCount,
       COUNT(*) FILTER (WHERE ValidationStatus = 'Fail') AS FailedCount,
       COUNT(*) FILTER (WHERE ValidationStatus = 'Error') AS ErrorCount,
       {_pct_sql("COUNT(*) FILTER (WHERE ValidationStatus = 'Pass')", 'COUNT(*)')} AS SuccessRatePercent
FROM rowcount_log WHERE ValidationDateTime >= {_AS_OF} - INTERVAL 30 DAY
GROUP BY 1 ORDER BY 1 DESC
"""

PERSISTENT_FAILURES_SQL = f"""
SELECT TableName, COUNT(*) AS TotalValidations,
       COUNT(*) FILTER (WHERE ValidationStatus = 'Fail') AS FailureCount,
       {_pct_sql("COUNT(*) FILTER (WHERE ValidationStatus = 'Fail')", 'COUNT(*)')} AS FailureRatePercent,
       AVG(CAST(MismatchCount AS DOUBLE)) AS AvgMismatchCount, MAX(ValidationDateTime) AS LastValidationDate
FROM rowcount_log WHERE ValidationDateTime >= {_AS_OF} - INTERVAL 30 DAY
GROUP BY 1 HAVING COUNT(*) FILTER (WHERE ValidationStatus = 'Fail') > 0
ORDER BY FailureRatePercent DESC, FailureCount DESC
"""

COMPLETENESS_REPORT_SQL = f"""
SELECT TableName, AVG(CAST(SourceRowCount AS DOUBLE)) AS AvgSourceRows,
       AVG(CAST(BronzeRowCount AS DOUBLE)) AS AvgBronzeRows, AVG(CAST(MismatchCount AS DOUBLE)) AS AvgMismatch,
       {_pct_sql("COUNT(*) FILTER (WHERE RowCountMatch)", 'COUNT(*)')} AS CompletenessPercent,
       COUNT(*) AS ValidationCount
FROM rowcount_log WHERE ValidationDateTime >= {_AS_OF} - INTERVAL 30 DAY
GROUP BY 1 ORDER BY CompletenessPercent, TableName
"""

VALIDATION_SUMMARY_SQL = """
SELECT PipelineRunID, COUNT(*) AS TotalValidations,
       COUNT(*) FILTER (WHERE ValidationStatus = 'Pass') AS Passed,
       COUNT(*) FILTER (WHERE ValidationStatus IN ('Fail', 'Error')) AS Failed,
       100.0 * COUNT(*) FILTER (WHERE ValidationStatus = 'Pass') / COUNT(*) AS SuccessRate,
       COUNT(*) FILTER (WHERE ValidationStatus IN ('Fail', 'Error')) = 0 AS AllPassed
FROM rowcount_log GROUP BY 1
"""

VALIDATION_LAG_SQL = f"""
SELECT v.TableName, c.CreatedDate AS CopyCompletedTime, v.ValidationDateTime,
       CAST(date_diff('minute', c.CreatedDate, v.ValidationDateTime) AS BIGINT) AS ValidationLagMinutes,
       c.RowsCopied, v.SourceRowCount, v.ValidationStatus
FROM rowcount_log v JOIN copy_log c ON v.PipelineRunID = c.PipelineRunID AND v.TableName = c.TableName
WHERE v.ValidationDateTime >= {_AS_OF} - INTERVAL 7 DAY
ORDER BY ValidationLagMinutes DESC
"""

VALIDATION_COVERAGE_SQL = f"""
WITH copied AS (SELECT TableName, MAX(CreatedDate) AS LastCopyDate FROM copy_log
                WHERE ExecutionStatus = 'Success' AND CreatedDate >= {_AS_OF} - INTERVAL 7 DAY GROUP BY 1),
checked AS (SELECT TableName, MAX(ValidationDateTime) AS LastValidationDate FROM rowcount_log GROUP BY 1)
SELECT c.TableName, c.LastCopyDate, v.LastValidationDate,
       CASE WHEN v.LastValidationDate IS NULL THEN 'Never Validated'
            WHEN v.LastValidationDate < c.LastCopyDate THEN 'Validation Outdated' ELSE 'Up to Date' END
       AS ValidationCoverage
FROM copied c LEFT JOIN checked v USING (TableName)
ORDER BY ValidationCoverage, LastCopyDate DESC
"""

LATEST_CHECKSUMS_SQL = """
SELECT TableName, ColumnName, ROUND(SourceSum, 2) AS SourceSum, ROUND(BronzeSum, 2) AS BronzeSum,
       ROUND(Difference, 2) AS Difference, CASE WHEN ChecksumMatch THEN 'Pass' ELSE 'Fail' END AS Status,
       ValidationDateTime
FROM checksum_log WHERE ValidationDateTime = (SELECT MAX(ValidationDateTime) FROM checksum_log)
ORDER BY TableName, ColumnName
"""

CHECKSUM_FAILURES_SQL = f"""
SELECT TableName, ColumnName, ROUND(SourceSum, 2) AS SourceSum, ROUND(BronzeSum, 2) AS BronzeSum,
       ROUND(Difference, 2) AS Difference,
       TRY_CAST(ROUND(TRY_CAST(100.0 * Difference / NULLIF(SourceSum, 0) AS DECIMAL(38,10)), 4) AS DECIMAL(10,4))
         AS DifferencePercent,
       ValidationDateTime, CAST(date_diff('hour', ValidationDateTime, {_AS_OF}) AS BIGINT) AS HoursAgo
FROM checksum_log
WHERE ValidationDateTime >= {_AS_OF} - INTERVAL 7 DAY AND ChecksumMatch = false
ORDER BY Difference DESC
"""

_SHARE = "CAST(COUNT(*) FILTER (WHERE {0}) AS DECIMAL(38,0)) * 100 / COUNT(*)"

QUALITY_SCORECARD_SQL = f"""
WITH checks AS (SELECT * FROM rowcount_log WHERE ValidationDateTime >= {_AS_OF} - INTERVAL 7 DAY),
pairs AS (SELECT c.TableName, c.RowCountMatch, c.ValidationDateTime, s.ChecksumMatch
          FROM checks c LEFT JOIN checksum_log s
            ON c.TableName = s.TableName AND c.PipelineRunID = s.PipelineRunID),
per AS (SELECT TableName,
               CAST(COUNT(*) FILTER (WHERE RowCountMatch) AS DECIMAL(38,0)) * 100 / COUNT(*) AS c,
               CAST(COUNT(*) FILTER (WHERE ChecksumMatch) AS DECIMAL(38,0)) * 100 / COUNT(*) AS a,
               CASE WHEN MAX(ValidationDateTime) >= {_AS_OF} - INTERVAL 2 HOUR THEN 100
                    WHEN MAX(ValidationDateTime) >= {_AS_OF} - INTERVAL 6 HOUR THEN 75
                    WHEN MAX(ValidationDateTime) >= {_AS_OF} - INTERVAL 12 HOUR THEN 50
                    WHEN MAX(ValidationDateTime) >= {_AS_OF} - INTERVAL 24 HOUR THEN 25 ELSE 0 END AS t
        FROM pairs GROUP BY 1),
scored AS (SELECT *, 0.4 * c + 0.4 * a + 0.2 * t AS o FROM per)
SELECT TableName, ROUND(c, 2) AS CompletenessScore, ROUND(a, 2) AS AccuracyScore,
       ROUND(t, 2)::DOUBLE AS TimelinessScore, ROUND(o, 2) AS OverallQualityScore,
       CASE WHEN o >= 90 THEN 'Excellent' WHEN o >= 75 THEN 'Good' WHEN o >= 50 THEN 'Fair' ELSE 'Poor' END
         AS QualityGrade
FROM scored
"""
