"""Operators' reviews of copies as labels, to judge the anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relational import newest_by_key
from tidemark.plans.copy_reports import copy_anomaly_scores
from tidemark.sources.tables import read_table


def review_labels(reviews: DataFrame) -> DataFrame:
    """Per reviewed copy whether it was an anomaly: the latest clear verdict decides, then the largest review id."""
    verdict = F.lower(F.btrim("Verdict", F.lit(" \t\n\r")))
    clear = reviews.select("LogID", "ReviewID", "ReviewedAt", verdict.alias("Verdict")).filter(
        F.col("Verdict").isin("anomaly", "normal"))
    latest = newest_by_key(clear, ["LogID"], ["ReviewedAt", "ReviewID"])
    return latest.select("LogID", (F.col("Verdict") == "anomaly").alias("IsAnomaly"))


def anomaly_labels(reviews: DataFrame, copy_log: DataFrame, scores: DataFrame) -> DataFrame:
    """Each reviewed copy of the log, whether it was an anomaly and whether the scores flag it.

    Precision and recall of the flags over these copies stand on every row; each is NULL without flagged copies or
    anomalies.  The log is first reduced to the reviewed copies.
    """
    labels = review_labels(reviews)
    known = copy_log.join(labels.select("LogID"), "LogID", "left_semi").groupBy("LogID").agg(F.min("TableName").alias("TableName"))
    flags = scores.filter("IsAnomaly").select("LogID", F.lit(True).alias("Flagged"))
    judged = (labels.join(known, "LogID").join(flags, "LogID", "left")
              .select("LogID", "TableName", "IsAnomaly", F.coalesce("Flagged", F.lit(False)).alias("Flagged")))
    hits = F.count_if(F.col("IsAnomaly") & F.col("Flagged"))
    rates = judged.agg(F.try_divide(hits, F.count_if("Flagged")).alias("Precision"),
                       F.try_divide(hits, F.count_if("IsAnomaly")).alias("Recall"))
    return judged.join(F.broadcast(rates))  # one row of totals


def run_copy_anomaly_labels(spark: SparkSession, root: str) -> DataFrame:
    """Judge the anomaly scores of a folder's copy log by its reviews."""
    copy_log = read_table(spark, root, "copy_log")
    return anomaly_labels(read_table(spark, root, "copy_reviews"), copy_log, copy_anomaly_scores(copy_log))
