"""Reports over the load state (the registry of incrementally loaded tables).

The load state holds one row per source table: its configuration (target,
mark column, key list, activity, priority) and the outcome of its last
load (mark, time, status, rows, error).  These reports list what is due,
what failed, what is stale and how fresh every table is.

Time distances count boundaries crossed: both times are cut to the hour
(or minute) and then subtracted, so 10:59 to 11:01 is one hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import (boundary_diff, floor_mark, format_count, format_ts, int_mean, key_list,
                                        ntz_lit)
from tidemark.plans import REPORT_AS_OF
from tidemark.sources.tables import read_table


def _since_load(unit: str, as_of: str) -> F.Column:
    return boundary_diff(unit, F.col("LastLoadDateTime"), ntz_lit(as_of))


def load_status(state: DataFrame, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Every table's status, rows, mark, error, and minutes and hours since its last load."""
    return state.select("TableID", "SourceTable", "LoadStatus", "LastLoadDateTime", "RowsLoaded",
                        _since_load("minute", as_of).alias("MinutesSinceLastLoad"),
                        _since_load("hour", as_of).alias("HoursSinceLastLoad"),
                        "WatermarkValue", "ErrorMessage", "IsActive", "LoadPriority")


def failed_loads(state: DataFrame) -> DataFrame:
    """Tables whose last load failed, newest failure first."""
    return (state.filter(F.col("LoadStatus") == "Failed")
            .select("TableID", "SourceTable", "ErrorMessage", "LastLoadDateTime")
            .orderBy(F.col("LastLoadDateTime").desc_nulls_last(), F.col("TableID")))


def stale_loads(state: DataFrame, as_of: str = REPORT_AS_OF, hours: int = 2, active_only: bool = True,
                include_never: bool = True) -> DataFrame:
    """Tables never loaded (optionally) or not loaded within ``hours`` hour boundaries."""
    since = _since_load("hour", as_of)
    stale = since > hours
    if include_never:
        stale = stale | F.col("LastLoadDateTime").isNull()
    rows = state.filter(F.col("IsActive") & stale) if active_only else state.filter(stale)
    return (rows.select("TableID", "SourceTable", "LastLoadDateTime", since.alias("HoursSinceLoad"))
            .orderBy(F.col("LastLoadDateTime").asc_nulls_first(), F.col("TableID")))


def load_health(state: DataFrame, as_of: str = REPORT_AS_OF, hours: int = 24) -> DataFrame:
    """Tables needing attention: the last load failed or is over ``hours`` hours old."""
    attention = (F.col("LoadStatus") == "Failed") | (_since_load("hour", as_of) > hours)
    return (state.filter(attention)
            .select("TableID", "SourceTable", "LoadStatus", "LastLoadDateTime", "RowsLoaded", "ErrorMessage"))


def load_statistics(state: DataFrame, as_of: str = REPORT_AS_OF, scope: str = "all") -> DataFrame:
    """One row of load totals.

    * ``all``: table counts by activity and status, rows loaded, newest and oldest load;
    * ``active``: active tables only: tables, successes, failures and rows loaded;
    * ``24h``: tables loaded within the last 24 hours: tables, successes, failures, rows
      loaded and their integer mean.
    """
    status = F.col("LoadStatus")
    basic = [F.count(F.lit(1)).alias("TotalTables"),
             F.count_if(status == "Success").alias("SuccessfulLoads"),
             F.count_if(status == "Failed").alias("FailedLoads"),
             F.sum("RowsLoaded").alias("TotalRowsLoaded")]
    if scope == "active":
        return state.filter(F.col("IsActive")).agg(*basic)
    if scope == "24h":
        recent = state.filter(F.col("LastLoadDateTime") >= ntz_lit(_hours_before(as_of, 24)))
        return recent.agg(*basic, int_mean("RowsLoaded").alias("AvgRowsLoaded"))
    if scope != "all":
        raise ValueError(f"unknown scope {scope!r}")
    return state.agg(F.count(F.lit(1)).alias("TotalTables"),
                     F.count_if(F.col("IsActive")).alias("ActiveTables"),
                     F.count_if(status == "Success").alias("SuccessfulLoads"),
                     F.count_if(status == "Failed").alias("FailedLoads"),
                     F.count_if(status == "Not Started").alias("NotStarted"),
                     F.sum("RowsLoaded").alias("TotalRowsLoaded"),
                     F.max("LastLoadDateTime").alias("MostRecentLoad"),
                     F.min("LastLoadDateTime").alias("OldestLoad"))


def _hours_before(as_of: str, hours: int) -> str:
    import datetime as dt
    return (dt.datetime.fromisoformat(as_of) - dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")


def load_freshness(state: DataFrame, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Freshness grade per table from hours since load, with formatted time and rows."""
    hours = _since_load("hour", as_of)
    grade = (F.when(F.col("LastLoadDateTime").isNull(), "Never loaded")
             .when(hours < 1, "Fresh").when(hours < 4, "Recent").when(hours < 24, "Stale")
             .otherwise("Very Stale"))
    return (state.select("TableID", "SourceTable", "LoadStatus",
                         format_ts("LastLoadDateTime").alias("LastLoad"),
                         format_count("RowsLoaded").alias("RowsLoaded"),
                         grade.alias("DataFreshness"), "IsActive", "LoadPriority")
            .orderBy("LoadPriority", "SourceTable", "TableID"))


def pending_tables(state: DataFrame, as_of: str = REPORT_AS_OF, min_age_minutes: int | None = 30) -> DataFrame:
    """Active tables due for loading, in processing order, keys split and marks defaulted.

    The processing order is a row number over the registry, a control table
    with one row per source table.
    """
    due = F.col("IsActive")
    if min_age_minutes is not None:
        due = due & (F.col("LastLoadDateTime").isNull() | (_since_load("minute", as_of) > min_age_minutes))
    order = Window.orderBy(F.col("LoadPriority"), F.col("SourceTable"), F.col("SourceSchema"), F.col("TableID"))
    return (state.filter(due)
            .select("TableID", "SourceSchema", "SourceTable", "TargetSchema", "TargetTable", "WatermarkColumn",
                    key_list("PrimaryKeyColumns").alias("key_columns"),
                    F.coalesce(F.col("WatermarkValue"), floor_mark()).alias("WatermarkValue"), "LoadPriority")
            .withColumn("load_order", F.row_number().over(order).cast("int"))
            .orderBy("load_order"))


# ---------------------------------------------------------------- runners over a warehouse folder

def _state(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "load_config")


def run_load_status(spark: SparkSession, root: str) -> DataFrame:
    return load_status(_state(spark, root))


def run_failed_loads(spark: SparkSession, root: str) -> DataFrame:
    return failed_loads(_state(spark, root))


def run_stale_loads(spark: SparkSession, root: str) -> DataFrame:
    return stale_loads(_state(spark, root))


def run_load_health(spark: SparkSession, root: str) -> DataFrame:
    return load_health(_state(spark, root))


def run_load_statistics(spark: SparkSession, root: str) -> DataFrame:
    return load_statistics(_state(spark, root))


def run_load_freshness(spark: SparkSession, root: str) -> DataFrame:
    return load_freshness(_state(spark, root))


def run_pending_tables(spark: SparkSession, root: str) -> DataFrame:
    return pending_tables(_state(spark, root))


# ---------------------------------------------------------------- the same reports in SQL

_AS_OF = "TIMESTAMP '2027-01-01 00:00:00'"

LOAD_STATUS_SQL = f"""
SELECT TableID, SourceTable, LoadStatus, LastLoadDateTime, RowsLoaded,
       CAST(date_diff('minute', LastLoadDateTime, {_AS_OF}) AS BIGINT) AS MinutesSinceLastLoad,
       CAST(date_diff('hour', LastLoadDateTime, {_AS_OF}) AS BIGINT) AS HoursSinceLastLoad,
       WatermarkValue, ErrorMessage, IsActive, LoadPriority
FROM load_config
"""

FAILED_LOADS_SQL = """
SELECT TableID, SourceTable, ErrorMessage, LastLoadDateTime FROM load_config
WHERE LoadStatus = 'Failed' ORDER BY LastLoadDateTime DESC NULLS LAST
"""

STALE_LOADS_SQL = f"""
SELECT TableID, SourceTable, LastLoadDateTime,
       CAST(date_diff('hour', LastLoadDateTime, {_AS_OF}) AS BIGINT) AS HoursSinceLoad
FROM load_config
WHERE IsActive AND (LastLoadDateTime IS NULL OR date_diff('hour', LastLoadDateTime, {_AS_OF}) > 2)
ORDER BY LastLoadDateTime NULLS FIRST
"""

LOAD_HEALTH_SQL = f"""
SELECT TableID, SourceTable, LoadStatus, LastLoadDateTime, RowsLoaded, ErrorMessage FROM load_config
WHERE LoadStatus = 'Failed' OR date_diff('hour', LastLoadDateTime, {_AS_OF}) > 24
"""

LOAD_STATISTICS_SQL = """
SELECT COUNT(*) AS TotalTables, COUNT(*) FILTER (WHERE IsActive) AS ActiveTables,
       COUNT(*) FILTER (WHERE LoadStatus = 'Success') AS SuccessfulLoads,
       COUNT(*) FILTER (WHERE LoadStatus = 'Failed') AS FailedLoads,
       COUNT(*) FILTER (WHERE LoadStatus = 'Not Started') AS NotStarted,
       CAST(SUM(RowsLoaded) AS BIGINT) AS TotalRowsLoaded,
       MAX(LastLoadDateTime) AS MostRecentLoad, MIN(LastLoadDateTime) AS OldestLoad
FROM load_config
"""

LOAD_FRESHNESS_SQL = f"""
SELECT TableID, SourceTable, LoadStatus, strftime(LastLoadDateTime, '%Y-%m-%d %H:%M:%S') AS LastLoad,
       format('{{:,}}', RowsLoaded) AS RowsLoaded,
       CASE WHEN LastLoadDateTime IS NULL THEN 'Never loaded'
            WHEN date_diff('hour', LastLoadDateTime, {_AS_OF}) < 1 THEN 'Fresh'
            WHEN date_diff('hour', LastLoadDateTime, {_AS_OF}) < 4 THEN 'Recent'
            WHEN date_diff('hour', LastLoadDateTime, {_AS_OF}) < 24 THEN 'Stale'
            ELSE 'Very Stale' END AS DataFreshness,
       IsActive, LoadPriority
FROM load_config ORDER BY LoadPriority, SourceTable
"""

PENDING_TABLES_SQL = f"""
SELECT TableID, SourceSchema, SourceTable, TargetSchema, TargetTable, WatermarkColumn,
       list_filter(list_transform(string_split(PrimaryKeyColumns, ','), lambda x: trim(x)), lambda x: x <> '')
         AS key_columns,
       COALESCE(WatermarkValue, TIMESTAMP '1900-01-01 00:00:00') AS WatermarkValue, LoadPriority,
       CAST(ROW_NUMBER() OVER (ORDER BY LoadPriority, SourceTable, SourceSchema) AS INTEGER) AS load_order
FROM load_config
WHERE IsActive AND (LastLoadDateTime IS NULL OR date_diff('minute', LastLoadDateTime, {_AS_OF}) > 30)
ORDER BY load_order
"""
