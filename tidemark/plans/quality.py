"""Data-quality checks over loaded tables: rules, schema drift, key reconciliation, retention.

* :func:`check_rules` counts rows violating named predicates in one scan.
* :func:`column_inventory` and :func:`schema_drift` compare column
  inventories of two points in time.
* :func:`reconcile_keys` follows keys through successive layers in one
  aggregation and reports missing and orphaned keys per hop.
* :func:`apply_retention` moves old log rows to a monthly archive.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz_lit, ts_lit
from tidemark.plans import REPORT_AS_OF
from tidemark.sources import files
from tidemark.sources.tables import ERP_TABLES, read_table


def check_rules(df: DataFrame, rules: dict[str, Column | str], expected: dict[str, int] | None = None) -> DataFrame:
    """Violations per named rule, against each rule's expected count (0 by default).

    A rule is a predicate (a Column or SQL text) that is true for a
    violating row; a NULL outcome does not count.  All rules are counted in
    one aggregate, then turned into one row per rule.
    """
    expected = expected or {}
    aggs = [F.count_if(F.coalesce(F.expr(r) if isinstance(r, str) else r, F.lit(False))).alias(f"r{i}")
            for i, r in enumerate(rules.values())]
    counts = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(name).alias("rule_name"), F.col(f"r{i}").alias("violations"),
                              F.lit(int(expected.get(name, 0))).cast("bigint").alias("expected"))
                     for i, name in enumerate(rules)])
    return (counts.select(F.inline(rows))
            .withColumn("passed", F.col("violations") == F.col("expected")))


def journal_rules(as_of: str = REPORT_AS_OF) -> dict[str, Column]:
    """Standard data-quality rules for ledger lines."""
    amount, credit = F.col("ReportingCurrencyAmount"), F.col("IsCredit")
    code = F.col("TransactionCurrencyCode")
    return {
        "credit_not_positive": (credit == 1) & (amount > 0),
        "debit_not_negative": (credit == 0) & (amount < 0),
        "mark_not_future": F.col("MODIFIEDDATETIME") > ntz_lit(as_of),
        "mark_present": F.col("MODIFIEDDATETIME").isNull(),
        "currency_clean": code != F.upper(F.regexp_replace(code, r"^\s+|\s+$", "")),
    }


def column_inventory(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(TableName, ColumnName, DataType, IsNullable) for every column of the given tables.

    Built from table schemas (catalog metadata), not from data.
    """
    rows = [(name, f.name, f.dataType.simpleString(), bool(f.nullable))
            for name, df in tables.items() for f in df.schema.fields]
    return spark.createDataFrame(rows, "TableName string, ColumnName string, DataType string, IsNullable boolean")


def schema_drift(previous: DataFrame, current: DataFrame, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Added, removed and modified (type or nullability) columns between two inventories.

    Tables and columns match ignoring case.  A removed column reports its
    previous type and nullability; the others report the current ones.
    """
    def keyed(df: DataFrame, tag: str) -> DataFrame:
        return df.select(F.lower("TableName").alias("__t"), F.lower("ColumnName").alias("__c"),
                         *[F.col(c).alias(f"{tag}_{c}") for c in ("TableName", "ColumnName", "DataType", "IsNullable")])

    joined = keyed(previous, "p").join(keyed(current, "c"), ["__t", "__c"], "full")
    kind = (F.when(F.col("p_ColumnName").isNull(), "Added").when(F.col("c_ColumnName").isNull(), "Removed")
            .when((F.col("p_DataType") != F.col("c_DataType")) | (F.col("p_IsNullable") != F.col("c_IsNullable")),
                  "Modified"))

    def side(c: str) -> Column:
        """The current value, or the previous one for a removed column."""
        return F.coalesce(F.col(f"c_{c}"), F.col(f"p_{c}"))

    return (joined.withColumn("ChangeType", kind).filter(F.col("ChangeType").isNotNull())
            .select(side("TableName").alias("TableName"), side("ColumnName").alias("ColumnName"),
                    side("DataType").alias("DataType"), side("IsNullable").alias("IsNullable"), "ChangeType",
                    ts_lit(as_of).alias("DetectedDate")))


def reconcile_keys(layers: Sequence[tuple[str, DataFrame]], key: str = "key") -> DataFrame:
    """Missing and orphaned keys for each hop between consecutive layers.

    ``layers`` lists (name, frame with one key column ``key``) in flow order.
    All layers are tagged and unioned, then one aggregation per key records
    the layers it is present in, so the whole reconciliation is one shuffle
    on the key, whatever the number of layers.
    """
    tagged = None
    for i, (_, df) in enumerate(layers):
        part = df.select(F.col(key).alias("__k"), F.lit(1 << i).alias("__bit"))
        tagged = part if tagged is None else tagged.unionByName(part)
    presence = tagged.groupBy("__k").agg(F.bit_or("__bit").alias("__mask"))
    has = [F.col("__mask").bitwiseAND(F.lit(1 << i)) != 0 for i in range(len(layers))]
    aggs = []
    for i in range(len(layers)):
        aggs.append(F.count_if(has[i]).alias(f"n{i}"))
    for i in range(len(layers) - 1):
        aggs.append(F.count_if(has[i] & ~has[i + 1]).alias(f"m{i}"))
        aggs.append(F.count_if(~has[i] & has[i + 1]).alias(f"o{i}"))
    totals = presence.agg(*aggs)
    hops = F.array(*[F.struct(F.lit(f"{layers[i][0]}_{layers[i + 1][0]}").alias("hop"),
                              F.col(f"n{i}").alias("upstream_keys"), F.col(f"n{i + 1}").alias("downstream_keys"),
                              F.col(f"m{i}").alias("missing"), F.col(f"o{i}").alias("orphaned"))
                     for i in range(len(layers) - 1)])
    return totals.select(F.inline(hops))


def reconcile_rows(source: DataFrame, target: DataFrame, key: str, ignored: Sequence[str] = ()) -> DataFrame:
    """Every key that is not the same on both sides: missing, orphaned or different, and in which columns.

    Both sides hold one row per key and have the source's columns.  NULL equals NULL; text compares exactly.  The sides
    meet in one join on the key, which compares all columns at once.  Rows without a key match nothing.
    """
    columns = [c for c in source.columns if c != key and c not in ignored]
    one = source.select(F.col(key).alias("__source"), *[F.col(c).alias(f"__s_{c}") for c in columns])
    other = target.select(F.col(key).alias("__target"), *[F.col(c).alias(f"__t_{c}") for c in columns])
    differing = F.array_compact(F.array(*[F.when(~F.col(f"__s_{c}").eqNullSafe(F.col(f"__t_{c}")), F.lit(c))
                                          for c in columns]))
    issue = (F.when(F.col("__target").isNull(), "missing").when(F.col("__source").isNull(), "orphaned")
             .when(F.size("__differing") > 0, "different"))
    return (one.join(other, F.col("__source") == F.col("__target"), "full")
            .withColumn("__differing", differing).withColumn("Issue", issue).filter(F.col("Issue").isNotNull())
            .select(F.coalesce("__source", "__target").alias(key), "Issue",
                    F.when(F.col("Issue") == "different", F.col("__differing")).alias("DifferingColumns")))


def apply_retention(spark: SparkSession, log: DataFrame, active_path: str, archive_root: str, as_of: str,
                    days: int = 90, ts: str = "CreatedDate") -> DataFrame:
    """Move log rows strictly older than ``as_of - days`` to the ``yyyyMM`` archive of ``as_of``.

    Archived rows are appended (an earlier archive of the same month is
    kept), but for those that the archive already has by ``LogID`` and time,
    so a rerun archives nothing twice; the remaining rows are written as the new active log at
    ``active_path``, which must not be the folder ``log`` is read from.
    Returns every input row with its ``archived`` flag and archive month.
    """
    cutoff = (dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)).strftime("%Y-%m-%d %H:%M:%S")
    month = dt.datetime.fromisoformat(as_of).strftime("%Y%m")
    old = F.col(ts) < ts_lit(cutoff)
    archive, moved = f"{archive_root.rstrip('/')}/{month}", log.filter(old)
    if files.list_names(spark, archive):
        moved = moved.join(spark.read.parquet(archive).select("LogID", ts), ["LogID", ts], "left_anti").select(*log.columns)
    moved.write.mode("append").parquet(archive)
    log.filter(~old | F.col(ts).isNull()).write.mode("overwrite").parquet(active_path)
    return log.select("LogID", ts, F.coalesce(old, F.lit(False)).alias("archived"),
                      F.when(old, F.lit(month)).alias("archive_month"))


# ---------------------------------------------------------------- runners over a warehouse folder

def run_check_rules(spark: SparkSession, root: str) -> DataFrame:
    return check_rules(read_table(spark, root, "journal_lines"), journal_rules())


def run_apply_retention(spark: SparkSession, root: str) -> DataFrame:
    """Apply 90-day retention to a working copy of the copy log; returns each row's fate."""
    from tidemark.session import new_work_dir

    work = new_work_dir(spark, "retention")
    read_table(spark, root, "copy_log").write.parquet(f"{work}/copy_log")
    log = spark.read.parquet(f"{work}/copy_log")
    return apply_retention(spark, log, f"{work}/copy_log_active", f"{work}/archive", REPORT_AS_OF)


def run_column_inventory(spark: SparkSession, root: str) -> DataFrame:
    return column_inventory(spark, {n: read_table(spark, root, n) for n in ERP_TABLES})


# ---------------------------------------------------------------- the same results in SQL

CHECK_RULES_SQL = """
WITH counts AS (
  SELECT 'credit_not_positive' AS rule_name,
         COUNT(*) FILTER (WHERE IsCredit = 1 AND ReportingCurrencyAmount > 0) AS violations FROM journal_lines
  UNION ALL SELECT 'debit_not_negative',
         COUNT(*) FILTER (WHERE IsCredit = 0 AND ReportingCurrencyAmount < 0) FROM journal_lines
  UNION ALL SELECT 'mark_not_future',
         COUNT(*) FILTER (WHERE MODIFIEDDATETIME > TIMESTAMP '2027-01-01 00:00:00') FROM journal_lines
  UNION ALL SELECT 'mark_present', COUNT(*) FILTER (WHERE MODIFIEDDATETIME IS NULL) FROM journal_lines
  UNION ALL SELECT 'currency_clean',
         COUNT(*) FILTER (WHERE TransactionCurrencyCode
                                <> upper(regexp_replace(TransactionCurrencyCode, '^\\s+|\\s+$', '', 'g')))
  FROM journal_lines)
SELECT rule_name, violations, 0::BIGINT AS expected, violations = 0 AS passed FROM counts
"""

APPLY_RETENTION_SQL = """
SELECT LogID, CreatedDate, CreatedDate < TIMESTAMPTZ '2026-10-03 00:00:00+00' AS archived,
       CASE WHEN CreatedDate < TIMESTAMPTZ '2026-10-03 00:00:00+00' THEN '202701' END AS archive_month
FROM copy_log
"""
