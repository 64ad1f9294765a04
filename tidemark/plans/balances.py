"""Monthly ledger balances: from a stored fact, and from ledger lines through a cleaned layer.

Lines are summed per month before any running total, so a window only ever
sees one row per account and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators.relational import broadcast_if_small, current_rows, newest_by_key
from tidemark.plans import REPORT_AS_OF, ledger, validation
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table
from tidemark.sources.targets import VersionedTarget, refresh_partitions, refresh_table

AMOUNT = "decimal(38,16)"


def period_balances(fact: DataFrame) -> DataFrame:
    """Postings and exact balance of each month of a ledger fact."""
    return fact.groupBy("period").agg(F.count(F.lit(1)).alias("Postings"),
                                      F.sum("ReportingCurrencyAmount").cast(AMOUNT).alias("Balance"))


def changed_periods(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Months whose fact rows are not the same in both facts, with the rows and amounts that changed.

    Both facts hold distinct rows of the same columns; they meet in one grouping on whole rows.
    """
    columns = fresh.columns
    tagged = (stored.select(*columns, F.lit(1).alias("__old"), F.lit(0).alias("__new"))
              .unionByName(fresh.select(*columns, F.lit(0).alias("__old"), F.lit(1).alias("__new"))))
    rows = tagged.groupBy(*columns).agg(F.max("__old").alias("__old"), F.max("__new").alias("__new"))
    old, new, amount = F.col("__old") == 1, F.col("__new") == 1, F.col("ReportingCurrencyAmount")
    periods = rows.groupBy(F.col("period").alias("Period")).agg(
        F.count_if(old).alias("RowsBefore"), F.count_if(new).alias("RowsAfter"),
        F.count_if(new & ~old).alias("RowsAdded"), F.count_if(old & ~new).alias("RowsRemoved"),
        F.coalesce(F.sum(F.when(old, amount)), F.lit(0)).cast(AMOUNT).alias("AmountBefore"),
        F.coalesce(F.sum(F.when(new, amount)), F.lit(0)).cast(AMOUNT).alias("AmountAfter"))
    return periods.filter((F.col("RowsAdded") > 0) | (F.col("RowsRemoved") > 0))


def newest_current(df: DataFrame, key: str) -> DataFrame:
    """One open version of each key: the one with the latest ``dbt_valid_from``."""
    return newest_by_key(current_rows(df), [key], ["dbt_valid_from"])


def placed_lines(lines: DataFrame, entries: DataFrame, ledgers: DataFrame) -> DataFrame:
    """Each clean line with its company and month, and why it has none: ``Reason`` is NULL for lines in order.

    ``lines`` holds one row per line id; of entries and companies the current row counts.
    """
    heads = newest_current(entries, "RecId").select(
        F.col("RecId").alias("__entry"), F.col("Ledger").alias("__ledger"),
        F.date_format("AccountingDate", "yyyyMM").alias("Period"))
    companies = newest_current(ledgers, "RecId").select(F.col("RecId").alias("__company"), F.col("Name").alias("Selskab"))
    joined = (lines.join(heads, F.col("GeneralJournalEntry") == F.col("__entry"), "left")
              .join(broadcast_if_small(companies), F.col("__ledger") == F.col("__company"), "left"))
    reason = (F.when(F.col("__entry").isNull(), "no current journal entry")
              .when(F.col("__company").isNull(), "no current company"))
    return joined.withColumn("Reason", reason).drop("__entry", "__ledger", "__company")


def account_balances(placed: DataFrame) -> DataFrame:
    """Debit, credit, movement and closing balance per company, account and month."""
    credit = F.col("IsCredit").eqNullSafe(F.lit(1))

    def total(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("ReportingCurrencyAmount"))), F.lit(0)).cast(AMOUNT)

    months = placed.groupBy("Selskab", "MainAccount", "Period").agg(
        F.count(F.lit(1)).alias("Postings"), total(~credit).alias("Debit"), total(credit).alias("Credit"))
    so_far = Window.partitionBy("Selskab", "MainAccount").orderBy("Period")
    movement = (F.col("Debit") + F.col("Credit")).cast(AMOUNT)
    return (months.withColumn("Movement", movement)
            .withColumn("ClosingBalance", F.sum("Movement").over(so_far).cast(AMOUNT)))


def build_balances(spark: SparkSession, lines: DataFrame, entries: DataFrame, ledgers: DataFrame, root: str,
                   run_id: str, as_of: str) -> DataFrame:
    """Carry ledger lines through the cleaned layer to balances, and log the rows of each layer.

    Under ``root``: ``clean_lines`` (the current row of each line), ``quarantine`` (lines without a current entry or
    company, with the reason), ``balances`` and ``logs``.  All movements plus the quarantined amounts equal the total
    of the clean lines.
    """
    clean, placed, aside, balances = (VersionedTarget(spark, f"{root}/{name}")
                                      for name in ("clean_lines", "placed_lines", "quarantine", "balances"))
    clean.write(newest_current(lines, "RECID"))
    placed.write(placed_lines(clean.read(), entries, ledgers).select(
        "RECID", "GeneralJournalEntry", "MainAccount", "IsCredit", "ReportingCurrencyAmount", "Selskab", "Period", "Reason"))
    aside.write(placed.read().filter(F.col("Reason").isNotNull()))
    balances.write(account_balances(placed.read().filter(F.col("Reason").isNull())))
    validation.validate_layers(spark, "journal_lines", lambda: lines, clean.read, balances.read, run_id, as_of,
                               log_root=f"{root}/logs")
    return balances.read()


# ---------------------------------------------------------------- runners over a warehouse folder

def run_ledger_balance_build(spark: SparkSession, root: str) -> DataFrame:
    """Balances of all ledger lines of a folder."""
    work = new_work_dir(spark, "balances")
    tables = [read_table(spark, root, name) for name in ("journal_lines", "journal_entries", "ledgers")]
    return build_balances(spark, *tables, work, work.rsplit("/", 1)[-1], REPORT_AS_OF)


def run_refresh_changed_periods(spark: SparkSession, root: str, stored_at: str = "2026-12-01 00:00:00",
                                as_of: str = REPORT_AS_OF) -> DataFrame:
    """Rebuild only the months of the stored fact whose rows changed, and report what changed in each."""
    work = new_work_dir(spark, "changed-periods")
    lines, entries = read_table(spark, root, "journal_lines"), read_table(spark, root, "journal_entries")
    ledger.ledger_fact_at(lines, entries, stored_at).write.partitionBy("period").parquet(f"{work}/fact")
    fresh = VersionedTarget(spark, f"{work}/fresh")
    fresh.write(ledger.ledger_fact_at(lines, entries, as_of))
    report = VersionedTarget(spark, f"{work}/report")
    stored = spark.read.parquet(f"{work}/fact").withColumn("period", F.col("period").cast("string"))
    report.write(changed_periods(stored, fresh.read()))
    periods = [row["Period"] for row in report.read().select("Period").collect()]  # one per month at most
    if periods:
        refresh_partitions(spark, fresh.read(), f"{work}/fact", "period", periods)
    return report.read()


def run_refresh_ledger_balances(spark: SparkSession, root: str, stored_at: str = "2026-12-01 00:00:00",
                                as_of: str = REPORT_AS_OF) -> DataFrame:
    """Recalculate the balances of the fact stored earlier, then refresh the fact and its balances; both results."""
    work = new_work_dir(spark, "ledger-refresh")
    fact, balances = VersionedTarget(spark, f"{work}/fact_ledger"), VersionedTarget(spark, f"{work}/balances")
    lines, entries = read_table(spark, root, "journal_lines"), read_table(spark, root, "journal_entries")
    fact.write(ledger.ledger_fact_at(lines, entries, stored_at))
    results = []
    for mode, fresh in (("calculate", None), ("full", ledger.ledger_fact_at(lines, entries, as_of))):
        refresh_table(fact, {balances: period_balances}, mode, fresh)
        results.append(balances.read().select(F.lit(mode).alias("mode"), "period", "Postings", "Balance"))
    return results[0].unionByName(results[1])


# ---------------------------------------------------------------- the same results in SQL

_FACT_AT = """
SELECT DISTINCT l.RECID, l.GeneralJournalEntry, e.AccountingDate, l.ReportingCurrencyAmount
FROM journal_lines l JOIN journal_entries e ON e.RecId = l.GeneralJournalEntry
WHERE l.dbt_valid_from <= TIMESTAMP '{at}' AND (l.dbt_valid_to IS NULL OR l.dbt_valid_to > TIMESTAMP '{at}')
  AND e.dbt_valid_from <= TIMESTAMP '{at}' AND (e.dbt_valid_to IS NULL OR e.dbt_valid_to > TIMESTAMP '{at}')
"""

REFRESH_LEDGER_BALANCES_SQL = " UNION ALL ".join(f"""
SELECT '{mode}' AS mode, strftime(AccountingDate, '%Y%m') AS period, COUNT(*) AS Postings,
       SUM(ReportingCurrencyAmount) AS Balance
FROM ({_FACT_AT.format(at=at)}) GROUP BY ALL
""" for mode, at in (("calculate", "2026-12-01"), ("full", "2027-01-01")))

LEDGER_BALANCE_BUILD_SQL = """
WITH lines AS (SELECT DISTINCT ON (RECID) * FROM journal_lines WHERE dbt_valid_to IS NULL
               ORDER BY RECID, dbt_valid_from DESC),
     entries AS (SELECT DISTINCT ON (RecId) * FROM journal_entries WHERE dbt_valid_to IS NULL
                 ORDER BY RecId, dbt_valid_from DESC),
     companies AS (SELECT DISTINCT ON (RecId) * FROM ledgers WHERE dbt_valid_to IS NULL
                   ORDER BY RecId, dbt_valid_from DESC),
     months AS (SELECT c.Name AS Selskab, l.MainAccount, strftime(e.AccountingDate, '%Y%m') AS Period,
                       COUNT(*) AS Postings,
                       COALESCE(SUM(l.ReportingCurrencyAmount) FILTER (l.IsCredit IS DISTINCT FROM 1), 0) AS Debit,
                       COALESCE(SUM(l.ReportingCurrencyAmount) FILTER (l.IsCredit = 1), 0) AS Credit
                FROM lines l JOIN entries e ON e.RecId = l.GeneralJournalEntry JOIN companies c ON c.RecId = e.Ledger
                GROUP BY ALL)
SELECT *, Debit + Credit AS Movement,
       SUM(Debit + Credit) OVER (PARTITION BY Selskab, MainAccount ORDER BY Period) AS ClosingBalance
FROM months
"""

REFRESH_CHANGED_PERIODS_SQL = f"""
WITH rows AS (SELECT strftime(AccountingDate, '%Y%m') AS Period, ReportingCurrencyAmount AS amount, MAX(o) AS o, MAX(n) AS n
              FROM (SELECT *, 1 AS o, 0 AS n FROM ({_FACT_AT.format(at="2026-12-01")})
                    UNION ALL SELECT *, 0, 1 FROM ({_FACT_AT.format(at="2027-01-01")}))
              GROUP BY RECID, GeneralJournalEntry, AccountingDate, ReportingCurrencyAmount)
SELECT Period, SUM(o), SUM(n), COUNT(*) FILTER (o = 0), COUNT(*) FILTER (n = 0),
       COALESCE(SUM(amount) FILTER (o = 1), 0), COALESCE(SUM(amount) FILTER (n = 1), 0)
FROM rows GROUP BY Period HAVING COUNT(*) FILTER (o = 0) > 0 OR COUNT(*) FILTER (n = 0) > 0
"""
