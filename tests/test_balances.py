"""Monthly balances from hand-made ledger rows."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from tidemark.plans import balances
from tidemark.sources.logs import LAYER_LOG, read_log
from tidemark.sources.targets import VersionedTarget, refresh_table
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows

T0, T1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 6, 1)


def amount(text):
    return Decimal(text)


def test_balances_and_quarantine_add_up(spark):
    """Made-up lines: two accounts, a replaced version, a line without an entry and one whose company is closed."""
    lines = spark.createDataFrame([
        (1, 10, 500, 0, amount("100"), T0, None), (2, 10, 500, 1, amount("-30"), T0, None),
        (3, 11, 500, None, amount("5.25"), T0, None), (4, 11, 600, 1, amount("-1"), T0, None),
        (5, 10, 500, 0, amount("999"), T0, T1), (5, 10, 500, 0, amount("7"), T1, None),
        (6, 99, 500, 0, amount("40"), T0, None), (7, 12, 500, 0, amount("2"), T0, None), (1, 10, 500, 0, amount("100"), T0, None),
    ], "RECID long, GeneralJournalEntry long, MainAccount long, IsCredit int, ReportingCurrencyAmount decimal(32,16), "
       "dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz")
    entries = spark.createDataFrame([(10, 1, dt.date(2026, 1, 31), T0, None), (11, 1, dt.date(2026, 3, 1), T0, None),
                                     (12, 2, dt.date(2026, 3, 1), T0, None)],
                                    "RecId long, Ledger long, AccountingDate date, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz")
    ledgers = spark.createDataFrame([(1, "DK01", T0, None), (2, "DK02", T0, T1)],
                                    "RecId long, Name string, dbt_valid_from timestamp_ntz, dbt_valid_to timestamp_ntz")
    root = tempfile.mkdtemp(prefix="balances-")
    found = balances.build_balances(spark, lines, entries, ledgers, root, "run", "2027-01-01 00:00:00")
    assert sorted(map(tuple, found.collect())) == [
        ("DK01", 500, "202601", 3, 107, -30, 77, 77),
        ("DK01", 500, "202603", 1, Decimal("5.25"), 0, Decimal("5.25"), Decimal("82.25")),
        ("DK01", 600, "202603", 1, 0, -1, -1, -1)]
    aside = VersionedTarget(spark, f"{root}/quarantine").read().collect()
    assert sorted((row.RECID, row.Reason) for row in aside) == [(6, "no current journal entry"), (7, "no current company")]
    clean = VersionedTarget(spark, f"{root}/clean_lines").read().collect()
    assert sum(row.ReportingCurrencyAmount for row in clean) == sum(
        row.Movement for row in found.collect()) + sum(row.ReportingCurrencyAmount for row in aside)
    (log,) = read_log(spark, f"{root}/logs", LAYER_LOG).collect()
    assert (log.BronzeRowCount, log.SilverRowCount, log.GoldRowCount) == (9, 7, 3)


def test_refresh_switches_whole_tables(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="refresh-")
    fact, sums = VersionedTarget(spark, f"{root}/fact"), VersionedTarget(spark, f"{root}/sums")
    fact.write(spark.createDataFrame([("202601", amount("1")), ("202601", amount("2"))],
                                     "period string, ReportingCurrencyAmount decimal(32,16)"))
    before = fact.read().inputFiles()
    derived = {sums: balances.period_balances}
    refresh_table(fact, derived, "calculate")
    assert fact.read().inputFiles() == before and sums.read().first()["Balance"] == 3
    fresh = spark.createDataFrame([("202602", amount("9"))], fact.read().schema)

    def stop(*_):
        raise RuntimeError("stopped")

    from tidemark.sources import files
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(files, "write_text", stop)
        refresh_table(fact, derived, "full", fresh)
    assert fact.read().inputFiles() == before
    refresh_table(fact, derived, "full", fresh)
    assert [tuple(row) for row in sums.read().collect()] == [("202602", 1, 9)]
    for wrong in ("sometimes", "full"):
        with pytest.raises(ValueError):
            refresh_table(fact, derived, wrong)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("runner,sql", [
    (balances.run_ledger_balance_build, balances.LEDGER_BALANCE_BUILD_SQL),
    (balances.run_refresh_ledger_balances, balances.REFRESH_LEDGER_BALANCES_SQL)])
def test_balances_match_sql(spark, runner, sql, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(runner(spark, root)), duck_rows(duck(root), sql))
