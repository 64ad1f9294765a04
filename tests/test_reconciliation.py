"""VAT, the ledger star, expected rows and unchecked copies, from hand-made rows and against SQL."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemark import streaming
from tidemark.plans import forecasts, ledger, ledger_star, vat
from tests.oracle import assert_same_rows, data_dir, duck, duck_rows, spark_rows

UTC = dt.timezone.utc
NOW, CLOSED = None, dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("run,query", [(vat.run_vat_reconciliation, vat.VAT_RECONCILIATION_SQL),
                                       (ledger_star.run_ledger_star_build, ledger_star.LEDGER_STAR_SQL)])
def test_queries_match_sql(spark, run, query, scale):
    root = data_dir(scale)
    assert_same_rows(spark_rows(run(spark, root)), duck_rows(duck(root), query))


def test_vat_outcomes(spark):
    """Made-up tax lines, one for each way in which VAT reaches the fact or does not."""
    tax = spark.createDataFrame(
        [(n, "dk01", code, Decimal(f"{n}.5"), end) for n, code, end in [
            (1, "U25", NOW), (2, "U25", NOW), (3, "U25", NOW), (4, None, NOW), (5, "Ingen moms", NOW), (6, "U25", NOW),
            (7, "U25", CLOSED)]],
        "RECID long, DataAreaId string, TaxCode string, TaxAmountRep decimal(32,16), dbt_valid_to timestamp_ntz")
    links = spark.createDataFrame(
        [(10, 2, "dk01", 1, NOW), (10, 2, "dk01", 1, NOW),  # repeated rows count once
         (11, 2, "dk01", 2, NOW), (12, 2, "dk01", 2, NOW),
         (13, 2, "dk01", 3, NOW), (13, 3, "dk01", 3, NOW),  # the highest relationship is not the fact's
         (14, 2, "dk01", 5, NOW), (15, 2, "se01", 6, NOW), (16, 2, "dk01", 6, CLOSED)],
        "GeneralJournalAccountEntry long, TaxTransRelationship int, DataAreaId string, TaxTrans long, dbt_valid_to timestamp_ntz")
    found = {row.Outcome: (row.TaxLines, float(row.TaxAmount), float(row.FactAmount))
             for row in vat.vat_reconciliation(tax, links).collect()}
    assert found == {"matched": (1, 1.5, 1.5), "repeated": (1, 2.5, 5.0), "missing": (1, 3.5, 0.0),
                     "no_vat": (2, 10.0, 0.0), "unlinked": (1, 6.5, 0.0)}


def test_vat_adds_up_to_the_fact(spark):
    tax, links = (spark.read.parquet(f"{data_dir()}/{name}.parquet") for name in ("tax_lines", "tax_links"))
    fact = ledger.tax_per_line(links, tax).filter("TaxTransRelationship = 2").agg(F.sum("Momsbeloeb")).first()[0]
    assert vat.vat_reconciliation(tax, links).agg(F.sum("FactAmount")).first()[0] == fact


def test_expected_rows_follow_the_trend(spark):
    """Made-up copies: a table that grows by a tenth a day, one with two earlier copies, and a new one."""
    start = dt.datetime(2026, 12, 25, tzinfo=UTC)
    rows = [(f"a{d}", "grows", start + dt.timedelta(days=d), round(1000 * 1.1 ** d), "Success") for d in range(-20, 3)]
    rows += [("b1", "few", start - dt.timedelta(days=9), 50, "Success"), ("b2", "few", start - dt.timedelta(days=1), 50, "Success"),
             ("b3", "few", start, 7, "Success"), ("c1", "new", start, 5, "Success"), ("a2", *rows[-1][1:]),
             ("x", "grows", start, 0, "Failed")]
    found = forecasts.expected_row_counts(spark.createDataFrame(
        rows, "LogID string, TableName string, CreatedDate timestamp, RowsRead long, ExecutionStatus string"))
    found = {row.LogID: row.ExpectedRows for row in found.collect()}
    assert found.keys() == {"a0", "a1", "a2", "b3", "c1"} and found["c1"] is None
    assert found["a2"] == pytest.approx(1210, rel=0.01) and found["b3"] == pytest.approx(50)


def test_expected_rows_beat_the_last_copy(spark):
    """On real tables, the mean error must not exceed that of repeating each table's last count."""
    found = forecasts.run_expected_row_counts(spark, data_dir()).filter("ExpectedRows IS NOT NULL")
    error = found.agg(F.avg(F.abs(F.log1p("ExpectedRows") - F.log1p("RowsRead")))).first()[0]
    simple = duck(data_dir()).sql("""
        WITH copies AS (SELECT DISTINCT LogID, TableName, CreatedDate, RowsRead FROM copy_log
                        WHERE ExecutionStatus = 'Success' AND RowsRead >= 0),
        last AS (SELECT TableName, max_by(RowsRead, (CreatedDate, LogID)) AS n FROM copies
                 WHERE CreatedDate < '2026-12-25' GROUP BY ALL)
        SELECT avg(abs(ln(n + 1) - ln(RowsRead + 1))) FROM copies JOIN last USING (TableName)
        WHERE CreatedDate >= '2026-12-25'""").fetchall()[0][0]
    assert error <= simple


def test_unchecked_copies_do_not_depend_on_arrival(spark):
    """Made-up copies and checks land in two steps with a restart between them; the check of ``a`` comes late."""
    at = lambda hour: dt.datetime(2026, 12, 1, tzinfo=UTC) + dt.timedelta(hours=hour)
    copies = "LogID string, PipelineRunID string, TableName string, RowsCopied long, CreatedDate timestamp, ExecutionStatus string"
    checks = "PipelineRunID string, TableName string, ValidationDateTime timestamp"
    work = tempfile.mkdtemp(prefix="unchecked-")

    def land(copied, checked):
        spark.createDataFrame(copied, copies).coalesce(1).write.mode("append").parquet(f"{work}/in/copies")
        spark.createDataFrame(checked, checks).coalesce(1).write.mode("append").parquet(f"{work}/in/checks")
        found = streaming.stream_unchecked_copies(spark, f"{work}/in/copies", spark.createDataFrame([], copies).schema,
                                                  f"{work}/in/checks", spark.createDataFrame([], checks).schema, f"{work}/run")
        return sorted(row.LogID for row in found.collect())

    first = [("a", "r", "t", 1, at(0), "Success"), ("b", "r", "u", 1, at(0), "Success"), ("b", "r", "u", 1, at(0), "Success"),
             ("c", None, "t", 1, at(0), "Success"), ("d", "r", "t", 0, at(0), "Failed"), ("e", "s", "t", 1, at(10), "Success")]
    assert land(first, [("r", "u", at(25))]) == []
    assert land([("f", "s", "t", 1, at(24), "Success")], [("r", "t", at(24))]) == ["b", "c"]
    assert land([("g", "s", "t", 1, at(34), "Failed")], [("s", "t", at(9))]) == ["b", "c", "e"]
