"""The whole posting fact from a few hand-made ledger rows."""

import datetime as dt
from decimal import Decimal
from hashlib import md5

from tidemark.plans import ledger
from tests.oracle import data_dir


def key(*parts):
    return md5("~".join(map(str, parts)).encode()).hexdigest()


def test_posting_fact(spark):
    """Made-up lines: 1 has VAT, a project and its own vendor voucher; 2 takes its voucher from the group and has
    neither tag, dimensions nor VAT of the fact's relationship; 3 is an older version."""
    def table(name, *rows):
        schema = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").schema
        return spark.createDataFrame([tuple(row.get(column) for column in schema.names) for row in rows], schema)

    day, closed = dt.date(2026, 5, 31), dt.datetime(2026, 6, 1)
    line = {"GeneralJournalEntry": 10, "MainAccount": 5000, "LedgerDimension": 70, "TransactionCurrencyCode": "DKK", "IsCredit": 0,
            "IsCorrection": 0, "PostingType": 14, "FinTag": 8, "ReportingCurrencyAmount": Decimal("100.5")}
    lines = table("journal_lines", line | {"RECID": 1}, line | {
        "RECID": 2, "GeneralJournalEntry": 11, "LedgerDimension": 0, "IsCredit": 1, "FinTag": 0,
        "ReportingCurrencyAmount": Decimal("-7")}, line | {"RECID": 3, "dbt_valid_to": closed})
    entry = {"Ledger": 1, "FiscalCalendarPeriod": 5, "AccountingDate": day, "JournalCategory": 3}
    entries = table("journal_entries", entry | {"RecId": 10, "SubledgerVoucher": "K-1"}, entry | {"RecId": 11, "SubledgerVoucher": "K-2"})
    combos = table("dimension_combos", {"RECID": 70, "AFDELINGVALUE": "A1", "COSTCENTERVALUE": "C1", "PROJEKTVALUE": "P1"})
    link = {"DataAreaId": "dk01", "TaxTransRelationship": 2}
    links = table("tax_links", link | {"GeneralJournalAccountEntry": 1, "TaxTrans": 90}, link | {"GeneralJournalAccountEntry": 1, "TaxTrans": 91},
                  link | {"GeneralJournalAccountEntry": 2, "TaxTrans": 90, "TaxTransRelationship": 3})
    tax = table("tax_lines", *[{"RECID": n, "DataAreaId": "dk01", "TaxCode": "U25", "TaxAmountRep": Decimal(n)} for n in (90, 91)])
    vendors = spark.createDataFrame([("K-1", "DK01", closed, None)], "voucher string, DataAreaId string, SinkModifiedOn timestamp_ntz, dbt_valid_to timestamp_ntz")
    groups = spark.createDataFrame([("K-2", "DK01", "g", 2, None), ("K-7", "DK01", "g", 1, None)],
                                   "Voucher string, dataareaid string, vouchergroupid string, recversion int, dbt_valid_to timestamp_ntz")
    projects = spark.createDataFrame([("x", "P1", "y")], "DimprojektId string, ProjektId string, ProjektkontraktId string")
    found = ledger.fact_ledger_postings(lines, entries, table("ledgers", {"RecId": 1, "Name": "DK01"}),
                                        table("fiscal_periods", {"RecId": 5, "Type": 1}), combos, links, tax, vendors, groups, projects)
    first, second = sorted(found.collect(), key=lambda row: row.RECID)
    assert (first.RECID, first.Posteringsbeloeb, first.Momsbeloeb, first.ErKreditTekst, first.DimBogfoeringsDatoId) == (
        1, Decimal("100.5"), 181, "Debet", day)
    assert (second.RECID, second.Posteringsbeloeb, second.Momsbeloeb, second.ErKreditTekst) == (2, -7, None, "Kredit")
    names = ["DimFinanskoderId", "DimFinanskontoId", "DimAfdelingId", "DimBaererId", "DimProjektId", "DimJuridiskEnhedId",
             "DimMomskodeId", "DimKreditorId", "DimAfdelingshierarkiId", "DimFinansPosteringsPeriodetypeId"]
    assert [first[name] for name in names] == [key(8, "DK01"), key(5000), key("A1"), key("C1"), key("P1"), key("DK01"),
                                               key("U25"), key("K-1", "DK01"), key(-1), key(1)]
    assert [second[name] for name in names] == [key(-1, -1), key(5000), key(-1), key(-1), key(-1), key("DK01"),
                                                key(-1), key("K-7", "DK01"), key(-1), key(1)]
