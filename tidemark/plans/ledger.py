"""The general-ledger posting fact over versioned ERP tables.

Inputs are SCD2 snapshots: every version of a key, the current one with a
NULL ``dbt_valid_to``.  The fact keeps the current ledger lines, enriches
them with header, company, period type and financial dimensions, finds the
vendor voucher, attaches tax where the line's highest tax relationship is 2,
looks up the project and derives the surrogate keys of the star schema.

The lookups keep the row-count behaviour fact consumers rely on: a lookup
whose matching versions are all closed drops the line, a lookup with no
match keeps it with NULLs, and multiple matches multiply rows.

Scale: the ledger lines and headers are the large inputs and meet in one
sort-merge join on the header id; companies, periods and dimension
combinations are bounded dimensions broadcast behind a size check.  Tax is
aggregated to one row per ledger line before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import decode_flag, surrogate_key, unknown_member
from tidemark.operators.relational import (bridge_rollup, broadcast_if_small, current_rows, latest_per_key, lookup,
                                           lookup_current)
from tidemark.sources.tables import read_table

#: The company whose departments form the department hierarchy.
HOME_COMPANY = "1000"
#: Tax code meaning "no VAT"; such tax lines are not attached to the ledger.
NO_VAT_CODE = "Ingen moms"
#: Voucher prefix of vendor (creditor) vouchers.
VENDOR_PREFIX = "K-"


def current_journal_lines(lines: DataFrame) -> DataFrame:
    """Current ledger lines renamed for the fact, with decoded flags and the unknown tag."""
    return current_rows(lines).select(
        "RECID",
        F.col("TransactionCurrencyCode").alias("ValutaKode"),
        F.col("LedgerAccount").alias("FinansKonto"),
        F.col("ReportingCurrencyAmount").alias("Posteringsbeloeb"),
        F.col("TransactionCurrencyAmount").alias("Valutaposteringsbeloeb"),
        F.col("Text").alias("Posteringstekst"),
        decode_flag("IsCredit", "Kredit", "Debet").alias("ErKreditTekst"),
        decode_flag("IsCorrection", "Ja", "Nej").alias("ErKorrektionTekst"),
        F.col("PostingType").alias("Bogfoeringstype"),
        unknown_member("FinTag", "bigint", sentinel=0).alias("FinTag"),
        "GeneralJournalEntry", "LedgerDimension")


def enriched_lines(lines: DataFrame, entries: DataFrame, ledgers: DataFrame, periods: DataFrame,
                   combos: DataFrame) -> DataFrame:
    """Current lines with header, company, period type and dimensions (all lookup columns kept)."""
    gjae = current_rows(lines).select(
        "RECID", "MainAccount", F.col("TransactionCurrencyCode").alias("ValutaKode"),
        F.col("LedgerAccount").alias("FinansKonto"), F.col("ReportingCurrencyAmount").alias("Posteringsbeloeb"),
        F.col("TransactionCurrencyAmount").alias("Valutaposteringsbeloeb"), F.col("Text").alias("Posteringstekst"),
        F.col("IsCredit").alias("ErKredit"), decode_flag("IsCredit", "Kredit", "Debet").alias("ErKreditTekst"),
        F.col("IsCorrection").alias("ErKorrektion"),
        decode_flag("IsCorrection", "Ja", "Nej").alias("ErKorrektionTekst"),
        "GeneralJournalEntry", "LedgerDimension", F.col("PostingType").alias("Bogfoeringstype"),
        "SCADeepLink", "SCASourceEntryId", unknown_member("FinTag", "bigint", sentinel=0).alias("FinTag"))
    gje = entries.select(F.col("RecId").alias("__gje_id"), F.col("Ledger").alias("__ledger"),
                         F.col("FiscalCalendarPeriod").alias("__period"),
                         F.to_date("createdDateTime").alias("Posteringsdato"),
                         F.col("createdBy").alias("PosteretAf"),
                         F.col("AccountingDate").cast("date").alias("Bogfoeringsdato"),
                         F.col("JournalCategory").alias("Posteringstype"),
                         F.col("JournalNumber").alias("Kladdenummer"),
                         F.col("SubledgerVoucher").alias("Bilagsnummer"),
                         F.col("DocumentDate").alias("Dokumentdato"), F.col("dbt_valid_to").alias("__gje_to"))
    led = broadcast_if_small(ledgers.select(F.col("RecId").alias("__led_id"), F.col("Name").alias("Selskab"),
                                            F.col("dbt_valid_to").alias("__led_to")))
    fcp = broadcast_if_small(periods.select(F.col("RecId").alias("__fcp_id"),
                                            F.col("Type").alias("PosteringsPeriodetype"),
                                            F.col("dbt_valid_to").alias("__fcp_to")))
    davc = broadcast_if_small(combos.select(F.col("RECID").alias("__davc_id"), F.col("AFDELINGVALUE").alias("__afd"),
                                            F.col("COSTCENTERVALUE").alias("__cc"), "PROJEKTVALUE",
                                            F.col("dbt_valid_to").alias("__davc_to")))
    out = lookup_current(gjae, gje, [("GeneralJournalEntry", "__gje_id")], "__gje_to")
    out = lookup_current(out, led, [("__ledger", "__led_id")], "__led_to")
    out = lookup_current(out, fcp, [("__period", "__fcp_id")], "__fcp_to")
    out = lookup_current(out, davc, [("LedgerDimension", "__davc_id")], "__davc_to")
    return (out.withColumn("AFDELINGVALUE", F.coalesce(F.col("__afd"), F.lit("-1")))
            .withColumn("COSTCENTERVALUE", F.coalesce(F.col("__cc"), F.lit("-1")))
            .drop("__gje_id", "__gje_to", "__led_id", "__led_to", "__fcp_id", "__fcp_to", "__davc_id",
                  "__davc_to", "__afd", "__cc"))


def ledger_lines(lines: DataFrame, entries: DataFrame, ledgers: DataFrame, periods: DataFrame,
                 combos: DataFrame) -> DataFrame:
    """Enriched current ledger lines, in the columns reports use."""
    return enriched_lines(lines, entries, ledgers, periods, combos).select(
        "RECID", "GeneralJournalEntry", "Posteringsbeloeb", "Posteringsdato", "Bogfoeringsdato", "Bilagsnummer",
        "Selskab", "PosteringsPeriodetype", "AFDELINGVALUE", "COSTCENTERVALUE", "PROJEKTVALUE")


def tax_per_line(links: DataFrame, tax: DataFrame, no_vat_code: str = NO_VAT_CODE) -> DataFrame:
    """Current tax lines bridged to each ledger line, collapsed to one row per line.

    A tax line bridged under two relationships counts twice; each maximum is
    taken on its own.  The bridge is made distinct and the rows are
    aggregated partially before the shuffle on the ledger line.
    """
    bridge = current_rows(links).select("GeneralJournalAccountEntry", "TaxTransRelationship",
                                        F.col("DataAreaId").alias("__area"), "TaxTrans")
    detail = (current_rows(tax).filter(F.col("TaxCode") != F.lit(no_vat_code))
              .select(F.col("RECID").alias("__tax_id"), "DataAreaId", "JournalNum", "Voucher", "TransDate",
                      "TaxBaseAmountRep", "TaxValue", "TaxAmountRep", "TaxInCostPriceRep", "TaxCode",
                      "TaxDirection", "TaxGroup", "TaxItemGroup", "CurrencyCode"))
    rolled = bridge_rollup(
        bridge, detail, [("TaxTrans", "__tax_id"), ("__area", "DataAreaId")], "GeneralJournalAccountEntry",
        sums={"TaxBaseAmountRep": "TaxBaseAmountRep", "Moms": "TaxValue", "Momsbeloeb": "TaxAmountRep",
              "IFM": "TaxInCostPriceRep"},
        maxes={"TaxTransRelationship": "TaxTransRelationship", "DataAreaId": "__area", "JournalNum": "JournalNum",
               "Voucher": "Voucher", "TransDate": "TransDate", "Momskode": "TaxCode",
               "Momsretning": "TaxDirection", "Momsgruppe": "TaxGroup", "Varemomsgruppe": "TaxItemGroup",
               "MomsValutakode": "CurrencyCode"},
        sum_type="decimal(32,16)")
    return rolled.select("GeneralJournalAccountEntry", "TaxTransRelationship", "DataAreaId", "JournalNum", "Voucher",
                         "TaxBaseAmountRep", "TransDate", "Moms", "Momskode", "Momsretning", "Momsgruppe",
                         "Momsbeloeb", "IFM", "Varemomsgruppe", "MomsValutakode")


def vendor_voucher(lines: DataFrame, vendor_trans: DataFrame, voucher_links: DataFrame,
                   prefix: str = VENDOR_PREFIX) -> DataFrame:
    """Add each enriched line's vendor voucher and company.

    ``lines`` carries ``Bilagsnummer`` (voucher) and ``Selskab`` (company).
    The voucher is the direct match among current vendor transactions on
    voucher and company (the newest row per voucher), else the original
    (version 1) vendor voucher of the line's voucher group in the same
    company, else ``-1``.  The company falls back the same way, to NULL.
    A voucher group with several originals multiplies the line.
    """
    newest = latest_per_key(current_rows(vendor_trans), ["voucher", "DataAreaId"],
                            [F.col("SinkModifiedOn").desc(), F.col("voucher")])
    vt = newest.select(F.col("voucher").alias("__vt_voucher"), F.col("DataAreaId").alias("__vt_area"))
    direct = lines.join(vt, (F.col("Bilagsnummer") == F.col("__vt_voucher")) & (F.col("Selskab") == F.col("__vt_area")),
                        "left")
    link = voucher_links.select(F.col("Voucher").alias("__l_voucher"), F.col("dataareaid").alias("__l_area"),
                                F.col("vouchergroupid").alias("__l_group"), F.col("dbt_valid_to").alias("__l_to"))
    link = link.filter(F.col("__l_voucher").startswith(prefix))
    original = voucher_links.filter((F.col("recversion") == 1) & F.col("Voucher").startswith(prefix)).select(
        F.col("Voucher").alias("__o_voucher"), F.col("dataareaid").alias("__o_area"),
        F.col("vouchergroupid").alias("__o_group"), F.col("dbt_valid_to").alias("__o_to"))
    # Links and originals are both voucher-sized, so they are joined to each other first and the
    # lines meet them in one join on the same keys as the direct match (no second shuffle of the
    # lines).  The version tests then act as two chained current-version lookups: a line whose
    # matching links are all closed, or whose current link's originals are all closed, drops out.
    chain = (link.withColumn("__l_hit", F.lit(True))
             .join(original.withColumn("__o_hit", F.lit(True)),
                   (F.col("__l_group") == F.col("__o_group")) & (F.col("__l_area") == F.col("__o_area")), "left"))
    out = lookup(direct, chain, [("Bilagsnummer", "__l_voucher"), ("Selskab", "__l_area")])
    current = F.col("__l_hit").isNull() | (F.col("__l_to").isNull()
                                           & (F.col("__o_hit").isNull() | F.col("__o_to").isNull()))
    return (out.filter(current)
            .withColumn("KreditorBilagsnummer", F.coalesce(F.col("__vt_voucher"), F.col("__o_voucher"), F.lit("-1")))
            .withColumn("KreditorSelskab", F.coalesce(F.col("__vt_area"), F.col("__o_area")))
            .drop("__vt_voucher", "__vt_area", "__l_voucher", "__l_area", "__l_group", "__l_to", "__l_hit",
                  "__o_voucher", "__o_area", "__o_group", "__o_to", "__o_hit"))


def fact_ledger_postings(lines: DataFrame, entries: DataFrame, ledgers: DataFrame, periods: DataFrame,
                         combos: DataFrame, links: DataFrame, tax: DataFrame, vendor_trans: DataFrame,
                         voucher_links: DataFrame, projects: DataFrame, home_company: str = HOME_COMPANY) -> DataFrame:
    """The general-ledger posting fact: enriched lines, vendor voucher, tax, project and surrogate keys.

    Tax is attached only where the line's highest tax relationship is 2.
    ``projects`` holds ``DimprojektId``, ``ProjektId`` and ``ProjektkontraktId``.
    """
    gjae = vendor_voucher(enriched_lines(lines, entries, ledgers, periods, combos), vendor_trans, voucher_links)
    moms = tax_per_line(links, tax).select(F.col("GeneralJournalAccountEntry").alias("__moms_line"),
                                           F.col("TaxTransRelationship").alias("__rel"), "Momskode", "Momsretning",
                                           "Momsgruppe", "Varemomsgruppe", "Momsbeloeb", "IFM", "Moms",
                                           "MomsValutakode")
    fact = gjae.join(moms, (F.col("RECID") == F.col("__moms_line")) & (F.col("__rel") == 2), "left")
    pj = projects.select(F.col("ProjektId").alias("__pj_id"))
    fact = fact.join(pj, F.col("__pj_id") == F.col("PROJEKTVALUE"), "left")
    fin_tag_key = F.when(F.col("FinTag") == -1, surrogate_key("FinTag", F.lit(None)))\
        .otherwise(surrogate_key("FinTag", "Selskab"))
    hierarchy = F.when(F.col("Selskab") != F.lit(home_company), surrogate_key(F.lit("-1")))\
        .otherwise(surrogate_key("AFDELINGVALUE"))
    return fact.select(
        fin_tag_key.alias("DimFinanskoderId"),
        surrogate_key("MainAccount").alias("DimFinanskontoId"),
        surrogate_key("ValutaKode").alias("DimValutaId"),
        surrogate_key("Bogfoeringstype").alias("DimBogfoeringstypeId"),
        surrogate_key("Posteringstype").alias("DimFinansPosteringstypeId"),
        surrogate_key("PosteringsPeriodetype").alias("DimFinansPosteringsPeriodetypeId"),
        surrogate_key("AFDELINGVALUE").alias("DimAfdelingId"),
        surrogate_key("COSTCENTERVALUE").alias("DimBaererId"),
        surrogate_key("__pj_id").alias("DimProjektId"),
        surrogate_key("Selskab").alias("DimJuridiskEnhedId"),
        surrogate_key("Momskode").alias("DimMomskodeId"),
        surrogate_key("Momsretning").alias("DimMomsretningId"),
        surrogate_key("Momsgruppe").alias("DimMomsgruppeId"),
        surrogate_key("Varemomsgruppe").alias("DimVaremomsgruppeId"),
        hierarchy.alias("DimAfdelingshierarkiId"),
        surrogate_key("MainAccount").alias("DimFinansSumkontoId"),
        surrogate_key("KreditorBilagsnummer", "KreditorSelskab").alias("DimKreditorId"),
        F.col("Bogfoeringsdato").alias("DimBogfoeringsDatoId"),
        "RECID", "FinansKonto", "Posteringsbeloeb", "Valutaposteringsbeloeb", "Posteringstekst", "ErKredit",
        "ErKreditTekst", "ErKorrektion", "ErKorrektionTekst", "PosteretAf", "Kladdenummer", "Bilagsnummer",
        "Selskab", F.col("SCADeepLink").alias("LinkTilBilag"), F.col("SCASourceEntryId").alias("KildeindtastningsId"),
        "Momsbeloeb", "IFM", "Moms", "MomsValutakode", "Posteringsdato", "Dokumentdato")


# ---------------------------------------------------------------- runners over a warehouse folder

def run_current_journal_lines(spark: SparkSession, root: str) -> DataFrame:
    return current_journal_lines(read_table(spark, root, "journal_lines"))


def run_ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    t = {n: read_table(spark, root, n) for n in ("journal_lines", "journal_entries", "ledgers", "fiscal_periods",
                                                 "dimension_combos")}
    return ledger_lines(t["journal_lines"], t["journal_entries"], t["ledgers"], t["fiscal_periods"],
                        t["dimension_combos"])


def run_tax_per_line(spark: SparkSession, root: str) -> DataFrame:
    return tax_per_line(read_table(spark, root, "tax_links"), read_table(spark, root, "tax_lines"))


# ---------------------------------------------------------------- the same results in SQL

CURRENT_JOURNAL_LINES_SQL = """
SELECT RECID, TransactionCurrencyCode AS ValutaKode, LedgerAccount AS FinansKonto,
       ReportingCurrencyAmount AS Posteringsbeloeb, TransactionCurrencyAmount AS Valutaposteringsbeloeb,
       Text AS Posteringstekst, CASE WHEN IsCredit = 1 THEN 'Kredit' ELSE 'Debet' END AS ErKreditTekst,
       CASE WHEN IsCorrection = 1 THEN 'Ja' ELSE 'Nej' END AS ErKorrektionTekst, PostingType AS Bogfoeringstype,
       CASE WHEN FinTag = 0 OR FinTag IS NULL THEN -1 ELSE FinTag END AS FinTag, GeneralJournalEntry, LedgerDimension
FROM journal_lines WHERE dbt_valid_to IS NULL
"""

LEDGER_LINES_SQL = """
SELECT l.RECID, l.GeneralJournalEntry, l.ReportingCurrencyAmount AS Posteringsbeloeb,
       CAST(e.createdDateTime AS DATE) AS Posteringsdato, e.AccountingDate AS Bogfoeringsdato,
       e.SubledgerVoucher AS Bilagsnummer, g.Name AS Selskab, p.Type AS PosteringsPeriodetype,
       COALESCE(d.AFDELINGVALUE, '-1') AS AFDELINGVALUE, COALESCE(d.COSTCENTERVALUE, '-1') AS COSTCENTERVALUE,
       d.PROJEKTVALUE
FROM journal_lines l
LEFT JOIN journal_entries e ON e.RecId = l.GeneralJournalEntry
LEFT JOIN ledgers g ON g.RecId = e.Ledger
LEFT JOIN fiscal_periods p ON p.RecId = e.FiscalCalendarPeriod
LEFT JOIN dimension_combos d ON d.RECID = l.LedgerDimension
WHERE l.dbt_valid_to IS NULL
  AND (e.RecId IS NULL OR e.dbt_valid_to IS NULL)
  AND (g.RecId IS NULL OR g.dbt_valid_to IS NULL)
  AND (p.RecId IS NULL OR p.dbt_valid_to IS NULL)
  AND (d.RECID IS NULL OR d.dbt_valid_to IS NULL)
"""

TAX_PER_LINE_SQL = """
WITH bridge AS (SELECT DISTINCT GeneralJournalAccountEntry, TaxTransRelationship, DataAreaId, TaxTrans
                FROM tax_links WHERE dbt_valid_to IS NULL)
SELECT b.GeneralJournalAccountEntry, MAX(b.TaxTransRelationship) AS TaxTransRelationship,
       MAX(b.DataAreaId) AS DataAreaId, MAX(t.JournalNum) AS JournalNum, MAX(t.Voucher) AS Voucher,
       CAST(SUM(t.TaxBaseAmountRep) AS DECIMAL(32,16)) AS TaxBaseAmountRep, MAX(t.TransDate) AS TransDate,
       CAST(SUM(t.TaxValue) AS DECIMAL(32,16)) AS Moms, MAX(t.TaxCode) AS Momskode,
       MAX(t.TaxDirection) AS Momsretning, MAX(t.TaxGroup) AS Momsgruppe,
       CAST(SUM(t.TaxAmountRep) AS DECIMAL(32,16)) AS Momsbeloeb,
       CAST(SUM(t.TaxInCostPriceRep) AS DECIMAL(32,16)) AS IFM, MAX(t.TaxItemGroup) AS Varemomsgruppe,
       MAX(t.CurrencyCode) AS MomsValutakode
FROM bridge b JOIN tax_lines t ON t.RECID = b.TaxTrans AND t.DataAreaId = b.DataAreaId
WHERE t.dbt_valid_to IS NULL AND t.TaxCode <> 'Ingen moms'
GROUP BY b.GeneralJournalAccountEntry
"""


def ledger_fact_at(lines: DataFrame, entries: DataFrame, at: str) -> DataFrame:
    """Ledger amounts as they stood at wall-clock time ``at``, with their monthly period.

    Each line version valid at ``at`` (``valid_from <= at`` and ``valid_to``
    NULL or later) is joined to the header version valid at the same time;
    lines without such a header are dropped and exact duplicates count once.
    ``period`` is the ``yyyyMM`` of the header's accounting date.
    """
    from tidemark.functions.columns import ntz_lit

    t = ntz_lit(at)

    def valid(df: DataFrame) -> DataFrame:
        return df.filter((F.col("dbt_valid_from") <= t) & (F.col("dbt_valid_to").isNull() | (F.col("dbt_valid_to") > t)))

    gjae = valid(lines).select("RECID", "GeneralJournalEntry", "ReportingCurrencyAmount")
    gje = valid(entries).select(F.col("RecId").alias("__gje"), "AccountingDate")
    fact = gjae.join(gje, F.col("GeneralJournalEntry") == F.col("__gje"))
    return (fact.select("RECID", "GeneralJournalEntry", "AccountingDate", "ReportingCurrencyAmount",
                        F.date_format("AccountingDate", "yyyyMM").alias("period"))
            .distinct())
