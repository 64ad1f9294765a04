"""Why VAT in the ledger fact differs from the tax lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.relational import current_rows
from tidemark.plans.ledger import NO_VAT_CODE
from tidemark.sources.tables import read_table

#: The fact takes the VAT of ledger lines whose highest tax relationship is this one.
FACT_RELATIONSHIP = 2


def vat_reconciliation(tax: DataFrame, links: DataFrame, no_vat_code: str = NO_VAT_CODE) -> DataFrame:
    """Current tax lines per company and outcome, with their own amount and what of it reaches the fact.

    A tax line has no VAT (``no_vat``), no current link (``unlinked``), or else is summed in the fact's VAT never
    (``missing``), once (``matched``) or more often (``repeated``).  Repeated links count once.  The highest
    relationship of a ledger line is taken from links that lead to a tax line with VAT, as in the fact.
    """
    lines = current_rows(tax).select("RECID", "DataAreaId", "TaxAmountRep", (F.coalesce(
        F.col("TaxCode") != no_vat_code, F.lit(False))).alias("HasVat"))
    bridge = current_rows(links).select(F.col("TaxTrans").alias("RECID"), "DataAreaId", "TaxTransRelationship",
                                        "GeneralJournalAccountEntry").distinct()
    reached = bridge.join(lines.filter("HasVat"), ["RECID", "DataAreaId"], "left_semi")
    in_fact = (reached.groupBy(F.col("GeneralJournalAccountEntry").alias("Line"))
               .agg(F.max("TaxTransRelationship").alias("Highest"))
               .filter(F.col("Highest") == FACT_RELATIONSHIP).select("Line", F.lit(True).alias("InFact")))
    uses = (bridge.join(in_fact, F.col("GeneralJournalAccountEntry").eqNullSafe(F.col("Line")), "left")
            .groupBy("RECID", "DataAreaId").agg(F.count_if("InFact").alias("Uses")))
    times = F.col("Uses")
    outcome = (F.when(~F.col("HasVat"), "no_vat").when(times.isNull(), "unlinked").when(times == 0, "missing")
               .when(times == 1, "matched").otherwise("repeated"))
    # The narrower types keep all 16 decimals of the product; a larger amount or count ends in an error.
    used = F.col("TaxAmountRep").cast("decimal(28,16)") * F.when(F.col("HasVat"), F.coalesce(times, F.lit(0))).otherwise(
        0).cast("decimal(9,0)")
    return (lines.join(uses, ["RECID", "DataAreaId"], "left").groupBy("DataAreaId", outcome.alias("Outcome"))
            .agg(F.count("*").alias("TaxLines"), F.sum("TaxAmountRep").cast("decimal(38,16)").alias("TaxAmount"),
                 F.sum(used).cast("decimal(38,16)").alias("FactAmount")))


def run_vat_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile a folder's tax lines with the VAT of its ledger fact."""
    return vat_reconciliation(read_table(spark, root, "tax_lines"), read_table(spark, root, "tax_links"))


VAT_RECONCILIATION_SQL = """
WITH bridge AS (
    SELECT DISTINCT GeneralJournalAccountEntry AS line, TaxTransRelationship AS relationship, DataAreaId, TaxTrans
    FROM tax_links WHERE dbt_valid_to IS NULL),
numbered AS (SELECT *, row_number() OVER () AS n FROM tax_lines WHERE dbt_valid_to IS NULL),
pairs AS (
    SELECT n, line, relationship FROM bridge JOIN numbered t ON t.RECID = TaxTrans AND t.DataAreaId = bridge.DataAreaId
    WHERE TaxCode <> 'Ingen moms'),
highest AS (SELECT *, max(relationship) OVER (PARTITION BY line) AS top FROM pairs),
judged AS (
    SELECT t.DataAreaId, t.TaxAmountRep, (SELECT count(*) FROM highest h WHERE h.n = t.n AND top = 2) AS uses,
           coalesce(TaxCode <> 'Ingen moms', false) AS has_vat,
           EXISTS (SELECT 1 FROM bridge b WHERE b.TaxTrans = t.RECID AND b.DataAreaId = t.DataAreaId) AS linked
    FROM numbered t)
SELECT DataAreaId,
       CASE WHEN NOT has_vat THEN 'no_vat' WHEN NOT linked THEN 'unlinked' WHEN uses = 0 THEN 'missing'
            WHEN uses = 1 THEN 'matched' ELSE 'repeated' END AS Outcome,
       count(*) AS TaxLines, sum(TaxAmountRep) AS TaxAmount,
       sum(TaxAmountRep::DECIMAL(28,16) * uses::DECIMAL(9,0)) AS FactAmount
FROM judged GROUP BY ALL
"""
