"""The ledger as a star: dimension tables with an unknown member, and a fact that holds only their keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import surrogate_key
from tidemark.operators.relational import broadcast_if_small, current_rows
from tidemark.plans.ledger import LEDGER_LINES_SQL, enriched_lines
from tidemark.session import new_work_dir
from tidemark.sources.tables import read_table

UNKNOWN = "-1"

#: Each dimension's column in the fact, and the table and column that its members come from.
DIMENSIONS = {
    "DimJuridiskEnhed": ("Selskab", "ledgers", "Name"),
    "DimFinanskonto": ("MainAccount", "dimension_combos", "MainAccount"),
    "DimAfdeling": ("AFDELINGVALUE", "dimension_combos", "AFDELINGVALUE"),
    "DimBaerer": ("COSTCENTERVALUE", "dimension_combos", "COSTCENTERVALUE"),
    "DimProjekt": ("PROJEKTVALUE", "dimension_combos", "PROJEKTVALUE"),
}


def members(table: DataFrame, column: str) -> DataFrame:
    """A dimension: the distinct present values of a column as text and the unknown member, each with its key."""
    values = current_rows(table).select(F.col(column).cast("string").alias("Member")).filter("Member IS NOT NULL")
    unknown = table.sparkSession.range(1).select(F.lit(UNKNOWN).alias("Member"))
    return values.union(unknown).distinct().select(surrogate_key("Member").alias("Key"), "Member")


def build_star(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> None:
    """Write one table per dimension and ``FactFinanspostering`` into ``folder``.

    A posting's key is that of the member equal to its value; NULL and values that are no member get the unknown
    member's key.  Dimensions are stored first, so that small ones are broadcast on their real size.
    """
    fact = enriched_lines(*(tables[name] for name in ("journal_lines", "journal_entries", "ledgers", "fiscal_periods",
                                                      "dimension_combos")))
    fact = fact.select("RECID", "Posteringsbeloeb", *[F.col(column).cast("string").alias(f"{name}Value")
                                                      for name, (column, _, _) in DIMENSIONS.items()])
    for name, (_, table, column) in DIMENSIONS.items():
        members(tables[table], column).write.parquet(f"{folder}/{name}")
        known = broadcast_if_small(spark.read.parquet(f"{folder}/{name}"))
        known = known.select(F.col("Member").alias(f"{name}Value"), F.col("Key").alias(f"{name}Key"))
        fact = fact.join(known, f"{name}Value", "left").withColumn(
            f"{name}Key", F.coalesce(f"{name}Key", surrogate_key(F.lit(UNKNOWN)))).drop(f"{name}Value")
    fact.write.parquet(f"{folder}/FactFinanspostering")


def postings_per_member(spark: SparkSession, folder: str) -> DataFrame:
    """Postings and amount of every member of every dimension of a stored star; unused members have 0.

    The fact is read once: each task sums its postings per dimension and key before anything is shuffled.
    """
    keys = F.explode(F.array(*[F.struct(F.lit(name).alias("Dimension"), F.col(f"{name}Key").alias("Key"))
                               for name in DIMENSIONS]))
    sums = (spark.read.parquet(f"{folder}/FactFinanspostering").select("Posteringsbeloeb", keys.alias("of"))
            .groupBy("of.Dimension", "of.Key").agg(F.count("*").alias("Postings"), F.sum("Posteringsbeloeb").alias("Amount")))
    known = None
    for name in DIMENSIONS:
        one = spark.read.parquet(f"{folder}/{name}").select(F.lit(name).alias("Dimension"), "Key", "Member")
        known = one if known is None else known.unionByName(one)
    return known.join(sums, ["Dimension", "Key"], "left").select(
        "Dimension", "Member", F.coalesce("Postings", F.lit(0)).alias("Postings"),
        F.coalesce("Amount", F.lit(0)).cast("decimal(38,16)").alias("Amount"))


def run_ledger_star_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the star from a folder's ledger tables and report every member."""
    folder = new_work_dir(spark, "ledger-star")
    names = ("journal_lines", "journal_entries", "ledgers", "fiscal_periods", "dimension_combos")
    build_star(spark, {name: read_table(spark, root, name) for name in names}, folder)
    return postings_per_member(spark, folder)


LEDGER_STAR_SQL = f"""
WITH lines AS ({LEDGER_LINES_SQL}),
accounts AS (SELECT RECID, max(MainAccount) AS MainAccount FROM journal_lines WHERE dbt_valid_to IS NULL GROUP BY RECID),
fact AS (SELECT lines.*, MainAccount FROM lines JOIN accounts USING (RECID)),
pointed AS (
    SELECT Posteringsbeloeb AS amount, unnest([
        {{'d': 'DimJuridiskEnhed', 'm': Selskab}}, {{'d': 'DimFinanskonto', 'm': MainAccount::VARCHAR}},
        {{'d': 'DimAfdeling', 'm': AFDELINGVALUE}}, {{'d': 'DimBaerer', 'm': COSTCENTERVALUE}},
        {{'d': 'DimProjekt', 'm': PROJEKTVALUE}}], recursive := true) FROM fact),
combos AS (SELECT * FROM dimension_combos WHERE dbt_valid_to IS NULL),
members AS (
    SELECT 'DimJuridiskEnhed' AS d, Name AS m FROM ledgers WHERE dbt_valid_to IS NULL
    UNION SELECT 'DimFinanskonto', MainAccount::VARCHAR FROM combos UNION SELECT 'DimAfdeling', AFDELINGVALUE FROM combos
    UNION SELECT 'DimBaerer', COSTCENTERVALUE FROM combos UNION SELECT 'DimProjekt', PROJEKTVALUE FROM combos
    UNION SELECT unnest(['DimJuridiskEnhed', 'DimFinanskonto', 'DimAfdeling', 'DimBaerer', 'DimProjekt']), '-1'),
resolved AS (SELECT p.d, coalesce(k.m, '-1') AS m, amount FROM pointed p LEFT JOIN members k ON k.d = p.d AND k.m = p.m)
SELECT k.d AS Dimension, k.m AS Member, count(r.d) AS Postings, coalesce(sum(amount), 0) AS Amount
FROM members k LEFT JOIN resolved r ON r.d = k.d AND r.m = k.m WHERE k.m IS NOT NULL GROUP BY ALL
"""
