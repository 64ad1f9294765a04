"""Reading the tables of a warehouse folder.

A folder holds one Parquet dataset per table, ``<root>/<name>.parquet``.
Reads are lazy, so filters and projections of the callers reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The seven versioned ERP ledger tables loaded by the incremental jobs.
ERP_TABLES = ("journal_lines", "journal_entries", "tax_lines", "tax_links",
              "dimension_combos", "ledgers", "fiscal_periods")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a warehouse folder."""
    return spark.read.parquet(table_path(root, name))


def read_source(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                properties: dict[str, str] | None = None, partition_column: str | None = None,
                lower_bound=None, upper_bound=None, num_partitions: int | None = None) -> DataFrame:
    """Read a database table, or a query pushed down to the database, over JDBC.

    Large tables should name a numeric ``partition_column`` with bounds so the
    read is split into ``num_partitions`` parallel range scans.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()
