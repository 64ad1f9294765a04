"""tidemark: warehouse loading and load analytics on Apache Spark.

High-water-mark incremental loads with keyed upserts, dated Parquet
snapshots, source-to-target reconciliation, load-health and data-quality
reports, and star-schema facts over versioned (SCD2) ERP tables, all
written as DataFrame plans that Catalyst optimises.
"""

__version__ = "0.1.0"
