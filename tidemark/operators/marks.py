"""Stored marks of any type: times, dates and sequence numbers in one load state.

A mark is kept as text beside its column's type and read back by a cast, so a
64-bit number or a microsecond survives exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.targets import VersionedTarget

MARK_SCHEMA = "SourceTable string, WatermarkColumn string, WatermarkType string, WatermarkValue string"

#: Lowest mark of each kind of column, for tables never loaded.
LOWEST = {"bigint": "0", "int": "0", "smallint": "0", "date": "1900-01-01"}
LOWEST_TIME = "1900-01-01 00:00:00.000000"


@dataclass(frozen=True)
class Mark:
    """A mark column with its value as text; without a value, the lowest of its type."""

    column: str
    type: str
    value: str | None = None

    @property
    def text(self) -> str:
        return self.value if self.value is not None else LOWEST.get(self.type, LOWEST_TIME)

    def literal(self) -> Column:
        return F.lit(self.text).cast(self.type)


def mark_text(column: str, kind: str) -> Column:
    """A mark as the text that casts back to it."""
    if kind in ("timestamp", "timestamp_ntz"):
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.col(column).cast("string")


def newest_mark(df: DataFrame, after: Mark) -> Mark | None:
    """The largest mark above ``after``, or None when no row lies there."""
    newer = df.filter(F.col(after.column) > after.literal()).agg(F.max(after.column).alias("mark"))
    text = newer.select(mark_text("mark", after.type)).first()[0]
    return None if text is None else Mark(after.column, after.type, text)


def rows_between(df: DataFrame, old: Mark, new: Mark) -> DataFrame:
    """Rows above the old mark and up to the new one; the literal bounds reach the scan."""
    return df.filter((F.col(old.column) > old.literal()) & (F.col(old.column) <= new.literal()))


class MarkState:
    """The marks of all tables, stored as a small versioned table."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTarget(spark, path)

    def read(self) -> DataFrame:
        return self.table.read(MARK_SCHEMA)

    def get(self, table: str, column: str, kind: str) -> Mark:
        """The stored mark of a table's column, or its lowest one."""
        row = self.read().filter((F.col("SourceTable") == table) & (F.col("WatermarkColumn") == column)).first()
        return Mark(column, kind, row["WatermarkValue"] if row else None)

    def put(self, table: str, mark: Mark) -> None:
        """Move one table's mark; all others stay."""
        others = self.read().filter(F.col("SourceTable") != table)
        row = (table, mark.column, mark.type, mark.text)
        self.table.write(others.unionByName(others.sparkSession.createDataFrame([row], MARK_SCHEMA)).coalesce(1))
