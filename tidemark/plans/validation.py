"""Reconciliation jobs: row counts, column checksums and layer counts, logged then gated.

Each job compares a source with its copy and appends one log row per
table (or column) before it judges the run, so a failing run still leaves
its evidence in the logs.  A side that cannot be read gives an ``Error``
row instead of stopping the job.

Counts and sums are single aggregates per side: one scan computes every
checked column's sum at once, and Parquet answers plain row counts from
file metadata.
"""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.incremental import resolve_column
from tidemark.plans.validation_reports import ValidationFailed, validation_summary
from tidemark.sources.logs import CHECKSUM_LOG, LAYER_LOG, LOG_SCHEMAS, ROWCOUNT_LOG, append_log

Reader = Callable[[], DataFrame]


def _stamp(as_of: str) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)


def _id(*parts: str) -> str:
    return str(uuid.uuid5(uuid.NAMESPACE_URL, "/".join(parts)))


def _count(reader: Reader) -> int | None:
    try:
        return reader().count()
    except Exception:  # an unreadable side is reported, not raised
        return None


class RunFailed(ValidationFailed):
    """A validation run failed; ``results`` holds the logged rows."""

    def __init__(self, message: str, results: DataFrame):
        super().__init__(message)
        self.results = results


def validate_row_counts(spark: SparkSession, pairs: dict[str, tuple[Reader, Reader]], run_id: str, as_of: str,
                        log_root: str | None = None, gate: bool = True, parallel: int = 4) -> DataFrame:
    """Compare each table's source and bronze row counts, log one row per table, then gate.

    ``pairs`` maps a table name to (source reader, bronze reader).  Equal
    counts pass; different counts fail; an unreadable side gives ``Error``
    with zero counts.  With ``gate`` a run with any Fail or Error raises
    :class:`RunFailed` after the rows are logged.
    """
    def check(name: str, readers: tuple[Reader, Reader]) -> tuple:
        src, bronze = _count(readers[0]), _count(readers[1])
        if src is None or bronze is None:
            return (name, 0, 0, False, 0, "Error")
        return (name, src, bronze, src == bronze, abs(src - bronze), "Pass" if src == bronze else "Fail")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        checked = list(pool.map(lambda item: check(*item), pairs.items()))
    stamp = _stamp(as_of)
    rows = [(_id(run_id, "rowcount", name), run_id, name, src, bronze, match, diff, stamp, status)
            for name, src, bronze, match, diff, status in checked]
    results = spark.createDataFrame(rows, LOG_SCHEMAS[ROWCOUNT_LOG])
    if log_root is not None:
        append_log(results, log_root, ROWCOUNT_LOG)
    if gate:
        failed = [r for r in checked if r[5] != "Pass"]
        if failed:
            raise RunFailed(f"{len(failed)} of {len(checked)} row-count checks failed", results)
    return results


def column_sums(df: DataFrame, columns: Sequence[str]) -> dict[str, Decimal | float | None]:
    """Exact sums (NULL as 0) of the named columns in one scan; a missing column maps to None."""
    found = {c: resolve_column(df, c) for c in columns}
    present = {c: f for c, f in found.items() if f is not None}
    sums = {c: None for c in columns}
    if present:
        aggs = []
        for i, (c, f) in enumerate(present.items()):
            value = F.col(f)
            if dict(df.dtypes)[f].startswith("decimal"):
                total = F.sum(F.coalesce(value, F.lit(0)))
            else:
                total = F.sum(F.coalesce(value.cast("double"), F.lit(0.0)))
            aggs.append(total.alias(f"s{i}"))
        row = df.agg(*aggs).first()
        for i, c in enumerate(present):
            sums[c] = row[f"s{i}"] if row[f"s{i}"] is not None else 0.0
    return sums


def validate_checksums(spark: SparkSession, pairs: dict[str, tuple[Reader, Reader]],
                       columns: dict[str, Sequence[str]], run_id: str, as_of: str, log_root: str | None = None,
                       tolerance: float = 0.01, gate: bool = True) -> DataFrame:
    """Compare column sums of each source with its bronze copy within ``tolerance``.

    One row per table and column.  A missing column or unreadable table gives
    a row with NULL sums and difference and ``ChecksumMatch`` false.  With
    ``gate`` any mismatch raises :class:`RunFailed` after logging.
    """
    rows = []
    stamp = _stamp(as_of)
    for table, cols in columns.items():
        src_reader, bronze_reader = pairs[table]
        try:
            src = column_sums(src_reader(), cols)
        except Exception:
            src = {c: None for c in cols}
        try:
            bronze = column_sums(bronze_reader(), cols)
        except Exception:
            bronze = {c: None for c in cols}
        for c in cols:
            s, b = src[c], bronze[c]
            if s is None or b is None:
                s = b = diff = None
                match = False
            else:
                # Decimal sums are compared as they are: near 10^15 a double no longer has the cents.
                gap = abs(s - b) if type(s) is type(b) else abs(Decimal(s) - Decimal(b))
                match = gap < (Decimal(str(tolerance)) if isinstance(gap, Decimal) else tolerance)
                s, b, diff = float(s), float(b), float(gap)
            rows.append((_id(run_id, "checksum", table, c), run_id, table, c, s, b, diff, match, stamp))
    results = spark.createDataFrame(rows, LOG_SCHEMAS[CHECKSUM_LOG])
    if log_root is not None:
        append_log(results, log_root, CHECKSUM_LOG)
    if gate and any(not r[7] for r in rows):
        raise RunFailed(f"{sum(not r[7] for r in rows)} of {len(rows)} checksums mismatched", results)
    return results


def validate_layers(spark: SparkSession, table: str, bronze: Reader, silver: Reader, gold: Reader, run_id: str,
                    as_of: str, log_root: str | None = None) -> DataFrame:
    """Count one table in the bronze, silver and gold layers and log whether adjacent layers agree.

    A layer that cannot be read has a NULL count, and each flag that uses it
    is false.
    """
    b, s, g = _count(bronze), _count(silver), _count(gold)
    b2s = b is not None and s is not None and b == s
    s2g = s is not None and g is not None and s == g
    row = (_id(run_id, "layers", table), run_id, table, b, s, g, b2s, s2g, _stamp(as_of))
    results = spark.createDataFrame([row], LOG_SCHEMAS[LAYER_LOG])
    if log_root is not None:
        append_log(results, log_root, LAYER_LOG)
    return results


def gate_summary(results: DataFrame) -> DataFrame:
    """Per-run totals of logged row-count results, for gating."""
    return validation_summary(results)
