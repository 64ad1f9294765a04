"""Version histories kept up to date from a source's present rows.

Each row of a history is valid from ``dbt_valid_from`` until ``dbt_valid_to``,
which is NULL while it is open.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import ntz_lit

VALID_FROM, VALID_TO = "dbt_valid_from", "dbt_valid_to"


def updated_history(history: DataFrame, source: DataFrame, at: str) -> DataFrame:
    """The history after a load at ``at`` found the rows of ``source``.

    An open row that the source still has, equal in every column, stays open;
    every other open row closes at ``at``, and each source row that no open
    row equals opens there.  NULL equals NULL, and text compares exactly.
    Closed rows never change, and a second run with the same source changes
    nothing.

    Open rows and source rows meet in one grouping on all source columns,
    which compares whole rows without a predicate per column.  Rows equal in
    every column, both dates included, count once among the open ones.
    """
    columns = source.columns
    open_rows = history.filter(F.col(VALID_TO).isNull()).select(*columns, VALID_FROM, F.lit(False).alias("__present"))
    present = source.select(*columns, F.lit(None).cast("timestamp_ntz").alias(VALID_FROM), F.lit(True).alias("__present"))
    rows = open_rows.unionByName(present).groupBy(*columns).agg(
        F.collect_set(VALID_FROM).alias("__since"), F.max("__present").alias("__present"))
    known = F.size("__since") > 0
    after = rows.select(*columns, F.explode(F.when(known, F.col("__since")).otherwise(F.array(ntz_lit(at)))).alias(VALID_FROM),
                        F.when(known & ~F.col("__present"), ntz_lit(at)).alias(VALID_TO))
    return history.filter(F.col(VALID_TO).isNotNull()).unionByName(after).select(*history.columns)


def history_from_snapshots(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """The version history that dated full snapshots imply: one row per unbroken run of snapshots with an equal row.

    A row is valid from the time of the run's first snapshot until the next snapshot after it, NULL if the run reaches
    the last one.  All snapshots meet in one grouping on whole rows, which keeps of each row only the numbers of its
    snapshots, so neither their order nor repeated rows matter.
    """
    times = sorted(snapshots)
    columns = snapshots[times[0]].columns
    rows = None
    for number, time in enumerate(times):
        part = snapshots[time].select(*columns, F.lit(number).alias("__in"))
        rows = part if rows is None else rows.unionByName(part)
    found = rows.groupBy(*columns).agg(F.array_sort(F.collect_set("__in")).alias("__in"))
    first = F.filter("__in", lambda n: ~F.array_contains(F.col("__in"), n - 1))
    last = F.filter("__in", lambda n: ~F.array_contains(F.col("__in"), n + 1))
    runs = found.select(*columns, F.explode(F.arrays_zip(first.alias("first"), last.alias("last"))).alias("__run"))
    at = F.array(*[ntz_lit(time) for time in times])
    return runs.select(*columns, F.get(at, F.col("__run.first")).alias(VALID_FROM),
                       F.get(at, F.col("__run.last") + 1).alias(VALID_TO))
