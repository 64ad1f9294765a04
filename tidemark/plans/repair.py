"""Checks after an incremental load: tables whose keys differ from their source's are loaded again in full."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import key_list
from tidemark.operators import state as st
from tidemark.operators.incremental import resolve_column
from tidemark.operators.relational import current_rows
from tidemark.plans.loads import LoadOutcome, outcomes_frame
from tidemark.sources.targets import PartitionedTarget, VersionedTarget

CHECKED = ("TableName string, LoadedKeys bigint, SourceKeys bigint, MissingKeys bigint, OrphanedKeys bigint, "
           "Reloaded boolean, TargetKeys bigint")


def key_differences(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> tuple[int, int, int, int]:
    """Distinct keys of the target, of the source, those only in the source and those only in the target.

    Both sides meet in one aggregation by key; NULL equals NULL.
    """
    tagged = target.select(*keys, F.lit(1).alias("side")).union(source.select(*keys, F.lit(2).alias("side")))
    sides = tagged.groupBy(*keys).agg(F.bit_or("side").alias("sides"))
    found = sides.agg(*[F.count_if(F.col("sides").isin(*wanted)) for wanted in ((1, 3), (2, 3), (2,), (1,))]).first()
    return tuple(found)


def check_and_repair(spark: SparkSession, state: VersionedTarget, sources: dict[str, DataFrame],
                     targets: dict[str, VersionedTarget | PartitionedTarget], as_of: str) -> DataFrame:
    """Compare every active table's target with its source's present rows, and reload it where keys differ.

    One row per table with its counts before and the target's keys after.  A reload switches the target to a new
    version once that is complete.  Reloads and failures are recorded in the load state; a table that cannot be
    checked, for want of a key column or by an error, has NULL counts and does not stop the others.
    """
    rows, outcomes = [], []
    registered = (state.read().filter(F.col("IsActive") & F.col("SourceTable").isin(list(sources)))
                  .select("SourceSchema", "SourceTable", "WatermarkValue", key_list("PrimaryKeyColumns").alias("keys"))
                  .orderBy("LoadPriority", "SourceTable").collect())
    for table in registered:
        name, target = table["SourceTable"], targets[table["SourceTable"]]
        try:
            present = current_rows(sources[name])
            keys = [resolve_column(present, key) for key in table["keys"]]
            if not keys or None in keys:
                raise KeyError(f"key columns {table['keys']} not found")
            loaded = target.read() if target.exists() else present.limit(0)
            counts = key_differences(loaded, present, keys)
            differs = counts[2] + counts[3] > 0
            if differs:
                (target.replace if isinstance(target, PartitionedTarget) else target.write)(present)
                stored = target.read() if target.exists() else present.limit(0)
                held, size = stored.select(*keys).distinct().count(), stored.count()
                outcomes.append(LoadOutcome(table["SourceSchema"], name, changed=True, succeeded=True,
                                            new_mark=table["WatermarkValue"], rows=size))
            rows.append((name, *counts, differs, held if differs else counts[0]))
        except Exception as exc:  # recorded with the table, the others go on
            outcomes.append(LoadOutcome(table["SourceSchema"], name, changed=True, succeeded=False,
                                        error=f"{type(exc).__name__}: {exc}"[:st.MAX_ERROR_LENGTH]))
            rows.append((name, *[None] * 6))
    state.write(st.apply_outcomes(state.read(), outcomes_frame(spark, outcomes), as_of))
    return spark.createDataFrame(rows, CHECKED)
