"""Incremental loading jobs: marks, extracts, staging, keyed merges and the load state.

One table's load, in Spark terms:

1. one aggregate over the rows past the stored mark returns the new one;
2. if it is not past the stored mark the table is skipped, unstamped;
3. the rows in ``(stored, new]`` are extracted with literal bounds (pushed
   to the scan) and staged by a truncate-and-load write, whose row count
   is observed while writing;
4. the staged batch is merged by key into the target, written as a new
   version before it becomes current;
5. only then is the outcome recorded in the load state, which is written
   last.  A crash before step 5 replays the batch, which the idempotent
   merge absorbs.

Only marks, counts and the list of pending tables reach the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.columns import FLOOR_MARK, boundary_diff, floor_mark, key_list, ntz_lit
from tidemark.operators import state as st
from tidemark.operators.incremental import (duplicate_keys, extract_increment, extract_with_deletes,
                                            high_watermark, merge_counts, resolve_column)
from tidemark.session import new_work_dir
from tidemark.sources.tables import ERP_TABLES, read_table
from tidemark.sources.targets import PartitionedTarget, VersionedTarget, full_reload, stage_batch

#: Mark from which the journal increments of the bundled folders are taken.
INCREMENT_FROM = "2026-10-01 00:00:00"


def _text(ts) -> str:
    return ts.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(ts, dt.datetime) else str(ts)


@dataclass
class LoadOutcome:
    """What one table's load did; ``changed`` is False for a skipped table."""

    schema: str
    table: str
    changed: bool
    succeeded: bool = True
    new_mark: dt.datetime | None = None
    rows: int | None = None
    error: str | None = None


def new_mark_of(df: DataFrame, column: str) -> dt.datetime:
    """The source's new high-water mark (its column maximum, or 1900-01-01)."""
    return df.agg(high_watermark(df, column).alias("m")).first()["m"]


def mark_columns_present(df: DataFrame, mark: str, keys: Sequence[str]) -> tuple[str, list[str]]:
    """Resolve the mark and key columns ignoring case, or raise ``KeyError``."""
    mark_col = resolve_column(df, mark)
    if mark_col is None:
        raise KeyError(f"mark column {mark!r} not found")
    key_cols = []
    for k in keys:
        found = resolve_column(df, k)
        if found is None:
            raise KeyError(f"key column {k!r} not found")
        key_cols.append(found)
    if not key_cols:
        raise KeyError("no key columns given")
    return mark_col, key_cols


def incremental_load(source: DataFrame, target: VersionedTarget | PartitionedTarget, keys: Sequence[str], mark: str,
                     stored_mark: str, stage_path: str, tie_break: Sequence[str] = ("dbt_valid_from",),
                     schema: str = "dbo", table: str = "") -> LoadOutcome:
    """Load one table by high-water mark into a versioned keyed target.

    Within the increment each key keeps its row with the latest mark, then
    the latest ``tie_break`` columns present.  Raises on a missing mark or
    key column; the caller records that as a failure.
    """
    mark_col, key_cols = mark_columns_present(source, mark, keys)
    old = dt.datetime.fromisoformat(stored_mark) if isinstance(stored_mark, str) else stored_mark
    new = new_mark_of(source.filter(F.col(mark_col) > ntz_lit(_text(old))), mark_col)
    if new is None or new <= old:
        return LoadOutcome(schema, table, changed=False)
    increment = extract_increment(source, mark_col, ntz_lit(_text(old)), ntz_lit(_text(new)))
    rows = stage_batch(increment, stage_path)
    batch = source.sparkSession.read.parquet(stage_path)
    order = [mark_col] + [c for c in (resolve_column(batch, t) for t in tie_break) if c]
    target.merge(batch, key_cols, order_by=order)
    return LoadOutcome(schema, table, changed=True, succeeded=True, new_mark=new, rows=rows)


def outcomes_frame(spark: SparkSession, outcomes: Sequence[LoadOutcome]) -> DataFrame:
    rows = [(o.schema, o.table, o.succeeded, o.new_mark, o.rows, o.error) for o in outcomes if o.changed or
            not o.succeeded]
    return spark.createDataFrame(rows, "SourceSchema string, SourceTable string, succeeded boolean, "
                                       "new_mark timestamp_ntz, rows bigint, error string")


def load_all(spark: SparkSession, state: DataFrame, sources: dict[str, DataFrame],
             targets: dict[str, VersionedTarget | PartitionedTarget], work: str, as_of: str,
             concurrency: int = 10) -> DataFrame:
    """Run the incremental load for every active registered table with a source.

    Tables load by ``LoadPriority``, each priority after the one before is
    done.  Up to ``concurrency`` tables of one priority load at once: each
    load is its own chain of Spark jobs on its own stage and target,
    submitted from a thread of this session; registry rows naming the same
    source table run in turn.  Outcomes are recorded in ``LoadPriority`` then
    ``SourceTable`` order; one table's failure is recorded and does not stop
    the others.  Returns the updated load state
    (all registry rows).
    """
    pending = (state.filter(F.col("IsActive") & F.col("SourceTable").isin(list(sources)))
               .select("SourceSchema", "SourceTable", "WatermarkColumn", "WatermarkValue", "LoadPriority",
                       key_list("PrimaryKeyColumns").alias("keys"))
               .orderBy("LoadPriority", "SourceTable", "SourceSchema").collect())

    def load(row) -> LoadOutcome:
        stored = row["WatermarkValue"] or dt.datetime.fromisoformat(FLOOR_MARK)
        try:
            return incremental_load(sources[row["SourceTable"]], targets[row["SourceTable"]], row["keys"],
                                    row["WatermarkColumn"], stored, f"{work}/stage/{row['SourceTable']}_Stage",
                                    schema=row["SourceSchema"], table=row["SourceTable"])
        except Exception as exc:  # a failing table is recorded, the others go on
            message = f"{type(exc).__name__}: {exc}".strip() or "load failed"
            return LoadOutcome(row["SourceSchema"], row["SourceTable"], changed=True, succeeded=False,
                               error=message[:st.MAX_ERROR_LENGTH])

    outcomes: list[LoadOutcome] = []
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        for _, level in groupby(pending, key=lambda row: row["LoadPriority"]):
            # Rows naming the same source table share its stage and target, so they run in turn.
            tables = [list(rows) for _, rows in groupby(level, key=lambda row: row["SourceTable"])]
            for done in pool.map(lambda rows: [load(row) for row in rows], tables):
                outcomes += done
    return st.apply_outcomes(state, outcomes_frame(spark, outcomes), as_of)


@dataclass
class CatchUpStep:
    step: int
    window_start: dt.datetime
    window_end: dt.datetime
    rows_extracted: int
    rows_inserted: int
    rows_updated: int
    target_rows: int


def catch_up(source: DataFrame, target: VersionedTarget | PartitionedTarget, keys: Sequence[str], mark: str, stored_mark: str,
             stage_root: str, mark_store: str, days: int = 7,
             tie_break: Sequence[str] = ("dbt_valid_from",)) -> list[CatchUpStep]:
    """Catch a table up from a stale mark in successive windows of ``days``.

    Each window is extracted, staged and merged before its end is stored as
    the new mark in ``mark_store`` (a one-line text file).  A restart
    resumes after the last stored mark, so no window is applied twice.  With
    a key-partitioned target the per-window counts read only the partitions
    the window touches, and the target's size is carried forward.
    """
    from tidemark.sources import files

    spark = source.sparkSession
    mark_col, key_cols = mark_columns_present(source, mark, keys)
    final = new_mark_of(source, mark_col)
    start = dt.datetime.fromisoformat(stored_mark)
    saved = files.read_text(spark, mark_store)
    current = dt.datetime.fromisoformat(saved.strip()) if saved else start
    steps = []
    k = 0
    lo = start
    total = target.read().count() if target.exists() else 0
    while lo < final:
        k += 1
        hi = min(start + dt.timedelta(days=days * k), final)
        if hi <= current:
            lo = hi
            continue
        window = extract_increment(source, mark_col, ntz_lit(_text(lo)), ntz_lit(_text(hi)))
        stage = f"{stage_root}/step={k:05d}"
        if isinstance(target, PartitionedTarget):
            _, touched = target.stage(window, stage)
        else:
            stage_batch(window, stage)
        batch = spark.read.parquet(stage)
        order = [mark_col] + [c for c in (resolve_column(batch, t) for t in tie_break) if c]
        if isinstance(target, PartitionedTarget):
            _, counts = target.merge_with_counts(batch, order_by=order, touched=touched)
        else:
            before = target.read() if target.exists() else spark.createDataFrame([], source.schema)
            counts = merge_counts(before, batch, key_cols).first()
            target.merge(batch, key_cols, order_by=order)
        total += counts["rows_inserted"]
        files.write_text(spark, mark_store, _text(hi))
        steps.append(CatchUpStep(k, lo, hi, counts["batch_rows"], counts["rows_inserted"], counts["rows_updated"],
                                 total))
        lo = hi
    return steps


def catch_up_frame(spark: SparkSession, steps: Sequence[CatchUpStep]) -> DataFrame:
    return spark.createDataFrame(
        [(s.step, s.window_start, s.window_end, s.rows_extracted, s.rows_inserted, s.rows_updated, s.target_rows)
         for s in steps],
        "step int, window_start timestamp_ntz, window_end timestamp_ntz, rows_extracted bigint, "
        "rows_inserted bigint, rows_updated bigint, target_rows bigint")


# ---------------------------------------------------------------- marks over registered tables

def table_marks(spark: SparkSession, state: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per registered table with a source: its new mark and whether the mark column exists.

    Column names come from the registry (a small control table read on the
    driver); each table contributes one aggregate and the aggregates run as
    one union, so every source is scanned once, in parallel.
    """
    config = (state.filter(F.col("SourceTable").isin(list(sources)))
              .select("SourceTable", "WatermarkColumn").distinct().collect())
    parts = []
    for row in config:
        df = sources[row["SourceTable"]]
        col = resolve_column(df, row["WatermarkColumn"] or "")
        base = F.lit(row["SourceTable"]).alias("__table"), F.lit(row["WatermarkColumn"]).alias("__column")
        timed = col is not None and dict(df.dtypes)[col] in ("timestamp", "timestamp_ntz", "date")
        if not timed:
            parts.append(spark.range(1).select(*base, F.lit(None).cast("timestamp_ntz").alias("new_mark"),
                                               F.lit(col is not None).alias("column_found")))
        else:
            parts.append(df.agg(high_watermark(df, col).alias("new_mark"))
                         .select(*base, "new_mark", F.lit(True).alias("column_found")))
    if not parts:
        return spark.createDataFrame([], "__table string, __column string, new_mark timestamp_ntz, "
                                         "column_found boolean")
    # Unioned from the aggregates themselves, so the planner sees one small row per table.
    marks = parts[0]
    for part in parts[1:]:
        marks = marks.unionByName(part)
    return marks


def high_watermarks(spark: SparkSession, state: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """One row per registered table with a source: its new mark and whether the column was found."""
    marks = table_marks(spark, state, sources)
    rows = state.filter(F.col("SourceTable").isin(list(sources)))
    joined = rows.join(marks, (rows["SourceTable"] == marks["__table"])
                       & (rows["WatermarkColumn"] == marks["__column"]), "left")
    return joined.select("TableID", "SourceTable", "WatermarkColumn", "new_mark", "column_found")


def detect_changes(spark: SparkSession, state: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Stored mark beside the current maximum for active tables, and whether there is new data."""
    marks = high_watermarks(spark, state.filter(F.col("IsActive")), sources)
    stored = state.select("TableID", F.coalesce(F.col("WatermarkValue"), floor_mark()).alias("stored_mark"))
    joined = marks.join(stored, "TableID")
    changed = F.coalesce(F.col("new_mark") > F.col("stored_mark"), F.lit(False))
    return joined.select("TableID", "SourceTable", "stored_mark", "new_mark", changed.alias("changed"))


def missed_late_rows(df: DataFrame, stored_mark: str, mark: str = "MODIFIEDDATETIME",
                     landed: str = "SinkModifiedOn", key: str = "RECID") -> DataFrame:
    """Rows that landed after the stored mark but carry an older change mark.

    A mark-based load never sees them.  Both bounds are literals, so the
    filter reaches the Parquet scan.
    """
    m = ntz_lit(_text(stored_mark))
    return (df.filter((F.col(landed) > m) & (F.col(mark) <= m))
            .select(key, mark, landed, boundary_diff("hour", F.col(mark), F.col(landed)).alias("LagHours")))


# ---------------------------------------------------------------- runners over a warehouse folder

def erp_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, root, name) for name in ERP_TABLES}


def _journal_increment(spark: SparkSession, root: str) -> DataFrame:
    src = read_table(spark, root, "journal_lines")
    new = new_mark_of(src, "MODIFIEDDATETIME")
    return extract_increment(src, "MODIFIEDDATETIME", ntz_lit(INCREMENT_FROM), ntz_lit(_text(new)))


def run_high_watermark(spark: SparkSession, root: str) -> DataFrame:
    return high_watermarks(spark, read_table(spark, root, "load_config"), erp_sources(spark, root))


def run_detect_changes(spark: SparkSession, root: str) -> DataFrame:
    return detect_changes(spark, read_table(spark, root, "load_config"), erp_sources(spark, root))


def run_extract_increment(spark: SparkSession, root: str) -> DataFrame:
    return _journal_increment(spark, root)


def run_extract_with_deletes(spark: SparkSession, root: str) -> DataFrame:
    src = read_table(spark, root, "journal_lines")
    new = new_mark_of(src, "MODIFIEDDATETIME")
    return extract_with_deletes(src, "MODIFIEDDATETIME", ntz_lit(INCREMENT_FROM), ntz_lit(_text(new)))


def run_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_keys(_journal_increment(spark, root), ["RECID"])


def run_stage_batch(spark: SparkSession, root: str) -> DataFrame:
    stage = f"{new_work_dir(spark, 'stage')}/journal_lines_Stage"
    rows = stage_batch(_journal_increment(spark, root), stage)
    return spark.createDataFrame([("journal_lines_Stage", rows)], "stage_table string, rows_staged bigint")


def run_missed_late_rows(spark: SparkSession, root: str) -> DataFrame:
    state = read_table(spark, root, "load_config")
    row = state.filter(F.col("SourceTable") == "journal_lines").select("WatermarkValue").first()
    mark = row["WatermarkValue"] if row and row["WatermarkValue"] else dt.datetime.fromisoformat(FLOOR_MARK)
    return missed_late_rows(read_table(spark, root, "journal_lines"), mark)


def run_full_reload(spark: SparkSession, root: str) -> DataFrame:
    """Reload the journal target from the source's current rows and store the new mark."""
    work = new_work_dir(spark, "full-reload")
    src = read_table(spark, root, "journal_lines")
    # rows equal in RECID and dbt_valid_from are copies of one version, so one copy is kept by those keys
    current = src.filter(F.col("dbt_valid_to").isNull())
    target = VersionedTarget(spark, f"{work}/journal_lines")
    full_reload(current, target, copies_by=["RECID", "dbt_valid_from"])
    loaded = target.read()
    mark = loaded.agg(high_watermark(loaded, "MODIFIEDDATETIME").alias("m")).first()["m"]
    from tidemark.sources import files
    files.write_text(spark, f"{work}/journal_lines.mark", _text(mark))
    return loaded


def run_seed_watermark(spark: SparkSession, root: str, as_of: str = "2027-01-01 00:00:00") -> DataFrame:
    """Copy each never-loaded ERP table in full to its target, then seed its mark from the data."""
    state = read_table(spark, root, "load_config")
    sources = erp_sources(spark, root)
    seeded = (state.filter((F.col("LoadStatus") == "Not Started") & F.col("SourceTable").isin(list(sources)))
              .select("SourceSchema", "SourceTable", "WatermarkColumn").collect())
    work = new_work_dir(spark, "seed")
    copied = {}
    for row in seeded:
        df = sources[row["SourceTable"]]
        if resolve_column(df, row["WatermarkColumn"]) is None:
            continue
        target = VersionedTarget(spark, f"{work}/{row['SourceTable']}")
        full_reload(df, target)
        copied[row["SourceTable"]] = target.read()
    marks = table_marks(spark, state, copied).filter(F.col("column_found"))
    marks = marks.join(state.select("SourceSchema", F.col("SourceTable").alias("__table")), "__table")
    return st.seed_watermark(state, marks.select("SourceSchema", F.col("__table").alias("SourceTable"),
                                                 "new_mark"), as_of)


# ---------------------------------------------------------------- the same results in SQL

_JOURNAL_WINDOW = ("MODIFIEDDATETIME > TIMESTAMP '2026-10-01 00:00:00' "
                   "AND MODIFIEDDATETIME <= (SELECT MAX(MODIFIEDDATETIME) FROM journal_lines)")

EXTRACT_INCREMENT_SQL = f"SELECT * FROM journal_lines WHERE {_JOURNAL_WINDOW}"

EXTRACT_WITH_DELETES_SQL = f"SELECT * FROM journal_lines WHERE ({_JOURNAL_WINDOW}) OR IsDelete"

DUPLICATE_KEYS_SQL = f"""
SELECT RECID, SUM(n) AS occurrences, COUNT(*) AS distinct_rows
FROM (SELECT *, COUNT(*) AS n FROM journal_lines WHERE {_JOURNAL_WINDOW} GROUP BY ALL)
GROUP BY RECID HAVING SUM(n) > 1
"""

STAGE_BATCH_SQL = f"""
SELECT 'journal_lines_Stage' AS stage_table, COUNT(*) AS rows_staged FROM journal_lines WHERE {_JOURNAL_WINDOW}
"""

MISSED_LATE_ROWS_SQL = """
WITH m AS (SELECT WatermarkValue AS mark FROM load_config WHERE SourceTable = 'journal_lines')
SELECT RECID, MODIFIEDDATETIME, SinkModifiedOn,
       CAST(date_diff('hour', MODIFIEDDATETIME, SinkModifiedOn) AS BIGINT) AS LagHours
FROM journal_lines, m WHERE SinkModifiedOn > m.mark AND MODIFIEDDATETIME <= m.mark
"""

FULL_RELOAD_SQL = "SELECT DISTINCT * FROM journal_lines WHERE dbt_valid_to IS NULL"


# ---------------------------------------------------------------- backlog and landing lag

def load_backlog(spark: SparkSession, state: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per active registered table with a source: rows waiting beyond its stored mark, and how far behind it is.

    For each table one aggregate counts the rows whose mark lies after the
    stored mark (a literal, pushed to the scan) and finds the newest mark;
    the aggregates run as one union.  ``LagHours`` counts hour boundaries
    from the stored mark to the newest mark (0 when nothing waits).
    """
    rows = (state.filter(F.col("IsActive") & F.col("SourceTable").isin(list(sources)))
            .select("TableID", "SourceTable", "WatermarkColumn", "WatermarkValue").collect())
    aggs = []
    for row in rows:
        df = sources[row["SourceTable"]]
        col = resolve_column(df, row["WatermarkColumn"] or "")
        if col is None or dict(df.dtypes)[col] not in ("timestamp", "timestamp_ntz", "date"):
            continue
        stored = ntz_lit(_text(row["WatermarkValue"] or dt.datetime.fromisoformat(FLOOR_MARK)))
        mark = F.col(col).cast("timestamp_ntz")
        aggs.append(df.agg(F.lit(row["TableID"]).cast("int").alias("TableID"),
                           F.count_if(mark > stored).alias("waiting"), F.max(mark).alias("newest")))
    # Unioned from the aggregates themselves, so the planner sees one small row per table.
    parts = aggs[0] if aggs else spark.createDataFrame([], "TableID int, waiting bigint, newest timestamp_ntz")
    for agg in aggs[1:]:
        parts = parts.unionByName(agg)
    stored_mark = F.coalesce(F.col("WatermarkValue"), floor_mark())
    joined = (state.filter(F.col("IsActive") & F.col("SourceTable").isin(list(sources)))
              .join(parts, "TableID", "left"))
    lag = F.when(F.col("newest") > stored_mark, boundary_diff("hour", stored_mark, F.col("newest"))) \
        .otherwise(F.lit(0).cast("bigint"))
    return joined.select("TableID", "SourceTable", "WatermarkColumn", stored_mark.alias("StoredMark"),
                         F.col("newest").alias("NewestMark"), F.col("waiting").alias("RowsWaiting"),
                         F.when(F.col("newest").isNotNull(), lag).alias("LagHours")).orderBy("TableID")


def landing_lag_profile(df: DataFrame, mark: str = "MODIFIEDDATETIME", landed: str = "SinkModifiedOn",
                        late_hours: int = 24) -> DataFrame:
    """Per landing date: rows landed, rows landing more than ``late_hours`` after their change mark, lag quantiles.

    Marks that land late are the rows a mark-based load misses; the profile
    shows how far back a rewind must reach.  Quantiles are approximate
    (mergeable summaries), so a busy landing day still aggregates in parallel.
    """
    lag = boundary_diff("hour", F.col(mark), F.col(landed))
    return (df.filter(F.col(mark).isNotNull() & F.col(landed).isNotNull())
            .groupBy(F.to_date(landed).alias("LandingDate"))
            .agg(F.count(F.lit(1)).alias("RowsLanded"),
                 F.count_if(lag > late_hours).alias("LateRows"),
                 F.max(lag).alias("MaxLagHours"),
                 F.percentile_approx(lag, 0.95, 10000).alias("P95LagHours"))
            .orderBy("LandingDate"))


def run_load_backlog(spark: SparkSession, root: str) -> DataFrame:
    return load_backlog(spark, read_table(spark, root, "load_config"), erp_sources(spark, root))


def run_landing_lag_profile(spark: SparkSession, root: str) -> DataFrame:
    return landing_lag_profile(read_table(spark, root, "journal_lines"))


LANDING_LAG_PROFILE_SQL = """
SELECT CAST(SinkModifiedOn AS DATE) AS LandingDate, COUNT(*) AS RowsLanded,
       COUNT(*) FILTER (WHERE date_diff('hour', MODIFIEDDATETIME, SinkModifiedOn) > 24) AS LateRows,
       MAX(date_diff('hour', MODIFIEDDATETIME, SinkModifiedOn)) AS MaxLagHours
FROM journal_lines WHERE MODIFIEDDATETIME IS NOT NULL AND SinkModifiedOn IS NOT NULL
GROUP BY 1 ORDER BY 1
"""
