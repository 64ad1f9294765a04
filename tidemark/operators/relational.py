"""Relational building blocks for versioned (SCD2) tables and star-schema lookups.

Versioned tables keep every version of a key; the current one has a NULL
``valid_to``.  The lookups here keep the join semantics that fact models
over such tables depend on, including their row-multiplying corners:

* :func:`lookup_current` filters the version test *after* a left join, so
  a fact whose matches are all expired disappears while a fact with no
  match at all survives with NULLs;
* :func:`effective_join` is an equi-join plus a BETWEEN residual, so
  overlapping validity ranges multiply rows.

Joins are written as equi-joins so Catalyst can pick broadcast-hash or
sort-merge joins and adaptive execution can split skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def current_rows(df: DataFrame, valid_to: str = "dbt_valid_to") -> DataFrame:
    """The current version of each row: ``valid_to`` is NULL."""
    return df.filter(F.col(valid_to).isNull())


def _on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    cond = None
    for lcol, rcol in pairs:
        c = left[lcol] == right[rcol]
        cond = c if cond is None else cond & c
    return cond


def lookup(fact: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Left equi-join of ``fact`` to ``dim`` on (fact column, dim column) pairs."""
    return fact.join(dim, _on(fact, dim, pairs), "left")


def match(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Inner equi-join on (left column, right column) pairs."""
    return left.join(right, _on(left, right, pairs), "inner")


def lookup_current(fact: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]],
                   valid_to: str, drop_expired: bool = True) -> DataFrame:
    """Left join to a versioned table, keeping the current version.

    With ``drop_expired`` (the default) every version joins and the version
    test runs afterwards on ``valid_to``: a fact whose matches are all
    expired is dropped, one with no match keeps NULLs.  Without it the
    dimension is filtered first, so every fact row survives.
    ``valid_to`` must name the dimension's column (alias it if ambiguous).
    """
    if not drop_expired:
        return lookup(fact, dim.filter(F.col(valid_to).isNull()), pairs)
    flagged = dim.withColumn("__matched", F.lit(True))
    joined = lookup(fact, flagged, pairs)
    keep = F.col("__matched").isNull() | F.col(valid_to).isNull()
    return joined.filter(keep).drop("__matched")


def effective_join(fact: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]], at: str,
                   start: str, end: str) -> DataFrame:
    """Left range join: equal keys and ``at BETWEEN start AND end`` (both ends inclusive).

    Overlapping ranges multiply rows; a NULL bound never matches.  The
    equality keys make this a hash or merge join with a residual test.
    """
    cond = _on(fact, dim, pairs) & fact[at].between(dim[start], dim[end])
    return fact.join(dim, cond, "left")


def without(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``left`` with no match in ``right`` on ``keys`` (an anti-join)."""
    return left.join(right.select(*keys), list(keys), "left_anti")


def flag_exists(left: DataFrame, right: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add boolean ``name``: whether ``right`` holds a row with the same ``keys``."""
    marks = right.select(*keys).distinct().withColumn(name, F.lit(True))
    return left.join(marks, list(keys), "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def decode_enum(df: DataFrame, enums: DataFrame, table: str, enum_type: str, col: str, label: str,
                table_col: str = "KildeTabel", type_col: str = "EnumType", number_col: str = "EnumNr",
                value_col: str = "EnumValue") -> DataFrame:
    """Number to label from one slice of a shared enum table (broadcast if it is small)."""
    part = (enums.filter((F.col(table_col) == table) & (F.col(type_col) == enum_type))
            .select(F.col(number_col).alias("__enum_nr"), F.col(value_col).alias(label)))
    return (df.join(broadcast_if_small(part), df[col] == part["__enum_nr"], "left").drop("__enum_nr"))


def lookup_where(fact: DataFrame, dim: DataFrame, pairs: Sequence[tuple[str, str]], cond: Column) -> DataFrame:
    """Left join with an extra ON predicate on the dimension; a failing row keeps the fact with NULLs."""
    return lookup(fact, dim.filter(cond), pairs)


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """The first row per key under ``order_by`` (give a tie-break for a deterministic result).

    ``row_number() = 1`` over a key partition is planned with a group limit
    ahead of the shuffle, so each task forwards at most one row per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def newest_by_key(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The row with the largest ``order_cols`` (NULL lowest) per key, as an aggregate.

    ``max_by`` over a struct of the order columns is a partial aggregate:
    each task keeps one candidate per key before the shuffle, so even a key
    holding a third of all rows reduces in parallel.  Rows that tie on all
    order columns must be identical for the result to be deterministic.
    """
    payload = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(c) for c in order_cols])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("__best")
    return df.groupBy(*keys).agg(best).select(*keys, "__best.*").select(*df.columns)


def dedupe(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """``SELECT DISTINCT`` over ``cols`` (all columns when omitted)."""
    return (df.select(*cols) if cols else df).distinct()


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union by column name, removing duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out.distinct()


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    out = dfs[0]
    for other in dfs[1:]:
        out = out.unionByName(other)
    return out


def bridge_rollup(bridge: DataFrame, detail: DataFrame, pairs: Sequence[tuple[str, str]], by: str,
                  sums: dict[str, str], maxes: dict[str, str], sum_type: str | None = None) -> DataFrame:
    """Distinct bridge joined to detail rows, collapsed to one row per owner ``by``.

    ``sums`` and ``maxes`` map output names to source columns.  Each maximum
    is taken on its own, so attributes may come from different rows.  The
    aggregation is partial, so an owner with many detail rows still reduces
    in parallel.
    """
    joined = match(bridge.distinct(), detail, pairs)
    aggs = []
    for name, src in sums.items():
        total = F.sum(F.col(src))
        aggs.append((total.cast(sum_type) if sum_type else total).alias(name))
    aggs += [F.max(F.col(src)).alias(name) for name, src in maxes.items()]
    return joined.groupBy(by).agg(*aggs)


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df`` (from file sizes and filters), in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Hint a broadcast only when the planner's size estimate is within ``max_bytes``.

    Larger inputs are left to the planner, and adaptive execution may still
    broadcast them once their real size is known after a shuffle.
    """
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def broadcast_measured(df: DataFrame, path: str, max_bytes: int = 64 * 1024 * 1024) -> DataFrame:
    """Broadcast a derived lookup when its measured size is within ``max_bytes``.

    A lookup built from joins or from in-memory rows carries no usable size
    estimate, so the planner would shuffle the large side to meet it.  When
    the estimate is above the limit, the lookup is stored once at ``path``
    (a fresh folder under the shared work root) and read back: the size
    check then rests on the stored files, and the stored copy also ends the
    lookup's lineage.  A lookup that really is large stays a shuffled join.
    """
    if estimated_bytes(df) <= max_bytes:
        return F.broadcast(df)
    df.write.parquet(path)
    return broadcast_if_small(df.sparkSession.read.parquet(path), max_bytes)


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add every column of a one-row relation to each row of ``df`` as a constant.

    The single row is read on the driver and attached as literals, which
    Catalyst folds into the projection; no join is planned.  A relation
    with other than one row is an error.
    """
    rows = one_row.limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one row, got {len(rows)}")
    types = dict(one_row.dtypes)
    return df.withColumns({c: F.lit(rows[0][c]).cast(types[c]) for c in one_row.columns})
