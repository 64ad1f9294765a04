"""High-water-mark extraction and keyed upserts.

A source table carries a change mark (usually a modified timestamp).  An
incremental load takes the new mark as the column's maximum, extracts the
rows in ``(old, new]`` and upserts them by key into the target:

* matched keys take the batch's columns, even NULL or older values;
* target-only columns keep their values; new keys are inserted with NULL
  in the columns the batch lacks; nothing is deleted;
* NULL keys never match, so such rows are inserted.

The merge is written as a left join of the target to the batch plus the
batch's new keys, so when the batch is small Spark broadcasts it and the
target streams through without a shuffle; when both are large it becomes a
sort-merge join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import floor_mark
from tidemark.operators.relational import newest_by_key


class DuplicateKeyError(ValueError):
    """A batch holds a key more than once and no order picks a winner."""


def resolve_column(df: DataFrame, name: str) -> str | None:
    """The column of ``df`` named ``name``, matched ignoring case, or None."""
    wanted = name.strip().lower()
    for col in df.columns:
        if col.lower() == wanted:
            return col
    return None


def high_watermark(df: DataFrame, col: str, floor: Column | None = None) -> Column:
    """Aggregate expression: the column's maximum, or the floor mark when empty or all NULL."""
    return F.coalesce(F.max(F.col(col)).cast("timestamp_ntz"), floor if floor is not None else floor_mark())


def extract_increment(df: DataFrame, col: str, old: Column, new: Column) -> DataFrame:
    """Rows with ``old < col <= new``; NULL marks are never extracted.

    With literal bounds the range reaches the Parquet scan as pushed filters.
    """
    mark = F.col(col)
    return df.filter((mark > old) & (mark <= new))


def extract_with_deletes(df: DataFrame, col: str, old: Column, new: Column,
                         deleted: str = "IsDelete") -> DataFrame:
    """Changed rows plus every soft-deleted row, whatever its mark."""
    mark = F.col(col)
    return df.filter(((mark > old) & (mark <= new)) | (F.col(deleted) == F.lit(True)))


def duplicate_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys occurring more than once, with their row count and count of distinct rows.

    Two partial aggregations: rows collapse to distinct rows with a count,
    then distinct rows collapse to keys, so no key's rows meet in one task
    unaggregated.
    """
    per_row = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("__copies"))
    per_key = per_row.groupBy(*keys).agg(F.sum("__copies").alias("occurrences"),
                                         F.count(F.lit(1)).alias("distinct_rows"))
    return per_key.filter(F.col("occurrences") > 1)


def one_row_per_key(batch: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """Reduce a batch to one row per key.

    With ``order_by`` the row with the largest order values wins (NULL
    lowest); rows tying on every order column must be identical.  Without
    it, a batch holding any key twice is rejected with
    :class:`DuplicateKeyError`; the check is one aggregate whose single
    count reaches the driver.  A NULL in a key matches nothing, so every row
    with one stays.
    """
    unmatched = F.exists(F.array(*[F.col(k).isNull() for k in keys]), lambda null: null)
    if order_by:
        lone = F.when(unmatched, F.monotonically_increasing_id())
        return newest_by_key(batch.withColumn("__lone", lone), [*keys, "__lone"], order_by).drop("__lone")
    dup = (batch.filter(~unmatched).groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
           .agg(F.count(F.lit(1)).alias("dups")).first())
    if dup and dup["dups"]:
        raise DuplicateKeyError(f"{dup['dups']} key(s) occur more than once in the batch and no order is given")
    return batch


def unmatched_rows(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key ``target`` lacks; a NULL key is never found there.

    The batch first selects its own keys from the target, so only those are
    shuffled, and none of the target when the batch is small enough to broadcast.
    """
    matched = target.select(*keys).join(batch.select(*keys), list(keys), "left_semi")
    return batch.join(matched, list(keys), "left_anti")


def merge_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                 order_by: Sequence[str] | None = None) -> DataFrame:
    """Upsert ``batch`` into ``target`` by ``keys``; returns the merged target.

    Matched rows take every non-key column the batch has; columns only the
    target has keep their values; batch columns the target lacks are added.
    Merging the same batch twice equals merging it once.
    """
    batch = one_row_per_key(batch, keys, order_by)
    keys = list(keys)
    batch_cols = [c for c in batch.columns if c not in keys]
    out_cols = list(target.columns) + [c for c in batch_cols if c not in target.columns]
    b = batch.select(*[F.col(k).alias(k) for k in keys],
                     *[F.col(c).alias(f"__b_{c}") for c in batch_cols]).withColumn("__hit", F.lit(True))
    kept = target.join(b, keys, "left")
    hit = F.col("__hit").isNotNull()

    def pick(c: str) -> Column:
        if c in keys:
            return F.col(c)
        if c in batch_cols and c in target.columns:
            return F.when(hit, F.col(f"__b_{c}")).otherwise(F.col(c)).alias(c)
        if c in batch_cols:
            return F.col(f"__b_{c}").alias(c)
        return F.col(c)

    updated = kept.select(*[pick(c) for c in out_cols])
    types = dict(target.dtypes)
    new_rows = unmatched_rows(batch, target, keys)
    inserted = new_rows.select(*[F.col(c) if c in batch.columns else F.lit(None).cast(types[c]).alias(c)
                                 for c in out_cols])
    return updated.unionByName(inserted)


def merge_counts(target: DataFrame, batch_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: batch rows, keys updated, keys inserted, rows affected and target rows after.

    Keys of both sides meet in one aggregation (one shuffle on the key) that
    records whether each key was in the target and how many batch rows it had.
    """
    keys = list(keys)
    tagged = (target.select(*keys, F.lit(1).alias("__t"), F.lit(0).alias("__r"))
              .unionByName(batch_rows.select(*keys, F.lit(0).alias("__t"), F.lit(1).alias("__r"))))
    per_key = tagged.groupBy(*keys).agg(F.max("__t").alias("t"), F.sum("__r").alias("r"))
    counts = per_key.agg(
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("batch_rows"),
        F.count_if((F.col("t") == 1) & (F.col("r") > 0)).alias("rows_updated"),
        F.count_if((F.col("t") == 0) & (F.col("r") > 0)).alias("rows_inserted"),
        F.count(F.lit(1)).alias("target_rows_after"))
    return counts.select("batch_rows", "rows_updated", "rows_inserted",
                         (F.col("rows_updated") + F.col("rows_inserted")).alias("rows_affected"),
                         "target_rows_after")


def merge_newer(target: DataFrame, batch: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Upsert where the newer row wins: a batch row replaces its key's target row unless the target's is newer.

    The batch is first reduced to its newest row per key.  Order columns
    compare as a tuple with NULL lowest.  Replaying a batch changes nothing.
    """
    keys = list(keys)
    batch = one_row_per_key(batch, keys, order_cols)
    rest = [c for c in target.columns if c not in keys]
    b = batch.select(*keys, *[F.col(c).alias(f"__b_{c}") for c in rest], F.lit(True).alias("__hit"))
    joined = target.join(b, keys, "left")
    newer = F.col("__hit").isNotNull() & (F.struct(*[F.col(f"__b_{c}").alias(c) for c in order_cols])
                                          >= F.struct(*[F.col(c) for c in order_cols]))
    kept = joined.select(*keys, *[F.when(newer, F.col(f"__b_{c}")).otherwise(F.col(c)).alias(c) for c in rest])
    inserted = unmatched_rows(batch, target, keys).select(*target.columns)
    return kept.select(*target.columns).unionByName(inserted)
