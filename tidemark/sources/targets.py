"""Keyed targets, staging tables and partitioned facts on plain Parquet.

Plain Parquet has no ``MERGE``, and a job must never overwrite the files it
is reading.  A :class:`VersionedTarget` therefore writes each new state of
a table to a new version folder and only then makes it current by writing
a small pointer file; readers always follow the pointer.  A crash before
the pointer moves leaves the previous version current, so a rerun gives
the same target.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources import files


class VersionedTarget:
    """A table stored as numbered version folders plus a ``_CURRENT`` pointer."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _pointer(self) -> str:
        return f"{self.path}/_CURRENT"

    def current_version(self) -> int:
        text = files.read_text(self.spark, self._pointer())
        return int(text.strip()) if text else 0

    def current_path(self) -> str | None:
        version = self.current_version()
        return f"{self.path}/v={version:08d}" if version else None

    def read(self, schema: str | None = None) -> DataFrame:
        path = self.current_path()
        if path is None:
            if schema is None:
                raise FileNotFoundError(f"target {self.path} has no version yet")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(path)

    def exists(self) -> bool:
        return self.current_path() is not None

    def merge(self, batch: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> None:
        """Upsert ``batch`` by ``keys`` into a new version of the whole table."""
        from tidemark.operators.incremental import merge_upsert, one_row_per_key

        if not self.exists():
            self.write(one_row_per_key(batch, keys, order_by))
            return
        self.write(merge_upsert(self.read(), batch, keys, order_by=order_by))

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as the next version, then move the pointer to it."""
        version = self.current_version() + 1
        path = f"{self.path}/v={version:08d}"
        df.write.mode("overwrite").parquet(path)
        files.write_text(self.spark, self._pointer(), str(version))
        return path


def stage_batch(df: DataFrame, path: str, schema: str | None = None) -> int:
    """Truncate-and-load a staging table with one batch; returns the rows staged.

    With ``schema`` (the stage's declared columns) every row is cast to it
    under ANSI rules, so a row that does not fit fails the whole load and
    nothing is reported.  The row count is observed while writing.
    """
    if schema is not None:
        spark = df.sparkSession
        fields = spark.createDataFrame([], schema).schema.fields
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])
    obs = Observation(f"stage-{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(obs.get["rows"])


def full_reload(df: DataFrame, target: VersionedTarget, copies_by: Sequence[str] | None = None) -> None:
    """Replace the whole target with ``df`` (also how hard deletes are picked up).

    The old version stays current until the new one is written, so a stopped reload leaves it readable.
    ``copies_by`` names columns that identify a row when equal rows are known
    to be copies; one copy of each is kept, comparing only those columns.
    """
    target.write(df.dropDuplicates(list(copies_by)) if copies_by else df)


def refresh_table(fact: VersionedTarget, derived: Mapping[VersionedTarget, Callable[[DataFrame], DataFrame]],
                  mode: str, fresh: DataFrame | None = None) -> None:
    """Refresh a whole fact and the tables calculated from it.

    * ``full``: replace every fact row by ``fresh``, then recalculate the derived tables;
    * ``calculate``: recalculate the derived tables from the stored fact, which stays as it is.

    Each table keeps its old version readable until its new one is complete.
    """
    if mode not in ("full", "calculate"):
        raise ValueError(f"unknown refresh mode {mode!r} for a whole table")
    if mode == "full":
        if fresh is None:
            raise ValueError("a full refresh needs the fact's fresh rows")
        fact.write(fresh)
    for table, build in derived.items():
        table.write(build(fact.read()))


REFRESH_MODES = ("full", "dataOnly", "clearValues", "automatic")


def refresh_partitions(spark: SparkSession, df: DataFrame, path: str, by: str,
                       partitions: Sequence[str] | None, mode: str = "full") -> list[str]:
    """Reload only the named partitions of a table partitioned by ``by``.

    * ``full`` / ``dataOnly``: rewrite each requested partition from ``df``;
      a requested partition with no rows is cleared.
    * ``clearValues``: empty the requested partitions.
    * ``automatic``: write only requested partitions not yet stored.

    Dynamic partition overwrite leaves every other partition's files alone;
    a requested partition that gets no rows is overwritten with an empty file.
    An empty partition list or an unknown mode is an error; :func:`refresh_table`
    refreshes or recalculates whole tables.  Returns the partitions written or cleared.
    """
    if mode not in REFRESH_MODES:
        raise ValueError(f"unknown refresh mode {mode!r}")
    if not partitions:
        raise ValueError("no partitions requested")
    requested = [str(p) for p in partitions]
    stored = {name.split("=", 1)[1] for name, is_dir in files.list_names(spark, path)
              if is_dir and name.startswith(f"{by}=")}
    if mode == "automatic":
        requested = [p for p in requested if p not in stored]
        if not requested:
            return []
    if mode == "clearValues":
        rows = df.limit(0)
    else:
        rows = df.filter(F.col(by).isin(requested))
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    obs = Observation(f"refresh-{uuid.uuid4().hex}")
    (rows.observe(obs, F.collect_set(F.col(by)).alias("written"))
     .write.mode("overwrite").partitionBy(by).parquet(path))
    written = set(obs.get["written"] or [])
    empty = rows.drop(by).limit(0)
    for part in requested:
        if part not in written and part in stored:
            empty.write.mode("overwrite").parquet(f"{path}/{by}={part}")
    return requested


PARTITION_COLUMN = "__key_part"


class PartitionedTarget:
    """A keyed table partitioned on its key, where a merge rewrites only the partitions its batch touches.

    With a single integral key the partitions are key ranges of ``width``
    (record ids grow, so new rows and recent changes cluster in the newest
    ranges).  With several keys they are ranges of the integral key column
    that spans most numbers, up to ``buckets`` of them over the rows first loaded,
    with ``range_rows`` rows or more each on average;
    without an integral key they are ``buckets`` hash buckets.  A merge
    reads only the touched partitions, merges them with the batch and writes
    them to a new version folder.  A small pointer file names the version of
    every partition, the ranges and the table's columns; it is replaced in one
    step once all new files are written.  A column that a batch adds is kept:
    partitions written before it read as NULL there.  A job stopped before that leaves the table as it was, so a rerun
    gives the same rows, and untouched partitions keep their files.  Replaced
    versions stay on disk for readers that still use them.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], width: int = 1_000_000,
                 buckets: int = 256, range_rows: int = 1_000):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.width = width
        self.buckets = buckets
        self.range_rows = range_rows

    def _pointer(self) -> dict:
        text = files.read_text(self.spark, f"{self.path}/_CURRENT")
        return json.loads(text) if text else {}

    def _integral_keys(self, df: DataFrame) -> list[str]:
        return [k for k in self.keys if dict(df.dtypes).get(k) in ("bigint", "int", "smallint", "tinyint")]

    def _measured_ranges(self, df: DataFrame) -> list | None:
        """The column and width of the key ranges for a table that begins with ``df``, or None for hash buckets."""
        columns = self._integral_keys(df)
        if not columns:
            return None
        if len(self.keys) == 1:
            return [columns[0], self.width]
        spans = df.agg(F.count(F.lit(1)).alias("__rows"),
                       *[(F.max(c).cast("double") - F.min(c)).alias(c) for c in columns]).first().asDict()
        column = max(columns, key=lambda c: spans[c] or 0)
        return [column, int((spans[column] or 0) // min(self.buckets, 1 + spans["__rows"] // self.range_rows)) + 1]

    def _part(self, df: DataFrame, ranges: list | None) -> F.Column:
        if ranges:
            return F.floor(F.col(ranges[0]) / F.lit(ranges[1])).cast("bigint")
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("bigint")

    def _stored_part(self, df: DataFrame) -> F.Column:
        """The partition of each row of a batch in the stored table."""
        pointer = self._pointer()
        single = [self.keys[0], self.width] if len(self.keys) == 1 and self._integral_keys(df) else None
        return self._part(df, pointer.get("ranges", single))

    def _versions(self) -> dict[str, str]:
        """The version folder that holds each partition now, by partition folder."""
        return self._pointer().get("partitions", {})

    def _stored(self) -> DataFrame:
        pointer = self._pointer()
        folders = [f"{self.path}/{version}/{part}" for part, version in sorted(pointer["partitions"].items())]
        schema = StructType.fromJson(pointer["schema"])
        return self.spark.read.schema(schema).option("basePath", self.path).parquet(*folders).drop("version")

    def _write(self, df: DataFrame, kept: dict[str, str], ranges: list | None) -> None:
        """Write partitions as a new version, then point to them and to the ``kept`` ones."""
        version = f"version={uuid.uuid4().hex}"
        df.write.partitionBy(PARTITION_COLUMN).parquet(f"{self.path}/{version}")
        written = [name for name, folder in files.list_names(self.spark, f"{self.path}/{version}")
                   if folder and name.startswith(f"{PARTITION_COLUMN}=")]
        files.write_text(self.spark, f"{self.path}/_CURRENT", json.dumps({
            "partitions": kept | dict.fromkeys(written, version), "ranges": ranges,
            "schema": df.drop(PARTITION_COLUMN).schema.jsonValue()}))

    def exists(self) -> bool:
        """Whether the table holds data: replacing it with no rows leaves no partitions."""
        return bool(self._versions())

    def read(self) -> DataFrame:
        return self._stored().drop(PARTITION_COLUMN)

    def replace(self, df: DataFrame) -> None:
        """Replace the whole table."""
        ranges = self._measured_ranges(df)
        self._write(df.withColumn(PARTITION_COLUMN, self._part(df, ranges)), {}, ranges)

    def stage(self, batch: DataFrame, path: str) -> tuple[int, list[int]]:
        """Stage ``batch`` at ``path``; returns its row count and the partitions it touches.

        Both are observed while the stage is written, so no extra pass over
        the batch is needed to find the partitions a merge will rewrite.
        """
        obs = Observation(f"stage-partitions-{uuid.uuid4().hex}")
        (batch.observe(obs, F.count(F.lit(1)).alias("rows"), F.collect_set(self._stored_part(batch)).alias("parts"))
         .write.mode("overwrite").parquet(path))
        return int(obs.get["rows"]), sorted(p for p in obs.get["parts"] if p is not None)

    def merge_with_counts(self, batch: DataFrame, order_by: Sequence[str] | None = None,
                          touched: list[int] | None = None):
        """Upsert ``batch`` and count its rows, keys updated and keys inserted.

        The counts compare the batch with the touched partitions only, since
        a key can only live in its own partition; no other part of the table
        is read.  ``touched`` may come from :meth:`stage`.  Returns (touched
        partitions, counts row).
        """
        from tidemark.operators.incremental import merge_counts

        if touched is None:
            tagged = batch.withColumn(PARTITION_COLUMN, self._stored_part(batch))
            touched = sorted(r[0] for r in tagged.select(PARTITION_COLUMN).distinct().collect() if r[0] is not None)
        if self.exists():
            current = self._stored().filter(F.col(PARTITION_COLUMN).isin(touched))
        else:
            current = batch.limit(0)
        counts = merge_counts(current.select(*self.keys), batch, self.keys).first()
        self.merge(batch, order_by=order_by, touched=touched)
        return touched, counts

    def merge(self, batch: DataFrame, keys: Sequence[str] | None = None,
              order_by: Sequence[str] | None = None, touched: list[int] | None = None,
              newer_wins: bool = False) -> list[int]:
        """Upsert ``batch`` by the table's key; returns the partitions rewritten.

        With ``newer_wins`` a batch row replaces a stored row only when it is
        not older under ``order_by`` (NULL lowest).

        The touched partition numbers (at most one per batch key range or
        bucket) are the only values collected to the driver.
        """
        from tidemark.operators.incremental import merge_newer, merge_upsert, one_row_per_key

        if newer_wins and not order_by:
            raise ValueError("newer_wins needs order_by")
        if keys is not None and list(keys) != self.keys:
            raise ValueError(f"target is keyed on {self.keys}, not {list(keys)}")
        batch = one_row_per_key(batch, self.keys, order_by)
        tagged = batch.withColumn(PARTITION_COLUMN, self._stored_part(batch))
        if touched is None:
            touched = sorted(r[0] for r in tagged.select(PARTITION_COLUMN).distinct().collect() if r[0] is not None)
        if not self.exists():
            self.replace(batch)
            return touched
        stored = self._stored()
        # NULL keys never match, yet their rows share one partition, which a batch with a NULL key
        # rewrites: read it as well, so the rows already stored there are kept.
        current = stored.filter(F.col(PARTITION_COLUMN).isin(touched) | F.col(PARTITION_COLUMN).isNull())
        for column in batch.columns:
            if column not in stored.columns:
                current = current.withColumn(column, F.lit(None).cast(batch.schema[column].dataType))
        if newer_wins:
            merged = merge_newer(current, tagged, self.keys, order_by)
        else:
            merged = merge_upsert(current, tagged, self.keys)
        self._write(merged.select(*current.columns), self._versions(), self._pointer()["ranges"])
        return touched
