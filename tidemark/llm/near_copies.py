"""Near copies by min-max hashing, confirmed on full sets of shingles.

Each text is a set of word shingles. A permutation of the hash space gives two values of its signature,
the smallest and the largest hash, so half as many hash evaluations fill the same bands. Texts that
share a band form candidate families. Within a family, exact set sizes and overlaps decide the links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.text_arrays import byte_column, mix, shingle_hashes, text_slices, word_hashes
from tidemark.session import new_work_dir

#: 24 bands of 4 values miss a pair at a similarity of 0.85 once in 50 million, at 0.8 once in 300,000.
BANDS, BAND_VALUES = 24, 4

#: Texts whose sets are compared in one task; larger families are compared block by block.
BLOCK = 1024

#: Candidate ids are broadcast to the texts up to this many; above it, the texts are shuffled to them.
BROADCAST_IDS = 2_000_000

COLUMNS_AT_ONCE = 4096


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Each row's set size, fingerprint of the set and band keys; an empty set has neither of the last two."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.arange(1, BANDS * BAND_VALUES // 2 + 1, dtype=np.uint64)
        factors = mix(order * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
        for batch in text_slices(batches, "text"):
            sets, bounds = shingle_hashes(*word_hashes(*byte_column(batch.column("text"))), words)
            sizes = np.diff(bounds)
            filled = sizes > 0
            at = bounds[:-1][filled]
            bands = np.zeros((len(at), BANDS), np.uint64)
            prints = np.zeros((len(at), 2), np.uint64)
            if len(at):
                values = np.empty((len(at), BANDS * BAND_VALUES), np.uint64)
                for k, factor in enumerate(factors):
                    turned = sets * factor
                    values[:, 2 * k] = np.minimum.reduceat(turned, at)
                    values[:, 2 * k + 1] = np.maximum.reduceat(turned, at)
                for k in range(BAND_VALUES):
                    bands = mix(bands + values[:, k::BAND_VALUES] + np.arange(1, BANDS + 1, dtype=np.uint64))
                prints = np.stack([np.add.reduceat(mix(sets + np.uint64(k)), at) for k in (1, 2)], axis=1)
            lists = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(filled * BANDS)]), pa.int32()),
                pa.array(bands.view(np.int64).ravel()))
            marks = pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum(filled * 2)]), pa.int32()),
                pa.array(prints.view(np.int64).ravel()))
            yield pa.record_batch({"id": batch.column("id"), "mark": batch.column("mark"), "size": pa.array(sizes), "print": marks, "bands": lists})

    return docs.mapInArrow(work, "id long, mark long, size long, print array<long>, bands array<long>")


def linked(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the texts of each group, as edges to the smallest linked id of the group.

    ``members`` has the long columns ``group`` and ``id``, the ``text``, and the ``print`` that its set must have.
    """
    def compared(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.array([*map(len, sets)])
        hashes, places, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = np.cumsum(times > 1) - 1
        keep = times[places] > 1
        rows, columns = np.repeat(np.arange(len(ids)), sizes)[keep], shared[places[keep]]
        order = np.argsort(columns, kind="stable")
        rows, columns = rows[order], columns[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for at in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS_AT_ONCE):
            a, b = np.searchsorted(columns, [at, at + COLUMNS_AT_ONCE])
            block = np.zeros((len(ids), min(COLUMNS_AT_ONCE, columns[-1] + 1 - at)), np.float32)
            block[rows[a:b], columns[a:b] - at] = 1
            common += block @ block.T
        alike = 100 * common.astype(np.int64) >= percent * (sizes[:, None] + sizes - common.astype(np.int64))
        np.fill_diagonal(alike, True)
        labels = ids
        while True:
            lower = np.where(alike, labels, np.iinfo(np.int64).max).min(axis=1)
            if (lower == labels).all():
                return ids, labels
            labels = lower

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            ids, labels = compared(np.array(own_ids, np.int64), own_sets)
            return pa.record_batch({"a": pa.array(ids), "b": pa.array(labels)})

        group, own_ids, own_sets = None, [], []
        for batch in text_slices(batches, "text"):
            sets, bounds = shingle_hashes(*word_hashes(*byte_column(batch.column("text"))), words)
            marks = batch.column("print").to_pylist()
            for row, (key, own) in enumerate(zip(batch.column("group").to_pylist(), batch.column("id").to_pylist())):
                if key != group:
                    if own_ids:
                        yield done()
                    group, own_ids, own_sets = key, [], []
                part = sets[bounds[row]:bounds[row + 1]]
                if len(part) and np.add.reduce(mix(part + np.uint64(1))).view(np.int64) == marks[row][0]:
                    own_ids.append(own)
                    own_sets.append(part)
        if own_ids:
            yield done()

    return members.mapInArrow(work, "a long, b long").where("a <> b")


def judged(docs: DataFrame, words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """Each row's ``id``, the ``mark`` of its text, the ``size`` of its set, its ``component`` and whether it is ``kept``.

    Sets are linked by their fingerprints, since rows with other texts may share an id.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-copies")
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                         F.xxhash64(text_column).alias("mark"))
    signatures(source, words).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "mark")))
    sets = signed.where("size > 0").groupBy("print").agg(first.alias("first"), F.min("bands").alias("bands")).select(
        "print", F.col("print")[0].alias("node"), "first.id", "first.mark", "bands")
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    banded = sets.select("node", F.explode("bands").alias("band"))
    lowest = banded.groupBy("band").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(banded.join(lowest, "band").select("node", "least"))
    sized = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks")
    families.join(sized, "component").select("id", "component", "blocks", own.alias("block")).write.parquet(
        f"{folder}/families")
    families = spark.read.parquet(f"{folder}/families").withColumnRenamed("id", "node").join(
        sets.select("node", "id", "mark", "print"), "node")
    if spark.read.parquet(f"{folder}/families").count() <= BROADCAST_IDS:
        families = F.broadcast(families)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    members = (source.join(families, ["id", "mark"]).withColumn("other", other)
               .select(F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("group"),
                       F.col("node").alias("id"), "text", "print")
               .repartition("group").sortWithinPartitions("group"))
    components = connected_components(linked(members, words, percent)).withColumnRenamed("id", "node")
    components.join(sets, "node").groupBy("component").agg(F.min(F.struct("id", "mark")).alias("first")).write.parquet(
        f"{folder}/first")
    labels = components.join(spark.read.parquet(f"{folder}/first"), "component").select("node", "first")

    classes = sets.join(labels, "node", "left").select("print", F.coalesce("first", F.struct("id", "mark")).alias("first"))
    found = signed.select("id", "mark", "size", "print").join(classes, "print", "left")
    component = F.coalesce("first.id", "id")
    return found.select("id", "mark", "size", component.alias("component"), (
        (component == F.col("id")) & (F.coalesce("first.mark", "mark") == F.col("mark"))).alias("kept"))


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                text_column: str = "text") -> DataFrame:
    """One row per document with its group of near copies.

    Columns: ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words; a shorter text is one run),
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that is the document
    itself). Two texts are linked if ``percent`` of their united shingles are in both.

    Words are separated by space and the controls 0x09 to 0x0D; A-Z count as a-z. A text without words, or
    null, has no shingles and no links. Equal texts share one comparison, however many they are. Rows that
    repeat an id are judged each on its text and get the same component if the texts are alike. An empty
    table gives no rows. Other columns are left out.
    """
    return judged(docs, words, percent, id_column, text_column).select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"), "kept")


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, with all columns, less all but one of each group of near copies.

    The document with the smallest id stays. Of rows that repeat both id and text, one stays.
    """
    ids = docs.select(F.col(id_column).alias("id"))
    copies = judged(docs, words, percent, id_column, text_column).where("not kept").select("id", "mark").distinct()
    folder = new_work_dir(docs.sparkSession, "near-copies")
    copies.write.parquet(f"{folder}/copies")
    copies = docs.sparkSession.read.parquet(f"{folder}/copies")
    left = docs.join(F.broadcast(copies) if copies.count() <= BROADCAST_IDS else copies,
                     (docs[id_column] == copies["id"]) & (F.xxhash64(docs[text_column]) == copies["mark"]), "left_anti")
    twice = ids.groupBy("id").count().where("count > 1").select("id")
    if twice.isEmpty():
        return left
    again = left.join(twice, left[id_column].eqNullSafe(twice["id"]), "left_semi")
    return (left.join(twice, left[id_column].eqNullSafe(twice["id"]), "left_anti")
            .unionByName(again.dropDuplicates([id_column, text_column])))


def run_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents: runs of three words, 85 % in common."""
    return near_copies(spark.read.parquet(f"{folder}/documents.parquet"), words=3, percent=85)
