"""Text quality by a regularised quadratic discriminant over statistics of whole texts.

Good and poor texts each get a Gaussian over the same transformed statistics. Its covariance is shrunk
towards the common diagonal, so that rare or collinear statistics cannot make it singular. A score is the
difference of two log densities, each one triangular solve with a Cholesky factor found once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import byte_column, text_slices, word_hashes
from tidemark.session import new_work_dir

#: Weight of the common diagonal in each class's covariance.
SHRINKAGE = 0.1

#: Byte classes whose shares are statistics.
BYTE_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:!?'\"()-",
                b"#$%&*+/<=>@[\\]^_`{|}~", b" \t", b"\r\n", bytes(range(128, 256))]
STATISTICS = len(BYTE_CLASSES) + 6

_CLASSES = np.array([[byte in members for members in BYTE_CLASSES] for byte in range(256)], float)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text; null and empty texts get those of no bytes and no words.

    Log shares of the byte classes, then log length, bytes per word, byte entropy, distinct words against all
    words, the commonest word's share and the share of words that follow an equal word.
    """
    data, rows = byte_column(column)
    words, bounds = word_hashes(data, rows)
    found = np.zeros((len(column), STATISTICS))
    for row in range(len(column)):
        counts = np.bincount(data[rows[row]:rows[row + 1]], minlength=256)
        total = max(1, rows[row + 1] - rows[row])
        own = words[bounds[row]:bounds[row + 1]]
        times = np.unique(own, return_counts=True)[1] if len(own) else np.ones(1, int)
        shares = counts[counts > 0] / total
        found[row] = [*np.log(counts @ _CLASSES / total + 1e-3), np.log1p(total), np.log(total / max(1, len(own))),
                      -(shares * np.log(shares)).sum(), np.log(len(times)) - np.log(max(1, len(own))),
                      np.log(times.max() / max(1, len(own))), np.log((own[1:] == own[:-1]).mean() + 1e-3)
                      if len(own) > 1 else np.log(1e-3)]
    return found


@dataclass
class Discriminant:
    """Two Gaussians with their Cholesky factors' inverses; ``offsets`` hold log priors and determinants."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """From 0 to 1, 0.5 where both classes are equally likely; spread by the number of statistics."""
        density = [offset - 0.5 * (((rows - mean) @ factor.T) ** 2).sum(axis=1)
                   for mean, factor, offset in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip((density[0] - density[1]) / STATISTICS, -500, 500)))


def fit(sums: dict[tuple[int, int], float], shrinkage: float = SHRINKAGE) -> Discriminant:
    """The discriminant from each class's count, sums and sums of products, keyed by class and place.

    Without rows of both classes nothing can be told apart, and every score is 0.5.
    """
    size = STATISTICS + 1
    moments = np.array([[sums.get((label, place), 0.0) for place in range(size * size)] for label in (0, 1)])
    moments = moments.reshape(2, size, size)
    counts = moments[:, 0, 0]
    if not counts.all():
        return Discriminant(np.zeros((2, STATISTICS)), np.zeros((2, STATISTICS, STATISTICS)), np.zeros(2))
    means = moments[:, 0, 1:] / counts[:, None]
    spread = moments[:, 1:, 1:] / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    common = np.diag(np.einsum("c,cii->i", counts, spread) / counts.sum() + 1e-6)
    lower = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * common)
    determinants = np.log(np.einsum("cii->ci", lower)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(lower), np.log(counts / counts.sum()) - determinants)


def train(measured: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on all rows of ``measured`` (``id``, ``stats``) that ``labels`` (``id``, ``label``: 0 or 1) marks.

    Spark sums each class's moments; only these reach the driver.
    """
    def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, (STATISTICS + 1) ** 2))
        for batch in batches:
            rows = np.asarray(batch.column("stats").flatten()).reshape(-1, STATISTICS)
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            marks = np.asarray(batch.column("label"))
            for label in (0, 1):
                sums[label] += (rows[marks == label].T @ rows[marks == label]).ravel()
        labels, places = np.indices(sums.shape).reshape(2, -1)
        yield pa.record_batch({"label": pa.array(labels, pa.int32()), "place": pa.array(places, pa.int32()),
                               "value": pa.array(sums.ravel())})

    marked = measured.join(labels.where("label in (0, 1)"), "id").select("stats", F.col("label").cast("int"))
    total = marked.mapInArrow(moments, "label int, place int, value double").groupBy("label", "place").agg(F.sum("value"))
    return fit({(label, place): value for label, place, value in total.collect()})


def measured(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Each row's ``id`` and ``stats``."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            stats = statistics(batch.column("text"))
            yield pa.record_batch({"id": batch.column("id"), "stats": pa.ListArray.from_arrays(
                pa.array(np.arange(len(batch) + 1) * STATISTICS, pa.int32()), pa.array(stats.ravel()))})

    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(work, "id long, stats array<double>")


def good_documents(docs: DataFrame, model: Discriminant, text_column: str = "text", least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_column):
            yield batch.filter(pa.array(model.scores(statistics(batch.column(text_column))) >= least))

    return docs.mapInArrow(work, docs.schema)


def held_out(id_column: str = "doc_id"):
    """The third of all ids that no training sees."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def training_labels(labels: DataFrame) -> DataFrame:
    """``id`` and ``label`` of the rows that may be learnt from."""
    return labels.where(~held_out()).select(F.col("doc_id").alias("id"), F.col("quality").alias("label"))


def fit_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  ) -> tuple[Discriminant, DataFrame]:
    """Learn from ``labels`` (``id``, ``label``); also each document's stored ``id`` and ``stats``."""
    folder = f"{new_work_dir(docs.sparkSession, 'quality')}/stats"
    measured(docs, id_column, text_column).write.parquet(folder)
    stats = docs.sparkSession.read.parquet(folder)
    return train(stats, labels), stats


def score_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Learn from the ``labels`` (``id``, ``label``) and score every row: ``doc_id``, ``score``.

    A null text counts as empty, and empty texts get a score too. Repeated rows are scored alike; a label
    repeated for an id counts as often. An empty table gives no rows. Other columns are left out.
    """
    model, stats = fit_documents(docs, labels, id_column, text_column)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("stats").flatten()).reshape(-1, STATISTICS)
            yield pa.record_batch({"doc_id": batch.column("id"), "score": pa.array(model.scores(rows))})

    return stats.mapInArrow(work, "doc_id long, score double")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a third of the labels is held out for measuring accuracy."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scores = score_documents(spark.read.parquet(f"{folder}/documents.parquet"), training_labels(labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
