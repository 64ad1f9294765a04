"""Toxicity by a classifier chain over the words of a text.

Categories are predicted one after the other by linear models. Each model also sees the probabilities of
all earlier categories. While a later model is trained, these come from earlier models that never saw the
row (out-of-fold), as they will when unseen texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.text_arrays import byte_column, text_slices, word_hashes

#: Words are hashed to this many weights.
BUCKETS = 1 << 18

#: Beginnings of words count as well, for word forms that no training text has.
STEM_BYTES = 5

#: Labelled rows used for training at most, taken in the order of a hash of their ids.
TRAINING_ROWS = 15_000

#: A word must be in so many training texts to get a weight.
LEAST_TEXTS = 5

FOLDS, STEPS, PENALTY = 3, 60, 1e-4


@dataclass
class Words:
    """Which distinct hashed words each of ``count`` texts has, text by text."""

    rows: np.ndarray
    buckets: np.ndarray
    count: int

    @classmethod
    def of(cls, column: pa.Array) -> Words:
        texts = byte_column(column)
        words, bounds = word_hashes(*texts)
        stems = word_hashes(*texts, most=STEM_BYTES)[0] + np.uint64(1)
        rows = np.repeat(np.arange(len(column)), np.diff(bounds)) * BUCKETS
        keys = np.unique([rows + (hashes % np.uint64(BUCKETS)).astype(np.int64) for hashes in (words, stems)])
        return cls(keys // BUCKETS, keys % BUCKETS, len(column))

    def total(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.buckets], self.count)

    def where(self, chosen: np.ndarray) -> Words:
        """Only the texts at the true places, numbered anew."""
        keep = chosen[self.rows]
        return Words((np.cumsum(chosen) - 1)[self.rows[keep]], self.buckets[keep], int(chosen.sum()))


@dataclass
class Linear:
    """A logistic model: a weight for each word, for each earlier category and for every text."""

    words: np.ndarray
    earlier: np.ndarray
    always: float

    def chances(self, words: Words, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(words.total(self.words) + earlier @ self.earlier + self.always, -30, 30)))


def fit(words: Words, earlier: np.ndarray, marks: np.ndarray) -> Linear:
    """Minimise the log loss with a penalty on large weights, in steps scaled by each weight's own gradients.

    A word counts by the log ratio of its frequencies in marked and other texts, less two standard errors,
    so that the many words that differ by chance stay out.
    """
    spread = np.bincount(words.buckets, minlength=BUCKETS) >= LEAST_TEXTS
    kept = Words(words.rows[spread[words.buckets]], words.buckets[spread[words.buckets]], words.count)
    among = np.bincount(kept.buckets, marks[kept.rows], BUCKETS) + 0.5
    others = np.bincount(kept.buckets, 1 - marks[kept.rows], BUCKETS) + 0.5
    ratio = np.log(among / others) - np.log((marks.sum() + 1) / (words.count - marks.sum() + 1))
    scale = np.sign(ratio) * np.maximum(0, np.abs(ratio) - 2 * np.sqrt(1 / among + 1 / others)) * spread
    ends = BUCKETS + earlier.shape[1]
    weights, drift, size = np.zeros(ends + 1), np.zeros(ends + 1), np.zeros(ends + 1)
    rate = np.clip(marks.mean() if len(marks) else 0.5, 1e-4, 1 - 1e-4)
    weights[-1] = np.log(rate / (1 - rate))
    for step in range(1, STEPS + 1):
        model = Linear(weights[:BUCKETS] * scale, weights[BUCKETS:ends], weights[-1])
        off = (model.chances(kept, earlier) - marks) / max(1, len(marks))
        slope = np.concatenate([np.bincount(kept.buckets, off[kept.rows], BUCKETS) * scale, off @ earlier, [off.sum()]])
        slope[:ends] += PENALTY * weights[:ends]
        drift = 0.9 * drift + 0.1 * slope
        size = 0.99 * size + 0.01 * slope ** 2
        weights = weights - 0.1 * (drift / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-6)
    return Linear(weights[:BUCKETS] * scale, weights[BUCKETS:ends], weights[-1])


def fit_chain(words: Words, marks: np.ndarray) -> list[Linear]:
    """One model for each column of ``marks``, later ones with out-of-fold probabilities of earlier ones."""
    fold = np.arange(words.count) % FOLDS
    earlier, chain = np.zeros((words.count, 0)), []
    for category in range(marks.shape[1]):
        own = marks[:, category]
        chain.append(fit(words, earlier, own))
        if category + 1 < marks.shape[1]:
            unseen = np.zeros(words.count)
            for k in range(FOLDS):
                model = fit(words.where(fold != k), earlier[fold != k], own[fold != k])
                unseen[fold == k] = model.chances(words.where(fold == k), earlier[fold == k])
            earlier = np.column_stack([earlier, unseen])
    return chain


def toxicity(docs: DataFrame, labels: DataFrame, categories: list[str], id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """Score every row for each category: ``doc_id`` and a double ``p_<category>`` each, in chain order.

    ``labels`` has the id column and an integer column of 0 and 1 for each category; rows with a null among
    them are not learnt from. At most ``TRAINING_ROWS`` rows are. Null and empty texts get the chances of a
    text without words. Repeated rows are scored alike. Without labels every chance is 0.5. An empty table
    gives no rows. Other columns are left out.
    """
    source = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    chosen = (labels.select(F.col(id_column).cast("long").alias("id"), *[F.col(c).cast("double") for c in categories])
              .dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS))

    def shorten(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words = Words.of(batch.column("text"))
            bounds = np.searchsorted(words.rows, np.arange(words.count + 1))
            yield pa.record_batch({
                "id": batch.column("id"), "marks": batch.column("marks"),
                "words": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(words.buckets, pa.int32()))})

    rows = (source.join(F.broadcast(chosen), "id").select("id", "text", F.array(*categories).alias("marks"))
            .mapInArrow(shorten, "id long, marks array<double>, words array<int>").toArrow().sort_by("id"))
    lists = rows["words"].combine_chunks()
    words = Words(np.repeat(np.arange(len(rows)), np.diff(np.asarray(lists.offsets))) if len(rows) else np.zeros(0, int),
                  np.asarray(lists.flatten(), np.int64), len(rows))
    marks = np.asarray(rows["marks"].combine_chunks().flatten()).reshape(-1, len(categories))
    chain = fit_chain(words, marks)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, earlier = Words.of(batch.column("text")), np.zeros((len(batch), 0))
            for model in chain:
                earlier = np.column_stack([earlier, model.chances(words, earlier)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, earlier.T.copy())],
                                             ["doc_id", *[f"p_{c}" for c in categories]])

    return source.mapInArrow(score, ", ".join(["doc_id long", *[f"`p_{c}` double" for c in categories]]))


def held_out() -> Column:
    """The third of all ids that no training sees."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents: poor text first, as it can look abusive to a word model, then toxic text."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    scores = toxicity(spark.read.parquet(f"{folder}/documents.parquet"), marks, ["poor", "toxic"])
    return scores.select("doc_id", held_out().alias("held_out"), "p_poor", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))
