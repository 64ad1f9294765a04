"""Vectors as blocks of rows, and the nearest of them found in parts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and its ``width``, without vectors that are null, empty or have a component that is null or not finite."""
    chosen = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return chosen.where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite).withColumn("width", F.size("vector"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of vectors of one width as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(column.flatten(), float).reshape(-1, width)


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, highest first, ties by smaller id."""
    if len(scores) > count:
        least = np.partition(scores, len(scores) - count)[len(scores) - count]
        places = np.flatnonzero(scores >= least)
        return places[np.lexsort((ids[places], -scores[places]))[:count]]
    return np.lexsort((ids, -scores))


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best rows of each ``query_id`` by ``score``, ties by smaller ``vec_id``, with their ``rank``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
