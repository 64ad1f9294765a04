"""Exact search for the largest inner products with a ball tree per shard.

A ball tree groups near vectors; no vector of a ball can have a larger product with a query than the
centre's product plus the query's length times the radius. Each query opens balls in the order of that
bound and stops at the first that cannot reach its current k-th score. Queries bring that score along from
their first shard, so that other shards start with it.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vectors import best, matrix, ranked, usable
from tidemark.session import new_work_dir

#: Vectors in a shard, in a leaf of its tree, and queries sent to a shard together.
SHARD_ROWS, LEAF_ROWS, QUERY_ROWS = 20_000, 128, 2_000


@dataclass
class BallTree:
    """Node n has the children 2n + 1 and 2n + 2 and the rows from ``starts[n]`` to ``ends[n]``."""

    ids: np.ndarray
    rows: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, rows: np.ndarray) -> BallTree:
        """Halve each node along the axis on which it is widest, to leaves of at most ``LEAF_ROWS`` rows."""
        depth = max(0, int(np.ceil(np.log2(max(1, len(rows)) / LEAF_ROWS))))
        count, order = 2 ** (depth + 1) - 1, np.arange(len(rows))
        starts, ends = np.zeros(count, int), np.full(count, len(rows))
        centres, radii = np.zeros((count, rows.shape[1])), np.zeros(count)
        for node in range(count):
            own = rows[order[starts[node]:ends[node]]]
            centres[node] = own.mean(axis=0)
            radii[node] = np.sqrt(((own - centres[node]) ** 2).sum(axis=1).max())
            if 2 * node + 1 < count:
                half = len(own) // 2
                axis = np.argpartition(own[:, np.argmax(np.ptp(own, axis=0))], half)
                order[starts[node]:ends[node]] = order[starts[node]:ends[node]][axis]
                cut = starts[node] + half
                starts[2 * node + 1], ends[2 * node + 1] = starts[node], cut
                starts[2 * node + 2], ends[2 * node + 2] = cut, ends[node]
        return cls(ids[order], rows[order], centres, radii, starts, ends)

    def search(self, own: int, query: np.ndarray, bounds: np.ndarray, count: int, least: float) -> list[tuple[float, int]]:
        """The ``count`` best rows other than ``own`` that reach ``least``, as score and id."""
        scores, ids = np.zeros(0), np.zeros(0, np.int64)
        queue = [(-bounds[0], 0)]
        while queue and -queue[0][0] >= least:
            node = heapq.heappop(queue)[1]
            if 2 * node + 1 < len(self.radii):
                for child in (2 * node + 1, 2 * node + 2):
                    if bounds[child] >= least:
                        heapq.heappush(queue, (-bounds[child], child))
                continue
            rows = slice(self.starts[node], self.ends[node])
            products = self.rows[rows] @ query
            keep = (products >= least) & (self.ids[rows] != own)
            if keep.any():
                scores, ids = np.append(scores, products[keep]), np.append(ids, self.ids[rows][keep])
                order = best(scores, ids, count)
                scores, ids = scores[order], ids[order]
                if len(scores) == count:
                    least = max(least, scores[-1])
        return list(zip(scores, ids))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, what no row of the node exceeds; rounding is allowed for."""
        lengths = np.sqrt((queries ** 2).sum(axis=1))[:, None]
        reach = queries @ self.centres.T + lengths * self.radii
        return reach + 1e-9 * (1 + np.abs(reach) + lengths * self.radii)


def top_products(vectors: DataFrame, is_query: Column, count: int = 5, scale: int = 256, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Each query's ``count`` rows with the largest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components x are taken as ``floor(scale * x)``, so products are whole numbers, exact up to 2 ** 53. The
    search covers all rows but those with the query's id; ties go to the smaller id. ``is_query`` is a
    condition on ``id``. Vectors that are null, empty or have a component that is null or not finite take no
    part; vectors meet only those of their own width. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    folder = new_work_dir(spark, "top-products")
    rows = usable(vectors, id_column, vector_column)
    widths = {row.width: -(-row.n // SHARD_ROWS) for row in rows.groupBy("width").agg(F.count("*").alias("n")).collect()}
    if not widths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    shards = F.create_map(*[F.lit(int(x)) for pair in widths.items() for x in pair])[F.col("width")]

    def whole(table: pa.Table) -> np.ndarray:
        return np.floor(scale * matrix(table["vector"], table["width"][0].as_py()))

    def build(table: pa.Table) -> pa.Table:
        tree = BallTree.of(np.asarray(table["id"]), whole(table))
        return pa.table({"width": table["width"][:1], "shard": table["shard"][:1], "tree": [pickle.dumps(vars(tree))]})

    def gather(table: pa.Table) -> pa.Table:
        return pa.table({"width": table["width"][:1], "home": table["home"][:1], "shards": table["shards"][:1],
                         "queries": [pickle.dumps((np.asarray(table["id"]), whole(table), np.full(len(table), -np.inf)))]})

    (rows.withColumn("shard", F.pmod(F.xxhash64("id"), shards)).groupBy("width", "shard")
     .applyInArrow(build, "width int, shard long, tree binary").write.parquet(f"{folder}/trees"))
    trees = spark.read.parquet(f"{folder}/trees")
    queries = rows.where(is_query)
    blocks = -(-queries.count() // QUERY_ROWS) or 1
    (queries.withColumn("shards", shards.cast("long")).withColumn("home", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)))
     .groupBy("width", "home").applyInArrow(gather, "width int, home long, shards long, queries binary")
     .write.parquet(f"{folder}/queries"))
    queries = spark.read.parquet(f"{folder}/queries")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, block, width, home, shards in zip(*[batch.column(c) for c in ("tree", "queries", "width", "home", "shards")]):
                tree = BallTree(**pickle.loads(tree.as_py()))
                ids, rows, least = pickle.loads(block.as_py())
                bounds = tree.bounds(rows)
                found = [tree.search(*query, count, start) for *query, start in zip(ids, rows, bounds, least)]
                least = np.array([own[-1][0] if len(own) == count else start for own, start in zip(found, least)])
                yield pa.record_batch({
                    "width": pa.array([width.as_py()], pa.int32()), "home": pa.array([home.as_py()], pa.int64()),
                    "shards": pa.array([shards.as_py()], pa.int64()), "queries": [pickle.dumps((ids, rows, least))],
                    "found": pa.array([[{"query_id": int(q), "vec_id": int(v), "score": int(s)}
                                        for q, own in zip(ids, found) for s, v in own]],
                                      pa.list_(pa.struct({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()})))})

    def visit(queries: DataFrame) -> DataFrame:
        return queries.join(trees, ["width", "shard"]).select("width", "home", "shards", "queries", "tree").mapInArrow(
            search, "width int, home long, shards long, queries binary, "
                    "found array<struct<query_id:bigint,vec_id:bigint,score:bigint>>")

    first = F.pmod("home", "shards")
    visit(queries.withColumn("shard", first)).write.parquet(f"{folder}/first")
    seen = spark.read.parquet(f"{folder}/first")
    others = F.explode(F.filter(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1), lambda shard: shard != first))
    later = visit(seen.drop("found").withColumn("shard", others))
    return ranked(seen.select(F.inline("found")).union(later.select(F.inline("found"))), count)


def run_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest products of every fiftieth embedding with all others."""
    return top_products(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 50 == 0)
