"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and indexes every vector. A query walks it best bin first: a priority
queue holds all branches seen so far, nearest centre first, and gives the leaves in the order in which they
are likely to hold neighbours. How many leaves are visited is widened on sample queries until they find
enough of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.vectors import best, matrix, ranked, usable
from tidemark.session import new_work_dir

#: Vectors that the tree is fitted on at most, in the order of a hash of their ids, and those in a leaf.
SAMPLE_ROWS, LEAF_ROWS, BRANCHES = 50_000, 100, 8

#: Share of true neighbours that the sample queries must find, and how many queries are tried.
RECALL, TRIALS = 0.97, 500

#: Rows of either side that one task compares.
MEMBER_ROWS, QUERY_ROWS = 8_192, 1_024


@dataclass
class Tree:
    """``children[n]`` are a node's children, or none for a leaf; ``leaf[n]`` numbers the leaves."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0

    def grow(self, rows: np.ndarray, random: np.random.Generator) -> int:
        """Add a node for unit vectors, split by k-means until a leaf is small or its vectors are equal."""
        node = len(self.centres)
        self.centres.append(rows.mean(axis=0))
        self.children.append([])
        self.leaf.append(-1)
        groups = split(rows, random) if len(rows) > LEAF_ROWS else []
        if len(groups) > 1:
            self.children[node] = [self.grow(rows[group], random) for group in groups]
        else:
            self.leaf[node], self.leaves = self.leaves, self.leaves + 1
        return node

    def distances(self, queries: np.ndarray) -> list[list[float]]:
        """How far each query is from each node's centre, squared, less the query's own square."""
        centres = np.stack(self.centres)
        return ((centres ** 2).sum(axis=1) - 2 * queries @ centres.T).tolist()

    def visits(self, distances: list[float], most: int, sizes: np.ndarray | None = None, rows: int = 0) -> list[int]:
        """The first ``most`` leaves for a query's distances, best bin first, and more until they hold ``rows`` rows."""
        queue, found, held = [(distances[0], 0)], [], 0
        while queue and (len(found) < most or held < rows):
            node = heapq.heappop(queue)[1]
            if not self.children[node]:
                found.append(self.leaf[node])
                held += 0 if sizes is None else int(sizes[self.leaf[node]])
            for child in self.children[node]:
                heapq.heappush(queue, (distances[child], child))
        return found

    def home(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into, always following the nearest centre."""
        found, open_nodes = np.zeros(len(rows), int), [(0, np.arange(len(rows)))]
        while open_nodes:
            node, own = open_nodes.pop()
            if not self.children[node]:
                found[own] = self.leaf[node]
            elif len(own):
                near = nearest_centre(rows[own], np.stack([self.centres[c] for c in self.children[node]]))
                open_nodes += [(child, own[near == k]) for k, child in enumerate(self.children[node])]
        return found


def nearest_centre(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


def split(rows: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
    """Row numbers of up to ``BRANCHES`` clusters after ten rounds of k-means."""
    centres = rows[random.choice(len(rows), BRANCHES, replace=False)]
    for _ in range(10):
        near = nearest_centre(rows, centres)
        centres = np.stack([rows[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(BRANCHES)])
    near = nearest_centre(rows, centres)
    return [group for k in range(BRANCHES) if len(group := np.flatnonzero(near == k))]


def calibrated(tree: Tree, rows: np.ndarray, count: int) -> int:
    """How many leaves to visit: widened by a quarter, from one, until sample queries find enough true neighbours."""
    homes, depths = tree.home(rows), []
    for at in range(0, min(TRIALS, len(rows)), 50):
        trials = rows[at:min(at + 50, TRIALS)]
        for place, (products, distances) in enumerate(zip(trials @ rows.T, tree.distances(trials)), at):
            products[place] = -np.inf
            near = np.argpartition(-products, min(count, len(rows)) - 1)[:count]
            depths.append(np.argsort(tree.visits(distances, tree.leaves))[homes[near]])
    most = 1
    while most < tree.leaves and (np.concatenate(depths) < most).mean() < RECALL:
        most = min(tree.leaves, most + -(-most // 4))
    return most


def shards(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each leaf's first shard and how many it fills: neighbouring leaves share one, large leaves are split."""
    first, parts = np.zeros(len(sizes), int), np.maximum(1, -(-sizes // MEMBER_ROWS))
    shard = filled = 0
    for leaf, size in enumerate(sizes):
        if filled and filled + size > MEMBER_ROWS:
            shard, filled = shard + 1, 0
        first[leaf] = shard
        if parts[leaf] > 1:
            shard += parts[leaf]
        else:
            filled += size
    return first, parts


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def nearest(vectors: DataFrame, is_query: Column, count: int = 5, id_column: str = "vec_id",
            vector_column: str = "embedding") -> DataFrame:
    """Each query's ``count`` nearest rows by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Rows with the query's id are left out; ties go to the smaller id. ``is_query`` is a condition on ``id``.
    Vectors that are null, empty, zero or have a component that is null or not finite take no part. Only vectors
    of one width can be compared, so each width is searched by itself. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = usable(vectors, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    found = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for (width,) in sorted(rows.select("width").distinct().collect()):
        found = found.unionByName(nearest_of_width(rows.where(F.col("width") == width).select("id", "vector"),
                                                   width, is_query, count))
    return found


def nearest_of_width(rows: DataFrame, width: int, is_query: Column, count: int) -> DataFrame:
    """The search among vectors of one width, given as ``id`` and ``vector``.

    Neighbouring leaves share a shard, and a leaf with any share of all rows is split over several; a query
    goes once to each shard that it visits.
    """
    spark = rows.sparkSession
    sample = unit(matrix(rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").toArrow()["vector"], width))
    tree = Tree()
    tree.grow(sample, np.random.default_rng(0))
    most = calibrated(tree, sample, count)

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                homes = tree.home(unit(matrix(batch.column("vector"), width)))
                yield pa.record_batch({"leaf": pa.array(homes, pa.int32()), "id": batch.column("id"), "vector": batch.column("vector")})

    folder = new_work_dir(spark, "nearest")
    rows.mapInArrow(place, "leaf int, id long, vector array<double>").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    sizes = np.zeros(tree.leaves, int)
    for leaf, size in members.groupBy("leaf").count().collect():  # one row per leaf of the bounded tree
        sizes[leaf] = size
    first, parts = shards(sizes)

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), QUERY_ROWS):
                batch, found = whole.slice(at, QUERY_ROWS), []
                for row, distances in enumerate(tree.distances(unit(matrix(batch.column("vector"), width)))):
                    leaves = np.sort(tree.visits(distances, most, sizes, count + 1))
                    leaves, spread = np.repeat(leaves, parts[leaves]), parts[leaves]
                    of = first[leaves] + np.arange(len(leaves)) - np.repeat(np.cumsum(spread) - spread, spread)
                    cuts = np.flatnonzero(np.diff(of, prepend=-1))
                    found += [(row, shard, own) for shard, own in zip(of[cuts].tolist(), np.split(leaves, cuts[1:]))]
                places, to, leaves = zip(*found)
                yield pa.record_batch({"shard": pa.array(to, pa.int32()), "leaves": pa.array(leaves, pa.list_(pa.int32())),
                                       "id": batch.column("id").take(pa.array(places)), "vector": batch.column("vector").take(pa.array(places))})

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(queries) and len(members):
            members = members.sort_by("leaf")
            ids, own, leaves = np.asarray(members["id"]), matrix(members["vector"], width), np.asarray(members["leaf"])
            lengths, near = np.sqrt((own ** 2).sum(axis=1)), unit(own)
            asked = matrix(queries["vector"], width)
            turned, products = unit(asked), np.full((len(asked), len(own)), -np.inf)
            visits = queries["leaves"].combine_chunks()
            visited, by = np.asarray(visits.flatten()), np.repeat(np.arange(len(asked)), np.asarray(visits.value_lengths()))
            order = np.argsort(visited, kind="stable")
            visited, by = visited[order], by[order]
            for leaf in np.unique(leaves):
                a, b = np.searchsorted(leaves, [leaf, leaf + 1])
                visitors = by[slice(*np.searchsorted(visited, [leaf, leaf + 1]))]
                products[visitors, a:b] = turned[visitors] @ near[a:b].T
            for query, row, rough in zip(np.asarray(queries["id"]), asked, products):
                rough[ids == query] = -np.inf
                least = np.partition(rough, len(rough) - count)[len(rough) - count] if len(rough) > count else -np.inf
                # All that rounding may have pushed below the last place is scored exactly.
                places = np.flatnonzero((rough >= least - 1e-9) & (rough > -np.inf))
                scores = (own[places] * row).sum(axis=1) / (lengths[places] * np.sqrt((row ** 2).sum()))
                order = best(scores, ids[places], count)
                found.append((np.full(len(order), query), ids[places][order], scores[order]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    rows.where(is_query).mapInArrow(probe, "shard int, leaves array<int>, id long, vector array<double>").write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    asked = queries.groupBy("shard").agg(F.ceil(F.count("*") / QUERY_ROWS).cast("int").alias("blocks"))
    of_leaf = spark.createDataFrame(pa.table({"leaf": pa.array(range(tree.leaves), pa.int32()), "first": first, "parts": parts}))
    shard = (F.col("first") + F.pmod(F.xxhash64("id"), "parts")).cast("int")
    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = queries.join(F.broadcast(asked), "shard").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    right = (members.join(F.broadcast(of_leaf), "leaf").withColumn("shard", shard).join(F.broadcast(asked), "shard")
             .select("shard", blocks.alias("block"), "leaf", "id", "vector"))
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    return ranked(found, count)


def run_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    return nearest(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 50 == 0)
