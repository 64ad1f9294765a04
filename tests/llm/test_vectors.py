"""Vector searches against brute force, with copies, ties and vectors that take no part."""

import numpy as np
from pyspark.sql import functions as F

KIND = "vec_id long, embedding array<float>, width int, shard string"


def vectors_of(spark):
    random = np.random.default_rng(2)
    rows = random.normal(size=(12, 6)).repeat(50, axis=0) + random.normal(size=(600, 6)) / 5
    rows[100:220] = rows[100]  # a fifth of all rows are one vector
    odd = [None, [], [0.0] * 6, [1.0, None] + [0.0] * 4, [float("nan")] * 6]
    given = [(i, [float(x) for x in row], 1, "s") for i, row in enumerate(rows.astype(np.float32))]
    return rows.astype(np.float32).astype(float), spark.createDataFrame(
        given + [(1000 + i, row, 1, "s") for i, row in enumerate(odd)], KIND)


def ranks(found):
    out = {}
    for row in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
    return out


def brute(scores, own):
    ids = np.flatnonzero(np.arange(len(scores)) != own)
    return [(int(i), scores[i]) for i in ids[np.lexsort((ids, -scores[ids]))[:5]]]


def test_largest_products_are_exact(spark):
    from tidemark.llm.top_products import top_products
    rows, table = vectors_of(spark)
    found, whole = ranks(top_products(table, F.col("id") % 50 == 0)), np.floor(256 * rows)
    whole, zero = np.vstack([whole, np.zeros(6)]), 1002  # the zero vector takes part here
    for query in range(0, 600, 50):
        assert found[query] == [(zero if i == 600 else i, s) for i, s in brute(whole @ whole[query], query)]


def test_nearest_reaches_its_recall(spark):
    from tidemark.llm.nearest import nearest
    rows, table = vectors_of(spark)
    found = ranks(nearest(table, F.col("id") % 50 == 0))
    unit = rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))
    hits = [len({i for i, _ in found[q]} & {i for i, _ in brute((unit * unit[q]).sum(axis=1).round(12), q)}) for q in range(0, 600, 50)]
    assert sum(hits) / (5 * len(hits)) >= 0.9 and found[100][0][0] == 101


def test_small_leaves_still_give_all_neighbours(spark, monkeypatch):
    from tidemark.llm import nearest
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    monkeypatch.setattr(nearest, "calibrated", lambda tree, rows, count: 1)
    _, table = vectors_of(spark)
    found = nearest.nearest(table, F.col("id") % 50 == 0).groupBy("query_id").count().collect()
    assert found and {r["count"] for r in found} == {5}


def test_every_width_is_searched_by_itself(spark):
    from tidemark.llm.nearest import nearest
    _, table = vectors_of(spark)
    others = spark.createDataFrame([(2000, [1.0, 0.0], 1, "s"), (2001, [2.0, 0.5], 1, "s"), (2002, [0.0, 3.0], 1, "s"),
                                    (2050, [1.0, 2.0, 3.0], 1, "s")], KIND)
    found = ranks(nearest(table.union(others), F.col("id") % 50 == 0))
    assert [i for i, _ in found[2000]] == [2001, 2002] and len(found[50]) == 5 and 2050 not in found


def test_empty_tables(spark):
    from tidemark.llm.nearest import nearest
    from tidemark.llm.top_products import top_products
    _, table = vectors_of(spark)
    none = table.where("vec_id < 0")
    assert nearest(none, F.lit(True)).count() == 0 and top_products(none, F.lit(True)).count() == 0
