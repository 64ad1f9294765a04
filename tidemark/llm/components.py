"""Connected components of a distributed graph."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked id with the smallest id of its component: ``id``, ``component``.

    ``edges`` has two long columns. Every round hangs the larger neighbours of each id below its
    smallest neighbour, then the smaller ones, so that paths shrink to stars in about log(size) rounds, until
    only stars are left.  Smallest neighbours come from partial aggregates, so an id with very many edges is no hot group. Each
    round is stored in the shared work folder, which cuts the lineage.
    """
    spark = edges.sparkSession
    folder = new_work_dir(spark, "components")
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("id"), F.least(a, b).alias("to"))
    links.distinct().write.parquet(f"{folder}/edges")  # every round reads its links more than once
    links = spark.read.parquet(f"{folder}/edges")
    for turn in count():
        both = links.union(links.select(F.col("to"), F.col("id")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.col("id")).alias("least"))
        # Larger neighbours: an edge's upper end moves below the least neighbour of its lower end.
        large = (links.join(least.withColumnRenamed("id", "to"), "to").select("id", F.col("least").alias("to"))
                 .union(least.where("id > least").select("id", F.col("least").alias("to"))).distinct())
        # Smaller neighbours: all of them, and the id itself, move below the least.
        down = large.groupBy("id").agg(F.min("to").alias("least"))
        small = (large.join(down, "id").select(F.col("to").alias("id"), F.col("least").alias("to")).where("id > to")
                 .union(down.select("id", F.col("least").alias("to"))).distinct())
        path = f"{folder}/{turn}"
        small.write.parquet(path)
        links = spark.read.parquet(path)
        ends = links.select("id", F.lit(1).alias("below"), F.lit(0).alias("above")).union(
            links.select("to", F.lit(0), F.lit(1)))
        seen = ends.groupBy("id").agg(F.sum("below").alias("below"), F.max("above").alias("above"))
        if seen.where("below + above > 1").isEmpty():  # every id hangs from one other, and none from those
            break
    return links.select("id", F.col("to").alias("component")).union(
        links.select(F.col("to"), F.col("to")).distinct())
