"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link.

    Alternates two steps that hang the neighbours of each node on its smallest
    neighbour, until nothing changes; the number of steps grows with the
    logarithm of the longest chain. Each step is written below ``folder``, so a
    lost executor costs one step. Joins shuffle both sides, so no links pass
    through the driver, however many there are.
    """
    spark = links.sparkSession
    links.select("src", "dst").where("src <> dst").distinct().write.parquet(f"{folder}/0")
    edges, last, step = spark.read.parquet(f"{folder}/0"), None, 0
    while True:
        both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # Large step: larger neighbours hang on the smallest of the node and its neighbours.
        _hang(both, F.col("dst") > F.col("src")).write.parquet(f"{folder}/{step}-large")
        edges = spark.read.parquet(f"{folder}/{step}-large")
        # Small step: so do the node and its smaller neighbours.
        turned = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        edges = _hang(turned, F.lit(True), itself=True)
        step += 1
        edges.write.parquet(f"{folder}/{step}")
        edges = spark.read.parquet(f"{folder}/{step}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == last:
            break
        last = state
    members = edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    return members.union(edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct())


def _hang(edges: DataFrame, moved, itself: bool = False) -> DataFrame:
    """Links (neighbour, smallest) of each ``src`` for the neighbours that ``moved`` selects."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least")).select(
        "src", F.least("src", "least").alias("least"))
    hung = edges.join(least.hint("merge"), "src").where(moved).select(F.col("dst").alias("node"), "least")
    if itself:
        hung = hung.union(least.select(F.col("src").alias("node"), "least"))
    return hung.where("node <> least").distinct().select(F.col("node").alias("src"), F.col("least").alias("dst"))
