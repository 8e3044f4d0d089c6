"""Nearest neighbours by inner product with multi-probe p-stable hashing.

Each table projects vectors on a few random normal directions and cuts every
projection into slots; the slots of all directions name a bucket. A query's
neighbour may lie in another slot, with a probability that follows from the
query's projection and the slot's edges. The query therefore visits buckets from the
likeliest on, until it has probably met its neighbours. Candidates of all
tables are ranked by their exact inner product.

One more coordinate gives all vectors the same length, which makes the largest
inner product the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import erf

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatterlens.session import new_work_dir, ship_package

TABLES = 2
DIRECTIONS = 5
SLOTS = 4
# Visits of one table end when a neighbour has been met with this probability.
MET = 0.85
# The nearness of neighbours is measured on a sample of at most this many vectors.
SAMPLE = 2000
# Vectors of one table that are searched together in one task.
GROUP_ROWS = 20_000
_phi = np.vectorize(lambda x: 0.5 * (1 + erf(x / 2 ** 0.5)), otypes=[float])


class HashTables:
    def __init__(self, sample: np.ndarray, longest: float, vectors: int, k: int, seed: int = 7):
        """``sample`` are some of ``vectors`` vectors, of which the longest has length ``longest``."""
        self.longest = longest
        points = self.extended(sample)
        rng = np.random.default_rng(seed)
        self.directions = rng.standard_normal((TABLES, DIRECTIONS, points.shape[1]))
        projected = np.einsum("tdj,nj->tdn", self.directions, points)
        middle, spread = projected.mean(axis=2), projected.std(axis=2)
        # Inner edges of the slots, moved at random; the outer slots are open.
        width = np.maximum(spread, 1e-12)[..., None] * 4 / SLOTS
        shift = rng.uniform(-0.5, 0.5, (TABLES, DIRECTIONS, 1))
        self.edges = middle[..., None] + width * (np.arange(1, SLOTS) - SLOTS / 2 + shift)
        self.codes = np.indices((SLOTS,) * DIRECTIONS).reshape(DIRECTIONS, -1)
        products = self.as_queries(sample[:200]) @ points.T
        rank = min(len(sample) - 1, 1 + round(k * len(sample) / max(1, vectors)))
        near = np.sort(products, axis=1)[:, ::-1][:, rank]
        # A neighbour projects on average to this share of the query's
        # projection beyond the middle of all vectors, with this deviation. The
        # share is one that nine in ten queries' neighbours reach.
        self.share = float(np.clip(np.quantile(near, 0.1) / longest ** 2, 0, 1))
        asking = np.einsum("tdj,nj->tdn", self.directions, self.as_queries(sample)).std(axis=2)
        self.middle = middle
        self.deviation = np.sqrt(np.maximum(spread ** 2 - (self.share * asking) ** 2, (0.1 * spread) ** 2 + 1e-24))

    def extended(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(0, self.longest ** 2 - (x * x).sum(axis=1)))
        return np.column_stack([x, rest])

    def as_queries(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([x * (self.longest / np.linalg.norm(x, axis=1))[:, None], np.zeros(len(x))])

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table, as (tables, vectors)."""
        projected = np.einsum("tdj,nj->tdn", self.directions, self.extended(x))
        slots = (projected[..., None] >= self.edges[:, :, None]).sum(axis=3)
        return np.einsum("tdn,d->tn", slots, SLOTS ** np.arange(DIRECTIONS)[::-1])

    def visits(self, x: np.ndarray, table: int, met: float) -> list[np.ndarray]:
        """The buckets that each query visits in ``table``, likeliest first."""
        projected = self.as_queries(x) @ self.directions[table].T
        expected = self.middle[table] + self.share * projected
        below = _phi((self.edges[table] - expected[..., None]) / self.deviation[table][:, None])
        ends = np.concatenate([np.zeros((*projected.shape, 1)), below, np.ones((*projected.shape, 1))], axis=2)
        chance = np.diff(ends, axis=2)
        likely = np.ones((len(x), self.codes.shape[1]))
        for d in range(DIRECTIONS):
            likely *= chance[:, d, self.codes[d]]
        order = np.argsort(-likely, axis=1, kind="stable")
        total = np.cumsum(np.take_along_axis(likely, order, axis=1), axis=1)
        return [o[:1 + int(np.searchsorted(t, met))] for o, t in zip(order, total)]


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` finite components that aren't all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) == size) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def best_of_group(bases: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query in the buckets that it visits."""
    order = np.argsort(bases["bucket"].to_numpy(), kind="stable")
    bucket = bases["bucket"].to_numpy()[order]
    ids = bases["id"].to_numpy()[order]
    vectors = np.stack(bases["vector"].to_numpy()[order]).astype(np.float64)
    visits = queries["visits"].to_numpy()
    query_ids = queries["id"].to_numpy()
    query_vectors = np.stack(queries["vector"].to_numpy()).astype(np.float64)
    visited = np.concatenate(visits)
    visitor = np.repeat(np.arange(len(queries)), [len(v) for v in visits])
    by_bucket = np.argsort(visited, kind="stable")
    visited, visitor = visited[by_bucket], visitor[by_bucket]
    scores = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    for b in np.unique(bucket):
        rows = visitor[slice(*np.searchsorted(visited, [b, b + 1]))]
        first, last = np.searchsorted(bucket, [b, b + 1])
        for i in range(0, len(rows), 512):
            some = rows[i:i + 512]
            for a in range(first, last, 4096):
                own = slice(a, min(last, a + 4096))
                # Summed in one fixed order, so that equal vectors tie exactly.
                products = np.einsum("ij,kj->ik", query_vectors[some], vectors[own])
                products[query_ids[some][:, None] == ids[own]] = -np.inf
                both = np.hstack([scores[some], products])
                names = np.hstack([found[some], np.broadcast_to(ids[own], products.shape)])
                best = np.lexsort((names, -both), axis=1)[:, :k]
                scores[some] = np.take_along_axis(both, best, axis=1)
                found[some] = np.take_along_axis(names, best, axis=1)
    kept = np.isfinite(scores)
    return pd.DataFrame({"query_id": np.repeat(query_ids, kept.sum(axis=1)), "vec_id": found[kept],
                         "score": scores[kept]})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """The ``k`` found neighbours of each row for which ``is_query`` holds.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller id. All other rows are
    candidates. Vectors that are null, zero, of another length than most, or
    with null or non-finite components take no part, nor do rows without an
    id; a repeated row is one candidate. Queries that met fewer than ``k``
    candidates search all buckets.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    columns = "query_id long, vec_id long, score double"
    named = vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull())
    common = named.groupBy(F.size(vector_col).alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = named.where(usable(F.col(vector_col), common.size if common else 0)).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("is_query"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    n, longest = rows.agg(F.count(F.lit(1)), F.max(length)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.select("id", "vector").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()
    tables = spark.sparkContext.broadcast(
        HashTables(np.array([r.vector for r in sample], np.float64), longest, n, k))
    groups = -(-n // GROUP_ROWS)
    folder = new_work_dir(spark, "nearest")

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["vector"].to_numpy()).astype(np.float64)
                for table, buckets in enumerate(tables.value.buckets(x)):
                    yield batch.assign(group=table * groups + buckets % groups, bucket=buckets)

    rows.select("id", "vector").mapInPandas(
        hashed, "id long, vector array<float>, `group` long, bucket long").write.parquet(f"{folder}/bases")
    bases = spark.read.parquet(f"{folder}/bases")
    parts = bases.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / GROUP_ROWS).alias("parts"))
    parts.write.parquet(f"{folder}/parts")
    bases = bases.join(spark.read.parquet(f"{folder}/parts"), "group").select(
        "group", F.pmod(F.xxhash64("id"), "parts").alias("part"), "id", "vector", "bucket")

    def search(queries: DataFrame, met: float) -> DataFrame:
        def visiting(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in range(0, len(batch), 1000):
                    some = batch.iloc[i:i + 1000]
                    x = np.stack(some["vector"].to_numpy()).astype(np.float64)
                    for table in range(TABLES):
                        visits = tables.value.visits(x, table, met)
                        for g in range(groups):
                            own = [v[v % groups == g] for v in visits]
                            kept = [len(v) > 0 for v in own]
                            yield some[kept].assign(group=table * groups + g, visits=[v for v in own if len(v)])

        visits = queries.select("id", "vector").mapInPandas(
            visiting, "id long, vector array<float>, `group` long, visits array<long>")
        # Every part of a group sees the query.
        visits = visits.join(spark.read.parquet(f"{folder}/parts"), "group").select(
            "group", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), "id", "vector", "visits")
        found = bases.groupBy("group", "part").cogroup(visits.groupBy("group", "part")).applyInPandas(
            lambda b, q: best_of_group(b, q, k) if len(b) and len(q) else pd.DataFrame(
                {"query_id": [], "vec_id": [], "score": []}).astype({"query_id": "int64", "vec_id": "int64"}), columns)
        return found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))

    queries = rows.where("is_query").dropDuplicates(["id"])
    search(queries, MET).write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    enough = found.groupBy("query_id").count().where(F.col("count") >= min(k, n - 1)).select(F.col("query_id").alias("id"))
    lacking = queries.join(enough, "id", "left_anti")
    if not lacking.isEmpty():
        found = found.union(search(lacking, 1.0)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
