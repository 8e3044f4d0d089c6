"""Hard negatives: rows of another label that an anchor scores almost like its own.

All rows are compared exactly with every anchor, but rarely in full. A task holds
a part of the vectors by column and reads an anchor's dimensions from the one
with the largest magnitude down. After every few dimensions, the smallest and
largest values of the columns not yet read bound each candidate's score, and
candidates that can no longer be among the wanted ones are dropped. What is left after
the last dimension has its exact score.

The anchors' best rows of their own label, the positives, are found first. Their
scores set the windows in which negatives are then searched.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.session import new_work_dir, ship_package

# Vectors and anchors that one task compares.
PART_ROWS = 20_000
PART_ANCHORS = 1_000
# Dimensions read between two looks at the bounds.
STEP = 8

RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, "
          "positive_score long, negative_score long")


class Columns:
    """Vectors by column, with each column's smallest and largest value."""

    def __init__(self, vectors: np.ndarray):
        self.values = np.ascontiguousarray(vectors.T)
        self.low, self.high = self.values.min(axis=1), self.values.max(axis=1)

    def search(self, anchor: np.ndarray, rows: np.ndarray,
               possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that stay ``possible``, given the bounds of their scores, and their scores."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.stack([anchor * self.low, anchor * self.high])
        least, most = ends.min(axis=0), ends.max(axis=0)
        unread = np.array([least.sum(), most.sum()])
        scores = np.zeros(len(rows), np.int64)
        for i in range(0, len(order), STEP):
            dims = order[i:i + STEP]
            scores = scores + anchor[dims] @ self.values[dims[:, None], rows]
            unread = unread - [least[dims].sum(), most[dims].sum()]
            kept = possible(scores + unread[0], scores + unread[1])
            rows, scores = rows[kept], scores[kept]
            if not len(rows):
                break
        return rows, scores


def among_best(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether a score between two bounds may be one of the ``k`` highest."""
    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= (np.partition(low, -k)[-k] if len(low) > k else low.min(initial=0))
    return possible


def in_windows(windows: np.ndarray, k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Whether a score may be one of the ``k`` highest inside one of ``windows`` (from, to)."""
    def possible(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(low), bool)
        for first, last in windows:
            surely = low[(low >= first) & (high <= last)]
            least = np.partition(surely, -k)[-k] if len(surely) > k else first
            kept |= (high >= max(first, least)) & (low <= last)
        return kept
    return possible


def _matrix(table: pa.Table) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90), scale: int = 256, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """The ``negatives`` best rows of other labels for each anchor and each of its positives.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. A score is the inner product with the
    anchor, of components taken as the whole number floor(scale * x), so it is exact
    as long as it fits in 64 bits. Higher scores come first, ties by the smaller id. The positives of
    an anchor are the best other rows of its label. A negative's score lies
    between the two percentages of ``window`` of the positive's score; an
    anchor without such rows gives none.

    Rows without an id or label take no part, nor do vectors that are null, have null or non-finite
    components or another length than most. Of rows that share an id, the one with the
    greatest label and vector counts. An empty table gives no rows; further columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "hard-negatives")
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & (F.size(vector) > 0) & finite)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
                       F.struct(F.col(label_col).cast("string").alias("label"), whole.alias("vector")).alias("row"))
    rows = rows.groupBy("id").agg(F.max("is_anchor").alias("is_anchor"), F.max("row").alias("row"))
    rows.select("id", "is_anchor", "row.*").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("is_anchor").alias("anchors"))
    common = sizes.orderBy(F.desc("rows"), "size").first()
    if not common or not common.anchors:
        return spark.createDataFrame([], RESULT)
    rows = rows.where(F.size("vector") == common.size)
    parts, anchor_parts = -(-common.rows // PART_ROWS), -(-common.anchors // PART_ANCHORS)

    def pairs(anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
        """``find`` applied to every part of the rows with every part of the anchors."""
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        anchor_part = F.pmod(F.xxhash64("id"), F.lit(anchor_parts)).cast("int")
        every = rows.select("id", "label", "vector", part.alias("part"),
                            F.explode(F.sequence(F.lit(0), F.lit(anchor_parts - 1))).alias("anchor_part"))
        asking = anchors.select("*", anchor_part.alias("anchor_part"),
                                F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
        keys = ["part", "anchor_part"]
        return every.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(find, schema)

    def find_positives(every: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if len(every) and len(asking):
            ids, labels, columns = every["id"].to_numpy(), np.array(every["label"].to_pylist(), object), Columns(_matrix(every))
            for anchor, label, values in zip(asking["id"].to_pylist(), asking["label"].to_pylist(), _matrix(asking)):
                own = np.flatnonzero((labels == label) & (ids != anchor))
                own, scores = columns.search(values, own, among_best(positives))
                found += [(anchor, ids[own[i]], scores[i]) for i in _best(ids[own], scores, positives)]
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    # Read anew, as Spark does not tell apart two uses of one frame here.
    anchors = spark.read.parquet(f"{folder}/rows").where(F.col("is_anchor") & (F.size("vector") == common.size))
    best = pairs(anchors, find_positives, "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = best.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
    best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("positive_id").alias("positive_ids"),
        F.collect_list("positive_score").alias("positive_scores")).write.parquet(f"{folder}/positives")
    lowest, highest = window

    def find_negatives(every: pa.Table, asking: pa.Table) -> pa.Table:
        found = []
        if len(every) and len(asking):
            ids, labels, columns = every["id"].to_numpy(), np.array(every["label"].to_pylist(), object), Columns(_matrix(every))
            wanted = zip(*(asking[c].to_pylist() for c in ("id", "label", "positive_ids", "positive_scores")), _matrix(asking))
            for anchor, label, names, tops, values in wanted:
                # The whole numbers n with lowest * top <= 100 * n <= highest * top.
                windows = np.array([(-(-lowest * t // 100), highest * t // 100) for t in tops])
                other, scores = columns.search(values, np.flatnonzero(labels != label), in_windows(windows, negatives))
                for name, top, (first, last) in zip(names, tops, windows):
                    own = np.flatnonzero((scores >= first) & (scores <= last))
                    own = own[_best(ids[other[own]], scores[own], negatives)]
                    found += [(anchor, name, top, ids[other[i]], scores[i]) for i in own]
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = pairs(anchors.join(spark.read.parquet(f"{folder}/positives"), "id"), find_negatives,
                  "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table({name: pa.array(np.array(column, np.int64)) for name, column in zip(names, columns)})
