"""Ordering helpers: top-k with a rank column, and a rank over all rows.

Top-k is ``orderBy().limit()``, which Spark plans as a per-partition top-k
followed by a merge of k rows per partition, never a full sort. Ranking every
row uses a range-partitioned sort and per-partition offsets, so no single task
ever holds all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.session import ensure_checkpoint_dir


def mean_order(mean: str, key: str) -> list[Column]:
    """Falling mean (compared at 9 decimals), then the key in code-point order."""
    return [F.round(F.col(mean), 9).desc(), F.col(key).asc()]


def count_order(count: str, key: str) -> list[Column]:
    return [F.col(count).desc(), F.col(key).asc()]


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, with a 1-based ``rank`` column first."""
    top = df.orderBy(*order).limit(k)
    if rank is None:
        return top
    # At most k rows remain, all in one partition after the limit.
    numbered = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank, *[c for c in top.columns])


def rank_all(df: DataFrame, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """Every row of ``df`` with its 1-based place in ``order`` (no gaps).

    The rows are range-partitioned and sorted; the sorted partitions are
    checkpointed so that the per-partition row counts and the final numbering
    see the same partitions even if a task is retried. Each row's rank is the
    number of rows in earlier partitions plus its place in its own partition.
    The offsets table has one row per partition, so broadcasting it is safe.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_row", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    numbered = ordered.join(F.broadcast(offsets.select("_part", "_first", "_before")), "_part")
    numbered = numbered.withColumn(
        rank, (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("int"))
    return numbered.select(*df.columns, rank)
