"""Live reports read from the running totals instead of the comments.

Each takes a totals table (one row per group with ``n`` comments and
``score_sum``) and returns the same rows as the batch report over the
current comments with no source filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.operators.ranking import mean_order, top_k


def hourly_volume(hour_totals: DataFrame) -> DataFrame:
    """Comments per (hour, source); no cutoff, late rows of any age count."""
    return (hour_totals.where(F.col("hour").isNotNull() & F.col("source").isNotNull())
            .select("hour", "source", F.col("n").alias("volume")))


def top_toxic_posts(post_totals: DataFrame, k: int = 15) -> DataFrame:
    """Mean score per title over both platforms, the k highest."""
    means = (post_totals.where(F.col("post_title").isNotNull())
             .groupBy("post_title")
             .agg((F.sum("score_sum") / F.sum("n")).alias("mean_score")))
    return top_k(means, mean_order("mean_score", "post_title"), k).select("post_title", "mean_score", "rank")


def headline_figures(author_totals: DataFrame) -> DataFrame:
    """Comments, distinct authors and mean score from per-author totals."""
    per_author = author_totals.groupBy("author").agg(F.sum("n").alias("n"), F.sum("score_sum").alias("s"))
    total = F.coalesce(F.sum("n"), F.lit(0)).cast("long")
    return per_author.agg(
        total.alias("total_comments"),
        F.count_if(F.col("author").isNotNull() & (F.col("n") > 0)).cast("long").alias("unique_authors"),
        (F.sum("s") / F.sum("n")).alias("mean_score"),
    )


def toxic_bursts(toxic_times: DataFrame, gap_hours: int = 6, min_messages: int = 3) -> DataFrame:
    """Runs of an author's toxic comments, each at most ``gap_hours`` after the one before.

    ``toxic_times`` holds the toxic comments per author and instant. Those in
    one slot as long as the gap always belong together, so they are summed
    first, and only one row per slot is put in order, however many comments
    an author wrote.
    """
    gap = gap_hours * 3600 * 1_000_000
    at = F.unix_micros("timestamp")
    slots = (toxic_times.groupBy("source", "author", F.floor(at / gap).alias("slot"))
             .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
                  F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum")))
    author = Window.partitionBy("source", "author").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(author))
    runs = slots.withColumn("begins", F.coalesce(pause > gap, F.lit(True)).cast("int")) \
        .withColumn("run", F.sum("begins").over(author))
    bursts = runs.groupBy("source", "author", "run").agg(
        F.min("first").alias("burst_start"), F.max("last").alias("burst_end"),
        F.sum("n").alias("comments"), (F.sum("score_sum") / F.sum("n")).alias("mean_score"))
    return bursts.where(F.col("comments") >= min_messages).drop("run")
