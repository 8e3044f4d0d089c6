"""Dashboard reports over the analysis table.

Each function takes analysis rows (already limited to a source selection) and
returns a small DataFrame. Grouping keys are exact: case, white space and
Unicode form matter, the empty string is a key, and null keys form no group.
A comment without a score counts as 0 in every mean, so it lowers the mean.
All aggregates are plain ``groupBy``/``agg`` with map-side partial
aggregation, which keeps a viral post or the ``unknown`` author from
overloading one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatterlens.functions.times import utc_hour, utc_instant
from chatterlens.operators.analysis import score_or_zero
from chatterlens.operators.hot_keys import spread_join
from chatterlens.operators.ranking import count_order, mean_order, rank_all, top_k


def headline_figures(df: DataFrame) -> DataFrame:
    """Comments, distinct non-null authors and mean score in one pass.

    An empty selection gives (0, 0, null) rather than no row.
    """
    return df.agg(
        F.count(F.lit(1)).alias("total_comments"),
        F.count_distinct("author").alias("unique_authors"),
        F.avg(score_or_zero()).alias("mean_score"),
    )


def headline_figures_by_source(df: DataFrame) -> DataFrame:
    return (df.where(F.col("source").isNotNull())
            .groupBy("source")
            .agg(F.count(F.lit(1)).alias("total_comments"),
                 F.count_distinct("author").alias("unique_authors"),
                 F.avg(score_or_zero()).alias("mean_score")))


def total_comments(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("total_comments"))


def unique_authors(df: DataFrame) -> DataFrame:
    return df.agg(F.count_distinct("author").alias("unique_authors"))


def mean_toxicity(df: DataFrame) -> DataFrame:
    return df.agg(F.avg(score_or_zero()).alias("mean_score"))


def distinct_sources(df: DataFrame) -> DataFrame:
    return df.where(F.col("source").isNotNull()).select("source").distinct()


def recent_comments(df: DataFrame, as_of: str | dt.datetime | None = None, hours: int = 48) -> DataFrame:
    """Comments at or after ``as_of - hours``; future ones kept, null times dropped."""
    cutoff = utc_instant(as_of) - F.make_dt_interval(hours=F.lit(hours))
    return df.where(F.col("timestamp") >= cutoff)


def hourly_volume(df: DataFrame, as_of: str | dt.datetime | None = None, hours: int = 48) -> DataFrame:
    """Comments per UTC hour and platform since ``as_of - hours``; no empty hours."""
    recent = recent_comments(df, as_of, hours).where(F.col("source").isNotNull())
    return (recent.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "source")
            .agg(F.count(F.lit(1)).alias("volume")))


def hourly_toxicity(df: DataFrame, as_of: str | dt.datetime | None = None, hours: int = 48) -> DataFrame:
    """Comments and mean score per UTC hour and platform since ``as_of - hours``.

    The companion of ``hourly_volume``: it shows whether a rise in volume is
    also a rise in toxicity. Null scores count as 0, as everywhere.
    """
    recent = recent_comments(df, as_of, hours).where(F.col("source").isNotNull())
    return (recent.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "source")
            .agg(F.count(F.lit(1)).alias("volume"), F.avg(score_or_zero()).alias("mean_score")))


def post_toxicity_trend(df: DataFrame, as_of: str | dt.datetime | None = None, hours: int = 48) -> DataFrame:
    """Comments and mean score per post title and UTC hour since ``as_of - hours``.

    Shows when a discussion turned toxic. One aggregate keyed on (title, hour):
    a viral post spreads over as many groups as it has active hours, and the
    map-side partial aggregate folds its rows before the shuffle.
    """
    recent = recent_comments(df, as_of, hours).where(F.col("post_title").isNotNull())
    return (recent.groupBy("post_title", utc_hour(F.col("timestamp")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("volume"), F.avg(score_or_zero()).alias("mean_score")))


def rising_posts(df: DataFrame, as_of: str | dt.datetime | None = None, hours: int = 48) -> DataFrame:
    """Titles whose comments in the last hour exceed their hourly mean before it.

    The last hour is ``[as_of - 1h, as_of)``; the baseline is the mean count per
    hour over ``[as_of - hours, as_of - 1h)``, empty hours included, so a title
    first seen in the last hour always rises. Comments after ``as_of`` are not
    counted. Both counts come from one aggregate per title.
    """
    if hours < 2:
        raise ValueError("rising_posts needs at least one baseline hour (hours >= 2)")
    end = utc_instant(as_of)
    last_start = end - F.make_dt_interval(hours=F.lit(1))
    start = end - F.make_dt_interval(hours=F.lit(hours))
    ts = F.col("timestamp")
    in_last = (ts >= last_start) & (ts < end)
    window = (df.where(F.col("post_title").isNotNull() & (ts >= start) & (ts < end))
              .groupBy("post_title")
              .agg(F.count_if(in_last).alias("last_hour_comments"),
                   F.count_if(~in_last).alias("before_comments")))
    return (window
            .select("post_title", "last_hour_comments",
                    (F.col("before_comments") / F.lit(hours - 1)).alias("mean_hourly_before"))
            .where(F.col("last_hour_comments") > F.col("mean_hourly_before")))


def post_toxicity(df: DataFrame) -> DataFrame:
    """Mean score per post title; posts sharing a title are one group."""
    return (df.where(F.col("post_title").isNotNull())
            .groupBy("post_title")
            .agg(F.avg(score_or_zero()).alias("mean_score")))


def post_volume(df: DataFrame) -> DataFrame:
    return (df.where(F.col("post_title").isNotNull())
            .groupBy("post_title").agg(F.count(F.lit(1)).alias("entries")))


def author_volume(df: DataFrame) -> DataFrame:
    return (df.where(F.col("author").isNotNull())
            .groupBy("author").agg(F.count(F.lit(1)).alias("contributions")))


def author_toxicity(df: DataFrame, min_messages: int = 3) -> DataFrame:
    """Count and mean per author in one aggregate, kept at ``min_messages``."""
    return (df.where(F.col("author").isNotNull())
            .groupBy("author")
            .agg(F.count(F.lit(1)).alias("messages"), F.avg(score_or_zero()).alias("mean_score"))
            .where(F.col("messages") >= min_messages))


def author_toxicity_by_source(df: DataFrame, min_messages: int = 3) -> DataFrame:
    """Count and mean per (platform, author), kept at ``min_messages`` on that
    platform: the same name's behavior side by side across platforms."""
    return (df.where(F.col("author").isNotNull() & F.col("source").isNotNull())
            .groupBy("source", "author")
            .agg(F.count(F.lit(1)).alias("messages"), F.avg(score_or_zero()).alias("mean_score"))
            .where(F.col("messages") >= min_messages))


def frequent_authors(df: DataFrame, min_messages: int = 3) -> DataFrame:
    return (df.where(F.col("author").isNotNull())
            .groupBy("author").agg(F.count(F.lit(1)).alias("messages"))
            .where(F.col("messages") >= min_messages))


def keep_frequent_authors(df: DataFrame, min_messages: int = 3) -> DataFrame:
    """Comments (with their ``id``) of authors with at least ``min_messages`` comments."""
    authors = frequent_authors(df, min_messages).select("author")
    return spread_join(df, authors, "author", "id", "left_semi").select(*df.columns)


def top_toxic_posts(df: DataFrame, k: int = 15) -> DataFrame:
    ranked = top_k(post_toxicity(df), mean_order("mean_score", "post_title"), k)
    return ranked.select("post_title", "mean_score", "rank")


def rank_posts(df: DataFrame) -> DataFrame:
    """Every title by falling mean; rank 1 is the default drill-down."""
    return rank_all(post_toxicity(df), mean_order("mean_score", "post_title"))


def top_toxic_authors(df: DataFrame, k: int = 10, min_messages: int = 3) -> DataFrame:
    means = author_toxicity(df, min_messages).select("author", "mean_score")
    return top_k(means, mean_order("mean_score", "author"), k).select("author", "mean_score", "rank")


def top_active_authors(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k(author_volume(df), count_order("contributions", "author"), k).select(
        "author", "contributions", "rank")


def top_active_posts(df: DataFrame, k: int = 10) -> DataFrame:
    return top_k(post_volume(df), count_order("entries", "post_title"), k).select(
        "post_title", "entries", "rank")


def top_post_share(df: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest titles and each one's share of the comments among them."""
    top = top_k(post_volume(df), count_order("entries", "post_title"), k, rank=None)
    # The total runs over the k rows left after the limit, in one partition.
    total = F.sum("entries").over(Window.partitionBy())
    return top.select("post_title", "entries", (F.col("entries") / total).alias("share"))


def score_percent(score: Column) -> Column:
    """Score as a percentage with two decimals and thousands separators.

    ``format_number`` rounds half-to-even on the double's exact binary value,
    as Python's ``'{:.2%}'`` does: 0.03125 gives '3.12%'.
    """
    return F.concat(F.format_number(score * F.lit(100.0), 2), F.lit("%"))


def _newest_first() -> list[Column]:
    return [F.col("timestamp").desc_nulls_last(), F.col("source").asc(), F.col("id").asc()]


def newest_keys(df: DataFrame, k: int = 50) -> DataFrame:
    """Source and id of the k newest comments."""
    return top_k(df.select("source", "id", "timestamp"), _newest_first(), k, rank=None).select("source", "id")


def latest_comments(df: DataFrame, k: int = 50) -> DataFrame:
    """The k newest comments (null times last) with the score as a percentage.

    Formatting happens after the top-k, on k rows only.
    """
    cols = ["id", "source", "timestamp", "author", "text_content", "post_title", "toxicity_score"]
    top = top_k(df.select(*cols), _newest_first(), k)
    return top.select("rank", "id", "source", "timestamp", "author", "text_content", "post_title",
                      score_percent(score_or_zero()).alias("score_pct"))


def approx_unique_authors(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-null authors from an HLL sketch.

    The sketch is mergeable (``hll_union_agg``), so per-batch or per-day
    sketches can be kept and combined instead of rescanning history. With
    2^14 buckets the relative standard error is under 1%; while fewer than
    a few thousand authors have been seen the sketch keeps exact coupons.
    """
    sketch = F.hll_sketch_agg(F.col("author"), F.lit(lg_config_k))
    return df.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("long").alias("unique_authors"))


# Columns the latest-comments table shows, in display order.
PREVIEW_COLUMNS = ["source", "timestamp", "author", "text_content", "post_title", "toxicity_score"]


def preview_columns(df: DataFrame) -> DataFrame:
    """The display columns that exist in ``df``, in display order."""
    return df.select(*[c for c in PREVIEW_COLUMNS if c in df.columns])


def with_thousands(df: DataFrame, *columns: str) -> DataFrame:
    """Adds ``<column>_display``: the count with comma thousands separators."""
    for c in columns:
        df = df.withColumn(f"{c}_display", F.format_number(F.col(c), 0))
    return df
