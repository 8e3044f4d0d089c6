"""The analysis table: the current version of each scored comment.

Reports never read the store's write log directly. They read one row per
(source, id) - the version written last - with the post id and display title
lifted out of the metadata map. Callers name the columns they need so the
scan and the version shuffle carry nothing else (the text is the widest
column and most reports never touch it).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.versions import latest_per_key
from chatterlens.schemas import ANALYSIS_COLUMNS

def map_value(m: Column, key: str) -> Column:
    """Value of ``key`` in map ``m``; null for a missing key or a null map."""
    return F.try_element_at(m, F.lit(key))


def current_versions(scored_log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per (source, _id): the version with the greatest written_at.

    Versions written at the same instant are copies (a replayed batch), so
    any of them is the answer.
    """
    return latest_per_key(scored_log, ["source", "_id"], ["written_at"], columns)


def analysis_table(scored_log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current comments with post id and title lifted out of ``metadata``.

    post_title falls back to post_id when the title is null or missing; an
    empty title stays empty. The score becomes a double, null kept. The
    lifted columns depend on one row only, so they are computed before the
    version shuffle, which then carries two strings instead of the map.
    """
    wanted = list(columns) if columns is not None else list(ANALYSIS_COLUMNS)
    unknown = set(wanted) - set(ANALYSIS_COLUMNS)
    if unknown:
        raise ValueError(f"not analysis columns: {sorted(unknown)}")
    post_id = map_value(F.col("metadata"), "post_id")
    exprs = {
        "text_content": F.col("text_content"),
        "timestamp": F.col("timestamp"),
        "author": F.col("author"),
        "post_id": post_id,
        "post_title": F.coalesce(map_value(F.col("metadata"), "post_title"), post_id),
        "toxicity_score": F.col("toxicity_score").cast("double"),
    }
    values = [c for c in wanted if c not in ("id", "source")]
    projected = scored_log.select(F.col("_id").alias("id"), "source", "written_at",
                                  *[exprs[c].alias(c) for c in values])
    current = latest_per_key(projected, ["source", "id"], ["written_at"], values)
    return current.select(*wanted)


def versions_of(scored_log: DataFrame, keys: DataFrame) -> DataFrame:
    """The log's rows of the comments in ``keys`` (``source``, ``id``), which
    are broadcast: the caller bounds their number."""
    wanted = F.broadcast(keys.select(F.col("source").alias("_source"), F.col("id").alias("_key")))
    same = F.col("source").eqNullSafe(F.col("_source")) & F.col("_id").eqNullSafe(F.col("_key"))
    return scored_log.join(wanted, same, "left_semi")


def select_sources(df: DataFrame, sources: Sequence[str] | None = ()) -> DataFrame:
    """Keep the listed platforms; an empty or missing list keeps every row."""
    if not sources:
        return df
    return df.where(F.col("source").isin(list(sources)))


def score_or_zero(score: str | Column = "toxicity_score") -> Column:
    """The dashboard's rule: a comment without a score counts as 0."""
    col = F.col(score) if isinstance(score, str) else score
    return F.coalesce(col.cast("double"), F.lit(0.0))


def default_scores(df: DataFrame, score: str = "toxicity_score") -> DataFrame:
    """Scores with the dashboard's default: null becomes 0.0, and a table
    without a score column gets one of 0.0 throughout."""
    if score not in df.columns:
        return df.withColumn(score, F.lit(0.0))
    return df.withColumn(score, score_or_zero(score))
