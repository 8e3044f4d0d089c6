"""Shared inputs of the report jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import reports as R
from chatterlens.operators.analysis import analysis_table, select_sources, versions_of
from chatterlens.sources.tables import read_table

# The instant the bundled report jobs look back from. Pass ``as_of`` to choose
# another one, or ``None`` for the current time.
REPORT_AS_OF = "2026-04-01 00:00:00"


def comments(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None,
             sources: Sequence[str] | None = ()) -> DataFrame:
    """Analysis rows of the scored store, limited to ``sources`` (empty: all).

    Only ``columns`` (plus ``source``) are carried; the source filter is on a
    grouping key, so Catalyst pushes it below the version shuffle to the scan.
    """
    cols = None if columns is None else list(dict.fromkeys(["source", *columns]))
    table = analysis_table(read_table(spark, tables_dir, "scored_comments"), cols)
    return select_sources(table, sources)


# Most comments of a report's time window whose keys are broadcast.
MAX_WINDOW_KEYS = 1_000_000


def comments_since(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None,
                   sources: Sequence[str] | None, as_of: str | None, hours: int,
                   max_keys: int = MAX_WINDOW_KEYS) -> DataFrame:
    """Analysis rows that may lie in the ``hours`` before ``as_of`` or later.

    A comment inside the window has a version there, so only comments with
    such a version are resolved, and the rest of the history is scanned but
    not shuffled. Their keys are counted first: with more than ``max_keys``
    of them, all comments are resolved instead. The caller still filters by
    time, as a comment's current version may lie outside the window.
    """
    log = select_sources(read_table(spark, tables_dir, "scored_comments"), sources)
    keys = R.recent_comments(log, as_of, hours).select("source", F.col("_id").alias("id")).distinct()
    if keys.limit(max_keys + 1).count() <= max_keys:
        log = versions_of(log, keys)
    return analysis_table(log, None if columns is None else ["source", *columns])
