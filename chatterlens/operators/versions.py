"""Last-write-wins resolution of versioned rows.

A key's current version is the row with the greatest ordering value. The
resolution is a ``max_by`` aggregate, so Spark combines versions map-side
before the shuffle and a key with very many copies (a replayed batch written
again and again) never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is greatest.

    ``order`` compares left to right, a null part ranking lowest. Rows equal
    in ``order`` must be copies. ``columns`` limits the value columns carried
    through the shuffle (default: all).
    """
    keys = list(keys)
    carried = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    if not carried:
        return df.select(*keys).dropDuplicates(keys)
    return (df.groupBy(*keys)
            .agg(F.max_by(F.struct(*carried), ordering).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in carried]))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is smallest."""
    keys = list(keys)
    carried = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ordering = order_cols[0] if len(order_cols) == 1 else F.struct(*order_cols)
    return (df.groupBy(*keys)
            .agg(F.min_by(F.struct(*carried), ordering).alias("_v"))
            .select(*keys, *[F.col(f"_v.{c}").alias(c) for c in carried]))
