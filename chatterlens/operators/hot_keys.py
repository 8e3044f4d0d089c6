"""Joins whose large side may hold one very frequent key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that the rows of one key are spread over.
SPREAD = 16


def spread_join(large: DataFrame, small: DataFrame, key: str, row_id: str, how: str = "inner",
                spread: int = SPREAD) -> DataFrame:
    """``large.join(small, key, how)`` with no key of ``large`` in one task.

    ``row_id``, a column that varies within a key, sends each row of ``large``
    to one of ``spread`` slots of its key; ``small`` is repeated once per
    slot. The slot depends on the row alone, so a task that runs again gives
    the same rows. ``how`` is an inner, left, left semi or left anti join.
    The repeats are never broadcast: a size estimate made before the repeating
    lets far more rows into the driver and every task than a broadcast may hold.
    """
    slotted = large.withColumn("_slot", F.pmod(F.xxhash64(row_id), F.lit(spread)).cast("int"))
    repeated = small.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    return slotted.join(repeated.hint("merge"), [key, "_slot"], how).drop("_slot")
