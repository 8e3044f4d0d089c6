"""Running totals over the scored store's current comments, kept per batch.

The store's write log can rewrite a comment (a re-score). Totals must count
each comment once, with its latest version, so a rewrite has to take back
the old version's contribution. A table of one current row per comment gives
each batch the old rows of the comments that it rewrites:

* the batch's newest version of each comment is merged into that table, in
  which a rewritten row keeps the values that it replaced until the next batch;
* the rows that the batch changed are added to the totals, and the values that
  they replaced are subtracted.

Both are ``KeyedTable``s, so stored data grows with the number of comments and
groups but not with that of versions or batches, a rewrite of any age is taken back, and a
batch that is run again changes nothing. The current rows hold no texts.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlens.functions.times import utc_hour
from chatterlens.operators.analysis import map_value
from chatterlens.operators.versions import latest_per_key
from chatterlens.streaming.keyed_table import BUCKETS, KeyedTable

COMMENT_KEY = ["source", "_id"]
# What totals may depend on, as kept for each comment.
VALUES = {"timestamp": "timestamp", "post_title": "string", "author": "string", "score": "double"}
_VALUES_DDL = ", ".join(f"{name} {kind}" for name, kind in VALUES.items())
CURRENT_SCHEMA = (f"source string, _id string, written_at timestamp, {_VALUES_DDL}, changed long, "
                  f"previous struct<{', '.join(f'{name}:{kind}' for name, kind in VALUES.items())}>")

KEY_TYPES = {"source": "string", "hour": "timestamp"} | VALUES


class Totals(NamedTuple):
    """A totals table: its grouping columns (null is a group of its own) and
    the SQL condition for a comment to count."""
    keys: list[str]
    where: str = "true"


TOTALS = {
    "post_totals": Totals(["source", "post_title"]),
    "author_totals": Totals(["source", "author"]),
    "hour_totals": Totals(["hour", "source"]),
}


def toxic_times(threshold: float = 0.5) -> Totals:
    """Comments of at least ``threshold`` by known authors, per author and instant."""
    return Totals(["source", "author", "timestamp"],
                  f"score >= {threshold!r}D AND author <> 'unknown' AND timestamp IS NOT NULL")


def version_rows(scored_log: DataFrame) -> DataFrame:
    """The newest version of each comment in ``scored_log``, with the fields that totals depend on."""
    post_id = map_value(F.col("metadata"), "post_id")
    rows = scored_log.select(
        *COMMENT_KEY, "written_at", "timestamp",
        F.coalesce(map_value(F.col("metadata"), "post_title"), post_id).alias("post_title"),
        "author", F.col("toxicity_score").cast("double").alias("score"))
    return latest_per_key(rows, COMMENT_KEY, ["written_at"])


def _same(keys: list[str]):
    same = F.lit(True)
    for key in keys:
        same = same & F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}"))
    return same


def merge_versions(current: DataFrame, versions: DataFrame, batch_id: int) -> DataFrame:
    """``current`` rows with those of ``versions`` that are newer in their place."""
    new = versions.withColumn("arrived", F.lit(True))
    both = current.alias("old").join(new.alias("new"), _same(COMMENT_KEY), "full_outer")
    known = F.col("old.changed").isNotNull()
    newer = F.coalesce(F.col("new.arrived") & (~known | (F.col("new.written_at") > F.col("old.written_at"))), F.lit(False))
    columns = [*COMMENT_KEY, "written_at", *VALUES]
    return both.select(
        *[F.when(newer, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in columns],
        F.when(newer, F.lit(batch_id)).otherwise(F.col("old.changed")).cast("long").alias("changed"),
        F.when(newer & known, F.struct(*[F.col(f"old.{c}").alias(c) for c in VALUES])).alias("previous"))


def changes_of(current: DataFrame, batch_id: int) -> DataFrame:
    """+1 for every row that the batch put into ``current``, -1 for what it replaced."""
    changed = current.where(F.col("changed") == batch_id)
    added = changed.select("source", *VALUES, F.lit(1).alias("sign"))
    replaced = changed.where(F.col("previous").isNotNull()).select("source", "previous.*", F.lit(-1).alias("sign"))
    return added.unionByName(replaced).withColumn("hour", utc_hour(F.col("timestamp")))


def _totals_table(spark: SparkSession, work: str, name: str, keys: list[str], buckets: int) -> KeyedTable:
    columns = ", ".join(f"{key} {KEY_TYPES[key]}" for key in keys)
    return KeyedTable(spark, f"{work}/{name}", keys, f"{columns}, n long, score_sum double", buckets)


def _add(keys: list[str]):
    """Totals with changes added; groups without comments go."""
    def merge(totals: DataFrame, changes: DataFrame) -> DataFrame:
        return (totals.unionByName(changes).groupBy(*keys)
                .agg(F.sum("n").alias("n"), F.sum("score_sum").alias("score_sum")).where("n <> 0"))
    return merge


class TotalsWriter:
    """``foreachBatch`` function that brings the totals up to date with a batch."""

    def __init__(self, work: str, tables: Mapping[str, Totals], buckets: int = BUCKETS):
        self.work = work
        self.tables = dict(tables)
        self.buckets = buckets

    def __call__(self, log: DataFrame, batch_id: int) -> None:
        spark = log.sparkSession
        current = KeyedTable(spark, f"{self.work}/current", COMMENT_KEY, CURRENT_SCHEMA, self.buckets)
        versions = version_rows(log).persist()
        try:
            current.update(versions, batch_id, lambda old, new: merge_versions(old, new, batch_id))
        finally:
            versions.unpersist()
        changes = changes_of(current.read(), batch_id)
        for name, (keys, where) in self.tables.items():
            sums = changes.where(where).groupBy(*keys).agg(
                F.sum("sign").alias("n"), F.sum(F.col("sign") * F.coalesce("score", F.lit(0.0))).alias("score_sum"))
            _totals_table(spark, self.work, name, keys, self.buckets).update(sums, batch_id, _add(keys))


def start_running_totals(scored_log: DataFrame, work: str, checkpoint: str, trigger: dict | None = None,
                         tables: Mapping[str, Totals] = TOTALS, buckets: int = BUCKETS) -> StreamingQuery:
    """Keeps the given totals tables under ``work`` current.

    ``work`` and ``checkpoint`` belong together: start anew with both or with
    neither. A bucket of the current comments is rewritten by one task, so a
    store of billions of comments wants thousands of ``buckets``.
    """
    return (scored_log.writeStream.foreachBatch(TotalsWriter(work, tables, buckets))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())


def read_totals(spark: SparkSession, work: str, name: str, totals: Totals | None = None) -> DataFrame:
    """The current totals of a table; empty before any comment."""
    return _totals_table(spark, work, name, (totals or TOTALS[name]).keys, BUCKETS).read()
