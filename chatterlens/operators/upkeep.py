"""What the scored store lacks or holds that is out of date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.versions import first_per_key, latest_per_key

# What a platform shows in place of the text of a comment that was taken down.
REMOVED_TEXTS = ["[deleted]", "[removed]"]


def _entries(m: Column) -> Column:
    """A map's content in a form that can be compared."""
    return F.array_sort(F.map_entries(m))


def lost_records(records: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``records`` that ``stored`` lacks ('missing') or holds in an older form ('outdated').

    Both have one row per (source, id) in the store's shape, ``records`` with
    the time, partition and offset of their message and ``stored`` with
    ``msg_time``, ``msg_partition`` and ``msg_offset``. A stored comment from a later message is not
    outdated, whatever it holds. Nulls equal nulls, in keys too.
    """
    new, old = records.alias("new"), stored.withColumn("held", F.lit(True)).alias("old")
    key = F.col("new.source").eqNullSafe(F.col("old.source")) & F.col("new.id").eqNullSafe(F.col("old.id"))
    same = F.lit(True)
    for column in ("text_content", "timestamp", "author"):
        same = same & F.col(f"new.{column}").eqNullSafe(F.col(f"old.{column}"))
    same = same & _entries(F.col("new.metadata")).eqNullSafe(_entries(F.col("old.metadata")))
    later = (F.struct("new.message_time", "new.partition", "new.offset")
             > F.struct("old.msg_time", "old.msg_partition", "old.msg_offset"))
    reason = F.when(F.col("old.held").isNull(), "missing").when(later & ~same, "outdated")
    return new.join(old, key, "left").select("new.*", reason.alias("reason")).where(F.col("reason").isNotNull())


def changed_comments(deliveries: DataFrame) -> DataFrame:
    """Reddit comments whose text differs between their first and last delivery.

    One row per id: ``change`` ('removed' or 'edited'), ``old_text``,
    ``new_text``, ``changed_at`` (when the last text first came, and stayed) and
    ``seen_at`` (the last delivery). Only the few changed comments
    are looked at more than once.
    """
    rows = deliveries.select("id", "received_at", "body")
    order = ["received_at", "body"]
    first = F.min_by("body", F.struct(*order)).alias("old_text")
    last = F.max_by("body", F.struct(*order)).alias("new_text")
    changed = rows.groupBy("id").agg(first, last, F.max("received_at").alias("seen_at")).where("old_text <> new_text")
    theirs = rows.join(changed.select("id", "new_text"), "id")
    before = theirs.where("body <> new_text").groupBy("id").agg(F.max(F.struct(*order)).alias("before"))
    since = (theirs.join(before, "id").where(F.struct(*order) > F.col("before"))
             .groupBy("id").agg(F.min("received_at").alias("changed_at")))
    change = F.when(F.col("new_text").isin(REMOVED_TEXTS), "removed").otherwise("edited")
    return changed.join(since, "id").select("id", change.alias("change"), "old_text", "new_text", "changed_at", "seen_at")


def renewed_rows(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``stored`` Reddit comments that ``changes`` alter, with their new text and score.

    A removed comment gets no text, which marks it as removed. Each row comes right after
    the one it replaces in the order of messages, or at the time of the change if that is later.
    """
    new = changes.select("id", "seen_at", F.col("toxicity_score").alias("new_score"),
                         F.when(F.col("change") == "edited", F.col("new_text")).alias("new_text"))
    rows = stored.where("source = 'reddit'").join(new, "id").where(~F.col("text_content").eqNullSafe(F.col("new_text")))
    return rows.select(
        "id", "source", F.col("new_text").alias("text_content"), "timestamp", "author", "metadata",
        F.col("new_score").cast("float").alias("toxicity_score"),
        F.greatest("msg_time", "seen_at").alias("message_time"), F.col("msg_partition").alias("partition"),
        (F.col("msg_offset") + 1).alias("offset"))


def first_deliveries(deliveries: DataFrame) -> DataFrame:
    """Each Reddit comment as it was first delivered."""
    return first_per_key(deliveries, ["id"], ["received_at", "body"])


def stored_versions(log: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    """The last version of every stored comment, removed ones included, with its place in the order of messages."""
    return latest_per_key(log, ["source", "id"], order, [*columns, *order])
