"""Jobs that keep the scored store complete and up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import decode as D
from chatterlens.operators import upkeep as U
from chatterlens.operators.analysis import current_versions, map_value, score_or_zero
from chatterlens.operators.ranking import mean_order, rank_all
from chatterlens.operators.scoring import LexiconScorer
from chatterlens.plans.reports import ANALYSIS_SQL
from chatterlens.plans.scoring import lexicon_hits_sql
from chatterlens.session import new_work_dir, run_id
from chatterlens.sources import store as S
from chatterlens.sources.tables import read_table


def _stored(spark: SparkSession, store: str) -> DataFrame:
    return U.stored_versions(S.read_log(spark, store), S.MESSAGE_ORDER, S.STORED_COLUMNS)


def recover_comments(messages: DataFrame, store: str, scorer=None) -> DataFrame:
    """Adds the comments of the message log that ``store`` lacks or holds in an older form.

    Failed writes and downtime leave such gaps. Only these comments are scored,
    and they are written as one more batch of the store, so all others stay as they are and
    a second run finds nothing. Returns them with the ``reason``.
    """
    spark = messages.sparkSession
    records = D.latest_records(D.valid_records(D.decode_messages(messages, keep_message_time=True)))
    lost = U.lost_records(D.to_scored_shape(records), _stored(spark, store))
    folder = new_work_dir(spark, "recovered")
    (scorer or LexiconScorer()).score(lost, "text_content").write.parquet(folder)
    recovered = spark.read.parquet(folder)
    S.write_batch(recovered.withColumn("toxicity_score", F.col("toxicity_score").cast("float")), store,
                  f"recovered-{run_id()}", 0)
    return recovered.select("source", "id", "reason", "text_content", "timestamp", "author", "metadata",
                            F.col("toxicity_score").cast("double"))


def refresh_comments(deliveries: DataFrame, store: str, scorer=None) -> DataFrame:
    """Brings ``store`` up to date with Reddit comments that were edited or taken down.

    Edited comments get their new text and its score; removed ones are gone for
    readers of the store. Returns the changed comments, whether stored or not.
    """
    spark = deliveries.sparkSession
    changed = U.changed_comments(deliveries)
    folder = new_work_dir(spark, "changed-comments")
    scored = (scorer or LexiconScorer()).score(changed, "new_text")
    score = F.when(F.col("change") == "edited", F.col("toxicity_score").cast("double"))
    scored.withColumn("toxicity_score", score).write.parquet(folder)
    changes = spark.read.parquet(folder)
    S.write_batch(U.renewed_rows(changes, _stored(spark, store)), store, f"refreshed-{run_id()}", 0)
    return changes.select("id", "change", "old_text", "new_text", "changed_at", "toxicity_score")


def rescore_stored_comments(spark: SparkSession, tables_dir: str, scorer=None, target: str | None = None) -> DataFrame:
    """Scores every stored comment anew, and shows how each post's mean and rank move.

    The new versions are written as the ``scored_comments`` table of the folder ``target``, which
    reads like the old store with the new scores. Comments are scored once; the table keeps the old and the
    exact new score beside the store's own columns.
    """
    target = target or new_work_dir(spark, "rescored-store")
    log = read_table(spark, tables_dir, "scored_comments")
    current = current_versions(log).withColumn("old_score", score_or_zero())
    scored = (scorer or LexiconScorer()).score(current, "text_content", "new_score")
    newest = F.greatest(F.current_timestamp(), F.col("written_at") + F.expr("INTERVAL 1 MICROSECOND"))
    table = f"{target}/scored_comments.parquet"
    (scored.withColumn("toxicity_score", F.col("new_score").cast("float")).withColumn("written_at", newest)
     .withColumn("batch_id", F.col("batch_id") + 1).select(*log.columns, "old_score", "new_score")
     .write.mode("errorifexists").parquet(table))
    post_id = map_value(F.col("metadata"), "post_id")
    title = F.coalesce(map_value(F.col("metadata"), "post_title"), post_id)
    means = (spark.read.parquet(table).where(title.isNotNull()).groupBy(title.alias("post_title"))
             .agg(F.count(F.lit(1)).alias("comments"), F.avg("old_score").alias("old_mean"),
                  F.avg("new_score").alias("new_mean")))
    ranked = rank_all(means, mean_order("old_mean", "post_title"), "old_rank")
    return rank_all(ranked, mean_order("new_mean", "post_title"), "new_rank")


# --- The same result in DuckDB SQL over the landed tables --------------------

RESCORE_STORED_COMMENTS_SQL = ANALYSIS_SQL + f"""
, scored AS (
  SELECT post_title, coalesce(toxicity_score, 0.0) AS old_score, {lexicon_hits_sql('text_content')} AS hits
  FROM analysis WHERE post_title IS NOT NULL
), means AS (
  SELECT post_title, count(*) AS comments, avg(old_score) AS old_mean, avg(hits / (hits + 1.0)) AS new_mean
  FROM scored GROUP BY post_title
)
SELECT *, CAST(row_number() OVER (ORDER BY round(old_mean, 9) DESC, post_title) AS INTEGER) AS old_rank,
       CAST(row_number() OVER (ORDER BY round(new_mean, 9) DESC, post_title) AS INTEGER) AS new_rank
FROM means"""
