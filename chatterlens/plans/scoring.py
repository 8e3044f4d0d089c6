"""Scoring-service jobs: decode the message log, quarantine bad messages,
score comments and fill the scored store, plus the scorer's own jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import decode as D
from chatterlens.operators import reports as R
from chatterlens.operators.analysis import map_value
from chatterlens.operators.evaluation import threshold_steps
from chatterlens.operators.scoring import (DEFAULT_LEXICON, LexiconScorer, LinearTextModelScorer,
                                           PythonModelScorer, lexicon_score, truncate_for_model)
from chatterlens.operators.training import fit_text_model, is_held_out, roc_auc
from chatterlens.functions.text import WHITESPACE_CLASS, WHITESPACE_RUN
from chatterlens.session import new_work_dir, run_id
from chatterlens.sources import store as S
from chatterlens.sources.tables import read_table


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the log as a six-field comment record."""
    return D.decode_messages(read_table(spark, tables_dir, "comment_messages"))


def reject_bad_messages(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Messages the store cannot take, each with its first failing reason.

    The quarantine rows are written to their own table (a new folder under the
    shared folder, or a new ``run=<id>`` folder of the ``quarantine`` table)
    and read back from it.
    """
    target = f"{quarantine}/run={run_id()}" if quarantine else new_work_dir(spark, "quarantine-messages")
    D.reject_bad_messages(read_table(spark, tables_dir, "comment_messages")) \
        .write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def scored_records(messages: DataFrame, scorer=None) -> DataFrame:
    """Decode, keep storable records, take the latest per (source, id), score.

    Deduplication runs before scoring, so each comment is scored once; the
    score depends only on the text, so the order does not change results.
    """
    scorer = scorer or LexiconScorer()
    latest = D.latest_records(D.valid_records(D.decode_messages(messages, keep_message_time=True)))
    return D.to_scored_shape(scorer.score(latest, "text_content"))


def backfill_comment_scores(spark: SparkSession, tables_dir: str, store: str | None = None,
                            scorer=None) -> DataFrame:
    """Batch run of the scoring service over the whole message log.

    The result is written into the scored store as one batch and the store's
    current view is returned: one row per (source, id).
    """
    target = store or new_work_dir(spark, "scored-store")
    scored = scored_records(read_table(spark, tables_dir, "comment_messages"), scorer)
    S.write_batch(scored, target, run=f"backfill-{run_id()}", batch_id=0)
    return S.read_current(spark, target)


def top_toxic_posts_from_messages(spark: SparkSession, tables_dir: str, k: int = 15,
                                  lexicon: Sequence[str] = DEFAULT_LEXICON) -> DataFrame:
    """End to end: message log -> lexicon scores -> the k most toxic titles."""
    messages = read_table(spark, tables_dir, "comment_messages")
    latest = D.latest_records(D.valid_records(D.decode_messages(messages, keep_message_time=True)),
                              ["text_content", "metadata"])
    scored = LexiconScorer(lexicon).score(latest, "text_content")
    titled = scored.select(
        F.coalesce(map_value(F.col("metadata"), "post_title"),
                   map_value(F.col("metadata"), "post_id")).alias("post_title"),
        "toxicity_score")
    return R.top_toxic_posts(titled, k)


def lexicon_toxicity_score(spark: SparkSession, tables_dir: str,
                           lexicon: Sequence[str] = DEFAULT_LEXICON) -> DataFrame:
    labeled = read_table(spark, tables_dir, "labeled_comments")
    return lexicon_score(labeled, "text", lexicon).select("comment_id", "hits", "toxicity_score")


def truncate_comments_for_model(spark: SparkSession, tables_dir: str, max_tokens: int = 512) -> DataFrame:
    labeled = read_table(spark, tables_dir, "labeled_comments")
    return truncate_for_model(labeled, "text", max_tokens).select("comment_id", "n_tokens", "model_input")


def train_toxicity_scorer(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                          folds: int = 5) -> DataFrame:
    """Trains on ~80% of labeled comments; returns the held-out rows scored.

    The model is saved under ``model_dir`` (default: a new folder under the
    shared folder; an existing model there is never replaced) with a
    ``metrics`` table holding the held-out row count and ROC AUC.
    """
    target = model_dir or new_work_dir(spark, "toxicity-model")
    labeled = read_table(spark, tables_dir, "labeled_comments").where(F.col("text").isNotNull())
    split = labeled.withColumn("_held_out", is_held_out(F.col("text"), folds))
    fit_text_model(split.where(~F.col("_held_out"))).save(f"{target}/model")
    held_out = split.where(F.col("_held_out")).select("comment_id", "toxic", "text")
    scored = (LinearTextModelScorer(f"{target}/model").score(held_out, "text")
              .select("comment_id", "toxic", F.col("toxicity_score").cast("double")))
    scored.write.mode("errorifexists").parquet(f"{target}/held_out")
    result = spark.read.parquet(f"{target}/held_out")
    metrics = result.agg(F.count(F.lit(1)).alias("held_out_rows"))
    metrics.withColumn("roc_auc", F.lit(roc_auc(result))).write.mode("errorifexists").parquet(f"{target}/metrics")
    return result


def score_toxicity(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                   max_tokens: int = 512, classifier: Callable[[], Callable] | None = None,
                   batch_size: int = 16) -> DataFrame:
    """Scores every labeled comment with the trained model or a caller's own.

    ``classifier`` builds a Python text classifier (see ``PythonModelScorer``)
    that is given ``batch_size`` texts at a time. Without it the model of
    ``model_dir`` is used, or one that ``train_toxicity_scorer`` trains first.
    Rows without text are not scored.
    """
    if classifier is not None:
        scorer = PythonModelScorer(classifier, f"classifier-{run_id()}", batch_size, max_tokens)
    else:
        if model_dir is None:
            model_dir = new_work_dir(spark, "toxicity-model")
            train_toxicity_scorer(spark, tables_dir, model_dir)
        scorer = LinearTextModelScorer(f"{model_dir}/model", max_tokens)
    labeled = read_table(spark, tables_dir, "labeled_comments").where(F.col("text").isNotNull())
    return scorer.score(labeled.select("comment_id", "text"), "text").select("comment_id", "toxicity_score")


def evaluate_toxicity_scorer(spark: SparkSession, tables_dir: str, scorer=None) -> DataFrame:
    """Precision and recall of a scorer at every threshold, per platform and overall."""
    labeled = read_table(spark, tables_dir, "labeled_comments").select("source", "toxic", "text")
    return threshold_steps((scorer or LexiconScorer()).score(labeled, "text"))


# --- The same results in DuckDB SQL over the landed tables -------------------

DECODED_SQL = """
WITH raw AS (
  SELECT topic, "partition", "offset", "timestamp" AS message_time,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)::JSON) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM comment_messages
), decoded AS (
  SELECT topic, "partition", "offset", message_time,
         CASE WHEN json_type(j, '$.id') <> 'NULL' THEN j->>'$.id' END AS id,
         CASE WHEN json_type(j, '$.source') <> 'NULL' THEN j->>'$.source' END AS source,
         CASE WHEN json_type(j, '$.text_content') <> 'NULL' THEN j->>'$.text_content' END AS text_content,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(j->>'$.timestamp' AS BIGINT) END AS timestamp,
         CASE WHEN json_type(j, '$.author') <> 'NULL' THEN j->>'$.author' END AS author,
         CASE WHEN json_type(j, '$.metadata') = 'OBJECT'
              THEN CAST(j->'$.metadata' AS MAP(VARCHAR, VARCHAR)) END AS metadata
  FROM raw
)
"""

DECODE_MESSAGES_SQL = DECODED_SQL + """
SELECT topic, "partition", "offset", id, source, text_content, timestamp, author, metadata FROM decoded"""

REJECT_BAD_MESSAGES_SQL = """
WITH raw AS (
  SELECT topic, "partition", "offset", decode(value) AS raw,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)::JSON) = 'OBJECT'
              THEN decode(value)::JSON END AS j
  FROM comment_messages
), reasons AS (
  SELECT topic, "partition", "offset",
         CASE WHEN j IS NULL THEN 'not_json'
              WHEN json_type(j, '$.id') IS NULL OR json_type(j, '$.id') = 'NULL' THEN 'no_id'
              WHEN json_type(j, '$.text_content') IS NULL OR json_type(j, '$.text_content') = 'NULL'
                   OR j->>'$.text_content' = '' THEN 'empty_text' END AS reason,
         raw
  FROM raw
)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

_WS = WHITESPACE_RUN
_LEXICON_LIST = ", ".join(f"'{w}'" for w in DEFAULT_LEXICON)


def lexicon_hits_sql(text: str) -> str:
    tokens = (f"list_transform(list_filter(regexp_split_to_array(lower({text}), '{_WS}'), "
              f"lambda t: t <> ''), lambda t: regexp_replace(t, '^[^\\pL\\pN]+|[^\\pL\\pN]+$', '', 'g'))")
    return f"len(list_filter({tokens}, lambda t: t IN ({_LEXICON_LIST})))"


LATEST_SCORED_SQL = DECODED_SQL + f"""
, latest AS (
  SELECT * FROM decoded
  WHERE id IS NOT NULL AND text_content IS NOT NULL AND text_content <> ''
  QUALIFY row_number() OVER (PARTITION BY source, id
                             ORDER BY message_time DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
), scored AS (
  SELECT *, {lexicon_hits_sql('text_content')} AS hits FROM latest
)
"""

BACKFILL_COMMENT_SCORES_SQL = LATEST_SCORED_SQL + """
SELECT id, source, text_content, make_timestamp(timestamp * 1000000) AS timestamp, author, metadata,
       CAST(hits / (hits + 1.0) AS FLOAT) AS toxicity_score
FROM scored"""

TOP_TOXIC_POSTS_FROM_MESSAGES_SQL = LATEST_SCORED_SQL + """
, titled AS (
  SELECT coalesce(metadata['post_title'], metadata['post_id']) AS post_title,
         hits / (hits + 1.0) AS score
  FROM scored
), means AS (
  SELECT post_title, avg(score) AS mean_score FROM titled
  WHERE post_title IS NOT NULL GROUP BY post_title
)
SELECT post_title, mean_score, rank FROM (
  SELECT post_title, mean_score,
         CAST(row_number() OVER (ORDER BY round(mean_score, 9) DESC, post_title) AS INTEGER) AS rank
  FROM means) WHERE rank <= 15"""

LEXICON_TOXICITY_SCORE_SQL = f"""
SELECT comment_id, CAST(hits AS INTEGER) AS hits, hits / (hits + 1.0) AS toxicity_score
FROM (SELECT comment_id, {lexicon_hits_sql('text')} AS hits FROM labeled_comments)"""

EVALUATE_TOXICITY_SCORER_SQL = f"""
WITH scored AS (
  SELECT source, toxic, hits / (hits + 1.0) AS threshold
  FROM (SELECT *, {lexicon_hits_sql('text')} AS hits FROM labeled_comments)
), grouped AS (
  SELECT source AS name, false AS everything, toxic, threshold FROM scored
  UNION ALL SELECT NULL, true, toxic, threshold FROM scored
), steps AS (
  SELECT name, everything, threshold, count(*) AS n, count(*) FILTER (WHERE toxic = 1) AS t
  FROM grouped GROUP BY name, everything, threshold
), sums AS (
  SELECT name, threshold, CAST(row_number() OVER falling AS INTEGER) AS step,
         CAST(sum(n) OVER falling AS BIGINT) AS flagged, CAST(sum(t) OVER falling AS BIGINT) AS toxic_flagged,
         sum(t) OVER (PARTITION BY name, everything) AS all_toxic
  FROM steps WINDOW falling AS (PARTITION BY name, everything ORDER BY threshold DESC)
)
SELECT name AS source, step, threshold, flagged, toxic_flagged, toxic_flagged / flagged AS precision,
       CASE WHEN all_toxic > 0 THEN toxic_flagged / all_toxic END AS recall
FROM sums"""

TRUNCATE_FOR_MODEL_SQL = f"""
SELECT comment_id, CAST(n AS INTEGER) AS n_tokens,
       CASE WHEN n <= 512 THEN text
            ELSE regexp_extract(text, '^[{WHITESPACE_CLASS}]*(?:[^{WHITESPACE_CLASS}]+[{WHITESPACE_CLASS}]+){{511}}[^{WHITESPACE_CLASS}]+') END
         AS model_input
FROM (SELECT comment_id, text,
             len(list_filter(regexp_split_to_array(text, '{_WS}'), lambda t: t <> '')) AS n
      FROM labeled_comments)"""
