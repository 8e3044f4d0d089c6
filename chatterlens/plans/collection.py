"""Collection jobs: landed Reddit and YouTube payloads -> wire messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.functions.times import utc_instant
from chatterlens.operators import ingest as I
from chatterlens.operators.decode import WIRE_FIELDS, decode_messages
from chatterlens.operators.hot_keys import spread_join
from chatterlens.session import new_work_dir, partitions_for, run_id
from chatterlens.sources.messages import to_messages, write_messages
from chatterlens.sources.tables import path_exists, read_table

# Fetches polled before this instant count as already collected in the
# bundled incremental-collection job; pass ``cutoff`` to choose another.
DEFAULT_SEEN_CUTOFF = "2026-03-16 00:00:00"


def read_youtube_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.flatten_threads(read_table(spark, tables_dir, "youtube_threads"))


def read_youtube_videos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.flatten_searches(read_table(spark, tables_dir, "youtube_searches"))


def reject_failed_fetches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.reject_failed_fetches(read_table(spark, tables_dir, "youtube_threads"))


def drop_seen(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_SEEN_CUTOFF) -> DataFrame:
    """Comments first emitted by fetches at or after ``cutoff``."""
    comments = read_youtube_threads(spark, tables_dir)
    at = utc_instant(cutoff)
    seen = comments.where(F.col("polled_at") < at).select("comment_id")
    return I.drop_seen(comments.where(F.col("polled_at") >= at), seen)


def _publish(spark: SparkSession, records: DataFrame, outbox: str | None) -> DataFrame:
    """Publishes ``records`` in a folder of this run's own under ``outbox``
    (default: the shared folder) and returns the messages as read back."""
    target = f"{outbox}/run={run_id()}" if outbox else new_work_dir(spark, "outbox")
    write_messages(to_messages(records), target)
    return spark.read.schema("value binary, topic string").parquet(target).select("topic", "value")


def _decoded(messages: DataFrame) -> DataFrame:
    numbered = messages.select("topic", F.lit(0).alias("partition"),
                               F.lit(0).cast("long").alias("offset"), "value")
    return decode_messages(numbered).select(*WIRE_FIELDS)


def reddit_records(spark: SparkSession, tables_dir: str, communities: Sequence[str] | None = None,
                   since: str | None = None) -> DataFrame:
    return I.harmonize_reddit(read_table(spark, tables_dir, "reddit_comments"),
                              read_table(spark, tables_dir, "reddit_posts"), communities, since)


def collect_reddit_comments(spark: SparkSession, tables_dir: str, communities: Sequence[str] | None = None,
                            since: str | None = None, outbox: str | None = None) -> DataFrame:
    """Harmonized Reddit records, published to ``raw_reddit_comments``.

    The messages land in a new folder under ``outbox`` (default: the shared
    folder) and this run's records are returned as read back from them.
    """
    records = reddit_records(spark, tables_dir, communities, since)
    with partitions_for(spark, read_table(spark, tables_dir, "reddit_comments").count()):
        messages = _publish(spark, records, outbox)
    return _decoded(messages)


def _quarantine(spark: SparkSession, rejected: DataFrame, folder: str, key: list[str]) -> None:
    """Adds rejected rows to a quarantine table, without those it already has."""
    if path_exists(spark, folder):
        rejected = rejected.join(spark.read.parquet(folder).select(*key), key, "left_anti")
    rejected.write.mode("append").parquet(folder)


def youtube_records(spark: SparkSession, tables_dir: str, state: str, top_videos: int = 3,
                    top_comments: int = 5, queries: Sequence[str] | None = None) -> DataFrame:
    """YouTube records not emitted before; rejects go to quarantine tables.

    ``state`` keeps the quarantine tables and the ids that ``remember_emitted``
    recorded in earlier runs. The newest comments of each kept fetch are
    ranked inside each fetch's row (no shuffle), written once per run (under
    ``<state>/runs/<id>``) and read back for both the time quarantine and the
    records.
    """
    run = f"{state}/runs/{run_id()}"
    threads = read_table(spark, tables_dir, "youtube_threads")
    _quarantine(spark, I.reject_failed_fetches(threads), f"{state}/quarantine/fetches", ["fetch_id"])

    videos = I.kept_videos(read_table(spark, tables_dir, "youtube_searches"), top_videos, queries)
    newest = I.newest_per_fetch(threads.where(F.col("error").isNull()), top_comments)
    items = threads.agg(F.sum(F.size("items"))).first()[0] or 0
    with partitions_for(spark, items):
        spread_join(newest, videos.select("video_id"), "video_id", "comment_id", "left_semi") \
            .write.mode("errorifexists").parquet(f"{run}/newest")
    newest = spark.read.parquet(f"{run}/newest")
    _quarantine(spark, I.reject_bad_times(newest), f"{state}/quarantine/times", ["fetch_id", "position"])

    if path_exists(spark, f"{state}/emitted"):
        emitted = spark.read.parquet(f"{state}/emitted")
    else:
        emitted = spark.createDataFrame([], "comment_id string")
    fresh = I.drop_seen(I.keep_good_times(newest), emitted)
    records = I.harmonize_youtube(spread_join(fresh, videos, "video_id", "comment_id"))
    with partitions_for(spark, newest.count()):
        records.write.mode("errorifexists").parquet(f"{run}/records")
    return spark.read.parquet(f"{run}/records")


def remember_emitted(records: DataFrame, state: str) -> None:
    """Records the ids of published YouTube records, so that no later run
    emits them again. Call it after publishing: a run that fails before this
    point delivers its records again rather than never."""
    (records.where(F.col("source") == "youtube").select(F.col("id").alias("comment_id"))
     .write.mode("append").parquet(f"{state}/emitted"))


def collect_youtube_comments(spark: SparkSession, tables_dir: str, top_videos: int = 3,
                             top_comments: int = 5, queries: Sequence[str] | None = None,
                             state: str | None = None, outbox: str | None = None) -> DataFrame:
    """Harmonized, first-seen YouTube records, published to ``raw_youtube_comments``.

    Pass the same ``state`` folder to every run to emit each comment once.
    """
    state = state or new_work_dir(spark, "youtube-collector")
    records = youtube_records(spark, tables_dir, state, top_videos, top_comments, queries)
    messages = _publish(spark, records, outbox)
    remember_emitted(records, state)
    return _decoded(messages)


def publish_comment_messages(spark: SparkSession, tables_dir: str, outbox: str | None = None,
                             state: str | None = None) -> DataFrame:
    """Both platforms' records as messages, one topic per platform."""
    state = state or new_work_dir(spark, "youtube-collector")
    youtube = youtube_records(spark, tables_dir, state)
    with partitions_for(spark, read_table(spark, tables_dir, "reddit_comments").count()):
        messages = _publish(spark, reddit_records(spark, tables_dir).unionByName(youtube), outbox)
    remember_emitted(youtube, state)
    return messages


# --- The same results in DuckDB SQL over the landed tables -------------------

_THREAD_ROWS = """
thread_items AS (
  SELECT fetch_id, polled_at AT TIME ZONE 'UTC' AS polled_at, video_id, error,
         unnest(items) AS item, CAST(generate_subscripts(items, 1) AS INTEGER) AS position
  FROM youtube_threads
), thread_rows AS (
  SELECT fetch_id, polled_at, video_id, position, error,
         item.snippet.topLevelComment.id AS comment_id,
         item.snippet.topLevelComment.snippet.textDisplay AS text,
         item.snippet.topLevelComment.snippet.publishedAt AS published_at,
         item.snippet.topLevelComment.snippet.authorDisplayName AS author
  FROM thread_items
)"""

READ_YOUTUBE_THREADS_SQL = "WITH" + _THREAD_ROWS + """
SELECT fetch_id, polled_at, video_id, position, comment_id, text, published_at, author FROM thread_rows"""

_SEARCH_ROWS = """
search_items AS (
  SELECT search_id, polled_at AT TIME ZONE 'UTC' AS polled_at, query,
         unnest(items) AS item, CAST(generate_subscripts(items, 1) AS INTEGER) AS position
  FROM youtube_searches
), search_rows AS (
  SELECT search_id, polled_at, query, position, item.id.videoId AS video_id,
         item.snippet.title AS title
  FROM search_items
)"""

READ_YOUTUBE_VIDEOS_SQL = "WITH" + _SEARCH_ROWS + """
SELECT search_id, polled_at, query, position, video_id, title FROM search_rows"""

REJECT_FAILED_FETCHES_SQL = """
SELECT fetch_id, video_id, polled_at AT TIME ZONE 'UTC' AS polled_at,
       CASE WHEN contains(lower(error), 'commenting is disabled') THEN 'comments_disabled'
            ELSE 'api_error' END AS reason,
       error
FROM youtube_threads WHERE error IS NOT NULL"""

DROP_SEEN_SQL = "WITH" + _THREAD_ROWS + f"""
, seen AS (
  SELECT comment_id FROM thread_rows WHERE polled_at < TIMESTAMP '{DEFAULT_SEEN_CUTOFF}'
), later AS (
  SELECT * FROM thread_rows WHERE polled_at >= TIMESTAMP '{DEFAULT_SEEN_CUTOFF}'
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY polled_at, fetch_id, position) = 1
)
SELECT fetch_id, polled_at, video_id, position, comment_id, text, published_at, author
FROM later ANTI JOIN seen USING (comment_id)"""

FIRST_SEEN_SQL = "WITH" + _THREAD_ROWS + """
SELECT fetch_id, polled_at, video_id, position, comment_id, text, published_at, author
FROM thread_rows
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY polled_at, fetch_id, position) = 1"""

COLLECT_REDDIT_COMMENTS_SQL = """
WITH posts AS (SELECT DISTINCT link_id, title FROM reddit_posts)
SELECT c.id, 'reddit' AS source, c.body AS text_content,
       CAST(trunc(c.created_utc) AS BIGINT) AS timestamp,
       coalesce(c.author, 'unknown') AS author,
       map(['source_specific_id', 'post_id', 'post_title'], [c.subreddit, c.link_id, p.title]) AS metadata
FROM reddit_comments c LEFT JOIN posts p ON p.link_id = c.link_id"""

_API_TIME = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$'"

YOUTUBE_RECORDS_SQL = "WITH" + _SEARCH_ROWS + "," + _THREAD_ROWS + f"""
, videos AS (
  SELECT video_id, title FROM search_rows WHERE position <= 3 AND video_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY polled_at DESC, search_id DESC) = 1
), newest AS (
  SELECT * FROM thread_rows
  WHERE error IS NULL AND video_id IN (SELECT video_id FROM videos)
  QUALIFY row_number() OVER (
    PARTITION BY fetch_id
    ORDER BY coalesce(try_strptime(published_at, '%Y-%m-%dT%H:%M:%S.%gZ'),
                      CASE WHEN regexp_matches(published_at, {_API_TIME})
                           THEN try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') END) DESC NULLS LAST,
             comment_id) <= 5
), valid AS (
  SELECT *, try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') AS published
  FROM newest WHERE regexp_matches(published_at, {_API_TIME})
    AND try_strptime(published_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
), firsts AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY polled_at, fetch_id, position) = 1
)
SELECT comment_id AS id, 'youtube' AS source, text AS text_content,
       CAST(epoch(published) AS BIGINT) AS timestamp, coalesce(author, 'unknown') AS author,
       map(['source_specific_id', 'post_id', 'post_title'], ['youtube', video_id, v.title]) AS metadata
FROM firsts JOIN videos v USING (video_id)"""
