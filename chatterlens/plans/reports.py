"""Dashboard report jobs over the scored store.

Every job reads ``scored_comments`` (the store's write log), resolves the
current version of each comment, keeps the chosen platforms and computes one
report. The ``*_SQL`` constants state the same results in DuckDB SQL over the
landed tables; the test suite compares the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlens.operators import reports as R
from chatterlens.operators import communities
from chatterlens.operators.analysis import analysis_table, current_versions, map_value, versions_of
from chatterlens.plans.common import REPORT_AS_OF, comments, comments_since
from chatterlens.session import new_work_dir
from chatterlens.sources.tables import child_names, read_table


def load_analysis_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every comment, as all reports see it."""
    return analysis_table(read_table(spark, tables_dir, "scored_comments"))


def total_comments(spark: SparkSession, tables_dir: str, sources: Sequence[str] = ()) -> DataFrame:
    return R.total_comments(comments(spark, tables_dir, [], sources))


def unique_authors(spark: SparkSession, tables_dir: str, sources: Sequence[str] = ()) -> DataFrame:
    return R.unique_authors(comments(spark, tables_dir, ["author"], sources))


def mean_toxicity(spark: SparkSession, tables_dir: str, sources: Sequence[str] = ()) -> DataFrame:
    return R.mean_toxicity(comments(spark, tables_dir, ["toxicity_score"], sources))


def headline_figures(spark: SparkSession, tables_dir: str, sources: Sequence[str] = ()) -> DataFrame:
    return R.headline_figures(comments(spark, tables_dir, ["author", "toxicity_score"], sources))


def headline_figures_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.headline_figures_by_source(comments(spark, tables_dir, ["author", "toxicity_score"]))


def distinct_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.distinct_sources(comments(spark, tables_dir, []))


def recent_comments(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                    as_of: str | None = REPORT_AS_OF, hours: int = 48) -> DataFrame:
    return R.recent_comments(comments_since(spark, tables_dir, None, sources, as_of, hours), as_of, hours)


def hourly_volume(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                  as_of: str | None = REPORT_AS_OF, hours: int = 48) -> DataFrame:
    return R.hourly_volume(comments_since(spark, tables_dir, ["timestamp"], sources, as_of, hours), as_of, hours)


def hourly_toxicity(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                    as_of: str | None = REPORT_AS_OF, hours: int = 48) -> DataFrame:
    columns = ["timestamp", "toxicity_score"]
    return R.hourly_toxicity(comments_since(spark, tables_dir, columns, sources, as_of, hours), as_of, hours)


def post_toxicity_trend(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                        as_of: str | None = REPORT_AS_OF, hours: int = 48) -> DataFrame:
    columns = ["post_title", "timestamp", "toxicity_score"]
    return R.post_toxicity_trend(comments_since(spark, tables_dir, columns, sources, as_of, hours), as_of, hours)


def rising_posts(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                 as_of: str | None = REPORT_AS_OF, hours: int = 48) -> DataFrame:
    columns = ["post_title", "timestamp"]
    return R.rising_posts(comments_since(spark, tables_dir, columns, sources, as_of, hours), as_of, hours)


def post_toxicity(spark: SparkSession, tables_dir: str, sources: Sequence[str] = ()) -> DataFrame:
    return R.post_toxicity(comments(spark, tables_dir, ["post_title", "toxicity_score"], sources))


def post_volume(spark: SparkSession, tables_dir: str, sources: Sequence[str] = ()) -> DataFrame:
    return R.post_volume(comments(spark, tables_dir, ["post_title"], sources))


def author_volume(spark: SparkSession, tables_dir: str, sources: Sequence[str] = ()) -> DataFrame:
    return R.author_volume(comments(spark, tables_dir, ["author"], sources))


def frequent_authors(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                     min_messages: int = 3) -> DataFrame:
    return R.frequent_authors(comments(spark, tables_dir, ["author"], sources), min_messages)


def author_toxicity(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                    min_messages: int = 3) -> DataFrame:
    return R.author_toxicity(comments(spark, tables_dir, ["author", "toxicity_score"], sources),
                             min_messages)


def author_toxicity_by_source(spark: SparkSession, tables_dir: str, min_messages: int = 3) -> DataFrame:
    return R.author_toxicity_by_source(comments(spark, tables_dir, ["author", "toxicity_score"]), min_messages)


def upsert_scored_comments(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Applies the store's write log to the deduplicated store at ``target``.

    The deduplicated store keeps one row per (source, _id): the version with
    the greatest written_at. Each upsert reads the latest stored version of
    the table (if any) together with the log, keeps the last write per key,
    and writes the result as the next version ``<target>/version=<n>``, so
    the version being read is never overwritten and older versions are
    replaced for readers. Applying the same log again changes nothing.
    """
    target = target or new_work_dir(spark, "deduplicated-store")
    log = read_table(spark, tables_dir, "scored_comments")
    latest = latest_store_version(spark, target)
    merged = log if latest is None else log.unionByName(
        spark.read.parquet(f"{target}/version={latest}"))
    version = 0 if latest is None else latest + 1
    current_versions(merged).select(*log.columns).write.mode("errorifexists").parquet(
        f"{target}/version={version}")
    return spark.read.parquet(f"{target}/version={version}")


def latest_store_version(spark: SparkSession, target: str) -> int | None:
    """Highest written version of a deduplicated store, or None."""
    versions = [int(name.split("=", 1)[1]) for name in child_names(spark, target)
                if name.startswith("version=")]
    return max(versions) if versions else None


def keep_frequent_authors(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                          min_messages: int = 3) -> DataFrame:
    return R.keep_frequent_authors(comments(spark, tables_dir, None, sources), min_messages)


def top_toxic_posts(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                    k: int = 15) -> DataFrame:
    return R.top_toxic_posts(comments(spark, tables_dir, ["post_title", "toxicity_score"], sources), k)


def rank_posts(spark: SparkSession, tables_dir: str, sources: Sequence[str] = ()) -> DataFrame:
    return R.rank_posts(comments(spark, tables_dir, ["post_title", "toxicity_score"], sources))


def top_toxic_authors(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                      k: int = 10, min_messages: int = 3) -> DataFrame:
    return R.top_toxic_authors(comments(spark, tables_dir, ["author", "toxicity_score"], sources),
                               k, min_messages)


def top_active_authors(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                       k: int = 10) -> DataFrame:
    return R.top_active_authors(comments(spark, tables_dir, ["author"], sources), k)


def top_active_posts(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                     k: int = 10) -> DataFrame:
    return R.top_active_posts(comments(spark, tables_dir, ["post_title"], sources), k)


def top_post_share(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                   k: int = 10) -> DataFrame:
    return R.top_post_share(comments(spark, tables_dir, ["post_title"], sources), k)


def latest_comments(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                    k: int = 50) -> DataFrame:
    """The k newest comments. They are found without their texts, which are
    then read for these k comments alone."""
    newest = R.newest_keys(comments(spark, tables_dir, ["id", "timestamp"], sources), k)
    log = read_table(spark, tables_dir, "scored_comments")
    return R.latest_comments(analysis_table(versions_of(log, newest)), k)


def community_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reddit communities that share commenters, so that a hostile discussion can spill over."""
    log = read_table(spark, tables_dir, "scored_comments").where("source = 'reddit'")
    current = current_versions(log, ["author", "metadata"]).where("author <> 'unknown'")
    return communities.community_overlap(
        current.select("author", map_value(F.col("metadata"), "source_specific_id").alias("community")))


# --- The same results in DuckDB SQL over the landed tables -------------------

ANALYSIS_SQL = """
WITH current_versions AS (
  SELECT * FROM scored_comments
  QUALIFY row_number() OVER (PARTITION BY source, _id ORDER BY written_at DESC) = 1
), analysis AS (
  SELECT _id AS id, source, text_content, timestamp AT TIME ZONE 'UTC' AS timestamp, author,
         metadata['post_id'] AS post_id,
         coalesce(metadata['post_title'], metadata['post_id']) AS post_title,
         CAST(toxicity_score AS DOUBLE) AS toxicity_score
  FROM current_versions
)
"""

COMMUNITY_OVERLAP_SQL = """
WITH current_versions AS (
  SELECT * FROM scored_comments WHERE source = 'reddit'
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY written_at DESC) = 1
), members AS (
  SELECT DISTINCT author, metadata['source_specific_id'] AS community FROM current_versions
  WHERE author <> 'unknown' AND metadata['source_specific_id'] IS NOT NULL
), sizes AS (SELECT community, count(*) AS authors FROM members GROUP BY community),
shared AS (
  SELECT a.community AS community_a, b.community AS community_b, count(*) AS shared_authors
  FROM members a JOIN members b ON a.author = b.author AND a.community < b.community GROUP BY 1, 2
)
SELECT community_a, community_b, shared_authors, x.authors AS authors_a, y.authors AS authors_b,
       shared_authors / (x.authors + y.authors - shared_authors) AS similarity
FROM shared JOIN sizes x ON x.community = community_a JOIN sizes y ON y.community = community_b"""

LOAD_ANALYSIS_TABLE_SQL = ANALYSIS_SQL + "SELECT * FROM analysis"

TOTAL_COMMENTS_SQL = ANALYSIS_SQL + "SELECT count(*) AS total_comments FROM analysis"

UNIQUE_AUTHORS_SQL = ANALYSIS_SQL + "SELECT count(DISTINCT author) AS unique_authors FROM analysis"

MEAN_TOXICITY_SQL = ANALYSIS_SQL + (
    "SELECT avg(coalesce(toxicity_score, 0.0)) AS mean_score FROM analysis")

HEADLINE_FIGURES_SQL = ANALYSIS_SQL + """
SELECT count(*) AS total_comments, count(DISTINCT author) AS unique_authors,
       avg(coalesce(toxicity_score, 0.0)) AS mean_score
FROM analysis"""

HEADLINE_FIGURES_BY_SOURCE_SQL = ANALYSIS_SQL + """
SELECT source, count(*) AS total_comments, count(DISTINCT author) AS unique_authors,
       avg(coalesce(toxicity_score, 0.0)) AS mean_score
FROM analysis WHERE source IS NOT NULL GROUP BY source"""

DISTINCT_SOURCES_SQL = ANALYSIS_SQL + (
    "SELECT DISTINCT source FROM analysis WHERE source IS NOT NULL")

RECENT_COMMENTS_SQL = ANALYSIS_SQL + f"""
SELECT * FROM analysis
WHERE timestamp >= TIMESTAMP '{REPORT_AS_OF}' - INTERVAL 48 HOUR"""

HOURLY_VOLUME_SQL = ANALYSIS_SQL + f"""
SELECT date_trunc('hour', timestamp) AS hour, source, count(*) AS volume
FROM analysis
WHERE timestamp >= TIMESTAMP '{REPORT_AS_OF}' - INTERVAL 48 HOUR AND source IS NOT NULL
GROUP BY 1, 2"""

HOURLY_TOXICITY_SQL = ANALYSIS_SQL + f"""
SELECT date_trunc('hour', timestamp) AS hour, source, count(*) AS volume,
       avg(coalesce(toxicity_score, 0.0)) AS mean_score
FROM analysis
WHERE timestamp >= TIMESTAMP '{REPORT_AS_OF}' - INTERVAL 48 HOUR AND source IS NOT NULL
GROUP BY 1, 2"""

POST_TOXICITY_TREND_SQL = ANALYSIS_SQL + f"""
SELECT post_title, date_trunc('hour', timestamp) AS hour, count(*) AS volume,
       avg(coalesce(toxicity_score, 0.0)) AS mean_score
FROM analysis
WHERE timestamp >= TIMESTAMP '{REPORT_AS_OF}' - INTERVAL 48 HOUR AND post_title IS NOT NULL
GROUP BY 1, 2"""

RISING_POSTS_SQL = ANALYSIS_SQL + f"""
SELECT * FROM (
  SELECT post_title,
         count(*) FILTER (WHERE timestamp >= TIMESTAMP '{REPORT_AS_OF}' - INTERVAL 1 HOUR)
           AS last_hour_comments,
         count(*) FILTER (WHERE timestamp < TIMESTAMP '{REPORT_AS_OF}' - INTERVAL 1 HOUR) / 47.0
           AS mean_hourly_before
  FROM analysis
  WHERE post_title IS NOT NULL
    AND timestamp >= TIMESTAMP '{REPORT_AS_OF}' - INTERVAL 48 HOUR
    AND timestamp < TIMESTAMP '{REPORT_AS_OF}'
  GROUP BY post_title)
WHERE last_hour_comments > mean_hourly_before"""

POST_TOXICITY_SQL = ANALYSIS_SQL + """
SELECT post_title, avg(coalesce(toxicity_score, 0.0)) AS mean_score
FROM analysis WHERE post_title IS NOT NULL GROUP BY post_title"""

POST_VOLUME_SQL = ANALYSIS_SQL + """
SELECT post_title, count(*) AS entries
FROM analysis WHERE post_title IS NOT NULL GROUP BY post_title"""

AUTHOR_VOLUME_SQL = ANALYSIS_SQL + """
SELECT author, count(*) AS contributions
FROM analysis WHERE author IS NOT NULL GROUP BY author"""

FREQUENT_AUTHORS_SQL = ANALYSIS_SQL + """
SELECT author, count(*) AS messages
FROM analysis WHERE author IS NOT NULL GROUP BY author HAVING count(*) >= 3"""

AUTHOR_TOXICITY_SQL = ANALYSIS_SQL + """
SELECT author, count(*) AS messages, avg(coalesce(toxicity_score, 0.0)) AS mean_score
FROM analysis WHERE author IS NOT NULL GROUP BY author HAVING count(*) >= 3"""

AUTHOR_TOXICITY_BY_SOURCE_SQL = ANALYSIS_SQL + """
SELECT source, author, count(*) AS messages, avg(coalesce(toxicity_score, 0.0)) AS mean_score
FROM analysis WHERE author IS NOT NULL AND source IS NOT NULL
GROUP BY source, author HAVING count(*) >= 3"""

UPSERT_SCORED_COMMENTS_SQL = """
SELECT _id, source, text_content, timestamp AT TIME ZONE 'UTC' AS timestamp, author, metadata,
       toxicity_score, batch_id, written_at AT TIME ZONE 'UTC' AS written_at
FROM scored_comments
QUALIFY row_number() OVER (PARTITION BY source, _id ORDER BY written_at DESC) = 1"""

KEEP_FREQUENT_AUTHORS_SQL = ANALYSIS_SQL + """
SELECT * FROM analysis
WHERE author IN (SELECT author FROM analysis WHERE author IS NOT NULL
                 GROUP BY author HAVING count(*) >= 3)"""

_POST_MEANS = """
post_means AS (
  SELECT post_title, avg(coalesce(toxicity_score, 0.0)) AS mean_score
  FROM analysis WHERE post_title IS NOT NULL GROUP BY post_title
), ranked AS (
  SELECT post_title, mean_score,
         CAST(row_number() OVER (ORDER BY round(mean_score, 9) DESC, post_title) AS INTEGER) AS rank
  FROM post_means
)"""

TOP_TOXIC_POSTS_SQL = ANALYSIS_SQL + "," + _POST_MEANS + """
SELECT post_title, mean_score, rank FROM ranked WHERE rank <= 15"""

RANK_POSTS_SQL = ANALYSIS_SQL + "," + _POST_MEANS + """
SELECT post_title, mean_score, rank FROM ranked"""

TOP_TOXIC_AUTHORS_SQL = ANALYSIS_SQL + """
, author_means AS (
  SELECT author, avg(coalesce(toxicity_score, 0.0)) AS mean_score
  FROM analysis WHERE author IS NOT NULL GROUP BY author HAVING count(*) >= 3
)
SELECT author, mean_score, rank FROM (
  SELECT author, mean_score,
         CAST(row_number() OVER (ORDER BY round(mean_score, 9) DESC, author) AS INTEGER) AS rank
  FROM author_means) WHERE rank <= 10"""

TOP_ACTIVE_AUTHORS_SQL = ANALYSIS_SQL + """
SELECT author, contributions, rank FROM (
  SELECT author, count(*) AS contributions,
         CAST(row_number() OVER (ORDER BY count(*) DESC, author) AS INTEGER) AS rank
  FROM analysis WHERE author IS NOT NULL GROUP BY author) WHERE rank <= 10"""

TOP_ACTIVE_POSTS_SQL = ANALYSIS_SQL + """
SELECT post_title, entries, rank FROM (
  SELECT post_title, count(*) AS entries,
         CAST(row_number() OVER (ORDER BY count(*) DESC, post_title) AS INTEGER) AS rank
  FROM analysis WHERE post_title IS NOT NULL GROUP BY post_title) WHERE rank <= 10"""

TOP_POST_SHARE_SQL = ANALYSIS_SQL + """
, top AS (
  SELECT post_title, entries FROM (
    SELECT post_title, count(*) AS entries,
           row_number() OVER (ORDER BY count(*) DESC, post_title) AS rank
    FROM analysis WHERE post_title IS NOT NULL GROUP BY post_title) WHERE rank <= 10
)
SELECT post_title, entries, entries / sum(entries) OVER () AS share FROM top"""

LATEST_COMMENTS_SQL = ANALYSIS_SQL + """
SELECT rank, id, source, timestamp, author, text_content, post_title,
       printf('%.2f%%', coalesce(toxicity_score, 0.0) * 100) AS score_pct
FROM (
  SELECT *, CAST(row_number() OVER (ORDER BY timestamp DESC NULLS LAST, source, id) AS INTEGER) AS rank
  FROM analysis) WHERE rank <= 50"""


def approx_unique_authors(spark: SparkSession, tables_dir: str, sources: Sequence[str] = ()) -> DataFrame:
    return R.approx_unique_authors(comments(spark, tables_dir, ["author"], sources))
