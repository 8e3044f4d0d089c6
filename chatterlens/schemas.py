"""Declared schemas of every input and record shape.

Landed payloads and messages are always read with these schemas, never
inferred, so a malformed file cannot change column types.
"""

from pyspark.sql import types as T

# The comment as it travels on the wire between collection and scoring.
WIRE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text_content", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("author", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])

# A message log row (Kafka's shape, also used for landed logs).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# One written version of a scored comment in the store's write log.
SCORED_LOG_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text_content", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("author", T.StringType()),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("toxicity_score", T.FloatType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

REDDIT_COMMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("created_utc", T.DoubleType()),
    T.StructField("author", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])

REDDIT_POST_SCHEMA = T.StructType([
    T.StructField("link_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("subreddit", T.StringType()),
])

_SEARCH_ITEM = T.StructType([
    T.StructField("id", T.StructType([T.StructField("videoId", T.StringType())])),
    T.StructField("snippet", T.StructType([T.StructField("title", T.StringType())])),
])

YOUTUBE_SEARCH_SCHEMA = T.StructType([
    T.StructField("search_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("query", T.StringType()),
    T.StructField("items", T.ArrayType(_SEARCH_ITEM)),
])

_COMMENT_SNIPPET = T.StructType([
    T.StructField("textDisplay", T.StringType()),
    T.StructField("publishedAt", T.StringType()),
    T.StructField("authorDisplayName", T.StringType()),
])

_THREAD_ITEM = T.StructType([
    T.StructField("snippet", T.StructType([
        T.StructField("topLevelComment", T.StructType([
            T.StructField("id", T.StringType()),
            T.StructField("snippet", _COMMENT_SNIPPET),
        ])),
    ])),
])

YOUTUBE_THREAD_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("items", T.ArrayType(_THREAD_ITEM)),
])

LABELED_COMMENT_SCHEMA = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("toxic", T.IntegerType()),
])

# Columns of the analysis table every report starts from.
ANALYSIS_COLUMNS = ["id", "source", "text_content", "timestamp", "author",
                    "post_id", "post_title", "toxicity_score"]

TABLE_SCHEMAS = {
    "reddit_comments": REDDIT_COMMENT_SCHEMA,
    "reddit_posts": REDDIT_POST_SCHEMA,
    "youtube_searches": YOUTUBE_SEARCH_SCHEMA,
    "youtube_threads": YOUTUBE_THREAD_SCHEMA,
    "comment_messages": MESSAGE_SCHEMA,
    "scored_comments": SCORED_LOG_SCHEMA,
    "labeled_comments": LABELED_COMMENT_SCHEMA,
}
