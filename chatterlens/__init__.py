"""chatterlens: comment-toxicity analytics as composable Spark DataFrame jobs.

The package turns landed social-media comments (Reddit and YouTube payloads)
into one wire record, scores their toxicity, keeps a last-write-wins store of
scored comments and computes the dashboard reports over it, in batch and as
Structured Streaming queries.

Layout:
  sources/    readers and writers of landed payloads, message logs and stores
  functions/  column expressions (tokens, time parsing, formatting, lexicons)
  operators/  DataFrame -> DataFrame building blocks
  streaming/  Structured Streaming queries built from the operators
  plans/      named end-to-end jobs taking (spark, tables_dir)
"""

__version__ = "0.1.0"
