"""The dashboard refresh: every report for one source selection, in one job.

The current comments are resolved once and written as a table (which also
cuts the lineage); each report then reads that table and is written to its
own folder under the refresh's folder (a new ``refresh-<id>`` folder under
``target`` when one is given). The job returns the manifest: one row
per report with its row count and location.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chatterlens.operators import reports as R
from chatterlens.operators import words as W
from chatterlens.operators.analysis import analysis_table, select_sources
from chatterlens.plans.common import REPORT_AS_OF
from chatterlens.session import new_work_dir, run_id
from chatterlens.sources.tables import read_table


def refresh_dashboard_reports(spark: SparkSession, tables_dir: str, sources: Sequence[str] = (),
                              as_of: str | None = REPORT_AS_OF, target: str | None = None) -> DataFrame:
    target = f"{target}/refresh-{run_id()}" if target else new_work_dir(spark, "dashboard")
    current = select_sources(analysis_table(read_table(spark, tables_dir, "scored_comments")), sources)
    current.write.mode("errorifexists").parquet(f"{target}/comments")
    df = spark.read.parquet(f"{target}/comments")
    reports = {
        "headline_figures": R.headline_figures(df),
        "hourly_volume": R.hourly_volume(df, as_of),
        "top_toxic_posts": R.top_toxic_posts(df),
        "top_toxic_authors": R.top_toxic_authors(df),
        "top_active_authors": R.top_active_authors(df),
        "top_active_posts": R.top_active_posts(df),
        "top_post_share": R.top_post_share(df),
        "top_words_of_most_toxic_post": W.top_words_of_most_toxic_post(df),
        "latest_comments": R.latest_comments(df),
    }
    manifest = []
    for name, report in reports.items():
        path = f"{target}/{name}"
        report.write.mode("errorifexists").parquet(path)
        manifest.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(manifest, "report string, rows long, path string")
