"""Physical plans: filters reach the scan, no Python in reports, bounded top-k."""

import contextlib
import io

from chatterlens.operators.reports import recent_comments
from chatterlens.plans import reports
from chatterlens.plans.common import REPORT_AS_OF, comments_since


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_source_filter_and_column_pruning_reach_the_scan(spark, sf_mid):
    plan = plan_of(reports.top_toxic_posts(spark, sf_mid, sources=["reddit"]))
    assert "EqualTo(source,reddit)" in plan
    read_schema = [line for line in plan.splitlines() if line.startswith("ReadSchema")][0]
    assert "text_content" not in read_schema and "author" not in read_schema


def test_latest_comments_finds_the_newest_without_their_texts(spark, sf_mid):
    plan = plan_of(reports.latest_comments(spark, sf_mid))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    # One scan finds the newest comments, one reads the texts of those alone.
    assert ["text_content" in scan for scan in sorted(scans, key=len)] == [False, True]
    assert "BroadcastHashJoin" in plan and "BroadcastNestedLoopJoin" not in plan


def test_window_reports_resolve_only_comments_seen_in_the_window(spark, sf_mid):
    plan = plan_of(reports.hourly_volume(spark, sf_mid))
    assert plan.index("BroadcastHashJoin") < plan.index("max")
    everything = comments_since(spark, sf_mid, ["id", "timestamp"], (), REPORT_AS_OF, 48, max_keys=0)
    candidates = comments_since(spark, sf_mid, ["id", "timestamp"], (), REPORT_AS_OF, 48)
    assert 0 < candidates.count() < everything.count()
    inside = [sorted(map(repr, recent_comments(df, REPORT_AS_OF, 48).collect())) for df in (everything, candidates)]
    assert inside[0] == inside[1]


def test_top_k_avoids_a_full_sort(spark, sf_mid):
    assert "TakeOrderedAndProject" in plan_of(reports.top_active_authors(spark, sf_mid))


def test_results_do_not_depend_on_partitioning(spark, sf_mid):
    before = sorted(reports.post_toxicity(spark, sf_mid).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(reports.post_toxicity(spark, sf_mid).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert [(r.post_title, round(r.mean_score, 9)) for r in before] == \
           [(r.post_title, round(r.mean_score, 9)) for r in after]


def test_versions_combine_map_side_before_the_shuffle(spark, sf_mid):
    plan = plan_of(reports.load_analysis_table(spark, sf_mid))
    assert "partial_max_by" in plan


def test_a_key_with_a_third_of_the_rows_resolves_to_one_row(spark):
    from chatterlens.operators.versions import latest_per_key

    # A made-up log in which one comment was written 3,000 times.
    hot = spark.range(3000).selectExpr("'hot' AS k", "id AS v", "CAST(id AS STRING) AS payload")
    rest = spark.range(6000).selectExpr("CAST(id AS STRING) AS k", "id AS v", "'x' AS payload")
    latest = latest_per_key(hot.unionByName(rest).repartition(8), ["k"], ["v"])
    assert latest.count() == 6001
    assert latest.where("k = 'hot'").first().v == 2999
