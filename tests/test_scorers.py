"""Scorers: held-out quality, batch independence, model loads per worker."""

import os

from chatterlens.operators.scoring import LinearTextModelScorer, PythonModelScorer, truncate_for_model
from chatterlens.operators.training import fit_text_model, roc_auc
from chatterlens.plans import dashboard, reports
from chatterlens.plans import scoring as P
from chatterlens.sources.tables import read_table


def test_trained_model_reaches_held_out_quality(spark, scratch):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    held_out = P.train_toxicity_scorer(spark, tables, model_dir=scratch)
    n = held_out.count()
    assert 0.15 * 2400 < n < 0.25 * 2400
    assert roc_auc(held_out) >= 0.85
    metrics = spark.read.parquet(f"{scratch}/metrics").first()
    assert metrics.held_out_rows == n and metrics.roc_auc >= 0.85

    labeled = read_table(spark, tables, "labeled_comments").select("comment_id", "text")
    scores = {}
    for rows_per_batch, layout in ((1, labeled.repartition(7)), (64, labeled.coalesce(1))):
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows_per_batch))
        try:
            scored = LinearTextModelScorer(f"{scratch}/model").score(layout, "text")
            scores[rows_per_batch] = {r.comment_id: r.toxicity_score for r in scored.collect()}
        finally:
            spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    a, b = scores[1], scores[64]
    small = LinearTextModelScorer(f"{scratch}/model").score(labeled, "text")
    assert a == b and all(0.0 <= v <= 1.0 for v in a.values())
    by_text = {}
    for r in small.collect():
        assert by_text.setdefault(r.text, r.toxicity_score) == r.toxicity_score


def _stub_classifier():
    """A made-up classifier: 'toxic' with score = share of words in upper
    case, or 'LABEL_0' with score 0 when no word is in upper case."""

    def classify(texts):
        out = []
        for t in texts:
            words = t.split()
            upper = sum(1 for w in words if w.isupper())
            out.append({"label": "toxic" if upper else "LABEL_0", "score": upper / max(len(words), 1)})
        return out
    return classify


def test_python_model_runs_in_batches_and_maps_labels(spark, sf_mid):
    labeled = read_table(spark, sf_mid, "labeled_comments").select("comment_id", "text")
    scored = PythonModelScorer(_stub_classifier, "stub", batch_size=16).score(labeled, "text").collect()
    assert len(scored) == labeled.count()
    for r in scored:
        words = r.text.split()
        upper = sum(1 for w in words if w.isupper())
        # LABEL_0 is not the toxic label, so its score 0 is inverted to 1.
        expected = upper / max(len(words), 1) if upper else 1.0
        assert abs(r.toxicity_score - expected) < 1e-6


def test_dashboard_refresh_writes_every_report(spark, sf_mid, scratch):
    manifest = {r.report: r for r in dashboard.refresh_dashboard_reports(spark, sf_mid, target=scratch).collect()}
    assert len(manifest) == 9
    assert manifest["top_toxic_posts"].rows == reports.top_toxic_posts(spark, sf_mid).count()
    assert manifest["latest_comments"].rows == 50
    reddit = {r.report: r.path for r in
              dashboard.refresh_dashboard_reports(spark, sf_mid, sources=["reddit"], target=scratch).collect()}
    folder = reddit["headline_figures"].rsplit("/", 1)[0]
    assert folder.startswith(f"{scratch}/refresh-")
    comments = spark.read.parquet(f"{folder}/comments")
    assert {r.source for r in comments.select("source").distinct().collect()} == {"reddit"}
    assert len(reddit) == 9
    assert spark.read.parquet(reddit["headline_figures"]).first().total_comments == comments.count()


def test_training_reads_whole_texts_and_rare_words(spark, scratch):
    # Made-up texts: the only telling word comes after 600 others, and each
    # label also has a word that occurs once.
    filler = "word " * 600
    rows = [(f"{filler}{'vile' if i % 2 else 'kind'} once{i}", i % 2) for i in range(40)]
    train = spark.createDataFrame(rows, "text string, toxic int")
    fit_text_model(train).save(f"{scratch}/model")
    asked = spark.createDataFrame([("vile",), ("kind",), ("once7",), ("once8",), ("",), (None,)], "text string")
    score = {r.text: r.toxicity_score
             for r in LinearTextModelScorer(f"{scratch}/model").score(asked, "text").collect()}
    assert score["vile"] > score["once7"] > score[""] > score["once8"] > score["kind"]
    assert score[None] == score[""]


def _batch_length_classifier():
    """A made-up classifier whose score tells how many texts it was given."""
    return lambda texts: [{"label": "toxic", "score": len(texts) / 100} for _ in texts]


def test_score_toxicity_takes_a_classifier_and_its_batch_size(spark, sf_small):
    scored = P.score_toxicity(spark, sf_small, classifier=_batch_length_classifier, batch_size=5)
    assert round(max(r.toxicity_score for r in scored.collect()), 6) == 0.05


def test_model_input_ends_with_its_last_word(spark):
    texts = spark.createDataFrame([(" one\ttwo  three four ",), ("one two ",), ("",), (None,)], "text string")
    got = [(r.n_tokens, r.model_input) for r in truncate_for_model(texts, max_tokens=3).collect()]
    assert got == [(4, " one\ttwo  three"), (2, "one two "), (0, ""), (0, None)]
