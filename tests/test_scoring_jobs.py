"""Message decoding, quarantine, backfill and scorer jobs against DuckDB."""

import pytest

from chatterlens.plans import scoring as P
from tests.compare import assert_same

CASES = [
    (P.decode_messages, P.DECODE_MESSAGES_SQL),
    (P.reject_bad_messages, P.REJECT_BAD_MESSAGES_SQL),
    (P.backfill_comment_scores, P.BACKFILL_COMMENT_SCORES_SQL),
    (P.top_toxic_posts_from_messages, P.TOP_TOXIC_POSTS_FROM_MESSAGES_SQL),
    (P.lexicon_toxicity_score, P.LEXICON_TOXICITY_SCORE_SQL),
    (P.truncate_comments_for_model, P.TRUNCATE_FOR_MODEL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)
