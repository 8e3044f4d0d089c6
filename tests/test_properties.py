"""Properties over generated records: encoding round trip, idempotent
version resolution, scores in range.

Generated texts and names are random and made up by the test.
"""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatterlens.operators import decode as D
from chatterlens.operators.scoring import LexiconScorer
from chatterlens.operators.versions import latest_per_key
from chatterlens.schemas import WIRE_SCHEMA
from chatterlens.sources.messages import to_messages
from chatterlens.sources import store as S

texts = st.one_of(st.none(), st.text(max_size=40))
record = st.tuples(
    st.text(min_size=1, max_size=8), st.sampled_from(["reddit", "youtube"]), texts,
    st.one_of(st.none(), st.integers(min_value=-2**40, max_value=2**40)), texts,
    st.one_of(st.none(), st.dictionaries(st.sampled_from(["post_id", "post_title", "source_specific_id"]),
                                         texts, max_size=3)))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(record, min_size=1, max_size=12))
def test_messages_parse_back_to_their_records(spark, records):
    df = spark.createDataFrame(records, WIRE_SCHEMA)
    msgs = to_messages(df).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id())
    for m in msgs.select("topic", "value").collect():
        parsed = json.loads(bytes(m.value).decode("utf-8"))
        assert m.topic == f"raw_{parsed['source']}_comments"
    back = D.decode_messages(msgs).select(*D.WIRE_FIELDS).collect()
    assert sorted(map(repr, back)) == sorted(map(repr, df.collect()))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 5), st.text(max_size=5)),
                min_size=1, max_size=20))
def test_latest_per_key_is_idempotent_and_keeps_the_max(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int, t string")
    once = latest_per_key(df, ["k"], ["v", "t"])
    twice = latest_per_key(once.unionByName(df), ["k"], ["v", "t"])
    assert sorted(once.collect()) == sorted(twice.collect())
    expected = {}
    for k, v, t in rows:
        if k not in expected or (v, t) > expected[k]:
            expected[k] = (v, t)
    assert {r.k: (r.v, r.t) for r in once.collect()} == expected


@SETTINGS
@given(st.lists(st.text(max_size=30), min_size=1, max_size=15))
def test_lexicon_scores_lie_in_range_and_depend_on_text_only(spark, bodies):
    df = spark.createDataFrame([(b,) for b in bodies + ["IDIOT! idiots trash"]], "text_content string")
    scored = LexiconScorer().score(df).collect()
    assert all(0.0 <= r.toxicity_score < 1.0 for r in scored)
    by_text = {}
    for r in scored:
        assert by_text.setdefault(r.text_content, r.toxicity_score) == r.toxicity_score
    assert by_text["IDIOT! idiots trash"] == 2 / 3


def test_empty_store_reads_as_an_empty_table(spark, scratch):
    assert S.read_current(spark, f"{scratch}/nothing-yet").count() == 0
