"""Message decoding, quarantine and the label rule on hand-made rows.

The message values are made up for the test, including deliberately broken
JSON.
"""

from pyspark.sql import functions as F

from chatterlens.operators import decode as D
from chatterlens.operators.scoring import label_to_score

VALUES = [
    ("not json", "not_json"),
    ('{"id": "a", "text_content": "x"', "not_json"),
    ('[{"id": "a"}]', "not_json"),
    (None, "not_json"),
    ('{"id": "a", "text_content": "x"} tail', "not_json"),
    ('{"id": "a", "text_content": "x"}] tail', "not_json"),
    ('{"id": "a", "text_content": "x"}, {}', "not_json"),
    ("{'id': 'a', 'text_content': 'x'}", "not_json"),
    ("", "not_json"),
    ('{"text_content": "x"}', "no_id"),
    ('{"id": "a", "text_content": ""}', "empty_text"),
    ('{"id": "a"}', "empty_text"),
    ('{"id": "a", "text_content": " "}', None),
    ('{"id": "a", "text_content": "x", "timestamp": "1704067200"}', None),
    ('{"id": "a", "text_content": "x", "timestamp": 1704067200.5}', None),
    ('{"id": "a", "text_content": "x", "metadata": "oops"}', None),
    ('{"id": 7, "text_content": "x", "metadata": {"post_id": 5}, "extra": 1}', None),
]


def messages(spark):
    rows = [("raw_reddit_comments", 0, i, None if v is None else v.encode("utf-8"))
            for i, (v, _) in enumerate(VALUES)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, value binary")


def test_reject_reasons_and_the_law(spark):
    msgs = messages(spark)
    reasons = {r.offset: r.reason for r in D.reject_bad_messages(msgs).collect()}
    assert reasons == {i: why for i, (_, why) in enumerate(VALUES) if why}
    kept = D.valid_records(D.decode_messages(msgs)).count()
    assert kept + len(reasons) == len(VALUES)


def test_permissive_field_rules(spark):
    decoded = [r for r in D.decode_messages(messages(spark)).orderBy("offset").collect()]
    for row, (_, why) in zip(decoded, VALUES):
        assert why != "not_json" or (row.id is None and row.text_content is None)
    blank, text_time, fraction, metadata, number = decoded[-5:]
    assert blank.text_content == " "
    assert text_time.timestamp is None and fraction.timestamp is None
    assert metadata.metadata is None and metadata.text_content == "x"
    assert number.id == "7" and number.metadata == {"post_id": "5"}


def test_label_rule(spark):
    rows = [("toxic", 0.75), ("TOXIC", 0.75), ("LABEL_1", 0.75), ("label_1", 0.75),
            ("LABEL_0", 0.75), ("insult", 0.75), (None, 0.75), ("toxic", None)]
    df = spark.createDataFrame(rows, "label string, score double")
    got = [r.s for r in df.select(label_to_score(F.col("label"), F.col("score")).alias("s")).collect()]
    assert got == [0.75, 0.75, 0.75, 0.25, 0.25, 0.25, 0.0, 0.0]
