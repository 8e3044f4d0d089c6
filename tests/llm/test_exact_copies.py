"""Exact copies against a plain grouping of the texts."""

from hashlib import sha256

from chatterlens.llm.exact_copies import exact_copies


def test_groups_equal_a_plain_grouping(spark):
    texts = ["copied"] * 300 + ["a", "A", "a ", None, "", " ", "a", "é", "é", "long word " * 50_000, "long word " * 50_000]
    rows = [(i * 7 % 311, t, "clash") for i, t in enumerate(texts)] + [(None, "copied", "x"), (None, "no id", "x")]
    rows += rows[300:302]  # repeated rows
    groups = {}
    for i, t, _ in rows:
        groups.setdefault(t or "", []).append(i)
    want = []
    for i, t, _ in rows:
        ids = groups[t or ""]
        keep = max((x for x in ids if x is not None), default=None)
        want.append((i, keep, len(ids), i == keep, sha256((t or "").encode()).hexdigest()))
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)
    assert sorted(map(tuple, exact_copies(docs).collect()), key=str) == sorted(want, key=str)


def test_an_empty_table_gives_no_rows(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []
