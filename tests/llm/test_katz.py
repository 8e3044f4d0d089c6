"""The word model against a plain computation of the same probabilities."""

from collections import Counter, defaultdict
from math import log10

import pytest
from pyspark.sql import functions as F

from chatterlens.llm.katz import STATS, Discounts, katz_scores

# Made-up texts with odd white space, an empty and a missing one, and a repeated row.
TEXTS = ["the cat sat on the mat", "The dog sat\ton the\nlog", "a cat and a dog", "", None, "the cat sat on the mat",
         "éa b c the the the", "new words here", "the cat ran on the log and the mat", " on on on the cat "] * 2


def brute_force(texts, learned):
    tokens = [(t or "").encode().lower().split() + [None] for t in texts]
    single, pair, after = Counter(), Counter(), defaultdict(set)
    for words, use in zip(tokens, learned):
        if use:
            single.update(words)
            pair.update(zip([b"<s>", *words], words))
    for h, w in pair:
        after[h].add(w)

    def discounts(counts):
        by = Counter(counts.values())
        return Discounts(dict(zip(STATS, [*(by[r] for r in range(1, 7)), len(counts), sum(counts.values())])))

    d1, d2 = discounts(single), discounts(pair)
    n = sum(single.values())
    unknown = sum(d1.lost[min(c, 5)] for c in single.values()) / n
    p = {w: (c - d1.lost[min(c, 5)]) / n for w, c in single.items()}
    histories = Counter()
    for (h, _), c in pair.items():
        histories[h] += c

    def chance(h, w):
        if pair[h, w]:
            return (pair[h, w] - d2.lost[min(pair[h, w], 5)]) / histories[h]
        if h not in after:
            return p.get(w, unknown)
        left = 1 - sum(chance(h, x) for x in after[h])
        return left / (1 - sum(p[x] for x in after[h])) * p.get(w, unknown)

    for h in [*after, b"never seen"]:
        assert sum(chance(h, w) for w in p) + chance(h, b"never seen") == pytest.approx(1)
    for words in tokens:
        base = sum(log10((single[w] + 0.1) / (n + 0.1 * (len(single) + 1))) for w in words)
        yield (len(words), sum(single[w] > 0 for w in words), n, pytest.approx(base),
               pytest.approx(sum(log10(chance(h, w)) for h, w in zip([b"<s>", *words], words))))


def test_scores_equal_a_plain_computation_and_sum_to_one(spark):
    rows = list(enumerate(TEXTS))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumn("block", F.lit("clash"))
    found = {r.doc_id: tuple(r)[1:] for r in katz_scores(docs, F.col("doc_id") % 5 == 2).collect()}
    want = brute_force(TEXTS, [i % 5 != 2 for i, _ in rows])
    assert len(found) == len(rows)
    for i, expected in enumerate(want):
        assert found[i] == (i % 5 == 2, *expected)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert katz_scores(docs, F.col("doc_id") % 5 == 2).collect() == []
