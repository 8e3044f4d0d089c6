"""Hard negatives against a plain comparison of all rows."""

from math import floor, isfinite

import numpy as np
from pyspark.sql import functions as F

from chatterlens.llm import hard_negatives as H


def plain(rows, is_anchor):
    vectors = {i: (label, [floor(256 * x) for x in v]) for i, v, label in rows
               if i is not None and label is not None and v and len(v) == 12 and all(x is not None and isfinite(x) for x in v)}
    found = []
    for anchor in filter(is_anchor, vectors):
        own, a = vectors[anchor]
        scores = {i: (label, sum(x * y for x, y in zip(a, v))) for i, (label, v) in vectors.items() if i != anchor}
        best = sorted((-s, i) for i, (label, s) in scores.items() if label == own)[:5]
        for p, positive in best:
            fits = sorted((-s, i) for i, (label, s) in scores.items() if label != own and -30 * p <= 100 * s <= -90 * p)
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(fits[:10], 1)]
    return sorted(found)


def test_rows_equal_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(H, "PART_ROWS", 100)
    monkeypatch.setattr(H, "PART_ANCHORS", 7)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(3, 12))
    rows = [(i, (centres[i % 3] + rng.normal(size=12)).round(1).tolist(), int(i % 4)) for i in range(400)]
    rows += [(i + 400, rows[i][1], (rows[i][2] + i % 2)) for i in range(40)]  # equal vectors, so that scores tie
    vector = rows[0][1]
    rows += [(1000, None, 1), (1010, vector, None), (1020, [None, *vector[1:]], 1), (1030, [float("nan"), *vector[1:]], 1),
             (1040, [float("inf"), *vector[1:]], 1), (1050, vector[:3], 1), (1060, [], 1), (None, vector, 1),
             (1070, [0.0] * 12, 1), (1080, vector, 99)]
    vectors = spark.createDataFrame(rows + rows[:20], "vec_id long, embedding array<double>, label int")
    found = H.hard_negatives(vectors.repartition(3).withColumn("part", F.lit("clash")), F.col("vec_id") % 10 == 0)
    want = plain(rows, lambda i: i % 10 == 0)
    assert len(want) > 1000
    assert sorted(map(tuple, found.collect())) == want


def test_no_rows_and_no_anchors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert H.hard_negatives(spark.createDataFrame([], schema), F.lit(True)).collect() == []
    assert H.hard_negatives(spark.createDataFrame([(1, [1.0], 1)], schema), F.lit(False)).collect() == []
