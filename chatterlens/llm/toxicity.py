"""Toxicity scores from language models of two classes of documents.

One model learns from toxic documents, the other from ordinary ones. Both
discount their own counts and back off to counts they share, as Kneser-Ney
models do, so an expression that is rare in both classes speaks for neither. The evidence of an expression
is the difference of its two log-likelihoods. There are two kinds:

* the characters of a word, per character, which also judge words never seen;
* words and pairs of neighbouring words, which find slurs that look like any
  other word, and phrases of ordinary words.

The strongest expression of each kind decides, as one slur makes a long text
toxic. One logistic curve turns the letters alone into a score, so that a new
slur is found, and one both kinds together; the higher score counts.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.session import new_work_dir, ship_package

ORDER = 4
DISCOUNT = 0.75
CACHED_WORDS = 300_000
# Bound on the labelled documents of each class that are learned from.
MAX_ROWS_PER_CLASS = 4000
# The curve when labels are few: a slope for each kind of evidence, and an offset.
USUAL_CURVE = (4.0, 0.0, -4.0 * 1.4)
# A pair of words counts if so many toxic documents have it.
LEAST_PAIRS = 3
LETTERS = re.compile(r"[^\W\d_]+")


class ToxicityModel:
    """Evidence per character sequence, and the curve from evidence to score."""

    def __init__(self, toxic: dict[str, int], ordinary: dict[str, int]):
        """Takes how often each sequence of ``ORDER`` characters occurs in each class."""
        followers: dict[str, set[str]] = defaultdict(set)
        shared = self._shared({*toxic, *ordinary})
        spread, total = [], []
        for counts in (toxic, ordinary):
            distinct, sums = defaultdict(int), defaultdict(int)
            for gram, n in counts.items():
                distinct[gram[:-1]] += 1
                sums[gram[:-1]] += n
            spread.append(distinct)
            total.append(sums)
        for gram in {*toxic, *ordinary}:
            followers[gram[:-1]].add(gram)
        self.seen: dict[str, float] = {}
        self.unseen: dict[str, float] = {}
        for history, grams in followers.items():
            back = [DISCOUNT * d[history] / t[history] if history in t else 1.0 for d, t in zip(spread, total)]
            # The shared probability cancels for what neither class has seen.
            self.unseen[history] = math.log(back[0] / back[1])
            for gram in grams:
                own = [max(0, c.get(gram, 0) - DISCOUNT) / t[history] if history in t else 0.0
                       for c, t in zip((toxic, ordinary), total)]
                p, q = (o + b * shared[gram[1:]] for o, b in zip(own, back))
                self.seen[gram] = math.log(p / q)
        # The evidence of words and pairs that speak for toxicity.
        self.expressions: dict[str, float] = {}
        # Slopes of the two kinds of evidence and an offset, for each curve.
        self.curves = np.array([USUAL_CURVE])
        self.known: dict[str, float] = {}

    @staticmethod
    def _shared(grams: set[str]) -> dict[str, float]:
        """Kneser-Ney probabilities of all shorter sequences, from both classes together."""
        letters = {g[-1] for g in grams}
        below = {"": 1 / (len(letters) + 1)}
        levels = []
        while grams and len(next(iter(grams))) > 1:
            counts = defaultdict(int)
            for gram in grams:
                counts[gram[1:]] += 1
            levels.append(counts)
            grams = set(counts)
        for counts in reversed(levels):
            distinct, sums = defaultdict(int), defaultdict(int)
            for gram, n in counts.items():
                distinct[gram[:-1]] += 1
                sums[gram[:-1]] += n
            below = {g: (n - DISCOUNT + DISCOUNT * distinct[g[:-1]] * below[g[1:]]) / sums[g[:-1]]
                     for g, n in counts.items()}
        return below

    def word_evidence(self, word: str) -> float:
        """Toxic less ordinary log-likelihood per character."""
        padded = "^" * (ORDER - 1) + word + "$"
        total = 0.0
        for i in range(len(word) + 1):
            gram = padded[i:i + ORDER]
            found = self.seen.get(gram)
            total += self.unseen.get(gram[:-1], 0.0) if found is None else found
        return total / (len(word) + 1)

    def learn_expressions(self, toxic: dict[str, int], ordinary: dict[str, int], totals: tuple[int, int],
                          distinct: tuple[int, int]) -> None:
        """Takes how many documents of each class have each expression of one kind.

        ``totals`` sum these counts over all expressions of the toxic and the ordinary
        documents, and ``distinct`` tells how many expressions they have.
        """
        back = [DISCOUNT * d / max(1, n) for d, n in zip(distinct, totals)]
        for expression, n in toxic.items():
            other = ordinary.get(expression, 0)
            # Backed off to is in how many classes an expression occurs, not how often.
            shared = (1 + (other > 0)) / sum(distinct)
            p = (n - DISCOUNT) / totals[0] + back[0] * shared
            q = max(0, other - DISCOUNT) / max(1, totals[1]) + back[1] * shared
            if p > q > 0:
                self.expressions[expression] = math.log(p / q)

    def evidence(self, text: str | None) -> tuple[float, float]:
        """The strongest evidence of both kinds; 0 for a text without words."""
        words = LETTERS.findall((text or "").lower())
        distinct = set(words)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        self.known.update((w, self.word_evidence(w)) for w in distinct.difference(self.known))
        expressions = distinct.union(map(" ".join, pairwise(words)))
        return (max(map(self.known.__getitem__, distinct), default=0.0),
                max(map(self.expressions.__getitem__, expressions & self.expressions.keys()), default=0.0))

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, float((self.curves @ (*self.evidence(text), 1.0)).max())))))

    def calibrate(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Fits both curves to labelled evidence, drawn to the usual one while labels are few."""
        x = np.column_stack([evidence, np.ones(len(evidence))])
        curves = []
        for used in ([0, 2], [0, 1, 2]):
            usual = np.array(USUAL_CURVE)[used]
            w, own = usual.copy(), x[:, used]
            for _ in range(200):
                p = 1 / (1 + np.exp(-np.clip(own @ w, -50, 50)))
                pull = 0.5
                step = np.linalg.solve((own * (p * (1 - p))[:, None]).T @ own + pull * np.eye(len(used)),
                                       own.T @ (p - toxic) + pull * (w - usual))
                # Short steps, as full ones may overshoot when the classes are far apart.
                w -= step * min(1.0, 2.0 / max(np.abs(step).max(), 1e-12))
                if np.abs(step).max() < 1e-8:
                    break
            # With few labels, one kind of evidence may seem to speak against toxicity.
            if (w[:-1] >= 0).all():
                curves.append(np.zeros(3))
                curves[-1][used] = w
        if curves:
            self.curves = np.array(curves)


def _learn_expressions(model: ToxicityModel, texts: DataFrame, expressions: Column, least: int) -> None:
    """Gives the model one kind of expressions, those that at least ``least`` toxic documents have."""
    each = texts.select("toxic", F.explode(F.array_distinct(expressions)).alias("expression"))
    counts = each.groupBy("expression").agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary"))
    all_ = counts.agg(*[f(c) for f in (F.sum, lambda c: F.count_if(F.col(c) > 0)) for c in ("toxic", "ordinary")]).first()
    toxic, ordinary = {}, {}
    for expression, n, other in counts.where(F.col("toxic") >= least).toLocalIterator():
        toxic[expression], ordinary[expression] = n, other
    if toxic:
        model.learn_expressions(toxic, ordinary, all_[:2], all_[2:])


def train_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         label_col: str = "toxic", max_rows_per_class: int = MAX_ROWS_PER_CLASS) -> ToxicityModel:
    """Learns from labelled documents, at most ``max_rows_per_class`` of each class.

    Rows without a label, id or text are not used. Four fifths of the chosen
    documents are counted, the others place the curve. Without any labelled
    row the model finds no evidence in any text.
    """
    ship_package(docs.sparkSession)
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    by_hash = F.xxhash64(id_col)
    chosen = [usable.where(F.col(label_col) == c).select(id_col, F.col(label_col).alias("toxic"))
              .orderBy(by_hash, id_col).limit(max_rows_per_class) for c in (0, 1)]
    # Two bounded sets of ids.
    chosen = F.broadcast(chosen[0].union(chosen[1]).dropDuplicates([id_col]))
    texts = docs.select(id_col, F.col(text_col).alias("text")).where("text IS NOT NULL").join(chosen, id_col)
    held_back = F.pmod(F.xxhash64(F.lit("curve"), id_col), F.lit(5)) == 0
    folder = new_work_dir(docs.sparkSession, "toxicity")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    texts.select("toxic", "text", words.alias("words"), held_back.alias("held_back")).write.parquet(folder)
    texts = docs.sparkSession.read.parquet(folder)
    counted = texts.where("NOT held_back")
    words = counted.select("toxic", F.explode("words").alias("word"))
    words = words.groupBy("toxic", "word").agg(F.count(F.lit(1)).alias("n"))
    padded = F.concat(F.lit("^" * (ORDER - 1)), "word", F.lit("$"))
    places = F.explode(F.sequence(F.lit(1), F.length("word") + 1))
    grams = words.select("toxic", "n", padded.alias("word"), places.alias("at")).select(
        "toxic", "n", F.substring("word", F.col("at"), F.lit(ORDER)).alias("gram"))
    counts: tuple[dict, dict] = ({}, {})
    for toxic, gram, n in grams.groupBy("toxic", "gram").agg(F.sum("n")).toLocalIterator():
        counts[toxic][gram] = n
    if not counts[0] or not counts[1]:
        return ToxicityModel({}, {})
    model = ToxicityModel(counts[1], counts[0])
    _learn_expressions(model, counted, F.col("words"), 1)
    pairs = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat(a, F.lit(" "), b))
    _learn_expressions(model, counted, F.filter(pairs, lambda pair: pair.isNotNull()), LEAST_PAIRS)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    measured = texts.where("held_back").select("toxic", _apply(F.col("text"), shared, "evidence", "array<double>").alias("x")).collect()
    if measured:
        model.calibrate(np.array([r.x for r in measured]), np.array([r.toxic for r in measured]))
    return model


def _apply(text: Column, model: Broadcast, what: str, kind: str = "double") -> Column:
    @F.pandas_udf(kind)
    def applied(texts: pd.Series) -> pd.Series:
        return pd.Series([getattr(model.value, what)(text) for text in texts], dtype="float64" if kind == "double" else object)

    return applied(text)


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """Scores from 0 to 1 of whole texts; a null text is scored as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return _apply(F.coalesce(docs[text_col], F.lit("")), shared, "score")


def score_documents(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id",
                    text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``id_col``, ``held_out``, ``score`` and ``predicted`` of every document.

    Labels of ids for which ``held_out`` (an expression of ``id_col``) holds
    are not learned from. Texts are read whole; repeated rows give repeated results, an empty
    table none.
    """
    model = train_toxicity_model(docs, labels.where(~held_out), id_col, text_col)
    scored = docs.select(F.col(id_col), held_out.alias("held_out"), toxicity_score(docs, model, text_col).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_civil_documents(docs: DataFrame, labels: DataFrame, text_col: str = "text", threshold: float = 0.3,
                         labelled: DataFrame | None = None, id_col: str = "doc_id") -> DataFrame:
    """The documents scored below ``threshold``, with all their columns.

    ``labels`` mark documents of ``labelled``, by default of ``docs`` itself.
    """
    model = train_toxicity_model(docs if labelled is None else labelled, labels, id_col, text_col)
    return docs.where(toxicity_score(docs, model, text_col) < threshold)
