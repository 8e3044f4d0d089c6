"""Toxicity scoring: scorers, the label rule, and model input truncation.

A scorer adds a ``toxicity_score`` column (FLOAT in [0, 1], never null, equal
for equal texts) to a DataFrame holding a text column. Three are provided:

* ``LexiconScorer``: hits / (hits + 1) over a word list, in JVM expressions.
* ``LinearTextModelScorer``: a trained bag-of-words logistic model, applied by
  MLlib in the JVM.
* ``PythonModelScorer``: any caller-supplied classifier returning
  (label, score) pairs, applied in batches and mapped by ``label_to_score``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatterlens.session import ship_package
from chatterlens.functions.text import lexicon_hits, lexicon_tokens, split_words, truncate_tokens

# Default lexicon of the stand-in scorer: common insults.
DEFAULT_LEXICON = ["clown", "disgusting", "idiot", "loser", "moron",
                   "pathetic", "scum", "stupid", "trash", "worthless"]

# Labels a classifier may report for the toxic class.
TOXIC_LABEL = "toxic"
POSITIVE_LABEL = "LABEL_1"


def label_to_score(label: Column, score: Column) -> Column:
    """A classifier's (label, score) as a toxicity score.

    The score is kept when the label is 'toxic' in any case or exactly
    'LABEL_1', and inverted (1 - score) for any other label, as suits a binary
    classifier. A missing label or score gives 0.0.
    """
    score = score.cast("double")
    positive = (F.lower(label) == F.lit(TOXIC_LABEL)) | (label == F.lit(POSITIVE_LABEL))
    return (F.when(label.isNull() | score.isNull(), F.lit(0.0))
            .when(positive, score)
            .otherwise(F.lit(1.0) - score))


def lexicon_score(df: DataFrame, text: str = "text", lexicon: Sequence[str] = DEFAULT_LEXICON) -> DataFrame:
    """Adds ``hits`` and ``toxicity_score`` = hits / (hits + 1)."""
    hits = lexicon_hits(F.col(text), list(lexicon))
    return (df.withColumn("hits", hits)
            .withColumn("toxicity_score", F.col("hits") / (F.col("hits") + F.lit(1.0))))


def truncate_for_model(df: DataFrame, text: str = "text", max_tokens: int = 512) -> DataFrame:
    """Adds ``n_tokens`` and ``model_input``: the text cut after its
    ``max_tokens``-th word, separators kept. The text column is unchanged."""
    return (df.withColumn("n_tokens", F.coalesce(F.size(split_words(F.col(text))), F.lit(0)).cast("int"))
            .withColumn("model_input", truncate_tokens(F.col(text), max_tokens)))


class LexiconScorer:
    """Deterministic stand-in: share of evidence from lexicon hits."""

    def __init__(self, lexicon: Sequence[str] = DEFAULT_LEXICON):
        self.lexicon = list(lexicon)

    def score_column(self, text: Column) -> Column:
        hits = lexicon_hits(text, self.lexicon)
        return hits / (hits + F.lit(1.0))

    def score(self, df: DataFrame, text: str = "text_content", out: str = "toxicity_score") -> DataFrame:
        return df.withColumn(out, self.score_column(F.col(text)))


TOKENS = "_tokens"


def model_tokens(text: Column, max_tokens: int | None = None) -> Column:
    """Words a bag-of-words model reads: the first ``max_tokens`` lexicon
    tokens, or all of them. Null text has none."""
    words = F.filter(lexicon_tokens(text), lambda w: w != F.lit(""))
    if max_tokens is not None:
        words = F.slice(words, 1, max_tokens)
    return F.coalesce(words, F.array().cast("array<string>"))


class LinearTextModelScorer:
    """The trained word model (``operators/training.py``), applied by MLlib.

    The model folder is read once, when the scorer first scores; no Python
    runs per row.
    """

    def __init__(self, model_dir: str, max_tokens: int = 512):
        self.model_dir = model_dir.rstrip("/")
        self.max_tokens = max_tokens
        self._model: PipelineModel | None = None

    def score(self, df: DataFrame, text: str = "text_content", out: str = "toxicity_score") -> DataFrame:
        if self._model is None:
            self._model = PipelineModel.load(self.model_dir)
        scored = self._model.transform(df.withColumn(TOKENS, model_tokens(F.col(text), self.max_tokens)))
        toxic = vector_to_array("_probability")[1].cast("float")
        return scored.withColumn(out, toxic).drop(TOKENS, "_features", "_raw", "_probability", "_prediction")


# Classifiers already built by this Python worker, by name. Python workers are
# reused across tasks, so each worker builds a classifier once.
_LOADED: dict[str, object] = {}


class PythonModelScorer:
    """Any Python text classifier, applied in Arrow batches.

    ``load`` builds the classifier; it runs once per Python worker. The
    classifier takes a list of texts (each cut to ``max_tokens`` words) and
    returns one ``{'label': ..., 'score': ...}`` per text, as Hugging Face
    text-classification pipelines do. ``label_to_score`` turns each into a
    toxicity score.
    """

    def __init__(self, load: Callable[[], Callable[[list[str]], list[dict]]], name: str,
                 batch_size: int = 16, max_tokens: int = 512):
        self.load = load
        self.name = name
        self.batch_size = batch_size
        self.max_tokens = max_tokens

    def score(self, df: DataFrame, text: str = "text_content", out: str = "toxicity_score") -> DataFrame:
        ship_package(df.sparkSession)
        load, name, batch_size = self.load, self.name, self.batch_size
        schema = T.StructType([T.StructField("label", T.StringType()),
                               T.StructField("score", T.DoubleType())])

        @F.pandas_udf(schema)
        def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = _LOADED.get(name)
            if model is None:
                model = load()
                _LOADED[name] = model
            for texts in batches:
                labels, scores = [], []
                for start in range(0, len(texts), batch_size):
                    chunk = texts.iloc[start:start + batch_size].tolist()
                    for res in model(chunk):
                        labels.append(res.get("label") if isinstance(res, dict) else None)
                        scores.append(res.get("score") if isinstance(res, dict) else None)
                yield pd.DataFrame({"label": labels, "score": scores})

        pred = classify(truncate_tokens(F.col(text), self.max_tokens))
        return (df.withColumn("_pred", pred)
                .withColumn(out, label_to_score(F.col("_pred.label"), F.col("_pred.score")).cast("float"))
                .drop("_pred"))
