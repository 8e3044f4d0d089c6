"""Training the bag-of-words toxicity model with MLlib.

The model is a logistic regression over binary word features. Words (the
lexicon tokens of the whole text) are hashed into a vector of fixed width, so
every word counts, however rare, and the model has the same size for any
vocabulary. Rows are held out by a hash of the text, so equal texts always
fall on the same side of the split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlens.operators.scoring import TOKENS, model_tokens

HASH_WIDTH = 1 << 18


def is_held_out(text: Column, folds: int = 5) -> Column:
    """About 1/folds of texts, chosen by a hash of the text alone."""
    return F.pmod(F.xxhash64(text), F.lit(folds)) == F.lit(0)


def fit_text_model(train: DataFrame, text: str = "text", label: str = "toxic",
                   reg_param: float = 0.01) -> PipelineModel:
    """Fits the model on whole texts; ``LinearTextModelScorer`` applies it."""
    data = train.select(model_tokens(F.col(text)).alias(TOKENS), F.col(label).cast("double").alias("label"))
    return Pipeline(stages=[
        HashingTF(inputCol=TOKENS, outputCol="_features", binary=True, numFeatures=HASH_WIDTH),
        LogisticRegression(featuresCol="_features", labelCol="label", regParam=reg_param, maxIter=100,
                           rawPredictionCol="_raw", probabilityCol="_probability",
                           predictionCol="_prediction"),
    ]).fit(data)


def roc_auc(scored: DataFrame, label: str = "toxic", score: str = "toxicity_score") -> float:
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="_s", labelCol="_l",
                                              metricName="areaUnderROC")
    return evaluator.evaluate(scored.select(F.col(score).cast("double").alias("_s"),
                                            F.col(label).cast("double").alias("_l")))
