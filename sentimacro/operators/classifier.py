"""A classifier of financial headlines, trained on examples that readers labelled.

Words are counted with Spark ML and weighed by multinomial logistic
regression.  The trained weights are a small table, from which ``scorer_factory``
builds the function that the scoring jobs call for each batch.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ["negative", "neutral", "positive"]
#: Distinct words the classifier knows, the most frequent ones.
VOCABULARY_SIZE = 20_000
FOLDS = 5


def labelled_examples(headlines: DataFrame) -> DataFrame:
    """Headlines with a known label, as ``sample_id``, ``headline``, ``label`` and ``target``."""
    target = F.array_position(F.array(*map(F.lit, LABELS)), F.col("label")) - 1
    return (headlines.where(F.col("headline").isNotNull() & F.col("label").isin(LABELS))
            .select("sample_id", "headline", "label", target.cast("double").alias("target")))


def train_classifier(examples: DataFrame) -> PipelineModel:
    """Fit the classifier on ``labelled_examples``."""
    words = RegexTokenizer(inputCol="headline", outputCol="words", pattern=r"\P{L}+", toLowercase=True)
    counts = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY_SIZE, binary=True)
    weights = LogisticRegression(labelCol="target", family="multinomial", regParam=0.01, maxIter=25)
    return Pipeline(stages=[words, counts, weights]).fit(examples)


def cross_predictions(headlines: DataFrame) -> DataFrame:
    """Each example's label as predicted by a classifier that never saw the example's fold."""
    examples = labelled_examples(headlines).withColumn("fold", F.pmod("sample_id", F.lit(FOLDS))).cache()
    parts = []
    for fold in range(FOLDS):
        rest = examples.where(F.col("fold") != fold)
        parts.append(train_classifier(rest).transform(examples.where(F.col("fold") == fold)))
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    chances = vector_to_array("probability")
    best = F.get(F.array(*map(F.lit, LABELS)), F.col("prediction").cast("int"))
    return scored.select("sample_id", "label", best.alias("predicted_label"),
                         (chances[2] - chances[0]).alias("sentiment_score"))


def scorer_factory(model: PipelineModel) -> Callable:
    """A factory of the trained model's scoring function for ``score_articles``."""
    _, counts, regression = model.stages
    weights = dict(zip(counts.vocabulary, regression.coefficientMatrix.toArray().T.tolist()))
    bias = regression.interceptVector.toArray().tolist()

    def factory():
        def score(texts: list[str]) -> list[list[tuple[str, float]]]:
            out = []
            for text in texts:
                known = [weights[w] for w in set(re.findall(r"[^\W\d_]+", (text or "").lower())) if w in weights]
                sums = [b + math.fsum(column) for b, column in zip(bias, zip(*known))] if known else bias
                shares = [math.exp(s - max(sums)) for s in sums]
                ranked = sorted(zip(LABELS, shares), key=lambda pair: -pair[1])
                out.append([(label, share / sum(shares)) for label, share in ranked])
            return out

        return score

    return factory
