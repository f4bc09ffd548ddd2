"""Scores and labels from class probabilities.

``probs`` is an array of (label, score) structs in the model's order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentimacro.functions.values import col_


def class_score(probs, label: str) -> Column:
    """Score of one class, read by exact label; an absent class counts as 0."""
    hit = F.filter(col_(probs), lambda x: x["label"] == F.lit(label))
    return F.coalesce(F.get(hit, 0)["score"], F.lit(0.0))


def net_sentiment(probs) -> Column:
    """P(positive) - P(negative)."""
    return class_score(probs, "positive") - class_score(probs, "negative")


def top_label(probs) -> Column:
    """Label with the highest score; on a tie the one listed first wins."""
    start = F.struct(F.lit(None).cast("string").alias("label"),
                     F.lit(None).cast("double").alias("score"))

    def keep_best(best, x):
        return F.when(best["score"].isNull() | (x["score"] > best["score"]),
                      F.struct(x["label"].alias("label"), x["score"].alias("score"))
                      ).otherwise(best)

    return F.aggregate(col_(probs), start, keep_best)["label"]
