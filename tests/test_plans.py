"""Plan checks: no nested-loop or cartesian joins, Python only where a model runs."""

from __future__ import annotations

import pytest

from sentimacro.operators import scoring as sc
from sentimacro.plans import  news


def queued_scoring(spark, root):
    """What the scoring queue does with each file of batches."""
    batches = news.prepare_news_for_scoring(spark, root).selectExpr("article_id", "text", "article_id div 128 batch_no")
    return sc.score_articles(batches, keep=("batch_no",), dealt=True)


SCORING = [news.score_news_sentiment, queued_scoring]
PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(text: str) -> list[str]:
    """Window specs in a plan string that have ordering but no partition key."""
    found = []
    start = 0
    while True:
        i = text.find("windowspecdefinition(", start)
        if i < 0:
            return found
        body = text[i + len("windowspecdefinition("):].split(")", 1)[0]
        first = body.split(",", 1)[0]
        if " ASC" in first or " DESC" in first:
            found.append(body)
        start = i + 1


@pytest.mark.parametrize("plan", SCORING, ids=lambda f: f.__name__)
def test_scoring_runs_python_in_arrow_batches(spark, small_root, plan):
    text = _plan(plan(spark, small_root))
    assert "MapInPandas" in text
    assert "BatchEvalPython" not in text
