"""Preparing landed news for a sentiment model, scoring it, and resumable scoring.

Scoring is the only Python that runs on executors: ``mapInPandas`` hands the
model Arrow batches of article texts, and the model is built once per Python
worker from a factory.  Net score and top label are then computed JVM-side
from the class probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sentimacro.functions.dates import parse_day_first, parse_day_first_strict
from sentimacro.functions.sentiment import net_sentiment, top_label
from sentimacro.functions.text import is_missing, model_input
from sentimacro.operators.ids import assign_ids

BATCH_SIZE = 128
DEFAULT_MODEL = "sentclf-base-v1"
Scorer = Callable[[list[str]], list[list[tuple[str, float]]]]
OUTPUT_SCHEMA = ("article_id long, probs array<struct<label:string,score:double>>, "
                 "error string")


def reject_reason(raw: DataFrame):
    """The first reason a raw row cannot be scored, or null."""
    t = F.col("time_text")
    return (F.when(is_missing(F.col("title")), F.lit("missing_title"))
            .when(is_missing(F.col("content")), F.lit("missing_content"))
            .when(is_missing(t), F.lit("missing_date"))
            .when(parse_day_first(t).isNull(), F.lit("bad_date")))


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows left out of scoring, each with its first reason (quarantine)."""
    reason = reject_reason(raw)
    return (raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("source_file", "row_no", "article_id", "reason"))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Whole raw rows left out of scoring, each with its first reason."""
    return raw.withColumn("reason", reject_reason(raw)).where(F.col("reason").isNotNull())


def _usable(raw: DataFrame, strict: bool, *columns: str | Column) -> DataFrame:
    """Rows with title, body and a readable date, as ``news_date`` and the given columns."""
    missing = [c for c in ("title", "time_text", "content") if c not in raw.columns]
    if missing:
        raise ValueError(f"raw news lacks columns: {', '.join(missing)}")
    present = raw.where(~is_missing(F.col("title")) & ~is_missing(F.col("content"))
                        & ~is_missing(F.col("time_text")))
    parse = parse_day_first_strict if strict else parse_day_first
    return (present.withColumn("news_date", parse(F.col("time_text")))
            .where(F.col("news_date").isNotNull()).select("news_date", *columns))


def _new_numbers(raw: DataFrame, strict: bool) -> DataFrame:
    """Ids for usable rows that have none; only their places are sorted, not their texts."""
    top = raw.agg(F.max("article_id")).first()[0] or 0
    places = _usable(raw, strict, "article_id", "source_file", "row_no").where("article_id is null")
    return assign_ids(places.drop("article_id"), ["news_date", "source_file", "row_no"],
                      "article_id", int(top))


def article_numbers(raw: DataFrame) -> DataFrame:
    """The ``article_id`` of every row that ``prepare_articles`` returns, without its text."""
    known = _usable(raw, False, "article_id").where("article_id is not null").select("article_id")
    return known.unionByName(_new_numbers(raw, False).select("article_id"))


def prepare_articles(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Dated, numbered articles with the model input text.

    Rows missing title, body or date text drop; rows whose date text is
    unreadable go to quarantine (``rejected_rows``), or fail the run when
    ``strict``.  Rows without an article id get the raw maximum + 1, + 2, ...
    in order of date, file and row number.
    """
    cols = ["article_id", "news_date", "title", "text"]
    # Bodies are cut to the model's input where they are read, and never shuffled whole.
    rows = _usable(raw, strict, "article_id", "source_file", "row_no", "title",
                   model_input("title", "content").alias("text"))
    with_id = rows.where("article_id is not null")
    # A file row that landed twice has two numbers and one text.
    texts = (rows.where("article_id is null").select("source_file", "row_no", "title", "text")
             .dropDuplicates(["source_file", "row_no"]))
    without = _new_numbers(raw, strict).join(texts, ["source_file", "row_no"])
    both = with_id.unionByName(without.select(*with_id.columns))
    return both.select(*cols)


def dated_texts(raw: DataFrame) -> DataFrame:
    """Place, date, title and model input text of every usable row; a row that landed twice counts once."""
    rows = _usable(raw, False, "source_file", "row_no", "title", "content").dropDuplicates(["source_file", "row_no"])
    return rows.select("source_file", "row_no", "news_date", "title", model_input("title", "content").alias("text"))


def successful(outputs: DataFrame, model_id: str | None = None) -> DataFrame:
    ok = outputs.where(F.col("probs").isNotNull())
    return ok if model_id is None else ok.where(F.col("model_id") == model_id)


def pending_work(article_ids: DataFrame, outputs: DataFrame, model_id: str) -> DataFrame:
    """Articles without a successful checkpoint for ``model_id``; failed or new."""
    ids = article_ids.select("article_id").distinct()
    mine = outputs.where(F.col("model_id") == model_id)
    done = mine.where(F.col("probs").isNotNull()).select("article_id").distinct()
    failed = (mine.where(F.col("probs").isNull()).select("article_id").distinct()
              .withColumn("_failed", F.lit(True)))
    return (ids.join(done, "article_id", "left_anti").join(failed, "article_id", "left")
            .select("article_id", F.when(F.col("_failed"), F.lit("failed"))
                    .otherwise(F.lit("new")).alias("status")))


def scoring_progress(article_ids: DataFrame, outputs: DataFrame, model_id: str) -> DataFrame:
    """Total, done and remaining article counts for one model, in one row."""
    ids = article_ids.select("article_id").distinct()
    done = (successful(outputs, model_id).select("article_id").distinct()
            .withColumn("_done", F.lit(True)))
    flags = ids.join(done, "article_id", "left")
    return flags.agg(F.count(F.lit(1)).alias("total"),
                     F.count_if(F.col("_done").isNotNull()).alias("done"),
                     F.count_if(F.col("_done").isNull()).alias("remaining"))


def checkpoint_scores(outputs: DataFrame) -> DataFrame:
    """Net score and top label of every successful checkpoint row."""
    return successful(outputs).select("article_id", "batch_no", "model_id", "scored_at",
                                      net_sentiment("probs").alias("sentiment_score"),
                                      top_label("probs").alias("label"))


# ---------------------------------------------------------------- inference

def char_count_scorer() -> Scorer:
    """A deterministic stand-in for a sentiment model, built from character counts.

    It is not a financial sentiment model: it exists so that the scoring jobs
    can run and be tested where no model weights are available.  Scores are
    multiples of 1/256 that sum to 1, listed by falling score.
    """

    def score(texts: list[str]) -> list[list[tuple[str, float]]]:
        out = []
        for text in texts:
            text = text or ""
            raw = {"positive": len(text) % 97 + 1,
                   "negative": sum(ch in "aeiou" for ch in text) % 89 + 1,
                   "neutral": text.count(" ") % 83 + 1}
            total = sum(raw.values())
            units = {k: (v * 256) // total for k, v in raw.items()}
            units["neutral"] += 256 - sum(units.values())
            ranked = sorted(units.items(), key=lambda kv: -kv[1])
            out.append([(label, n / 256.0) for label, n in ranked])
        return out

    return score


def _chunks(batches: Iterable[pd.DataFrame], batch_size: int) -> Iterator[pd.DataFrame]:
    """The rows of each model call: at most ``batch_size``, or all rows of one ``batch_no``.

    Batch numbers must come in order.  A batch that continues in the next
    Arrow batch is held back until it is complete.
    """
    held = None
    for pdf in batches:
        if "batch_no" not in pdf.columns:
            for start in range(0, len(pdf), batch_size):
                yield pdf.iloc[start:start + batch_size]
            continue
        for _, group in pdf.groupby("batch_no", sort=False):
            if held is not None and held["batch_no"].iloc[0] == group["batch_no"].iloc[0]:
                held = pd.concat([held, group])
                continue
            if held is not None:
                yield held
            held = group
    if held is not None:
        yield held


def _scoring_udf(factory: Callable[[], Scorer], batch_size: int, keep: tuple[str, ...]):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for part in _chunks(batches, batch_size):
            try:
                probs = model(part["text"].tolist())
                probs = [[{"label": lab, "score": float(s)} for lab, s in p] for p in probs]
                errors = [None] * len(part)
            except Exception as err:
                probs = [None] * len(part)
                errors = [f"{type(err).__name__}: {err}"] * len(part)
            out = {"article_id": part["article_id"].to_numpy()}
            for c in keep:
                out[c] = part[c].to_numpy()
            out["probs"], out["error"] = probs, errors
            yield pd.DataFrame(out)

    return run


def score_articles(articles: DataFrame, factory: Callable[[], Scorer] = char_count_scorer,
                   batch_size: int = BATCH_SIZE, keep: tuple[str, ...] = (), dealt: bool = False) -> DataFrame:
    """Class probabilities, net score and top label for each article's text.

    A batch whose model call fails comes back as rows with null ``probs`` and
    the error text, so failures are recorded instead of stopping the run.
    With ``batch_no`` among ``keep``, each batch is exactly one model call.  ``dealt`` says that the rows of
    a batch stand together already.
    """
    kept = ", ".join(f"{c} {articles.schema[c].dataType.simpleString()}" for c in keep)
    schema = "article_id long, " + (kept + ", " if kept else "") + OUTPUT_SCHEMA.split(", ", 1)[1]
    rows = articles.select("article_id", *keep, "text")
    if "batch_no" in keep and not dealt:
        rows = rows.repartition("batch_no").sortWithinPartitions("batch_no", "article_id")
    scored = rows.mapInPandas(
        _scoring_udf(factory, batch_size, tuple(keep)), schema)
    return scored.select("article_id", *keep, "probs", "error",
                         F.when(F.col("probs").isNotNull(), net_sentiment("probs"))
                         .alias("sentiment_score"),
                         top_label("probs").alias("label"))


def numbered_batches(pending: DataFrame, first_batch: int, batch_size: int = BATCH_SIZE
                     ) -> DataFrame:
    """Batch numbers for pending articles: 128 consecutive ids per batch."""
    ranked = assign_ids(pending, ["article_id"], "_rank", 0)
    return ranked.withColumn(
        "batch_no", F.lit(first_batch).cast("long")
        + F.floor((F.col("_rank") - 1) / F.lit(batch_size)).cast("long")).drop("_rank")


def checkpoint_rows(scored: DataFrame, model_id: str) -> DataFrame:
    """Scored rows in the checkpoint table's columns."""
    return scored.select("article_id", "batch_no", F.lit(model_id).alias("model_id"),
                         F.current_timestamp().alias("scored_at"), "probs", "error")
