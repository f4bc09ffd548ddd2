"""Idempotent, insert-only loads of series observations and scored news.

A load computes its new rows as an anti-join against the stored keys, so a
repeated load adds nothing and stored values never change.  Stored keys stay
on the executors; only scalars (a maximum id, the id of one region, the list
of unknown codes in an error) reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimacro.functions.dates import parse_day_first
from sentimacro.functions.sentiment import net_sentiment, top_label
from sentimacro.functions.text import title_key, truncate
from sentimacro.functions.values import nan_to_null
from sentimacro.operators.ids import assign_ids
from sentimacro.operators.timeseries import month_last_values

MACRO_KEY = ["month_date", "agency_id", "indicator_id"]


class LoadError(ValueError):
    """A load refused to write because its input breaks a rule."""


def requested_rows(obs: DataFrame, codes, start, end) -> DataFrame:
    """Raw rows of the requested codes (exact match, or any) with obs_date in [start, end].

    Codes that no indicator has drop later, when month-end values join the indicators.
    """
    rows = obs
    if codes is not None:
        rows = rows.where(F.col("series_code").isin(list(codes)))
    if start is not None:
        rows = rows.where(F.col("obs_date") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("obs_date") <= F.lit(end))
    return rows


def unknown_codes(spark, codes, indicators: DataFrame) -> list[str]:
    """Requested codes that are no indicator_code, sorted."""
    if codes is None:
        return []
    wanted = spark.createDataFrame([(c,) for c in dict.fromkeys(codes)], "indicator_code string")
    missing = wanted.join(indicators.select("indicator_code"), "indicator_code", "left_anti")
    return sorted(r[0] for r in missing.collect())


def unknown_agencies(rows: DataFrame, agencies: DataFrame, indicators: DataFrame) -> list[str]:
    """Agency codes that match no agency, among rows of known series codes; sorted."""
    known = indicators.select(F.col("indicator_code").alias("series_code"))
    missing = (rows.select("agency_code", "series_code").distinct()
               .join(known, "series_code", "left_semi").select("agency_code").distinct()
               .join(agencies.select("agency_code"), "agency_code", "left_anti"))
    return sorted(r[0] for r in missing.collect())


def series_candidates(rows: DataFrame, agencies: DataFrame, indicators: DataFrame) -> DataFrame:
    """Month-end value per agency, code and month, with surrogate keys resolved."""
    values = month_last_values(rows, ["agency_code", "series_code"])
    a = agencies.select("agency_code", "agency_id")
    i = indicators.select(F.col("indicator_code").alias("series_code"), "indicator_id")
    return (values.join(a, "agency_code").join(i, "series_code")
            .select("month_date", "agency_id", "indicator_id", F.col("value").alias("indicator_value")))


def new_observations(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Candidates whose (month, agency, indicator) is not stored yet.

    Stored keys are reduced to distinct ones first, so a key stored many
    times is collapsed before the shuffle.
    """
    return candidates.join(stored.select(*MACRO_KEY).distinct(), MACRO_KEY, "left_anti")


def new_assets(incoming: DataFrame, stored: DataFrame, order: str = "asset_id") -> DataFrame:
    """Insert-if-absent on (asset_name, as_of_date), as if rows were inserted in ``order``.

    Rows whose pair is stored drop; among incoming rows sharing a pair only the
    first in ``order`` is kept.  A grouped ``min_by`` picks it before the
    anti-join, and stored pairs are made distinct, so a pair held by many rows
    on either side is reduced map-side; both sides shuffle once, on the pair.
    """
    keys = ["asset_name", "as_of_date"]
    others = [c for c in incoming.columns if c not in keys]
    first = F.min_by(F.struct(*others), F.col(order)).alias("_row")
    firsts = incoming.groupBy(*keys).agg(first)
    fresh = firsts.join(stored.select(*keys).distinct(), keys, "left_anti")
    return fresh.select(*[F.col(f"_row.{c}").alias(c) if c not in keys else F.col(c)
                          for c in incoming.columns])


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows without null (or NaN) in any of ``columns``, or in any column when omitted."""
    return df.na.drop(how="any", subset=columns)


def with_new_ids(df: DataFrame, stored: DataFrame, stored_id: str, order: list[str],
                 id_col: str) -> DataFrame:
    """Dense ids above the stored maximum, in ``order``."""
    top = stored.agg(F.max(stored_id)).first()[0] or 0
    return assign_ids(df, order, id_col, start_after=int(top))


def load_counts(candidates: DataFrame, stored: DataFrame, key: list[str]) -> DataFrame:
    """Input, skipped, new, stored-before and stored-after counts in one aggregate."""
    stored_keys = stored.select(*key).distinct().withColumn("_stored", F.lit(True))
    cand = (candidates.select(*key).join(stored_keys, key, "left")
            .select(F.lit("candidate").alias("_kind"), F.col("_stored")))
    kept = stored.select(F.lit("stored").alias("_kind"), F.lit(None).cast("boolean").alias("_stored"))
    return report_row(cand.unionByName(kept))


def report_row(tagged: DataFrame) -> DataFrame:
    is_cand = F.col("_kind") == "candidate"
    out = tagged.agg(F.count_if(is_cand).alias("input_rows"),
                     F.count_if(is_cand & F.coalesce(F.col("_stored"), F.lit(False))).alias("skipped_rows"),
                     F.count_if(F.col("_kind") == "stored").alias("stored_before"))
    return out.select("input_rows", "skipped_rows",
                      (F.col("input_rows") - F.col("skipped_rows")).alias("new_rows"),
                      "stored_before",
                      (F.col("stored_before") + F.col("input_rows") - F.col("skipped_rows"))
                      .alias("stored_after"))


# ---------------------------------------------------------------- news

def latest_checkpoints(outputs: DataFrame) -> DataFrame:
    """Per article, the latest successful checkpoint's score and label."""
    ok = outputs.where(F.col("probs").isNotNull())
    best = ok.groupBy("article_id").agg(
        F.max_by(F.col("probs"), F.struct("scored_at", "model_id")).alias("probs"))
    return best.select("article_id", net_sentiment("probs").alias("Sentiment_Score"),
                       top_label("probs").alias("Label"))


def raw_articles(raw: DataFrame) -> DataFrame:
    """One raw row per article id (repeats of an article are identical)."""
    first = F.min_by(F.struct("title", "time_text", "source_file"),
                     F.struct("source_file", "row_no"))
    return (raw.where(F.col("article_id").isNotNull()).groupBy("article_id")
            .agg(first.alias("_raw"))
            .select("article_id", F.col("_raw.title").alias("Title"),
                    parse_day_first(F.col("_raw.time_text")).alias("Date"),
                    F.col("_raw.source_file").alias("source_file")))


def score_cache(outputs: DataFrame, raw: DataFrame) -> DataFrame:
    """Article score cache: id, Date, Title, Sentiment_Score, Label, source_file."""
    return (latest_checkpoints(outputs).join(raw_articles(raw), "article_id", "left")
            .select("article_id", "Date", "Title", "Sentiment_Score", "Label", "source_file"))


def conform_news(cache: DataFrame) -> DataFrame:
    """Cut title and label to their widths and drop rows without date or title."""
    return (cache.select(F.col("article_id").alias("source_article_id"), "Date",
                         truncate("Title", 500).alias("Title"), "Sentiment_Score",
                         truncate("Label", 50).alias("Label"), "source_file")
            .where(F.col("Date").isNotNull() & F.col("Title").isNotNull())
            .withColumn("_key", title_key("Title")))


def stored_title_keys(stored: DataFrame) -> DataFrame:
    return stored.select(title_key("title").alias("_key")).distinct()


def new_articles(conformed: DataFrame, stored: DataFrame) -> DataFrame:
    """Conformed rows whose title key is not stored; repeats within the input stay."""
    return conformed.join(stored_title_keys(stored), "_key", "left_anti")


def news_rows(new: DataFrame, region_id: int, source_name: str, *more: str) -> DataFrame:
    """Stored-news columns, and ``more``, for new rows that already carry ``article_id``."""
    return new.select(*more, "article_id", F.col("Date").alias("news_date"), F.col("Title").alias("title"),
                      F.lit(source_name).alias("source_name"),
                      F.lit(region_id).cast("long").alias("region_id"),
                      nan_to_null("Sentiment_Score").alias("sentiment_score"),
                      F.col("Label").alias("sentiment_label"),
                      truncate("source_file", 500).alias("lake_pointer_url"))


def news_counts(conformed: DataFrame, stored: DataFrame) -> DataFrame:
    keys = stored_title_keys(stored).withColumn("_stored", F.lit(True))
    cand = (conformed.select("_key").join(keys, "_key", "left")
            .select(F.lit("candidate").alias("_kind"), F.col("_stored")))
    kept = stored.select(F.lit("stored").alias("_kind"), F.lit(None).cast("boolean").alias("_stored"))
    return report_row(cand.unionByName(kept))
