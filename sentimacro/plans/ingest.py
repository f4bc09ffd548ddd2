"""Series and news loads: the rows a load would append, its report, and the load job.

``load_macro_series`` and ``load_news`` return the rows a load would append
to the store under ``root`` without writing.  ``run_macro_load`` and
``run_news_load`` perform a load into a store folder: they stage the new rows
once in the checkpoint folder, check them, append them in one write job and
return the counts.  A rerun after a stop anti-joins against what is stored by
then, so nothing is appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.operators import ingest as ing
from sentimacro.operators import quality as q
from sentimacro.plans import sqltext as sq
from sentimacro.plans.macro import DEFAULT_END, DEFAULT_START
from sentimacro.sources.files import append_rows, export_csv
from sentimacro.sources.tables import Tables, stored_or_empty, table_path

MACRO_COLUMNS = ["record_id", "month_date", "agency_id", "indicator_id", "indicator_value"]
NEWS_COLUMNS = ["article_id", "news_date", "title", "source_name", "region_id",
                "sentiment_score", "sentiment_label", "lake_pointer_url"]


# ---------------------------------------------------------------- series

def checked_candidates(spark, raw: Tables, store: Tables, codes, start, end):
    indicators, agencies = store("indicators"), store("source_agencies")
    missing = ing.unknown_codes(spark, codes, indicators)
    if missing:
        raise ing.LoadError(f"unknown indicator codes: {', '.join(missing)}")
    rows = ing.requested_rows(raw("series_observations"), codes, start, end)
    missing = ing.unknown_agencies(rows, agencies, indicators)
    if missing:
        raise ing.LoadError(f"unknown agency codes: {', '.join(missing)}")
    return ing.series_candidates(rows, agencies, indicators)


def new_macro_rows(spark: SparkSession, raw_root: str, store_root: str, codes=None,
                   start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    raw, store = Tables(spark, raw_root), Tables(spark, store_root)
    cand = checked_candidates(spark, raw, store, codes, start, end)
    stored = stored_or_empty(spark, store_root, "monthly_macro_indicators")
    new = ing.new_observations(cand, stored)
    return ing.with_new_ids(new, stored, "record_id", ing.MACRO_KEY, "record_id").select(
        *MACRO_COLUMNS)


def load_macro_series(spark: SparkSession, root: str, codes=None, start=DEFAULT_START,
                      end=DEFAULT_END) -> DataFrame:
    """Monthly rows a series load would append: month-end values not yet stored."""
    return new_macro_rows(spark, root, root, codes, start, end)


def macro_load_report(spark: SparkSession, root: str, codes=None, start=DEFAULT_START,
                      end=DEFAULT_END) -> DataFrame:
    """Candidate, skipped, new and stored row counts of one series load; writes nothing."""
    t = Tables(spark, root)
    rows = ing.requested_rows(t("series_observations"), codes, start, end)
    values = ing.month_last_values(rows, ["agency_code", "series_code"])
    a = t("source_agencies", "agency_code", "agency_id")
    i = t("indicators", "indicator_code", "indicator_id").withColumnRenamed(
        "indicator_code", "series_code")
    # A candidate of an unknown agency counts too; nothing of it can be stored.
    cand = values.join(i, "series_code").join(a, "agency_code", "left")
    return ing.load_counts(cand, t("monthly_macro_indicators", *ing.MACRO_KEY), ing.MACRO_KEY)


def refuse_bad_rows(rows: DataFrame, table: str, key: list[str], row_id: str) -> None:
    broken = q.column_violations(rows, table, row_id).limit(20).collect()
    if broken:
        raise ing.LoadError(f"{table}: rows break column rules: {broken}")
    dupes = q.duplicate_keys(rows, table, key).limit(20).collect()
    if dupes:
        raise ing.LoadError(f"{table}: duplicate keys among new rows: {dupes}")


def run_macro_load(spark: SparkSession, raw_root: str, store_root: str, codes=None,
                   start=DEFAULT_START, end=DEFAULT_END) -> dict:
    """Append new month-end rows to the store's monthly table; return the load's counts.

    The counts are input (candidate) rows, rows skipped as already stored, new
    rows, and stored rows before and after the append.
    """
    store = Tables(spark, store_root)
    stored = stored_or_empty(spark, store_root, "monthly_macro_indicators").select(*ing.MACRO_KEY)
    new = new_macro_rows(spark, raw_root, store_root, codes, start, end).checkpoint(eager=True)
    refuse_bad_rows(new, "monthly_macro_indicators", ing.MACRO_KEY, "record_id")
    raw = Tables(spark, raw_root)
    rows = ing.requested_rows(raw("series_observations"), codes, start, end)
    cand = ing.series_candidates(rows, store("source_agencies"), store("indicators"))
    report = ing.load_counts(cand, stored, ing.MACRO_KEY).first().asDict()
    append_rows(new, table_path(store_root, "monthly_macro_indicators"))
    report["stored_after"] = store("monthly_macro_indicators", "record_id").count()
    return report


# ---------------------------------------------------------------- news

def assemble_score_cache(spark: SparkSession, root: str) -> DataFrame:
    """One score and label per article from its latest successful checkpoint."""
    t = Tables(spark, root)
    return checked_score_cache(t).select("article_id", "Date", "Title", "Sentiment_Score", "Label")


def checked_score_cache(t: Tables) -> DataFrame:
    """The score cache of stored checkpoints; fails when there are none."""
    outputs = t("model_outputs")
    if not outputs.select("article_id").take(1):
        raise ing.LoadError("model_outputs has no checkpoint rows")
    return ing.score_cache(outputs, t("raw_news"))


def write_score_cache(spark: SparkSession, root: str, path: str) -> str:
    """Write the score cache as CSV with a header row."""
    t = Tables(spark, root)
    cache = checked_score_cache(t).select(
        "article_id", "Date", "Title", "Sentiment_Score", "Label")
    return export_csv(cache, path)


def region_for(store: Tables, code: str = "US", default: int = 1) -> int:
    row = store("source_regions", "region_id", "region_code").where(
        F.col("region_code") == code).agg(F.min("region_id")).first()
    return default if row is None or row[0] is None else int(row[0])


def new_news_rows(spark: SparkSession, cache_root: str, store_root: str,
                  source_name: str = "kaggle") -> DataFrame:
    cache_t, store = Tables(spark, cache_root), Tables(spark, store_root)
    cache = checked_score_cache(cache_t)
    stored = stored_or_empty(spark, store_root, "daily_news")
    new = ing.new_articles(ing.conform_news(cache), stored)
    new = ing.with_new_ids(new, stored, "article_id", ["Date", "source_article_id"], "article_id")
    return ing.news_rows(new, region_for(store), source_name).select(*NEWS_COLUMNS)


def load_news(spark: SparkSession, root: str, source_name: str = "kaggle") -> DataFrame:
    """Scored articles a news load would append: titles not stored yet, with new ids."""
    return new_news_rows(spark, root, root, source_name)


def news_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Cached, skipped, new and stored row counts of one news load; writes nothing."""
    t = Tables(spark, root)
    conformed = ing.conform_news(checked_score_cache(t))
    return ing.news_counts(conformed, t("daily_news", "title"))


def run_news_load(spark: SparkSession, cache_root: str, store_root: str,
                  source_name: str = "kaggle") -> dict:
    """Append new scored articles to the store's news table; return the load's counts."""
    store, cache_t = Tables(spark, store_root), Tables(spark, cache_root)
    new = new_news_rows(spark, cache_root, store_root, source_name).checkpoint(eager=True)
    refuse_bad_rows(new, "daily_news", ["article_id"], "article_id")
    conformed = ing.conform_news(checked_score_cache(cache_t))
    stored = stored_or_empty(spark, store_root, "daily_news").select("title")
    report = ing.news_counts(conformed, stored).first().asDict()
    append_rows(new, table_path(store_root, "daily_news"))
    report["stored_after"] = store("daily_news", "article_id").count()
    return report


# ---------------------------------------------------------------- the same results in SQL

CANDIDATES_SQL = """
WITH usable AS (
  SELECT agency_code, series_code, CAST(date_trunc('month', obs_date) AS DATE) AS month_date,
         obs_date, fetched_at, value
  FROM series_observations
  WHERE series_code IN (SELECT indicator_code FROM indicators)
    AND obs_date BETWEEN DATE '2007-01-01' AND DATE '2023-12-31'
    AND value IS NOT NULL AND NOT isnan(value)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY agency_code, series_code, month_date
                               ORDER BY obs_date DESC, fetched_at DESC) AS rn
  FROM usable)
SELECT r.month_date, a.agency_id, i.indicator_id, r.value AS indicator_value
FROM ranked r LEFT JOIN source_agencies a ON a.agency_code = r.agency_code
JOIN indicators i ON i.indicator_code = r.series_code
WHERE r.rn = 1
"""

LOAD_MACRO_SERIES_SQL = f"""
WITH cand AS ({CANDIDATES_SQL}),
fresh AS (
  SELECT c.* FROM cand c
  WHERE NOT EXISTS (SELECT 1 FROM monthly_macro_indicators m
                    WHERE m.month_date = c.month_date AND m.agency_id = c.agency_id
                      AND m.indicator_id = c.indicator_id))
SELECT (SELECT coalesce(max(record_id), 0) FROM monthly_macro_indicators)
       + row_number() OVER (ORDER BY month_date, agency_id, indicator_id) AS record_id,
       month_date, agency_id, indicator_id, indicator_value
FROM fresh
"""

MACRO_LOAD_REPORT_SQL = f"""
WITH cand AS ({CANDIDATES_SQL}),
flags AS (
  SELECT EXISTS (SELECT 1 FROM monthly_macro_indicators m
                 WHERE m.month_date = c.month_date AND m.agency_id = c.agency_id
                   AND m.indicator_id = c.indicator_id) AS stored
  FROM cand c),
counts AS (
  SELECT count(*) AS input_rows, count(*) FILTER (WHERE stored) AS skipped_rows,
         (SELECT count(*) FROM monthly_macro_indicators) AS stored_before
  FROM flags)
SELECT input_rows, skipped_rows, input_rows - skipped_rows AS new_rows, stored_before,
       stored_before + input_rows - skipped_rows AS stored_after
FROM counts
"""

SCORE_CACHE_SQL = f"""
WITH best AS (
  SELECT article_id, probs,
         row_number() OVER (PARTITION BY article_id ORDER BY scored_at DESC, model_id DESC) AS rn
  FROM model_outputs WHERE probs IS NOT NULL),
raw1 AS (
  SELECT article_id, title, time_text, source_file,
         row_number() OVER (PARTITION BY article_id ORDER BY source_file, row_no) AS rn
  FROM raw_news WHERE article_id IS NOT NULL)
SELECT b.article_id, {sq.day_first_date('r.time_text')} AS Date, r.title AS Title,
       {sq.net_score('b.probs')} AS Sentiment_Score, {sq.top_label('b.probs')} AS Label,
       r.source_file
FROM best b LEFT JOIN raw1 r ON r.article_id = b.article_id AND r.rn = 1
WHERE b.rn = 1
"""

ASSEMBLE_SCORE_CACHE_SQL = f"""
SELECT article_id, Date, Title, Sentiment_Score, Label FROM ({SCORE_CACHE_SQL})
"""

CONFORMED_NEWS_SQL = f"""
SELECT article_id AS src, Date, substr(Title, 1, 500) AS Title, Sentiment_Score,
       substr(Label, 1, 50) AS Label, source_file,
       {sq.title_key('substr(Title, 1, 500)')} AS k
FROM ({SCORE_CACHE_SQL}) WHERE Date IS NOT NULL AND Title IS NOT NULL
"""

LOAD_NEWS_SQL = f"""
WITH conf AS ({CONFORMED_NEWS_SQL}),
stored_keys AS (SELECT DISTINCT {sq.title_key('title')} AS k FROM daily_news),
fresh AS (SELECT * FROM conf WHERE k NOT IN (SELECT k FROM stored_keys))
SELECT (SELECT coalesce(max(article_id), 0) FROM daily_news)
       + row_number() OVER (ORDER BY Date, src) AS article_id,
       Date AS news_date, Title AS title, 'kaggle' AS source_name,
       coalesce((SELECT min(region_id) FROM source_regions WHERE region_code = 'US'), 1)
           AS region_id,
       Sentiment_Score AS sentiment_score, Label AS sentiment_label,
       substr(source_file, 1, 500) AS lake_pointer_url
FROM fresh
"""

NEWS_LOAD_REPORT_SQL = f"""
WITH conf AS ({CONFORMED_NEWS_SQL}),
stored_keys AS (SELECT DISTINCT {sq.title_key('title')} AS k FROM daily_news),
counts AS (
  SELECT count(*) AS input_rows,
         count(*) FILTER (WHERE k IN (SELECT k FROM stored_keys)) AS skipped_rows,
         (SELECT count(*) FROM daily_news) AS stored_before
  FROM conf)
SELECT input_rows, skipped_rows, input_rows - skipped_rows AS new_rows, stored_before,
       stored_before + input_rows - skipped_rows AS stored_after
FROM counts
"""
