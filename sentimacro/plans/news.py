"""News queries: preparation and scoring of landed news, and stored-news statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.functions.values import display_date, score_text, sign_class, text_or_dash
from sentimacro.operators import classifier as clf
from sentimacro.operators import headlines as hl
from sentimacro.operators import news as nw
from sentimacro.operators import scoring as sc
from sentimacro.plans import sqltext as sq
from sentimacro.session import staged, work_folder
from sentimacro.sources.files import append_rows, land_news_files
from sentimacro.sources.tables import Tables, table_path
from sentimacro.streaming import scoring

DEFAULT_MODEL = sc.DEFAULT_MODEL


def prepare_news_for_scoring(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Landed raw news as dated, numbered articles with the cleaned model input."""
    return sc.prepare_articles(Tables(spark, root)("raw_news"), strict)


def raw_news_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows the preparation leaves out, with the first reason that applies."""
    return sc.rejected_rows(Tables(spark, root)("raw_news"))


def landed_news(spark: SparkSession, root: str) -> DataFrame:
    """Land news files in a new raw news table and read it back.

    Refused files and their missing columns are written beside it, as ``refused_files``.
    """
    folder = work_folder(spark, "landed-news")
    refused = land_news_files(spark.read.parquet(table_path(root, "news_files")), f"{folder}/raw_news")
    refused.write.parquet(f"{folder}/refused_files")
    return spark.read.parquet(f"{folder}/raw_news")


def write_quarantine(spark: SparkSession, root: str, path: str) -> str:
    """Write the whole raw rows left out of scoring, with their reasons, as Parquet."""
    sc.quarantined_rows(Tables(spark, root)("raw_news")).write.mode("errorifexists").parquet(path)
    return path


def headline_scorer(spark: SparkSession, root: str) -> Callable:
    """A scorer factory trained on all labelled headlines under ``root``."""
    headlines = spark.read.parquet(table_path(root, "labelled_headlines"))
    return clf.scorer_factory(clf.train_classifier(clf.labelled_examples(headlines)))


def train_sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Every labelled headline with a prediction that did not learn from its fold.

    A model trained on all of them is saved in a new work folder.
    """
    save_sentiment_classifier(spark, root, work_folder(spark, "sentiment-classifier"))
    return clf.cross_predictions(spark.read.parquet(table_path(root, "labelled_headlines")))


def save_sentiment_classifier(spark: SparkSession, root: str, path: str) -> str:
    """Train on all labelled headlines and save the model, for ``PipelineModel.load``."""
    headlines = spark.read.parquet(table_path(root, "labelled_headlines"))
    clf.train_classifier(clf.labelled_examples(headlines)).save(path)
    return path


def score_news_sentiment(spark: SparkSession, root: str, factory: Callable | None = None) -> DataFrame:
    """Class probabilities, net score and top label for every prepared article.

    Without a ``factory``, the classifier of labelled headlines scores.
    """
    return sc.score_articles(prepare_news_for_scoring(spark, root), factory or headline_scorer(spark, root))


def pending_scoring_work(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL
                         ) -> DataFrame:
    """Prepared articles without a successful checkpoint for ``model_id``."""
    prepared = sc.article_numbers(Tables(spark, root)("raw_news"))
    return sc.pending_work(prepared, Tables(spark, root)("model_outputs"), model_id)


def scoring_progress(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL
                     ) -> DataFrame:
    """Total, done and remaining prepared articles for one model, in one row."""
    prepared = sc.article_numbers(Tables(spark, root)("raw_news"))
    return sc.scoring_progress(prepared, Tables(spark, root)("model_outputs"), model_id)


def news_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Whole landed rows that scoring preparation leaves out, each with its reason."""
    return sc.quarantined_rows(Tables(spark, root)("raw_news"))


def resume_news_scoring(spark: SparkSession, root: str, model_id: str = DEFAULT_MODEL,
                        factory: Callable | None = None, folder: str | None = None,
                        files: int = scoring.FILES_PER_SAVE) -> DataFrame:
    """Score all prepared articles without a result, saving every batch; returns the saved rows.

    ``folder`` keeps the queue and its results.  Given that of a run that was stopped, the job goes on
    after its last saved batches.
    """
    return scoring.score_articles_by_queue(
        prepare_news_for_scoring(spark, root), Tables(spark, root)("model_outputs"),
        folder or work_folder(spark, "scoring"), factory or headline_scorer(spark, root), model_id, files)


def run_resumable_scoring(spark: SparkSession, raw_root: str, store_root: str,
                          model_id: str = DEFAULT_MODEL, factory: Callable | None = None) -> dict:
    """Score pending articles, then merge all saved batches into the store's ``model_outputs`` in one append.

    Batches whose model call failed are merged as rows with an error and scored again next time.
    """
    path = table_path(store_root, "model_outputs")
    outputs = spark.read.parquet(path)
    saved = scoring.score_articles_by_queue(
        prepare_news_for_scoring(spark, raw_root), outputs, f"{store_root}/scoring",
        factory or headline_scorer(spark, raw_root), model_id)
    new = staged(saved.join(outputs.select("article_id", "batch_no", "model_id"),
                            ["article_id", "batch_no", "model_id"], "left_anti").select(*outputs.columns), "merged-scores")
    append_rows(new, path)
    return {"articles": new.count()}


def checkpoint_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Net sentiment and top label of every successful checkpoint row."""
    return sc.checkpoint_scores(Tables(spark, root)("model_outputs"))


def title_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of raw rows sharing a normalized title."""
    return hl.title_duplicate_groups(Tables(spark, root)("raw_news", "title", "source_file"))


def approx_top_titles(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most frequent normalized raw titles with their counts."""
    return hl.top_titles(Tables(spark, root)("raw_news", "title"), k)


def approx_distinct_titles_per_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct normalized headlines per month of stored news."""
    return hl.distinct_titles_per_month(Tables(spark, root)("daily_news", "news_date", "title"))


def approx_sentiment_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of stored news sentiment per region."""
    return hl.sentiment_quantiles(
        Tables(spark, root)("daily_news", "region_id", "sentiment_score"))


def monthly_sentiment_volume(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment and number of scored articles per month, all regions pooled."""
    return nw.monthly_sentiment_volume(
        Tables(spark, root)("daily_news", "news_date", "sentiment_score"))


def sentiment_sign_split(spark: SparkSession, root: str) -> DataFrame:
    """Each month's mean sentiment as positive (zero included) or negative."""
    vol = monthly_sentiment_volume(spark, root)
    return vol.select("month_date", "News_Sentiment", sign_class("News_Sentiment").alias("sign"))


def news_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stored news row count and date span per source and region."""
    return nw.news_coverage(
        Tables(spark, root)("daily_news", "source_name", "region_id", "news_date"))


def first_news_top_n(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The earliest n stored articles."""
    news = Tables(spark, root)("daily_news", "article_id", "news_date", "title",
                               "sentiment_score", "sentiment_label")
    return news.orderBy("news_date", "article_id").limit(n)


def news_display_rows(spark: SparkSession, root: str) -> DataFrame:
    """Display strings for stored news: date, source and sentiment text."""
    news = Tables(spark, root)("daily_news", "article_id", "news_date", "source_name",
                               "sentiment_score", "sentiment_label")
    return news.select("article_id", display_date("news_date").alias("date_text"),
                       text_or_dash("source_name").alias("source_text"),
                       score_text("sentiment_label", "sentiment_score").alias("sentiment_text"))


# ---------------------------------------------------------------- the same results in SQL

MONTHLY_SENTIMENT_VOLUME_SQL = """
SELECT CAST(date_trunc('month', news_date) AS DATE) AS month_date,
       avg(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS News_Sentiment,
       count(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS Article_Count
FROM daily_news GROUP BY 1
"""

SENTIMENT_SIGN_SPLIT_SQL = f"""
SELECT month_date, News_Sentiment,
       CASE WHEN News_Sentiment >= 0 THEN 'positive' WHEN News_Sentiment < 0 THEN 'negative' END
           AS sign
FROM ({MONTHLY_SENTIMENT_VOLUME_SQL})
"""

NEWS_COVERAGE_SQL = """
SELECT source_name, region_id, count(*) AS total_rows, min(news_date) AS earliest,
       max(news_date) AS latest
FROM daily_news GROUP BY source_name, region_id
"""

FIRST_NEWS_TOP_N_SQL = """
SELECT article_id, news_date, title, sentiment_score, sentiment_label
FROM daily_news ORDER BY news_date, article_id LIMIT 5
"""

CHECKPOINT_SENTIMENT_SQL = """
WITH rows AS (
  SELECT *, list_max([p.score FOR p IN probs]) AS top_score
  FROM model_outputs WHERE probs IS NOT NULL)
SELECT article_id, batch_no, model_id, scored_at,
       coalesce(list_sum([p.score FOR p IN probs IF p.label = 'positive']), 0)
       - coalesce(list_sum([p.score FOR p IN probs IF p.label = 'negative']), 0)
           AS sentiment_score,
       [p.label FOR p IN probs IF p.score = top_score][1] AS label
FROM rows
"""

NEWS_DISPLAY_ROWS_SQL = """
SELECT article_id, strftime(news_date, '%d %b %Y') AS date_text,
       CASE WHEN source_name IS NULL OR source_name = '' THEN '—' ELSE source_name END
           AS source_text,
       CASE WHEN sentiment_score IS NULL OR isnan(sentiment_score)
            THEN CASE WHEN sentiment_label IS NULL OR sentiment_label = '' THEN '—'
                      ELSE sentiment_label END
            ELSE (CASE WHEN sentiment_label IS NULL OR sentiment_label = '' THEN '—'
                       ELSE sentiment_label END) || ' (' || printf('%.3f', sentiment_score) || ')'
       END AS sentiment_text
FROM daily_news
"""

TITLE_DUPLICATE_GROUPS_SQL = r"""
WITH k AS (
  SELECT lower(trim(regexp_replace(substr(coalesce(title, ''), 1, 500),
                                   '[\s\x0b\x1c-\x1f\x85\p{Z}]+', ' ', 'g'))) AS title_key,
         title, source_file
  FROM raw_news)
SELECT title_key, count(*) AS row_count,
       count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS variant_count,
       count(DISTINCT source_file) AS file_count
FROM k GROUP BY title_key HAVING count(*) >= 2
"""

PREPARED_ROWS_SQL = f"""
SELECT *, {sq.day_first_date('time_text')} AS news_date
FROM raw_news
WHERE NOT {sq.missing('title')} AND NOT {sq.missing('content')} AND NOT {sq.missing('time_text')}
"""


def _clean_sql(col: str) -> str:
    no_ascii = f"regexp_replace({col}, '[^\\x00-\\x7f]+', ' ', 'g')"
    return f"trim(regexp_replace({no_ascii}, '{sq.WS_CLASS}+', ' ', 'g'))"


PREPARE_NEWS_FOR_SCORING_SQL = f"""
WITH kept AS (SELECT * FROM ({PREPARED_ROWS_SQL}) WHERE news_date IS NOT NULL),
top AS (SELECT coalesce(max(article_id), 0) AS m FROM raw_news)
SELECT coalesce(article_id, (SELECT m FROM top) + CASE WHEN article_id IS NULL THEN
         row_number() OVER (PARTITION BY article_id IS NULL ORDER BY news_date, source_file, row_no)
       END) AS article_id,
       news_date, title,
       substr({_clean_sql('title')} || '. ' || {_clean_sql('content')}, 1, 512) AS text
FROM kept
"""

RAW_NEWS_REJECTS_SQL = f"""
SELECT source_file, row_no, article_id,
       CASE WHEN {sq.missing('title')} THEN 'missing_title'
            WHEN {sq.missing('content')} THEN 'missing_content'
            WHEN {sq.missing('time_text')} THEN 'missing_date'
            ELSE 'bad_date' END AS reason
FROM raw_news
WHERE {sq.missing('title')} OR {sq.missing('content')} OR {sq.missing('time_text')}
   OR ({sq.day_first_date('time_text')}) IS NULL
"""

PENDING_SCORING_WORK_SQL = f"""
WITH ids AS (SELECT DISTINCT article_id FROM ({PREPARE_NEWS_FOR_SCORING_SQL})),
mine AS (SELECT * FROM model_outputs WHERE model_id = 'sentclf-base-v1')
SELECT i.article_id,
       CASE WHEN EXISTS (SELECT 1 FROM mine m WHERE m.article_id = i.article_id
                         AND m.probs IS NULL) THEN 'failed' ELSE 'new' END AS status
FROM ids i
WHERE NOT EXISTS (SELECT 1 FROM mine m WHERE m.article_id = i.article_id
                  AND m.probs IS NOT NULL)
"""

SCORING_PROGRESS_SQL = f"""
WITH ids AS (SELECT DISTINCT article_id FROM ({PREPARE_NEWS_FOR_SCORING_SQL})),
done AS (SELECT DISTINCT article_id FROM model_outputs
         WHERE model_id = 'sentclf-base-v1' AND probs IS NOT NULL)
SELECT count(*) AS total,
       count(*) FILTER (WHERE article_id IN (SELECT article_id FROM done)) AS done,
       count(*) FILTER (WHERE article_id NOT IN (SELECT article_id FROM done)) AS remaining
FROM ids
"""

NEWS_QUARANTINE_SQL = f"""
SELECT r.*, q.reason FROM raw_news r
JOIN ({RAW_NEWS_REJECTS_SQL}) q ON q.source_file = r.source_file AND q.row_no = r.row_no
"""
