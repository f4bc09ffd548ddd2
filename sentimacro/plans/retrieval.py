"""Dashboard retrieval: one user's monthly rows and news, pages, and article lookup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.operators import access as acc
from sentimacro.operators import retrieval as rt
from sentimacro.operators.news import monthly_sentiment
from sentimacro.plans.access import VISIBLE_REGIONS_SQL
from sentimacro.plans.macro import MONTHLY_REGION_WIDE_SQL, between_dates, region_wide
from sentimacro.sources.tables import Tables

DEFAULT_FILE = "lake/raw/news/us_headlines_default.csv"
LAKE_ROOT = "lake/"
START, END = dt.date(2007, 1, 1), dt.date(2023, 12, 31)


def user_visible_regions(spark: SparkSession, root: str, user_id: int,
                         ungranted: str = "all") -> DataFrame:
    """The regions one user may see; the user filter reaches the scans."""
    t = Tables(spark, root)
    users = t("users", "user_id", "is_active").where(F.col("user_id") == user_id)
    grants = t("user_access", "user_id", "role_id", "region_id").where(F.col("user_id") == user_id)
    return acc.visible_regions(acc.region_scope(users, grants, ungranted), t("source_regions"))


def _check_range(start, end):
    if start > end:
        raise ValueError(f"start {start} is after end {end}")


def chosen_tables(t: Tables, chosen: DataFrame, start: dt.date, end: dt.date) -> Tables:
    """Tables cut to the chosen regions, up to ``end``, before anything is computed from them.

    A series keeps its months before ``start``, as the first month's change needs the one before it.
    """
    # At most the fixed region catalog.
    regions = F.broadcast(chosen.select("region_id").distinct())
    agencies = t("source_agencies").join(regions, "region_id", "left_semi")
    return Tables(t.spark, t.root, {
        "source_regions": t("source_regions").join(regions, "region_id", "left_semi"),
        "source_agencies": agencies,
        "monthly_macro_indicators": t("monthly_macro_indicators").where(F.col("month_date") <= F.lit(end))
        .join(agencies.select("agency_id"), "agency_id", "left_semi"),
        "daily_news": t("daily_news").where(F.col("news_date").between(F.lit(start), F.last_day(F.lit(end))))
        .join(regions, "region_id", "left_semi")})


def dashboard_monthly_rows(spark: SparkSession, root: str, user_id: int = 1, start=START,
                           end=END, choice: str = "Global") -> DataFrame:
    """Monthly regional rows for one user, range and region choice, by month and region name."""
    _check_range(start, end)
    chosen = rt.choose_regions(user_visible_regions(spark, root, user_id), choice)
    wide = region_wide(chosen_tables(Tables(spark, root), chosen, start, end))
    return between_dates(wide, "month_date", start, end).orderBy("month_date", "region_name", "region_id")


def dashboard_news_rows(spark: SparkSession, root: str, user_id: int = 1, start=START,
                        end=END, choice: str = "Global") -> DataFrame:
    """News for one user, day range and region choice, newest first."""
    _check_range(start, end)
    chosen = rt.choose_regions(user_visible_regions(spark, root, user_id), choice)
    news = Tables(spark, root)("daily_news")
    return rt.news_slice(news, chosen, start, end).orderBy(*rt.news_order())


def news_page(spark: SparkSession, root: str, user_id: int = 1, start=START, end=END,
              choice: str = "Global", page: int = 1, size: int = 20) -> DataFrame:
    """One page of the news list with position, total rows and total pages."""
    _check_range(start, end)
    chosen = rt.choose_regions(user_visible_regions(spark, root, user_id), choice)
    slice_ = rt.news_slice(Tables(spark, root)("daily_news"), chosen, start, end)
    return rt.page_of(slice_, rt.news_order(), page, size)


def article_by_id_entitled(spark: SparkSession, root: str, user_id: int = 1, start=START,
                           end=END, choice: str = "Global", article_ids=None) -> DataFrame:
    """Chosen articles, looked up only inside the user's permitted slice.

    ``article_ids=None`` looks up every article of the slice.
    """
    rows = dashboard_news_rows(spark, root, user_id, start, end, choice)
    if article_ids is not None:
        rows = rows.where(F.col("article_id").isin([int(a) for a in article_ids]))
    return rows


def sentiment_trend(spark: SparkSession, root: str, start=START, end=END,
                    region_ids=None) -> DataFrame:
    """Monthly mean sentiment per region over a day-filtered slice, with region names."""
    _check_range(start, end)
    t = Tables(spark, root)
    regions = t("source_regions", "region_id", "region_name")
    news = t("daily_news", "news_date", "region_id", "sentiment_score").where(
        F.col("news_date").between(F.lit(start), F.lit(end)))
    if region_ids is None:
        news = news.join(F.broadcast(regions.select("region_id")), "region_id", "left_semi")
    else:
        news = news.where(F.col("region_id").isin([int(r) for r in region_ids]))
    trend = monthly_sentiment(news).withColumnRenamed("avg_monthly_sentiment", "avg_sentiment")
    return (trend.join(F.broadcast(regions), "region_id", "left")
            .select("month_date", "region_id", "region_name", "avg_sentiment"))


def allowed_article_pointers(spark: SparkSession, root: str, lake_root: str = LAKE_ROOT
                             ) -> DataFrame:
    """Each stored pointer resolved as text, and whether it names a landed file in the root."""
    t = Tables(spark, root)
    return rt.pointer_check(t("daily_news", "article_id", "lake_pointer_url"),
                            t("raw_news", "source_file"), lake_root)


def article_content(spark: SparkSession, root: str, default_file: str = DEFAULT_FILE,
                    lake_root: str = LAKE_ROOT) -> DataFrame:
    """Landed title, tag, date text and body behind each stored article."""
    t = Tables(spark, root)
    return rt.article_content(
        t("daily_news", "article_id", "news_date", "title", "lake_pointer_url"),
        t("raw_news"), default_file, lake_root)


# ---------------------------------------------------------------- the same results in SQL

SENTIMENT_TREND_SQL = """
SELECT CAST(date_trunc('month', n.news_date) AS DATE) AS month_date, n.region_id, r.region_name,
       avg(CASE WHEN isnan(n.sentiment_score) THEN NULL ELSE n.sentiment_score END)
           AS avg_sentiment
FROM daily_news n JOIN source_regions r ON r.region_id = n.region_id
WHERE n.news_date BETWEEN DATE '2007-01-01' AND DATE '2023-12-31'
GROUP BY 1, 2, 3
"""


def _user_regions_sql(user_id: int) -> str:
    return f"SELECT * FROM ({VISIBLE_REGIONS_SQL}) WHERE user_id = {int(user_id)}"


DASHBOARD_NEWS_ROWS_SQL = f"""
SELECT n.article_id, n.news_date, n.title, n.source_name, n.region_id, n.sentiment_score,
       n.sentiment_label, n.lake_pointer_url
FROM daily_news n
WHERE n.news_date BETWEEN DATE '2007-01-01' AND DATE '2023-12-31'
  AND n.region_id IN (SELECT region_id FROM ({_user_regions_sql(1)}))
"""

DASHBOARD_MONTHLY_ROWS_SQL = f"""
SELECT * FROM ({MONTHLY_REGION_WIDE_SQL})
WHERE month_date BETWEEN DATE '2007-01-01' AND DATE '2023-12-31'
  AND region_id IN (SELECT region_id FROM ({_user_regions_sql(1)}))
"""

ARTICLE_BY_ID_ENTITLED_SQL = DASHBOARD_NEWS_ROWS_SQL
