"""Streaming queries run to completion over the files available now.

Each call uses a new results and progress folder under the session's
checkpoint root, so it processes every file of the table; a caller that
keeps the folders (the ``maintain_*`` jobs) resumes from them instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.session import work_folder
from sentimacro.sources.tables import Tables, table_path
from sentimacro.streaming import jobs


def stream_monthly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean sentiment, article and score counts per month and region, kept up to date."""
    folder = work_folder(spark, "stream-monthly-sentiment")
    return jobs.maintain_monthly_sentiment(spark, root, f"{folder}/results", f"{folder}/progress")


def stream_observation_month_last(spark: SparkSession, root: str) -> DataFrame:
    """Month-end value per raw series and month, kept up to date as observations arrive."""
    folder = work_folder(spark, "stream-month-last")
    return jobs.maintain_month_last(spark, root, f"{folder}/results", f"{folder}/progress")


def stream_news_load(spark: SparkSession, root: str, source_name: str = "kaggle") -> DataFrame:
    """Rows a continuous news load appends to a working copy of the stored news."""
    folder = work_folder(spark, "stream-news-load")
    t = Tables(spark, root)
    stored = t("daily_news")
    stored.write.parquet(table_path(folder, "daily_news"))
    top = stored.agg(F.max("article_id")).first()[0] or 0
    us = t("source_regions", "region_id", "region_code").where(F.col("region_code") == "US") \
        .agg(F.min("region_id")).first()[0]
    jobs.maintain_news_load(spark, root, folder, f"{folder}/progress", source_name,
                            1 if us is None else int(us))
    return spark.read.parquet(table_path(folder, "daily_news")).where(F.col("article_id") > top)
