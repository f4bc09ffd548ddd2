"""News aggregates: monthly sentiment means, volumes and coverage.

All are one grouped aggregate with partial (map-side) aggregation, so a hot
region or month costs one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimacro.functions.values import month_start, nan_to_null


def monthly_sentiment(news: DataFrame, extra_counts: bool = False) -> DataFrame:
    """Mean score per month and region over news with a region; NaN and null skipped."""
    score = nan_to_null("sentiment_score")
    aggs = [F.avg(score).alias("avg_monthly_sentiment")]
    if extra_counts:
        aggs += [F.count(F.lit(1)).alias("article_count"), F.count(score).alias("scored_count")]
    return (news.where(F.col("region_id").isNotNull())
            .groupBy(month_start("news_date").alias("month_date"), "region_id")
            .agg(*aggs))


def monthly_sentiment_volume(news: DataFrame) -> DataFrame:
    """Mean and number of usable scores per month, all regions pooled."""
    score = nan_to_null("sentiment_score")
    return (news.groupBy(month_start("news_date").alias("month_date"))
            .agg(F.avg(score).alias("News_Sentiment"), F.count(score).alias("Article_Count")))


def news_coverage(news: DataFrame) -> DataFrame:
    """Row count and date span per source and region; null is a group of its own."""
    return (news.groupBy("source_name", "region_id")
            .agg(F.count(F.lit(1)).alias("total_rows"), F.min("news_date").alias("earliest"),
                 F.max("news_date").alias("latest")))
