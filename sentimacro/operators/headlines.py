"""Headline statistics: repeated titles, frequent titles and sketches over news.

The approximate queries use Spark's built-in sketches, which merge partial
states map-side: HyperLogLog++ for distinct counts and the Greenwald-Khanna
summary behind ``percentile_approx`` for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimacro.functions.text import raw_title_key, title_key
from sentimacro.functions.values import month_start, nan_to_null

NULL_TITLE = "\u0000null"


def title_duplicate_groups(raw: DataFrame) -> DataFrame:
    """Normalized titles held by two or more raw rows, with variant and file counts.

    The distinct counts are planned as an expand + partial aggregate on
    (key, title) and (key, file), so a hot headline reduces map-side to its
    few variants before any shuffle.
    """
    keyed = raw.select(raw_title_key("title").alias("title_key"),
                       F.coalesce(F.col("title"), F.lit(NULL_TITLE)).alias("_variant"),
                       "source_file")
    return (keyed.groupBy("title_key")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("_variant").alias("variant_count"),
                 F.countDistinct("source_file").alias("file_count"))
            .where(F.col("row_count") >= 2))


def top_titles(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent normalized titles with their counts.

    Counts are exact (a partial-then-final aggregate per key, then a top-k
    with no global sort), which is within any error bound an estimate allows.
    """
    counts = (raw.select(raw_title_key("title").alias("title_key")).groupBy("title_key")
              .agg(F.count(F.lit(1)).alias("est_count")))
    return counts.orderBy(F.desc("est_count"), "title_key").limit(k)


def distinct_titles_per_month(news: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct title keys and exact article count per month."""
    return (news.groupBy(month_start("news_date").alias("month_date"))
            .agg(F.approx_count_distinct(title_key("title"), rsd).alias("approx_distinct_titles"),
                 F.count(F.lit(1)).alias("article_count")))


def sentiment_quantiles(news: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of usable scores per region, with the exact count."""
    score = nan_to_null("sentiment_score")
    usable = news.where(F.col("region_id").isNotNull() & score.isNotNull())
    q = F.percentile_approx(score, [0.25, 0.5, 0.75], accuracy)
    return (usable.groupBy("region_id")
            .agg(F.count(F.lit(1)).alias("scored_count"), q.alias("_q"))
            .select("region_id", "scored_count", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75")))
