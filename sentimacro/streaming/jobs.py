"""Continuously maintained results over arriving table files (Structured Streaming).

Each job reads a table folder as a file stream with an explicit schema, keeps
its aggregate in the state store (no watermark: late rows of any age still
count, so state is one row per group), and emits changed groups each
micro-batch.  ``foreachBatch`` appends them, tagged with the batch id, to a
results folder; the current result is the latest version of every group.
A rerun with the same checkpoint resumes from the committed offsets and
state, and a replayed batch rewrites identical versions, so nothing is lost
or counted twice.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.functions.values import month_start, nan_to_null
from sentimacro.operators import ingest as ing
from sentimacro.sources.files import append_rows
from sentimacro.sources.tables import SCHEMAS, table_path

EPOCH = "_batch_id"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, root: str, name: str, max_files: int | None = None
                 ) -> DataFrame:
    """A stored table as a file stream; a single-file table streams its one file."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))


def _versions_sink(results: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(EPOCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(results)

    return write


def run_versioned(agg: DataFrame, results: str, checkpoint: str) -> None:
    """Run an aggregate stream over everything available, appending changed groups."""
    query = (agg.writeStream.outputMode("update").foreachBatch(_versions_sink(results))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_versions(spark: SparkSession, results: str, keys: list[str]) -> DataFrame:
    """The newest version of every group written by ``run_versioned``."""
    versions = spark.read.parquet(results)
    values = [c for c in versions.columns if c not in keys and c != EPOCH]
    best = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_v")
    return versions.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


# ---------------------------------------------------------------- monthly sentiment

SENTIMENT_KEYS = ["month_date", "region_id"]


def monthly_sentiment_stream(news: DataFrame) -> DataFrame:
    score = nan_to_null("sentiment_score")
    return (news.where(F.col("region_id").isNotNull())
            .groupBy(month_start("news_date").alias("month_date"), "region_id")
            .agg(F.avg(score).alias("avg_monthly_sentiment"),
                 F.count(F.lit(1)).alias("article_count"),
                 F.count(score).alias("scored_count")))


def maintain_monthly_sentiment(spark: SparkSession, root: str, results: str, checkpoint: str,
                               max_files: int | None = None) -> DataFrame:
    """Update the per-month, per-region sentiment results from newly arrived news files."""
    run_versioned(monthly_sentiment_stream(stream_table(spark, root, "daily_news", max_files)),
                  results, checkpoint)
    return latest_versions(spark, results, SENTIMENT_KEYS)


# ---------------------------------------------------------------- month-end values

MONTH_LAST_KEYS = ["agency_code", "series_code", "month_date"]


def month_last_stream(obs: DataFrame) -> DataFrame:
    v = nan_to_null("value")
    best = F.max(F.struct(F.col("obs_date"), F.col("fetched_at"), v.alias("value")))
    return (obs.where(v.isNotNull())
            .groupBy("agency_code", "series_code", month_start("obs_date").alias("month_date"))
            .agg(best.alias("best")))


def maintain_month_last(spark: SparkSession, root: str, results: str, checkpoint: str,
                        max_files: int | None = None) -> DataFrame:
    """Update month-end values per raw series from newly arrived observation files."""
    run_versioned(month_last_stream(stream_table(spark, root, "series_observations", max_files)),
                  results, checkpoint)
    latest = latest_versions(spark, results, MONTH_LAST_KEYS)
    return latest.select(*MONTH_LAST_KEYS, F.col("best.value").alias("value"))


# ---------------------------------------------------------------- news load

def maintain_news_load(spark: SparkSession, raw_root: str, store_root: str, checkpoint: str,
                       source_name: str = "kaggle", region_id: int = 1,
                       max_files: int | None = None) -> None:
    """Append newly scored articles to stored news as checkpoint files arrive.

    Each micro-batch takes the latest successful checkpoint per article, reads
    the store as it is at that moment, and appends the articles whose title
    key is not stored yet, with ids above the stored maximum.  A replayed
    batch finds its titles already stored and appends nothing.
    """
    raw = spark.read.parquet(table_path(raw_root, "raw_news"))
    news_path = table_path(store_root, "daily_news")

    def load(batch: DataFrame, batch_id: int) -> None:
        stored = spark.read.parquet(news_path).select("article_id", "title")
        scored = raw.join(batch.select("article_id").distinct(), "article_id", "left_semi")
        new = ing.new_articles(ing.conform_news(ing.score_cache(batch, scored)), stored)
        new = ing.with_new_ids(new, stored, "article_id", ["Date", "source_article_id"],
                               "article_id")
        append_rows(ing.news_rows(new, region_id, source_name), news_path)

    outputs = stream_table(spark, raw_root, "model_outputs", max_files)
    query = (outputs.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
