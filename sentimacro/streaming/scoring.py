"""A queue of articles to score, emptied by a stream that saves every batch.

The queue is a folder of files that hold whole batches.  A stream takes a bounded number of files at a time,
scores them and saves the results before it takes more.  Its progress lies beside the queue.  A run that is
stopped loses only the files in hand, and the next one goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.operators import scoring as sc
from sentimacro.sources.files import read_or_empty
from sentimacro.sources.tables import SCHEMAS

QUEUED = "article_id long, text string, batch_no long"
#: Batches in one file of the queue, and files scored between two saves.
BATCHES_PER_FILE, FILES_PER_SAVE = 16, 256


def saved_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All results saved so far, as rows of ``model_outputs``."""
    return read_or_empty(spark, f"{folder}/saved", SCHEMAS["model_outputs"])


def enqueue(articles: DataFrame, outputs: DataFrame, folder: str, model_id: str) -> None:
    """Append articles (article_id, text) that are neither scored nor waiting, in batches of 128.

    ``outputs`` holds earlier results.  Articles whose batch failed are put in line again.
    """
    spark = articles.sparkSession
    done = outputs.unionByName(saved_batches(spark, folder))
    queued = read_or_empty(spark, f"{folder}/queue", QUEUED)
    waiting = queued.join(done.select("article_id", "batch_no"), ["article_id", "batch_no"], "left_anti")
    pending = sc.pending_work(articles.select("article_id"), done, model_id).select("article_id")
    new = pending.join(waiting, "article_id", "left_anti").join(
        articles.groupBy("article_id").agg(F.min("text").alias("text")), "article_id")
    last = done.select("batch_no").unionByName(queued.select("batch_no")).agg(F.max("batch_no")).first()[0]
    batches = sc.numbered_batches(new, 0 if last is None else int(last) + 1)
    (batches.select("article_id", "text", "batch_no").repartitionByRange("batch_no")
     .sortWithinPartitions("batch_no", "article_id").write.mode("append")
     .option("maxRecordsPerFile", BATCHES_PER_FILE * sc.BATCH_SIZE).parquet(f"{folder}/queue"))


def empty_queue(spark: SparkSession, folder: str, factory: Callable, model_id: str,
                files: int = FILES_PER_SAVE) -> DataFrame:
    """Score and save what the queue holds; returns all saved results.

    Each batch is one call of the model that ``factory`` makes.  A batch whose call fails is saved with its error.
    """
    queue = (spark.readStream.schema(QUEUED).option("maxFilesPerTrigger", files)
             .parquet(f"{folder}/queue"))
    scored = sc.score_articles(queue, factory, keep=("batch_no",), dealt=True)
    (sc.checkpoint_rows(scored, model_id).writeStream.format("parquet").outputMode("append")
     .option("checkpointLocation", f"{folder}/progress").option("path", f"{folder}/saved")
     .trigger(availableNow=True).start().awaitTermination())
    return saved_batches(spark, folder)


def score_articles_by_queue(articles: DataFrame, outputs: DataFrame, folder: str, factory: Callable,
                            model_id: str = sc.DEFAULT_MODEL, files: int = FILES_PER_SAVE) -> DataFrame:
    """Score ``articles`` that have no result in ``outputs`` or ``folder``; returns all that ``folder`` then holds."""
    enqueue(articles, outputs, folder, model_id)
    return empty_queue(articles.sparkSession, folder, factory, model_id, files)
