"""File sources and sinks: landed news CSV, score caches, checkpoints and appends.

CSV readers use explicit schemas (no inference pass), multi-line records and
doubled-quote escapes.  Landed news files are split among tasks (``split_csv``); ``land_raw_news``
converts them to Parquet once, for scans that read few columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentimacro.functions.dates import parse_day_first
from sentimacro.sources.split_csv import csv_rows, read_split_csv

RAW_NEWS_REQUIRED = ["Title", "Time", "Content"]
#: Columns of raw news and the header names of their fields.
NEWS_FIELDS = {"title": "Title", "tag": "Tag", "time_text": "Time", "content": "Content"}
SCORE_CACHE_SCHEMA = T.StructType([
    T.StructField("article_id", T.LongType()), T.StructField("Date", T.StringType()),
    T.StructField("Title", T.StringType()), T.StructField("Sentiment_Score", T.DoubleType()),
    T.StructField("Label", T.StringType())])


#: A header, quoted line breaks and doubled quotes; an empty field is null and a quoted empty field is an
#: empty string.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "quote": '"', "encoding": "UTF-8",
               "mode": "PERMISSIVE", "nullValue": "\u0000"}
#: What else it takes to read back exactly what ``export_csv`` wrote.
EXACT_OPTIONS = CSV_OPTIONS | {"lineSep": "\n", "maxCharsPerColumn": "-1", "ignoreLeadingWhiteSpace": "false",
                               "ignoreTrailingWhiteSpace": "false"}


def _csv(spark: SparkSession):
    return spark.read.format("csv").options(**CSV_OPTIONS)


def _records(text: str) -> tuple[list[str], list[list[str]]]:
    """Header and records of a CSV text."""
    rows = csv_rows(text)
    return (rows[0], rows[1:]) if rows else ([], [])


def parse_news_files(news_files: DataFrame) -> DataFrame:
    """``raw_news`` rows of news files given whole, one (source_file, file_text) row each.

    Fields belong to the names in their own file's header, whatever their order.  ``Tag`` and
    ``article_id`` may be absent; an absent or empty field is null.  Rows are
    numbered from 1 per file.  Files without a required column give no rows; see
    ``refused_news_files``.
    """

    def parse(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, text in zip(batch["source_file"], batch["file_text"]):
                header, records = _records(text or "")
                if not records or any(c not in header for c in RAW_NEWS_REQUIRED):
                    continue
                place = {c: header.index(c) for c in (*NEWS_FIELDS.values(), "article_id") if c in header}

                def column(name: str) -> list[str | None]:
                    at = place.get(name, len(header))
                    return [row[at] or None if at < len(row) else None for row in records]

                yield pd.DataFrame({"source_file": path, "row_no": range(1, len(records) + 1),
                                    "article_id": column("article_id")}
                                   | {own: column(name) for own, name in NEWS_FIELDS.items()})

    rows = news_files.select("source_file", "file_text").mapInPandas(
        parse, "source_file string, row_no long, article_id string, title string, tag string, "
               "time_text string, content string")
    return rows.withColumn("article_id", F.expr("try_cast(article_id as bigint)"))


def refused_news_files(news_files: DataFrame) -> DataFrame:
    """Files that lack a required column, with the names of those missing."""

    def check(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            headers = [_records(text or "")[0] for text in batch["file_text"]]
            missing = [[c for c in RAW_NEWS_REQUIRED if c not in header] for header in headers]
            yield pd.DataFrame({"source_file": batch["source_file"], "missing": missing})

    return (news_files.select("source_file", "file_text")
            .mapInPandas(check, "source_file string, missing array<string>").where(F.size("missing") > 0))


def read_raw_news(spark: SparkSession, path: str) -> DataFrame:
    """Landed news CSV files as ``raw_news`` rows; fails if any lacks a required column.

    Files in one folder may have different headers.  Many tasks share a large file.  A file without
    text has no rows.
    """
    records, headers = read_split_csv(spark, path)
    missing = F.array_except(F.array(*map(F.lit, RAW_NEWS_REQUIRED)), "header")
    refused = headers.select("source_file", missing.alias("missing")).where(F.size("missing") > 0).first()
    if refused is not None:
        raise ValueError(f"{refused.source_file} lacks required columns: {', '.join(refused.missing)}")

    def field(name: str) -> Column:
        return F.nullif(F.get("fields", (F.array_position("header", name) - 1).cast("int")), F.lit(""))

    # One header per file.
    return records.join(F.broadcast(headers), "source_file").select(
        "source_file", "row_no", field("article_id").try_cast("bigint").alias("article_id"),
        *(field(name).alias(own) for own, name in NEWS_FIELDS.items()))


def land_news_files(news_files: DataFrame, out_path: str) -> DataFrame:
    """Append the rows of files that the ``raw_news`` table at ``out_path`` does not hold yet.

    Returns the refused files with their missing columns.  All rows land in one write, so
    a rerun lands no file twice.
    """
    spark = news_files.sparkSession
    new = news_files
    try:
        landed = spark.read.parquet(out_path).select("source_file").distinct()
        new = news_files.join(landed, "source_file", "left_anti")
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    append_rows(parse_news_files(new), out_path)
    return refused_news_files(news_files)


def land_raw_news(spark: SparkSession, csv_path: str, out_path: str) -> str:
    """Convert landed CSV files to a Parquet ``raw_news`` table once."""
    append_rows(read_raw_news(spark, csv_path), out_path)
    return out_path


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """A score cache CSV, with ``Date`` parsed."""
    df = _csv(spark).schema(SCORE_CACHE_SCHEMA).load(path)
    date = F.coalesce(F.try_to_date("Date", "yyyy-MM-dd"), parse_day_first("Date"))
    return df.withColumn("Date", date)


def read_checkpoints(spark: SparkSession, folder: str, pattern: str = "batch_*.csv") -> DataFrame:
    """Every checkpoint CSV under ``folder``; fails when there is none."""
    try:
        df = _csv(spark).schema(SCORE_CACHE_SCHEMA).option("pathGlobFilter", pattern).load(folder)
        if not df.inputFiles():
            raise FileNotFoundError
    except Exception as err:
        raise FileNotFoundError(f"no checkpoint files matching {pattern} in {folder}") from err
    return df.withColumn("Date", F.coalesce(F.try_to_date("Date", "yyyy-MM-dd"),
                                            parse_day_first("Date")))


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV part files with a header row; fails if ``path`` exists."""
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as CSV with a header row to a new folder, and read the files back.

    Every value survives: quotes, line breaks, spaces, and the difference between an empty
    text and a null.
    """
    export_csv(df, path)
    return df.sparkSession.read.format("csv").options(**EXACT_OPTIONS).schema(df.schema).load(path)


def replace_table(df: DataFrame, folder: str, table: str) -> DataFrame:
    """Write ``df`` as a new CSV version under ``folder`` and point the catalog's ``table`` to it.

    The table moves in one step after all files are written.  Who reads it sees the
    old export or the new one, never both, and a failed export changes nothing.  Old versions stay on disk.
    """
    spark = df.sparkSession
    path = next_version(spark, folder)
    rows = csv_round_trip(df, path)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        spark.catalog.createTable(table, path, "csv", rows.schema, **EXACT_OPTIONS)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def next_version(spark: SparkSession, folder: str) -> str:
    """Path of the next export under ``folder``: ``version=1``, ``version=2`` and so on.

    Nothing is deleted; ``replace_table`` shows readers the newest version alone.
    """
    try:
        files = spark.read.format("binaryFile").load(folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return f"{folder}/version=1"
    last = files.agg(F.max("version")).first()[0] if "version" in files.columns else None
    return f"{folder}/version={int(last or 0) + 1}"


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Parquet rows under ``path``; a folder that was never written has none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table folder in one write job."""
    df.write.mode("append").parquet(path)
