"""CSV sources and sinks: landed news files, score caches and checkpoints."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sentimacro.plans import ingest, macro
from sentimacro.sources import files

from conftest import spark_rows


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_raw_news_csv_with_quoted_line_breaks(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    # Made-up headlines and bodies for the test.
    _write(folder, "a.csv",
           'article_id,Title,Tag,Time,Content\n'
           '1,"Rates, again",Markets,03/02/2020,"line one\nline two"\n'
           '2,"He said ""no""",NA,3/2/2020 9:05,plain\n'
           '3,NA,Markets,2020-02-03,"body"\n')
    _write(folder, "b.csv", 'Title,Time,Content\nOnly title,31/02/2020,x\n')
    rows = files.read_raw_news(spark, os.path.join(folder, "a.csv"))
    got = sorted((r.row_no, r.article_id, r.title, r.tag, r.content) for r in rows.collect())
    assert got == [(1, 1, "Rates, again", "Markets", "line one\nline two"),
                   (2, 2, 'He said "no"', "NA", "plain"),
                   (3, 3, "NA", "Markets", "body")]
    other = files.read_raw_news(spark, os.path.join(folder, "b.csv")).collect()
    assert [(r.article_id, r.tag, r.time_text) for r in other] == [(None, None, "31/02/2020")]


def test_raw_news_requires_columns(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    _write(folder, "c.csv", "Title,Content\nx,y\n")
    with pytest.raises(ValueError, match="Time"):
        files.read_raw_news(spark, os.path.join(folder, "c.csv"))


def test_one_folder_holds_files_with_different_headers(spark):
    folder = tempfile.mkdtemp(prefix="landed-")
    # Made-up headlines and bodies for the test.
    _write(folder, "a.csv", 'article_id,Title,Tag,Time,Content\n7,A,t,01/02/2020," x\r\ny"\n')
    _write(folder, "b.csv", 'Time,Other,Content,Title\r\n02/02/2020,o,"say ""hi""",B\r\n,,"",NA\r\n')
    got = {(r.title, r.row_no): (r.article_id, r.tag, r.time_text, r.content)
           for r in files.read_raw_news(spark, folder).collect()}
    assert got == {("A", 1): (7, "t", "01/02/2020", " x\r\ny"),
                   ("B", 1): (None, None, "02/02/2020", 'say "hi"'), ("NA", 2): (None, None, None, None)}


def test_files_land_once(spark, root):
    out = tempfile.mkdtemp(prefix="raw-") + "/raw_news"
    news_files = spark.read.parquet(os.path.join(root, "news_files.parquet"))
    refused = files.land_news_files(news_files, out).collect()
    rows = spark.read.parquet(out).count()
    assert rows and all(r.missing for r in refused)
    files.land_news_files(news_files, out)
    assert spark.read.parquet(out).count() == rows
    assert spark.read.parquet(out).groupBy("source_file", "row_no").count().where("count > 1").count() == 0


def test_a_news_load_needs_checkpoints(spark, root):
    from sentimacro.operators.ingest import LoadError
    from sentimacro.sources.tables import table_path

    bare = tempfile.mkdtemp(prefix="bare-")
    for name in ("raw_news", "model_outputs", "daily_news", "source_regions"):
        rows = spark.read.parquet(table_path(root, name))
        (rows.limit(0) if name == "model_outputs" else rows).write.parquet(table_path(bare, name))
    for query in (ingest.assemble_score_cache, ingest.load_news, ingest.news_load_report):
        with pytest.raises(LoadError):
            query(spark, bare)


def test_score_cache_round_trip(spark, root):
    out = os.path.join(tempfile.mkdtemp(prefix="cache-"), "score_cache")
    ingest.write_score_cache(spark, root, out)
    back = files.read_scores(spark, out)
    want = ingest.assemble_score_cache(spark, root)
    assert spark_rows(back.select(*want.columns)) == spark_rows(want)


def test_research_dataset_export(spark, root):
    out = os.path.join(tempfile.mkdtemp(prefix="research-"), "research")
    macro.write_research_dataset(spark, root, out)
    back = spark.read.option("header", True).csv(out)
    assert back.columns == macro.research_dataset(spark, root).columns
    assert back.count() == macro.research_dataset(spark, root).count()


def test_checkpoints_need_files(spark):
    empty = tempfile.mkdtemp(prefix="ckpts-")
    with pytest.raises(FileNotFoundError):
        files.read_checkpoints(spark, empty)
    _write(empty, "batch_00001.csv",
           "article_id,Date,Title,Sentiment_Score,Label\n7,2020-02-03,T,0.125,neutral\n")
    _write(empty, "notes.csv", "article_id,Date,Title,Sentiment_Score,Label\n8,2020-02-03,T,0,x\n")
    rows = files.read_checkpoints(spark, empty).collect()
    assert [(r.article_id, r.Date) for r in rows] == [(7, dt.date(2020, 2, 3))]


def test_records_end_at_line_feeds_only(spark):
    text = 'Title,Time,Content\r\na\rb,1/2/2020,"x\ry\r\nz"\r\nc,2/2/2020,d\n'
    rows = files.parse_news_files(spark.createDataFrame([("f", text)], "source_file string, file_text string")).collect()
    assert [(r.row_no, r.title, r.content) for r in rows] == [(1, "a\rb", "x\ry\r\nz"), (2, "c", "d")]


@pytest.mark.parametrize("size", [40, 300, 100_000_000])
def test_split_files_give_the_same_rows(spark, root, size):
    """However small the splits, rows are those of parsing each file whole."""
    folder = tempfile.mkdtemp(prefix="split-")
    # Made-up headlines and bodies for the test.
    odd = ['Title,Time,Content\n', 'a "b,1/2/2020,"x\n,""y"",\n\n\nz"\r\n', '\r\n', 'c,"",q"q"\n', '"d"e"f,2,"\n"\n', '"g,\n'] * 9
    texts = {"odd.csv": "".join(odd) + "end", "open.csv": 'Content,Time,Title\r\n"never\nclosed, ""at\nall'}
    for row in spark.read.parquet(os.path.join(root, "news_files.parquet")).limit(3).collect():
        if "Title" in row.file_text and "Time" in row.file_text and "Content" in row.file_text.split("\n")[0]:
            texts[f"{len(texts)}.csv"] = row.file_text[:6000]
    assert len(texts) > 2
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    try:
        got = files.read_raw_news(spark, folder).withColumn("source_file", F.element_at(F.split("source_file", "/"), -1))
        rows = spark_rows(got)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    whole = spark.createDataFrame(list(texts.items()), "source_file string, file_text string")
    assert rows == spark_rows(files.parse_news_files(whole))
