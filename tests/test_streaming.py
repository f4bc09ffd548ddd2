"""Streaming results equal batch results, also after a stop and resume."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from sentimacro.operators import news as nw
from sentimacro.operators import timeseries as ts
from sentimacro.plans import catalog, ingest, streams
from sentimacro.sources.tables import table_path
from sentimacro.streaming import jobs

from conftest import spark_rows


def _split_table(root, name, parts, folder, write=None):
    """Write a table as several files (only those in ``write``); returns a writer for the rest."""
    table = pq.read_table(table_path(root, name))
    os.makedirs(table_path(folder, name), exist_ok=True)
    step = -(-table.num_rows // parts)

    def write_part(i):
        pq.write_table(table.slice(i * step, step),
                       os.path.join(table_path(folder, name), f"part-{i:03d}.parquet"))

    for i in (range(parts) if write is None else write):
        write_part(i)
    return write_part


def test_stream_monthly_sentiment_equals_batch(spark, root):
    got = streams.stream_monthly_sentiment(spark, root)
    news = spark.read.parquet(table_path(root, "daily_news"))
    want = nw.monthly_sentiment(news, extra_counts=True)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_stream_resumes_without_double_counting(spark, root):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    write_part = _split_table(root, "daily_news", 3, folder, write=[0, 1])
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.maintain_monthly_sentiment(spark, folder, f"{work}/results", f"{work}/progress",
                                    max_files=1)
    write_part(2)
    got = jobs.maintain_monthly_sentiment(spark, folder, f"{work}/results", f"{work}/progress",
                                          max_files=1)
    again = jobs.maintain_monthly_sentiment(spark, folder, f"{work}/results", f"{work}/progress")
    want = nw.monthly_sentiment(spark.read.parquet(table_path(root, "daily_news")), extra_counts=True)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)
    assert spark_rows(again.select(*want.columns)) == spark_rows(want)


def test_stream_month_last_equals_batch(spark, root):
    folder = tempfile.mkdtemp(prefix="stream-obs-")
    _split_table(root, "series_observations", 4, folder)
    work = tempfile.mkdtemp(prefix="stream-work-")
    got = jobs.maintain_month_last(spark, folder, f"{work}/results", f"{work}/progress",
                                   max_files=1)
    obs = spark.read.parquet(table_path(root, "series_observations"))
    want = ts.month_last_values(obs, ["agency_code", "series_code"])
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_stream_news_load_matches_batch_load(spark, root):
    got = streams.stream_news_load(spark, root)
    want = ingest.load_news(spark, root)
    assert got.count() == want.count()
    assert sorted(r.title for r in got.collect()) == sorted(r.title for r in want.collect())


def test_publish_catalog(spark, root, small_root):
    listed = catalog.publish_catalog(spark, root).collect()
    assert {r.namespace for r in listed} == {"core", "auth", "analytics"}
    assert spark.table("core.daily_news").count() == spark.read.parquet(
        table_path(root, "daily_news")).count()
    assert spark.table("analytics_monthly_region_wide").count() > 0
    # An existing table keeps its location, whatever root a later call names.
    again = {r.name: r for r in catalog.publish_catalog(spark, small_root).collect()}
    assert again["daily_news"].location.endswith(table_path(root, "daily_news"))
    assert again["daily_news"].row_count == spark.table("core.daily_news").count()


def test_month_last_stream_resumes_with_late_files(spark, root):
    folder = tempfile.mkdtemp(prefix="stream-obs-")
    write_part = _split_table(root, "series_observations", 4, folder, write=[0, 2])
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.maintain_month_last(spark, folder, f"{work}/results", f"{work}/progress")
    write_part(1)
    write_part(3)
    got = jobs.maintain_month_last(spark, folder, f"{work}/results", f"{work}/progress")
    obs = spark.read.parquet(table_path(root, "series_observations"))
    want = ts.month_last_values(obs, ["agency_code", "series_code"])
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


def test_news_stream_rerun_appends_nothing(spark, root):
    from pyspark.sql import functions as F
    store = tempfile.mkdtemp(prefix="stream-store-")
    spark.read.parquet(table_path(root, "daily_news")).write.parquet(table_path(store, "daily_news"))
    before = spark.read.parquet(table_path(store, "daily_news")).count()
    src = tempfile.mkdtemp(prefix="stream-src-")
    write_part = _split_table(root, "model_outputs", 3, src, write=[0])
    spark.read.parquet(table_path(root, "raw_news")).write.parquet(table_path(src, "raw_news"))
    work = tempfile.mkdtemp(prefix="stream-work-")
    jobs.maintain_news_load(spark, src, store, f"{work}/progress")
    write_part(1)
    write_part(2)
    jobs.maintain_news_load(spark, src, store, f"{work}/progress")
    after = spark.read.parquet(table_path(store, "daily_news"))
    added = after.count() - before
    jobs.maintain_news_load(spark, src, store, f"{work}/progress")
    assert spark.read.parquet(table_path(store, "daily_news")).count() - before == added
    assert added > 0
    assert after.agg(F.countDistinct("article_id")).first()[0] == after.count()
