"""Dashboard slices, paging and article lookup."""

from __future__ import annotations

import datetime as dt
import os
import posixpath

import pandas as pd
from pyspark.sql import functions as F

from sentimacro.operators import retrieval as rt
from sentimacro.plans import macro, retrieval
from sentimacro.sources.tables import table_path

from conftest import spark_rows

D = dt.date
NEWS = ("article_id long, news_date date, title string, source_name string, region_id long, "
        "sentiment_score double, sentiment_label string, lake_pointer_url string")
RAW = ("source_file string, row_no long, article_id long, title string, tag string, "
       "time_text string, content string")


def test_sentiment_trend_matches_sql(spark, root, same_as_sql):
    same_as_sql(retrieval.sentiment_trend(spark, root), retrieval.SENTIMENT_TREND_SQL)


def test_mid_month_trend(spark):
    news = spark.createDataFrame([(1, D(2020, 1, 5), "a", None, 1, 1.0, None, None),
                                  (2, D(2020, 1, 20), "b", None, 1, 0.0, None, None)], NEWS)
    chosen = spark.createDataFrame([(1, "United States")], "region_id long, region_name string")
    rows = rt.news_slice(news, chosen, D(2020, 1, 15), D(2020, 1, 31)).collect()
    assert [r.article_id for r in rows] == [2]


def test_global_choice_hides_null_region_news(spark):
    news = spark.createDataFrame([(1, D(2020, 1, 5), "a", None, 1, 1.0, None, None),
                                  (2, D(2020, 1, 6), "b", None, None, 0.0, None, None)], NEWS)
    visible = spark.createDataFrame([(7, 1, "United States")],
                                    "user_id long, region_id long, region_name string")
    chosen = rt.choose_regions(visible, "Global")
    assert [r.article_id for r in rt.news_slice(news, chosen, D(2020, 1, 1), D(2020, 12, 31)).collect()] == [1]
    assert rt.news_slice(news, rt.choose_regions(visible, "Europe"), D(2020, 1, 1),
                         D(2020, 12, 31)).count() == 0


def test_pages_partition_the_slice(spark):
    news = spark.createDataFrame([(i, D(2020, 1, 1), f"t{i}", None, 1, 0.0, None, None)
                                  for i in range(1, 42)], NEWS)
    pages = [rt.page_of(news, rt.news_order(), p).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [20, 20, 1, 0]
    ids = [r.article_id for p in pages for r in p]
    assert ids == list(range(41, 0, -1))
    assert pages[0][0].total_pages == 3 and pages[2][0].position == 41


def test_pointer_resolution(spark):
    news = spark.createDataFrame(
        [(1, D(2020, 1, 1), "t", None, 1, 0.0, None, "lake/raw/news/./a.csv"),
         (2, D(2020, 1, 1), "t", None, 1, 0.0, None, "lake/raw/news/../../x.csv"),
         (3, D(2020, 1, 1), "t", None, 1, 0.0, None, "data/../outside.csv"),
         (4, D(2020, 1, 1), "t", None, 1, 0.0, None, "/etc/passwd"),
         (5, D(2020, 1, 1), "t", None, 1, 0.0, None, "../lake/raw/news/a.csv")], NEWS)
    raw = spark.createDataFrame([("lake/raw/news/a.csv", 1, None, "t", None, "1/1/2020", "x")], RAW)
    got = {r.article_id: (r.resolved_path, r.allowed) for r in rt.pointer_check(news, raw).collect()}
    assert got == {1: ("lake/raw/news/a.csv", True), 2: ("lake/x.csv", False),
                   3: ("outside.csv", False), 4: ("/etc/passwd", False),
                   5: ("../lake/raw/news/a.csv", False)}


def test_pointed_file_beats_dated_default(spark):
    news = spark.createDataFrame(
        [(1, D(2020, 1, 2), " Rates Rise ", None, 1, 0.0, None, "lake/b.csv"),
         (2, D(2020, 1, 2), "Rates Rise", None, 1, 0.0, None, "data/../outside.csv")], NEWS)
    raw = spark.createDataFrame(
        [("lake/b.csv", 4, None, "Rates Rise", "x", "5/1/2020", "in pointed file"),
         ("lake/d.csv", 9, None, "Rates Rise", "x", "2/1/2020", "default, same date"),
         ("lake/d.csv", 3, None, "Rates Rise", "x", "7/1/2020", "default, other date")], RAW)
    got = {r.article_id: r.content for r in rt.article_content(news, raw, "lake/d.csv").collect()}
    assert got == {1: "in pointed file", 2: "default, same date"}


def _brute_force_content(news: pd.DataFrame, raw: pd.DataFrame, default_file: str):
    files = set(raw.source_file)
    out = {}

    def key(s):
        return (s if isinstance(s, str) else "").strip()

    for a in news.itertuples():
        if not isinstance(a.title, str):
            continue
        cands = []
        p = a.lake_pointer_url
        if isinstance(p, str):
            resolved = []
            for seg in p.split("/"):
                if seg == ".":
                    continue
                if seg == ".." and resolved and resolved[-1] != "..":
                    resolved.pop()
                else:
                    resolved.append(seg)
            r = "/".join(resolved)
            if r.startswith("lake/") and r in files:
                cands.append(r)
        cands.append(default_file)
        for f in cands:
            rows = raw[(raw.source_file == f) & (raw.title.map(key) == key(a.title))]
            if len(rows):
                dated = rows[rows.parsed == a.news_date]
                pick = (dated if len(dated) else rows).sort_values("row_no").iloc[0]
                out[a.article_id] = (pick.source_file, int(pick.row_no))
                break
    return out


def test_article_content_against_brute_force(spark, root):
    got = {r.article_id: (r.source_file, r.row_no)
           for r in retrieval.article_content(spark, root).collect()}
    news = spark.read.parquet(table_path(root, "daily_news")).toPandas()
    from sentimacro.functions.dates import parse_day_first
    raw = (spark.read.parquet(table_path(root, "raw_news"))
           .withColumn("parsed", parse_day_first("time_text")).toPandas())
    want = _brute_force_content(news, raw, retrieval.DEFAULT_FILE)
    assert got == want and len(got) > 0


def test_dashboard_rows_for_one_user(spark, root):
    users = spark.read.parquet(table_path(root, "users")).where("is_active").orderBy("user_id")
    uid = users.first().user_id
    monthly = retrieval.dashboard_monthly_rows(spark, root, user_id=uid)
    visible = {r.region_id for r in retrieval.user_visible_regions(spark, root, uid).collect()}
    assert {r.region_id for r in monthly.select("region_id").distinct().collect()} <= visible
    news = retrieval.dashboard_news_rows(spark, root, user_id=uid).collect()
    assert all(r.region_id in visible for r in news)
    page = retrieval.news_page(spark, root, user_id=uid).collect()
    assert [r.article_id for r in page] == [r.article_id for r in news[:20]]
    inactive = spark.read.parquet(table_path(root, "users")).where("not is_active").first().user_id
    assert retrieval.dashboard_news_rows(spark, root, user_id=inactive).count() == 0


def test_region_choice_stands_below_the_change_window(spark, root):
    """Only the chosen region's series enter the window, and a mid-range start keeps its first change."""
    rows = retrieval.dashboard_monthly_rows(spark, root, 1, dt.date(2015, 3, 1), dt.date(2016, 2, 15))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    windows = [i for i, line in enumerate(lines) if "Window" in line]
    assert windows and any("LeftSemi" in line for line in lines[windows[-1]:])
    wide = macro.monthly_region_wide(spark, root).where("month_date between '2015-03-01' and '2016-02-15'")
    seen = retrieval.user_visible_regions(spark, root, 1).select("region_id")
    assert spark_rows(rows) == spark_rows(wide.join(seen, "region_id", "left_semi").select(*rows.columns))
    ordered = [(r.month_date, r.region_name) for r in rows.collect()]
    assert ordered == sorted(ordered)


def test_late_pages(spark):
    news = spark.range(95).selectExpr("date_add(date'2020-01-01', cast(id div 30 as int)) news_date", "id article_id")
    found = [rt.page_of(news, rt.news_order(), page, 10).collect() for page in range(1, 12)]
    assert [r.article_id for rows in found for r in rows] == list(range(94, -1, -1))
    assert [r.position for rows in found for r in rows] == list(range(1, 96))
    assert found[4][0].total_rows == 95 and found[4][0].total_pages == 10
