"""News preparation, scoring, statistics and display."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sentimacro.functions import dates, sentiment, text
from sentimacro.operators import scoring as sc
from sentimacro.plans import news
from sentimacro.sources.tables import table_path


def test_news_statistics_match_sql(spark, root, same_as_sql):
    same_as_sql(news.monthly_sentiment_volume(spark, root), news.MONTHLY_SENTIMENT_VOLUME_SQL)
    same_as_sql(news.sentiment_sign_split(spark, root), news.SENTIMENT_SIGN_SPLIT_SQL)
    same_as_sql(news.news_coverage(spark, root), news.NEWS_COVERAGE_SQL)
    same_as_sql(news.first_news_top_n(spark, root), news.FIRST_NEWS_TOP_N_SQL)
    same_as_sql(news.checkpoint_sentiment(spark, root), news.CHECKPOINT_SENTIMENT_SQL)
    same_as_sql(news.news_display_rows(spark, root), news.NEWS_DISPLAY_ROWS_SQL)
    assert same_as_sql(news.title_duplicate_groups(spark, root),
                       news.TITLE_DUPLICATE_GROUPS_SQL) > 0


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("o")).first().o


def test_text_cleaning(spark):
    assert _one(spark, text.clean_text, "Café\t up ") == "Caf up"
    assert _one(spark, text.title_key, "Café\t up ") == "café up"
    assert _one(spark, text.title_key, None) == ""
    assert _one(spark, text.title_key, "a  b\x1fc") == "a b c"
    assert _one(spark, text.match_title, "  Rates  Rise ") == "Rates  Rise"


def test_day_first_dates(spark):
    d = dt.date
    assert _one(spark, dates.parse_day_first, "03/02/2020") == d(2020, 2, 3)
    assert _one(spark, dates.parse_day_first, " 3/2/2020 ") == d(2020, 2, 3)
    assert _one(spark, dates.parse_day_first, "3/2/2020 9:05") == d(2020, 2, 3)
    assert _one(spark, dates.parse_day_first, "3/2/2020 19:05:59") == d(2020, 2, 3)
    assert _one(spark, dates.parse_day_first, "2020-02-03") == d(2020, 2, 3)
    for bad in ["31/02/2020", "yesterday", "12.05.2014", "NA", "3/2/2020 25:00"]:
        assert _one(spark, dates.parse_day_first, bad) is None


def test_net_score_and_label(spark):
    probs = spark.createDataFrame(
        [([("positive", 0.25), ("negative", 0.125), ("neutral", 0.625)],),
         ([("negative", 0.5), ("positive", 0.5)],),
         ([("positive", 0.75), ("negative", 0.25)],)],
        "p array<struct<label:string,score:double>>")
    got = probs.select(sentiment.net_sentiment("p").alias("s"),
                       sentiment.top_label("p").alias("l")).collect()
    assert [(r.s, r.l) for r in got] == [(0.125, "neutral"), (0.0, "negative"), (0.5, "positive")]


def test_prepare_numbers_rows_without_ids(spark):
    raw = spark.createDataFrame(
        [("f", 1, 5, "T1", None, "01/01/2020", "body"),
         ("f", 2, None, "T2", None, "2/1/2020", "body"),
         ("g", 1, None, "T3", None, "1/1/2020", "body"),
         ("g", 2, None, "NA", None, "1/1/2020", "body"),
         ("g", 3, None, "T4", None, "31/02/2020", "body")],
        "source_file string, row_no long, article_id long, title string, tag string, "
        "time_text string, content string")
    got = {r.title: r.article_id for r in sc.prepare_articles(raw).collect()}
    assert got == {"T1": 5, "T3": 6, "T2": 7}
    reasons = {(r.source_file, r.row_no): r.reason for r in sc.rejected_rows(raw).collect()}
    assert reasons == {("g", 2): "missing_title", ("g", 3): "bad_date"}


def test_prepare_matches_row_counts(spark, root):
    raw = spark.read.parquet(table_path(root, "raw_news"))
    prepared = news.prepare_news_for_scoring(spark, root)
    rejects = news.raw_news_rejects(spark, root)
    assert prepared.count() + rejects.count() == raw.count()
    assert prepared.where(F.length("text") > 512).count() == 0


def test_pending_and_resume(spark, root):
    store = tempfile.mkdtemp(prefix="scores-")
    spark.read.parquet(table_path(root, "model_outputs")).write.parquet(
        table_path(store, "model_outputs"))
    pending = news.pending_scoring_work(spark, root).count()
    would = news.resume_news_scoring(spark, root)
    assert would.select("article_id").distinct().count() == pending
    report = news.run_resumable_scoring(spark, root, store)
    assert report["articles"] == pending
    again = news.run_resumable_scoring(spark, root, store)
    assert again["articles"] == 0


def test_approximate_statistics(spark, root):
    rows = news.approx_distinct_titles_per_month(spark, root).collect()
    assert rows and all(r.approx_distinct_titles <= r.article_count + 2 for r in rows)
    top = news.approx_top_titles(spark, root).collect()
    assert len(top) == 10 and top[0].est_count >= top[-1].est_count
    q = news.approx_sentiment_quantiles(spark, root).collect()
    assert all(r.q25 <= r.q50 <= r.q75 for r in q)


def test_strict_mode_fails_on_unreadable_dates(spark):
    import pytest
    raw = spark.createDataFrame(
        [("g", 3, None, "T4", None, "31/02/2020", "body")],
        "source_file string, row_no long, article_id long, title string, tag string, "
        "time_text string, content string")
    with pytest.raises(Exception, match="unreadable date"):
        sc.prepare_articles(raw, strict=True).collect()


def test_quarantine_keeps_whole_rows(spark, root):
    out = tempfile.mkdtemp(prefix="quarantine-") + "/rows"
    news.write_quarantine(spark, root, out)
    rows = spark.read.parquet(out)
    assert "content" in rows.columns and "reason" in rows.columns
    assert rows.count() == news.raw_news_rejects(spark, root).count()


def test_a_failed_model_call_marks_exactly_its_batch(spark):
    def failing_scorer():
        def score(texts):
            if "boom" in texts:
                raise RuntimeError("model failed")
            return [[("neutral", 1.0)] for _ in texts]
        return score

    # Batches start 50 ids off the 128-row grid, so plain 128-row chunks would mix two batches.
    rows = [(i, (i + 50) // 128, "boom" if i == 130 else f"text {i}") for i in range(400)]
    work = spark.createDataFrame(rows, "article_id long, batch_no long, text string") \
        .repartition(1).sortWithinPartitions("article_id")
    got = sc.score_articles(work, failing_scorer, keep=("batch_no",)).collect()
    failed = sorted(r.article_id for r in got if r.probs is None)
    assert failed == [i for i in range(400) if (i + 50) // 128 == 1]
    assert len(got) == 400
    assert all(r.error.startswith("RuntimeError") for r in got if r.probs is None)


def test_each_batch_is_one_model_call_and_each_article_is_sent_once(spark):
    def recording_scorer():
        def score(texts):
            return [[(f"{len(texts)}:{min(texts)}", 1.0)] for _ in texts]
        return score

    # Batches cross both the partitions and the Arrow batches of the input.
    work = spark.range(0, 25_600, numPartitions=7).selectExpr(
        "id as article_id", "id div 128 as batch_no", "lpad(string(id), 6, '0') as text")
    got = sc.score_articles(work, recording_scorer, keep=("batch_no",))
    calls = {r.probs[0].label for r in got.select("probs").collect()}
    assert calls == {f"128:{first:06d}" for first in range(0, 25_600, 128)}
    assert got.count() == 25_600


def test_numbers_equal_those_of_prepared_articles(spark, root):
    raw = spark.read.parquet(table_path(root, "raw_news"))
    numbers, prepared = sc.article_numbers(raw), sc.prepare_articles(raw).select("article_id")
    assert numbers.exceptAll(prepared).count() == 0 == prepared.exceptAll(numbers).count()


def test_classifier_learns_from_other_folds(spark, root):
    rows = news.train_sentiment_classifier(spark, root).collect()
    right = [r.label == r.predicted_label for r in rows]
    assert sum(right) / len(right) >= 0.8
    assert all(-1 <= r.sentiment_score <= 1 for r in rows)
    score = news.headline_scorer(spark, root)()
    headlines = [r.headline for r in spark.read.parquet(table_path(root, "labelled_headlines"))
                 .where("headline is not null").limit(50).collect()]
    assert score(headlines) == score([h.upper() for h in headlines])


def test_scores_show_their_exact_binary_value(spark):
    from sentimacro.functions.values import score_text

    scores = [0.1235, 0.0005, 0.0625, 0.1875, -0.1235, -0.0625, 1.0, -1.0, 0.9995, 0.0, 0.12350000000000001]
    rows = spark.createDataFrame([(s,) for s in scores], "s double")
    shown = [r[0] for r in rows.select(score_text(F.lit("x"), "s")).collect()]
    assert shown == [f"x ({s:.3f})" for s in scores]


def test_news_queries_write_their_table_and_model(spark, root, tmp_path, monkeypatch):
    monkeypatch.setattr(news, "work_folder", lambda spark, purpose: str(tmp_path / purpose))
    rows = news.landed_news(spark, root)
    assert rows.count() == spark.read.parquet(str(tmp_path / "landed-news/raw_news")).count() > 0
    assert "source_file" in spark.read.parquet(str(tmp_path / "landed-news/refused_files")).columns
    news.train_sentiment_classifier(spark, root)
    assert PipelineModel.load(str(tmp_path / "sentiment-classifier")).stages
