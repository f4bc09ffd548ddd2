"""Quality reports and idempotent loads."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from sentimacro.operators import ingest as ing
from sentimacro.operators import quality as q
from sentimacro.plans import ingest, quality
from sentimacro.sources.tables import table_path


def test_quality_reports_match_sql(spark, root, same_as_sql):
    same_as_sql(quality.domain_violation_report(spark, root), quality.DOMAIN_VIOLATION_REPORT_SQL)
    same_as_sql(quality.asset_insert_if_absent(spark, root), quality.ASSET_INSERT_IF_ABSENT_SQL)
    assert same_as_sql(quality.orphan_report(spark, root), quality.ORPHAN_REPORT_SQL) > 0


def test_duplicate_grants_with_null_scopes(spark):
    grants = spark.createDataFrame([(1, 5, 2, None, None), (2, 5, 2, None, None), (3, 5, 1, None, 4)],
                                   "access_id long, user_id long, role_id long, company_id long, "
                                   "region_id long")
    got = q.duplicate_keys(grants, "user_access", ["user_id", "role_id", "company_id", "region_id"]
                           ).collect()
    assert [(r.key_text, r.row_count) for r in got] == [("5|2|NULL|NULL", 2)]


def test_usernames_duplicate_ignoring_case_and_trailing_spaces(spark):
    users = spark.createDataFrame([(1, "Ann "), (2, "ann"), (3, "bob")], "user_id long, username string")
    got = q.duplicate_keys(users, "users", ["username"], ignore_case=True).collect()
    assert [(r.key_text, r.row_count) for r in got] == [("ann", 2)]


def test_column_violations(spark):
    rows = spark.createDataFrame([(1, "x" * 11, None), (2, "US", "United States")],
                                 "region_id long, region_code string, region_name string")
    got = q.column_violations(rows, "source_regions", "region_id",
                              not_null=["region_name"], max_lengths={"region_code": 10}).collect()
    assert sorted((r.row_id, r.column_name, r.problem) for r in got) == [
        (1, "region_code", "too_long"), (1, "region_name", "null")]


def test_column_violation_report_runs(spark, root):
    rows = quality.column_violation_report(spark, root)
    assert set(rows.columns) == {"table_name", "column_name", "row_id", "problem"}
    rows.count()


def _store_copy(spark, root, names):
    store = tempfile.mkdtemp(prefix="store-")
    for n in names:
        spark.read.parquet(table_path(root, n)).write.parquet(table_path(store, n))
    return store


def test_macro_load_is_idempotent(spark, root):
    store = _store_copy(spark, root, ["monthly_macro_indicators", "source_agencies", "indicators"])
    report = ingest.macro_load_report(spark, root).first()
    new = ingest.load_macro_series(spark, root)
    assert new.count() == report.new_rows
    ids = new.agg(F.min("record_id"), F.countDistinct("record_id"), F.count("*")).first()
    top = spark.read.parquet(table_path(root, "monthly_macro_indicators")).agg(F.max("record_id")).first()[0]
    assert ids[0] > top and ids[1] == ids[2]
    first = ingest.run_macro_load(spark, root, store)
    assert first["stored_after"] == first["stored_before"] + report.new_rows
    second = ingest.run_macro_load(spark, root, store)
    assert second["new_rows"] == 0


def test_macro_load_rejects_unknown_codes(spark, root):
    with pytest.raises(ing.LoadError, match="CPIAUCSL_OLD, unrate"):
        ingest.load_macro_series(spark, root, codes=["CPIAUCSL", "unrate", "CPIAUCSL_OLD"])


def test_insert_only_keeps_stored_value(spark):
    d = dt.date
    stored = spark.createDataFrame([(1, d(2020, 1, 1), 1, 1, 100.0)],
                                   "record_id long, month_date date, agency_id long, indicator_id long, "
                                   "indicator_value double")
    cand = spark.createDataFrame([(d(2020, 1, 1), 1, 1, 101.0), (d(2020, 2, 1), 1, 1, 102.0)],
                                 "month_date date, agency_id long, indicator_id long, indicator_value double")
    got = ing.new_observations(cand, stored).collect()
    assert [(r.month_date, r.indicator_value) for r in got] == [(d(2020, 2, 1), 102.0)]


def test_title_dedup_looks_only_at_stored_rows(spark):
    stored = spark.createDataFrame([(1, "Rates Rise")], "article_id long, title string")
    conformed = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), " rates  RISE", 0.1, "positive", "f"),
         (2, dt.date(2020, 1, 2), "New", 0.1, "positive", "f"),
         (3, dt.date(2020, 1, 3), "New", 0.1, "positive", "f")],
        "article_id long, Date date, Title string, Sentiment_Score double, Label string, "
        "source_file string")
    new = ing.new_articles(ing.conform_news(conformed), stored).collect()
    assert sorted(r.Title for r in new) == ["New", "New"]


def test_news_load_is_idempotent(spark, root):
    store = _store_copy(spark, root, ["daily_news", "source_regions"])
    report = ingest.news_load_report(spark, root).first()
    new = ingest.load_news(spark, root)
    assert new.count() == report.new_rows
    first = ingest.run_news_load(spark, root, store)
    assert first["new_rows"] == report.new_rows
    assert ingest.run_news_load(spark, root, store)["new_rows"] == 0


def test_score_cache_one_row_per_article(spark, root):
    cache = ingest.assemble_score_cache(spark, root)
    n = cache.count()
    assert n == cache.select("article_id").distinct().count() and n > 0


def test_load_reports_match_the_write(spark, root):
    store = _store_copy(spark, root, ["monthly_macro_indicators", "source_agencies", "indicators"])
    want = ingest.macro_load_report(spark, root).first().asDict()
    assert ingest.run_macro_load(spark, root, store) == want
    news_store = _store_copy(spark, root, ["daily_news", "source_regions"])
    want = ingest.news_load_report(spark, root).first().asDict()
    assert ingest.run_news_load(spark, root, news_store) == want


def test_report_counts_candidates_of_unknown_agencies(spark, small_root):
    """An agency code made up for this test has candidates, but nothing of it is stored."""
    changed = tempfile.mkdtemp(prefix="agency-")
    for name in ("indicators", "source_agencies", "monthly_macro_indicators"):
        spark.read.parquet(table_path(small_root, name)).write.parquet(table_path(changed, name))
    obs = spark.read.parquet(table_path(small_root, "series_observations"))
    extra = obs.withColumn("agency_code", F.lit("NOBODY"))
    obs.unionByName(extra).write.parquet(table_path(changed, "series_observations"))
    before, after = (ingest.macro_load_report(spark, r).first() for r in (small_root, changed))
    assert after.input_rows > before.input_rows and after.skipped_rows == before.skipped_rows
    with pytest.raises(ing.LoadError, match="NOBODY"):
        ingest.load_macro_series(spark, changed)
