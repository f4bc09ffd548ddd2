"""Load jobs, exports and research queries."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import spark_rows
from sentimacro.functions.text import title_key
from sentimacro.operators import access as acc
from sentimacro.operators import scoring as sc
from sentimacro.operators.ingest import LoadError, stored_title_keys
from sentimacro.plans import ingest, jobs, macro
from sentimacro.session import work_folder
from sentimacro.sources.files import csv_round_trip, next_version, replace_table
from sentimacro.sources.tables import SCHEMAS, Tables, table_path
from sentimacro.streaming import scoring


def total(df, *names):
    return df.agg(*[F.sum(n) for n in names]).first()


def test_series_load_reports_per_agency_and_runs_once(spark, root, same_as_sql):
    store = work_folder(spark, "test-store")
    same_as_sql(jobs.load_series(spark, root, store), jobs.LOAD_SERIES_SQL)
    again = jobs.load_series(spark, root, store)
    assert again.where("new_rows <> 0 or stored_before <> stored_after").isEmpty()


def test_news_load_reports_per_source_and_region(spark, root):
    store = work_folder(spark, "test-store")
    report = jobs.load_news(spark, root, store)
    want = ingest.news_load_report(spark, root).first()
    assert tuple(total(report, *want.asDict())) == tuple(want)
    stored = spark.read.parquet(table_path(store, "daily_news"))
    assert stored.count() == want.stored_after
    fresh = stored.join(spark.read.parquet(table_path(root, "daily_news")), "article_id", "left_anti")
    assert spark_rows(fresh) == spark_rows(ingest.load_news(spark, root))
    assert total(jobs.load_news(spark, root, store), "new_rows")[0] == 0


def test_load_into_a_store_without_the_table(spark, root):
    store = work_folder(spark, "test-store")
    for name in ("indicators", "source_agencies"):
        spark.read.parquet(table_path(root, name)).write.parquet(table_path(store, name))
    report = ingest.run_macro_load(spark, root, store)
    assert report["stored_before"] == 0 and report["stored_after"] == report["input_rows"] > 0


def test_refresh_builds_the_wide_table_from_loaded_rows(spark, root):
    store = work_folder(spark, "test-store")
    got = jobs.refresh_region_wide(spark, root, store)
    for name in ("source_regions", "source_agencies", "indicators"):
        spark.read.parquet(table_path(root, name)).write.parquet(table_path(store, name))
    assert spark_rows(got) == spark_rows(macro.monthly_region_wide(spark, store))
    assert got.count() > macro.monthly_region_wide(spark, root).count()
    assert spark_rows(jobs.refresh_region_wide(spark, root, store)) == spark_rows(got)


def test_assets_and_grants_load_once(spark, root, same_as_sql):
    for load, sql in ((jobs.load_assets, jobs.LOAD_ASSETS_SQL), (jobs.load_grants, jobs.LOAD_GRANTS_SQL)):
        store = work_folder(spark, "test-store")
        assert same_as_sql(load(spark, root, store), sql) > 0
        assert load(spark, root, store).isEmpty()


def test_csv_keeps_every_text(spark):
    # Awkward texts made up for this test.
    texts = ["a,b", 'say "x"', "back\\", '\\"', "tab\t", "l\nb", "c\r\nd", "\r", " lead", "trail ", "", None, "NA", "é"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    folder = work_folder(spark, "test-csv")
    for version in (1, 2):
        path = next_version(spark, folder)
        assert path.endswith(f"version={version}")
        assert {r.id: r.text for r in csv_round_trip(df, path).collect()} == dict(enumerate(texts))


def test_a_second_export_replaces_the_first(spark):
    folder, table = work_folder(spark, "test-export"), "test_export"
    for rows in ([(1, "old"), (2, "old")], [(3, "new")]):
        df = spark.createDataFrame(rows, "id long, text string")
        assert spark_rows(replace_table(df, folder, table))[1] == rows
    assert spark.table(table).collect() == [(3, "new")]


def test_stopped_scoring_goes_on_from_its_saved_batches(spark, monkeypatch):
    monkeypatch.setattr(scoring, "BATCHES_PER_FILE", 1)
    folder = work_folder(spark, "test-scoring")
    articles = spark.range(1000).selectExpr("id as article_id", "if(id = 999, 'stop', 'go on') as text")
    nothing = spark.createDataFrame([], SCHEMAS["model_outputs"])

    def scorer(stops):
        def score(texts):
            if stops and "stop" in texts:
                raise SystemExit("stopped by the test")
            return [[("positive", 1.0)] for _ in texts]
        return lambda: score

    with pytest.raises(Exception, match="stopped by the test|terminated"):
        scoring.score_articles_by_queue(articles, nothing, folder, scorer(True), files=1)
    before = {tuple(r) for r in scoring.saved_batches(spark, folder).select("article_id", "scored_at").collect()}
    assert 0 < len(before) < 1000 and len(before) % 128 in (0, 1000 % 128)
    after = scoring.score_articles_by_queue(articles, nothing, folder, scorer(False), files=1)
    rows = [tuple(r) for r in after.select("article_id", "scored_at").collect()]
    assert sorted(r[0] for r in rows) == list(range(1000)) and before < set(rows)
    assert scoring.score_articles_by_queue(articles, nothing, folder, scorer(True)).count() == 1000


def test_restored_series_fill_missing_months(spark, root):
    store = work_folder(spark, "test-store")
    added = jobs.restore_series_from_export(spark, root, store)
    stored = spark.read.parquet(table_path(root, "monthly_macro_indicators"))
    assert added.join(stored, ["month_date", "agency_id", "indicator_id"]).isEmpty()
    assert jobs.restore_series_from_export(spark, root, store).isEmpty()
    # A small made-up export over a store that lacks one of its months.
    t = Tables(spark, root)
    wide = spark.createDataFrame([("USMACRO", dt.date(1990, 1, 1), 1.5, None), ("EUSTATS", dt.date(1990, 1, 1), None, 0.1)],
                                 "agency_code string, month_date date, INDPRO double, UNRATE double")
    rows = jobs.restore_series(wide, t, stored, ["UNRATE", "INDPRO"]).collect()
    assert {(r.agency_id, r.indicator_id, r.indicator_value) for r in rows} == {(1, 4, 1.5), (2, 2, 0.1)}
    with pytest.raises(LoadError, match="unknown codes: LOST, NOWHERE"):
        jobs.restore_series(wide.selectExpr("'NOWHERE' agency_code", "month_date", "INDPRO", "UNRATE LOST"),
                            t, stored, ["INDPRO", "LOST"])


def test_landed_news_is_stored_once(spark, root):
    store = work_folder(spark, "test-store")
    added = jobs.ingest_landed_news(spark, root, store)
    usable = sc.dated_texts(spark.read.parquet(table_path(store, "raw_news")))
    titles = stored_title_keys(spark.read.parquet(table_path(root, "daily_news")))
    want = usable.withColumn("_key", title_key(F.substring("title", 1, 500))).join(titles, "_key", "left_anti")
    place = ["source_file", "row_no"]
    assert added.count() == want.count() == want.join(added, place, "left_semi").count() > 0
    assert added.where("""sentiment_label = 'positive' and sentiment_score < 0
                          or sentiment_label = 'negative' and sentiment_score > 0 or region_id is null""").isEmpty()
    assert added.select("article_id").distinct().count() == added.count()
    assert spark.read.parquet(f"{store}/quarantine").count() + usable.count() == \
        spark.read.parquet(table_path(store, "raw_news")).count()
    assert spark.read.parquet(f"{store}/refused_files").where("size(missing) = 0").isEmpty()
    assert jobs.ingest_landed_news(spark, root, store).isEmpty()


def test_access_preview_matches_full_scopes(spark, root):
    t = Tables(spark, root)
    asked = jobs.load_grants(spark, root)
    scope = lambda grants: {tuple(r) for r in acc.visible_regions(
        acc.region_scope(t("users"), grants), t("source_regions")).select("user_id", "region_id").collect()}
    columns = ["user_id", "role_id", "region_id"]
    before = scope(t("user_access", *columns))
    after = scope(t("user_access", *columns).unionByName(asked.select(*columns)))
    got = {(r.user_id, r.region_id, r.change) for r in jobs.preview_access_changes(spark, root).collect()}
    assert got == {(*pair, "gained") for pair in after - before} | {(*pair, "lost") for pair in before - after}


def test_first_load_without_any_stored_table(spark, root):
    given = work_folder(spark, "test-root")
    for name in ("series_observations", "source_agencies", "indicators"):
        spark.read.parquet(table_path(root, name)).write.parquet(table_path(given, name))
    assert total(jobs.load_series(spark, given), "stored_before", "new_rows")[0] == 0


def test_exports_hold_the_rows_of_their_queries(spark, root):
    assert spark_rows(jobs.export_score_cache(spark, root)) == spark_rows(ingest.assemble_score_cache(spark, root))
    assert spark_rows(jobs.export_research_dataset(spark, root)) == spark_rows(macro.research_dataset(spark, root))


def test_news_jobs_fail_without_checkpoints(spark, root):
    empty = work_folder(spark, "test-root")
    for name in ("raw_news", "daily_news", "source_regions"):
        spark.read.parquet(table_path(root, name)).write.parquet(table_path(empty, name))
    spark.read.parquet(table_path(root, "model_outputs")).limit(0).write.parquet(table_path(empty, "model_outputs"))
    for job in (jobs.load_news, jobs.export_score_cache):
        with pytest.raises(LoadError, match="no checkpoint"):
            job(spark, empty)


def test_wide_table_follows_loads(spark, root):
    """Versions built from changes alone equal full rebuilds, and untouched months are not computed again."""
    tables = {name: spark.read.parquet(table_path(root, name))
              for name in ("monthly_macro_indicators", "daily_news")}
    ids = {"monthly_macro_indicators": "record_id", "daily_news": "article_id"}
    folder = work_folder(spark, "test-wide")
    last = {name: tables[name].agg(F.max(key)).first()[0] for name, key in ids.items()}
    for left_out in (40, 7, 7, 0):
        held = {name: rows.where(F.col(ids[name]) <= last[name] - left_out) for name, rows in tables.items()}
        t = Tables(spark, root, held)
        assert spark_rows(jobs.update_region_wide(t, folder)) == spark_rows(macro.region_wide(t))
    touched = macro.touched_months(Tables(spark, root), last["monthly_macro_indicators"] - 7, last["daily_news"])
    assert 0 < touched.count() <= 14


def test_changes_of_a_load_complete_the_old_table(spark, root):
    keys = ["month_date", "region_id"]
    changes = jobs.region_wide_changes(spark, root)
    kept = macro.monthly_region_wide(spark, root).join(changes, keys, "left_anti")
    whole = jobs.refresh_region_wide(spark, root)
    assert changes.count() and spark_rows(kept.unionByName(changes)) == spark_rows(whole)
