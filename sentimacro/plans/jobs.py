"""Jobs that load into a store of their own or export files, and return what then is stored.

Each load takes a ``store`` folder, a new one by default.  A table that the store lacks is
first copied from ``root``, which itself never changes.  New rows are found by an anti-join
against what is stored, checked, and appended in one write, so a rerun appends nothing twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.operators import access as acc
from sentimacro.operators import ingest as ing
from sentimacro.operators import scoring as sc
from sentimacro.operators.dims import link_by_name
from sentimacro.operators.timeseries import to_long
from sentimacro.plans import ingest, macro
from sentimacro.plans.news import headline_scorer
from sentimacro.session import staged, work_folder
from sentimacro.sources.files import append_rows, csv_round_trip, land_news_files, read_or_empty, replace_table
from sentimacro.sources.tables import HEADLINE_CODES, ROLES, SCHEMAS, Tables, stored_or_empty, table_path
from sentimacro.streaming import scoring

SOURCE_NAME = "kaggle"
NEWS_GROUP = ["source_name", "region_id"]
GRANT = ["user_id", "role_id", "company_id", "region_id"]


def copied_table(spark: SparkSession, root: str, store: str, name: str) -> DataFrame:
    """The store's table, after copying that of ``root``, if there is one, into a store that has none."""
    if stored_or_empty(spark, store, name).isEmpty():
        append_rows(stored_or_empty(spark, root, name), table_path(store, name))
    return stored_or_empty(spark, store, name)


def new_series(spark: SparkSession, t: Tables, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All month-end candidates, and the checked rows among them that are not stored yet."""
    offered = staged(ingest.checked_candidates(spark, t, t, None, macro.DEFAULT_START, macro.DEFAULT_END),
                     "series-candidates")
    new = ing.with_new_ids(ing.new_observations(offered, stored), stored, "record_id", ing.MACRO_KEY,
                           "record_id").select(*ingest.MACRO_COLUMNS)
    ingest.refuse_bad_rows(new, "monthly_macro_indicators", ing.MACRO_KEY, "record_id")
    return offered, new


def new_news(spark: SparkSession, t: Tables, stored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All articles of the saved score cache, and the checked ones whose title is not stored yet."""
    saved = csv_round_trip(cache_rows(t), work_folder(spark, "score-cache"))
    files = ing.raw_articles(t("raw_news")).select("article_id", "source_file")
    offered = staged(ing.conform_news(saved.join(files, "article_id", "left")), "news-candidates")
    new = ing.with_new_ids(ing.new_articles(offered, stored), stored, "article_id",
                           ["Date", "source_article_id"], "article_id")
    region = ingest.region_for(t)
    new = ing.news_rows(new, region, SOURCE_NAME).select(*ingest.NEWS_COLUMNS)
    ingest.refuse_bad_rows(new, "daily_news", ["article_id"], "article_id")
    return offered.select(F.lit(SOURCE_NAME).alias("source_name"),
                          F.lit(region).cast("long").alias("region_id")), new


def counted(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def load_summary(keys: list[str], day: str, offered: DataFrame, new: DataFrame, before: DataFrame,
                 after: DataFrame) -> DataFrame:
    """Rows offered, skipped, new and stored per group of ``keys``; null is a group of its own.

    ``before`` holds counts written before the load: Spark takes two scans of one folder for
    the same, whatever was appended between them.
    """
    parts = [counted(offered, keys, "input_rows"), counted(new, keys, "new_rows"), before]
    parts.append(after.groupBy(*keys).agg(F.count(F.lit(1)).alias("stored_after"),
                                          F.min(day).alias("earliest"), F.max(day).alias("latest")))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = {name: F.coalesce(F.sum(name), F.lit(0))
             for name in ("input_rows", "new_rows", "stored_before", "stored_after")}
    return both.groupBy(*keys).agg(
        total["input_rows"].alias("input_rows"),
        (total["input_rows"] - total["new_rows"]).alias("skipped_rows"),
        *[total[name].alias(name) for name in ("new_rows", "stored_before", "stored_after")],
        F.min("earliest").alias("earliest"), F.max("latest").alias("latest"))


def load_series(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load fetched series into a store; per agency, what was loaded and is stored."""
    store = store or work_folder(spark, "series-store")
    name = "monthly_macro_indicators"
    stored = copied_table(spark, root, store, name)
    before = staged(counted(stored, ["agency_id"], "stored_before"), "stored-counts")
    offered, new = new_series(spark, Tables(spark, root), stored)
    append_rows(new, table_path(store, name))
    return load_summary(["agency_id"], "month_date", offered, new, before,
                        stored_or_empty(spark, store, name))


def load_news(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load scored news into a store; per source and region, what was loaded and is stored."""
    store = store or work_folder(spark, "news-store")
    stored = copied_table(spark, root, store, "daily_news")
    before = staged(counted(stored, NEWS_GROUP, "stored_before"), "stored-counts")
    offered, new = new_news(spark, Tables(spark, root), stored)
    append_rows(new, table_path(store, "daily_news"))
    return load_summary(NEWS_GROUP, "news_date", offered, new, before,
                        stored_or_empty(spark, store, "daily_news"))


def last_ids(t: Tables) -> tuple[int, int]:
    """The greatest ids of stored series values and of stored news; loads only give greater ones."""
    return tuple(t(name, key).agg(F.max(key)).first()[0] or 0
                 for name, key in (("monthly_macro_indicators", "record_id"), ("daily_news", "article_id")))


def update_region_wide(t: Tables, folder: str) -> DataFrame:
    """Save a new version of the monthly regional table under ``folder`` and return it.

    Every version notes the last ids that it covers.  The next one keeps its rows and computes only
    those again that depend on later ids, also if the run that loaded these was stopped.  The tables of regions,
    agencies and indicators are taken as unchanged; start a new folder when they change.
    """
    spark, marks = t.spark, ["version", "record_id", "article_id"]
    record_id, article_id = last_ids(t)
    try:
        saved = spark.read.parquet(folder)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        version, rows = 0, macro.region_wide(t)
    else:
        version, *covered = saved.agg(F.max(F.struct(*marks))).first()[0]
        months = staged(macro.touched_months(t, *covered), "touched-months")
        kept = saved.where(F.col("version") == version).drop(*marks)
        rows = (kept.join(F.broadcast(months), ["month_date", "region_id"], "left_anti")
                .unionByName(macro.region_wide_at(t, months)))
    values = (version + 1, record_id, article_id)
    append = rows.withColumns({name: F.lit(value).cast("long") for name, value in zip(marks, values)})
    append.write.mode("append").partitionBy("version").parquet(folder)
    return spark.read.parquet(folder).where(F.col("version") == version + 1).select(*macro.WIDE_OUTPUT)


def refresh_region_wide(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Load series and news into a store, then bring its monthly regional table up to date.

    Both loads are checked before either is written, and the table is written after both.
    """
    store = store or work_folder(spark, "refresh-store")
    t = Tables(spark, root)
    _, series = new_series(spark, t, copied_table(spark, root, store, "monthly_macro_indicators"))
    _, news = new_news(spark, t, copied_table(spark, root, store, "daily_news"))
    append_rows(series, table_path(store, "monthly_macro_indicators"))
    append_rows(news, table_path(store, "daily_news"))
    loaded = {name: stored_or_empty(spark, store, name) for name in ("monthly_macro_indicators", "daily_news")}
    return update_region_wide(Tables(spark, root, loaded), f"{store}/monthly_region_wide")


def region_wide_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the monthly regional table that loading the fetched series and scored news adds or computes again."""
    t = Tables(spark, root)
    stored = {name: stored_or_empty(spark, root, name) for name in ("monthly_macro_indicators", "daily_news")}
    before = last_ids(Tables(spark, root, stored))
    _, series = new_series(spark, t, stored["monthly_macro_indicators"])
    _, news = new_news(spark, t, stored["daily_news"])
    loaded = {"monthly_macro_indicators": stored["monthly_macro_indicators"].unionByName(staged(series, "new-series")),
              "daily_news": stored["daily_news"].unionByName(staged(news, "new-news"))}
    after = Tables(spark, root, loaded)
    return macro.region_wide_at(after, staged(macro.touched_months(after, *before), "touched-months"))


def restore_series(wide: DataFrame, t: Tables, stored: DataFrame, codes: list[str]) -> DataFrame:
    """Checked rows for the months of a wide table of series that ``stored`` lacks.

    ``wide`` has ``agency_code``, ``month_date`` and a column for each of ``codes``; null cells are no values.
    Fails if an agency or a code, even of an empty column, doesn't name exactly one stored row.
    """
    agencies, indicators = t("source_agencies", "agency_code", "agency_id"), t("indicators", "indicator_code", "indicator_id")
    named = wide.sparkSession.createDataFrame([(code,) for code in codes], "indicator_code string")
    unknown = []
    for given, known, code in ((wide.select("agency_code"), agencies, "agency_code"),
                               (named, indicators, "indicator_code")):
        once = known.groupBy(code).count().where("count = 1")
        unknown += [row[0] for row in given.distinct().join(once, code, "left_anti").orderBy(code).limit(100).collect()]
    if unknown:
        raise ing.LoadError(f"unknown codes: {', '.join(map(str, sorted(unknown, key=str)))}")
    long = to_long(wide, ["agency_code", "month_date"], codes, "indicator_code", "indicator_value")
    offered = long.join(agencies, "agency_code").join(indicators, "indicator_code")
    new = ing.with_new_ids(ing.new_observations(offered, stored), stored, "record_id", ing.MACRO_KEY,
                           "record_id").select(*ingest.MACRO_COLUMNS)
    ingest.refuse_bad_rows(new, "monthly_macro_indicators", ing.MACRO_KEY, "record_id")
    return new


def restore_series_from_export(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fill months that a store's series lack from the exported research file; returns the rows added."""
    store = store or work_folder(spark, "series-store")
    name = "monthly_macro_indicators"
    wide = export_research_dataset(spark, root)
    stored = copied_table(spark, root, store, name)
    new = staged(restore_series(wide, Tables(spark, root), stored, HEADLINE_CODES), "restored-series")
    append_rows(new, table_path(store, name))
    return new


def ingest_landed_news(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Take news files into stored news: land, quarantine, score, merge and append; returns the rows added.

    The store keeps the raw rows (``raw_news``), files that lack columns (``refused_files``), rows left out
    with their reasons (``quarantine``), and the scoring queue with all saved batches (``scoring``).
    A run that was stopped goes on from what it finds there, and a second one adds nothing.
    """
    store = store or work_folder(spark, "ingest-store")
    t = Tables(spark, root)
    refused = land_news_files(spark.read.parquet(table_path(root, "news_files")), table_path(store, "raw_news"))
    known = read_or_empty(spark, f"{store}/refused_files", refused.schema).select("source_file")
    append_rows(refused.join(known, "source_file", "left_anti"), f"{store}/refused_files")

    raw, place = stored_or_empty(spark, store, "raw_news"), ["source_file", "row_no"]
    left_out = sc.quarantined_rows(raw)
    held = read_or_empty(spark, f"{store}/quarantine", left_out.schema).select(*place)
    append_rows(left_out.join(held, place, "left_anti"), f"{store}/quarantine")

    # Every usable record gets a number of its own, which it keeps in later runs.
    usable = sc.dated_texts(raw)
    numbered = read_or_empty(spark, f"{store}/articles", usable.schema.add("record", "long"))
    append_rows(ing.with_new_ids(usable.join(numbered.select(*place), place, "left_anti"), numbered,
                                 "record", place, "record"), f"{store}/articles")
    articles = spark.read.parquet(f"{store}/articles").withColumnRenamed("record", "article_id")
    none = spark.createDataFrame([], SCHEMAS["model_outputs"])
    saved = scoring.score_articles_by_queue(articles, none, f"{store}/scoring", headline_scorer(spark, root))

    stored = copied_table(spark, root, store, "daily_news")
    cache = ing.latest_checkpoints(saved).join(articles.select(
        "article_id", F.col("news_date").alias("Date"), F.col("title").alias("Title"), *place), "article_id")
    offered = ing.conform_news(cache).join(
        articles.select(F.col("article_id").alias("source_article_id"), "row_no"), "source_article_id")
    new = ing.with_new_ids(ing.new_articles(offered, stored), stored, "article_id",
                           ["Date", "source_article_id"], "article_id")
    rows = staged(ing.news_rows(new, ingest.region_for(t), SOURCE_NAME, *place), "ingested-news")
    ingest.refuse_bad_rows(rows.select(*ingest.NEWS_COLUMNS), "daily_news", ["article_id"], "article_id")
    append_rows(rows.select(*ingest.NEWS_COLUMNS), table_path(store, "daily_news"))
    return rows


def preview_access_changes(spark: SparkSession, root: str, ungranted: str = "all") -> DataFrame:
    """Regions that active users would gain or lose if all valid grant requests were loaded.

    Only users who would get a grant are looked at.
    """
    t = Tables(spark, root)
    asked = load_grants(spark, root)
    touched = asked.select("user_id").distinct()
    users = t("users", "user_id", "username", "is_active").join(touched, "user_id", "left_semi")
    columns = ["user_id", "role_id", "region_id"]
    held = t("user_access", *columns).join(touched, "user_id", "left_semi")
    regions = t("source_regions")

    def seen(grants: DataFrame, when: str) -> DataFrame:
        scope = acc.region_scope(users.select("user_id", "is_active"), grants, ungranted)
        return acc.visible_regions(scope, regions).select("user_id", "region_id", F.lit(when).alias("seen"))

    both = seen(held, "lost").unionByName(seen(held.unionByName(asked.select(*columns)), "gained"))
    changed = both.groupBy("user_id", "region_id").agg(
        F.min("seen").alias("change"), F.max("seen").alias("other")).where("change = other")
    return (changed.join(users.select("user_id", "username"), "user_id")
            .join(F.broadcast(regions.select("region_id", "region_code")), "region_id")
            .select("user_id", "username", "region_id", "region_code", "change"))


def load_assets(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store arriving assets whose name and as-of date are new; returns the rows inserted.

    Arrivals that name an unknown region or company are left out before repeats are
    resolved, so they never keep a later, valid one from being stored.
    """
    store = store or work_folder(spark, "asset-store")
    t = Tables(spark, root)
    stored = copied_table(spark, root, store, "assets")
    linked = link_by_name(t("asset_arrivals"),
                          [("region_code", t("source_regions"), "region_code", "region_id", False),
                           ("company_name", t("companies"), "company_name", "company_id", False)],
                          exact=("region_code", "company_name"))
    new = ing.with_new_ids(ing.new_assets(linked, stored, "arrival_id"), stored, "asset_id",
                           ["arrival_id"], "asset_id")
    rows = new.withColumn("created_at", F.current_timestamp()).select(*stored.columns)
    append_rows(rows, table_path(store, "assets"))
    return new.select("arrival_id", "asset_id", "asset_name", "asset_class", "region_id", "company_id",
                      "market_value", "currency_code", "as_of_date", "notes")


def load_grants(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Store the grants that valid requests ask for and nobody holds yet; returns the new ones."""
    store = store or work_folder(spark, "grant-store")
    t = Tables(spark, root)
    stored = copied_table(spark, root, store, "user_access")
    roles = spark.createDataFrame(ROLES, "role_id long, role_name string")
    asked = link_by_name(t("grant_requests", "username", "role_name", "company_name", "region_code"),
                         [("username", t("users"), "username", "user_id", False),
                          ("role_name", roles, "role_name", "role_id", False),
                          ("company_name", t("companies"), "company_name", "company_id", True),
                          ("region_code", t("source_regions"), "region_code", "region_id", True)],
                         exact=("role_name", "company_name", "region_code")).select(*GRANT).distinct()
    held = stored.select(*[F.col(c).alias(f"held_{c}") for c in GRANT]).distinct()
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in GRANT])
    new = ing.with_new_ids(asked.join(held, same, "left_anti"), stored, "access_id", GRANT, "access_id")
    append_rows(new.withColumn("created_at", F.current_date()).select(*stored.columns),
                table_path(store, "user_access"))
    return new.select("access_id", *GRANT)


# ---------------------------------------------------------------- exports

def cache_rows(t: Tables) -> DataFrame:
    return ingest.checked_score_cache(t).select("article_id", "Date", "Title", "Sentiment_Score", "Label")


def export_score_cache(spark: SparkSession, root: str, folder: str | None = None,
                       table: str = "score_cache_export") -> DataFrame:
    """Write the score cache as CSV by rising date and show it as ``table``; returns what that holds."""
    rows = cache_rows(Tables(spark, root)).orderBy("Date", "article_id")
    return replace_table(rows, folder or work_folder(spark, "score-export"), table)


def export_research_dataset(spark: SparkSession, root: str, folder: str | None = None,
                            table: str = "research_dataset_export") -> DataFrame:
    """Write the research dataset as CSV, months in order, and show it as ``table``; returns what that holds."""
    rows = macro.research_dataset(spark, root).orderBy("agency_code", "month_date")
    return replace_table(rows, folder or work_folder(spark, "research-export"), table)


# ---------------------------------------------------------------- the same results in SQL

LOAD_SERIES_SQL = f"""
WITH cand AS (
  SELECT c.agency_id, EXISTS (SELECT 1 FROM monthly_macro_indicators m
                              WHERE m.month_date = c.month_date AND m.agency_id = c.agency_id
                                AND m.indicator_id = c.indicator_id) AS stored, c.month_date
  FROM ({ingest.CANDIDATES_SQL}) c),
every AS (
  SELECT agency_id, 1 AS input, stored::int AS skipped, 0 AS before,
         CASE WHEN NOT stored THEN month_date END AS held FROM cand
  UNION ALL SELECT agency_id, 0, 0, 1, month_date FROM monthly_macro_indicators)
SELECT agency_id, sum(input) AS input_rows, sum(skipped) AS skipped_rows,
       sum(input - skipped) AS new_rows, sum(before) AS stored_before,
       sum(before + input - skipped) AS stored_after, min(held) AS earliest, max(held) AS latest
FROM every GROUP BY agency_id
"""

LOAD_ASSETS_SQL = """
WITH valid AS (
  SELECT a.*, r.region_id, c.company_id,
         row_number() OVER (PARTITION BY asset_name, as_of_date ORDER BY arrival_id) AS turn
  FROM asset_arrivals a JOIN source_regions r USING (region_code) JOIN companies c USING (company_name))
SELECT arrival_id, (SELECT coalesce(max(asset_id), 0) FROM assets) + row_number() OVER (ORDER BY arrival_id)
         AS asset_id, asset_name, asset_class, region_id, company_id, market_value, currency_code,
       as_of_date, notes
FROM valid v
WHERE turn = 1 AND NOT EXISTS (SELECT 1 FROM assets s
                               WHERE s.asset_name = v.asset_name AND s.as_of_date = v.as_of_date)
"""

LOAD_GRANTS_SQL = """
WITH asked AS (
  SELECT u.user_id, CASE q.role_name WHEN 'admin' THEN 1 WHEN 'general' THEN 2 WHEN 'company' THEN 3 END
           AS role_id, c.company_id, r.region_id
  FROM grant_requests q JOIN users u ON lower(rtrim(u.username, ' ')) = lower(rtrim(q.username, ' '))
  LEFT JOIN companies c ON c.company_name = q.company_name
  LEFT JOIN source_regions r ON r.region_code = q.region_code
  WHERE q.role_name IN ('admin', 'general', 'company')
    AND (q.company_name IS NULL OR c.company_id IS NOT NULL)
    AND (q.region_code IS NULL OR r.region_id IS NOT NULL)
  EXCEPT SELECT user_id, role_id, company_id, region_id FROM user_access)
SELECT (SELECT coalesce(max(access_id), 0) FROM user_access) + row_number() OVER (
         ORDER BY user_id, role_id, company_id NULLS FIRST, region_id NULLS FIRST) AS access_id, *
FROM asked
"""
