"""Monthly macro analytics: stored series, their changes and the regional views.

Each public function takes ``(spark, root, ...)``, reads the tables it needs
from ``root`` and returns a lazy DataFrame.  Changes are computed over every
stored row before any join or date filter, so the first month of a slice
keeps its change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimacro.functions.values import month_start, nan_to_null, pct_change
from sentimacro.operators import timeseries as ts
from sentimacro.operators.dims import label_observations, with_region_columns
from sentimacro.operators.news import monthly_sentiment as _monthly_sentiment
from sentimacro.operators.news import monthly_sentiment_volume
from sentimacro.sources.files import export_csv
from sentimacro.sources.tables import HEADLINE_CODES, WIDE_COLUMNS, Tables

WIDE_OUTPUT = ["month_date", "region_id", "region_code", "region_name", "region_type",
               "avg_monthly_sentiment"] + [c for code in HEADLINE_CODES for c in WIDE_COLUMNS[code]]

LONG_OUTPUT = ["month_date", "macro_record_id", "agency_id", "agency_code", "agency_name",
               "region_id", "region_code", "region_name", "region_type", "indicator_id",
               "indicator_code", "indicator_name", "unit", "avg_monthly_sentiment",
               "indicator_value", "indicator_mom"]


def stored_changes(t: Tables) -> DataFrame:
    """Every stored row with ``previous_value`` and ``indicator_mom``.

    NaN counts as null in these and in ``indicator_value``; ``stored_value`` keeps it.
    """
    macro = t("monthly_macro_indicators", "record_id", "month_date", "agency_id",
              "indicator_id", "indicator_value")
    return ts.period_diff(macro.withColumn("stored_value", F.col("indicator_value")))


def indicator_changes(spark: SparkSession, root: str) -> DataFrame:
    """Difference of each stored value from the series' previous stored month."""
    return stored_changes(Tables(spark, root)).select(
        "record_id", "agency_id", "indicator_id", "month_date", "indicator_value",
        "previous_value", "indicator_mom")


def monthly_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Mean news sentiment per month and region."""
    news = Tables(spark, root)("daily_news", "news_date", "region_id", "sentiment_score")
    return _monthly_sentiment(news)


def _labelled_changes(t: Tables) -> DataFrame:
    return label_observations(stored_changes(t), t("source_agencies"), t("source_regions"),
                              t("indicators"))


def wide_from(labelled: DataFrame, sentiment: DataFrame, regions: DataFrame) -> DataFrame:
    """Pivot labelled changes to one row per month and region, then attach sentiment."""
    columns = {}
    for code in HEADLINE_CODES:
        value_col, change_col = WIDE_COLUMNS[code]
        columns[value_col] = (code, "indicator_value")
        columns[change_col] = (code, "indicator_mom")
    wide = ts.to_wide(labelled, ["month_date", "region_id"], "indicator_code", columns)
    wide = with_region_columns(wide, regions)
    return wide.join(sentiment, ["month_date", "region_id"], "left").select(*WIDE_OUTPUT)


def monthly_region_wide(spark: SparkSession, root: str) -> DataFrame:
    """Per month and region: four headline indicators, their changes, and news sentiment."""
    return region_wide(Tables(spark, root))


def region_wide(t: Tables) -> DataFrame:
    sentiment = _monthly_sentiment(t("daily_news", "news_date", "region_id", "sentiment_score"))
    return wide_from(_labelled_changes(t), sentiment, t("source_regions"))


def touched_months(t: Tables, record_id: int, article_id: int) -> DataFrame:
    """Months and regions whose row in the wide table depends on rows stored after the given ids.

    A new value also changes the difference of its series' next stored month.
    """
    series = ["agency_id", "indicator_id"]
    stored = t("monthly_macro_indicators", "record_id", "month_date", *series)
    added = stored.where(F.col("record_id") > record_id).select(*series).distinct()
    months = (stored.join(added, series, "left_semi").groupBy(*series, "month_date")
              .agg(F.max("record_id").alias("newest")).withColumn("added", F.col("newest") > record_id))
    after_added = F.lag("added", 1, False).over(Window.partitionBy(*series).orderBy("month_date"))
    months = months.withColumn("after_added", after_added).where("added or after_added")
    news = t("daily_news", "article_id", "news_date", "region_id").where(F.col("article_id") > article_id)
    return (months.join(t("source_agencies", "agency_id", "region_id"), "agency_id").select("month_date", "region_id")
            .unionByName(news.select(month_start("news_date").alias("month_date"), "region_id")).distinct())


def region_wide_at(t: Tables, months: DataFrame) -> DataFrame:
    """Rows of the wide table for the given months and regions alone.

    Series of other regions and news of other months never reach a shuffle.  ``months`` is small: one row per
    month and region at most.
    """
    keys = ["month_date", "region_id"]
    months = F.broadcast(months)
    agencies = t("source_agencies").join(months, "region_id", "left_semi")
    news = t("daily_news").withColumn("month_date", month_start("news_date")).join(months, keys, "left_semi")
    series = t("monthly_macro_indicators").join(agencies, "agency_id", "left_semi")
    needed = {"source_agencies": agencies, "daily_news": news, "monthly_macro_indicators": series}
    return region_wide(Tables(t.spark, t.root, t.loaded | needed)).join(months, keys, "left_semi")


def monthly_region_long(spark: SparkSession, root: str) -> DataFrame:
    """Each stored observation with details, change and its month's regional sentiment."""
    t = Tables(spark, root)
    long = _labelled_changes(t).join(monthly_sentiment(spark, root), ["month_date", "region_id"])
    return (long.withColumnRenamed("record_id", "macro_record_id")
            .withColumn("indicator_value", F.col("stored_value")).select(*LONG_OUTPUT))


def labelled_observations(spark: SparkSession, root: str) -> DataFrame:
    """Stored observations labelled with agency, region and indicator codes and names."""
    t = Tables(spark, root)
    macro = t("monthly_macro_indicators", "record_id", "month_date", "agency_id",
              "indicator_id", "indicator_value")
    return label_observations(macro, t("source_agencies"), t("source_regions"),
                              t("indicators")).select(
        "record_id", "month_date", "agency_code", "agency_name", "region_code", "region_name",
        "indicator_code", "indicator_name", "unit", "indicator_value")


def macro_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Stored row count and first and last month per agency code."""
    t = Tables(spark, root)
    macro = t("monthly_macro_indicators", "agency_id", "month_date")
    return (macro.join(t("source_agencies", "agency_id", "agency_code"), "agency_id")
            .groupBy("agency_code")
            .agg(F.count(F.lit(1)).alias("total_rows"), F.min("month_date").alias("earliest"),
                 F.max("month_date").alias("latest")))


def first_observations_top_n(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The earliest n stored observations with agency and indicator details."""
    t = Tables(spark, root)
    macro = t("monthly_macro_indicators", "record_id", "month_date", "agency_id",
              "indicator_id", "indicator_value")
    rows = (macro.join(t("source_agencies", "agency_id", "agency_code"), "agency_id")
            .join(t("indicators", "indicator_id", "indicator_code", "indicator_name", "unit"),
                  "indicator_id"))
    return (rows.orderBy("month_date", "indicator_code", "record_id").limit(n)
            .select("record_id", "month_date", "agency_code", "indicator_code",
                    "indicator_name", "indicator_value", "unit"))


def indicator_pct_change(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month and year-over-year percent change of each stored series."""
    t = Tables(spark, root)
    keys = ["agency_id", "indicator_id"]
    macro = t("monthly_macro_indicators", "record_id", "month_date", "agency_id",
              "indicator_id", "indicator_value")
    changes = ts.filled_pct_changes(macro, keys, "indicator_value",
                                    {"mom_pct": 1, "yoy_pct": 12}, tie="record_id")
    return (macro.select("record_id", *keys, "month_date")
            .join(changes.select(*keys, "month_date", "mom_pct", "yoy_pct"),
                  keys + ["month_date"])
            .select("record_id", *keys, "month_date", "mom_pct", "yoy_pct"))


# ---------------------------------------------------------------- raw series

DEFAULT_START = dt.date(2007, 1, 1)
DEFAULT_END = dt.date(2023, 12, 31)


def between_dates(df: DataFrame, column: str, start, end) -> DataFrame:
    """Rows whose ``column`` lies in [start, end]; start after end is an error."""
    if start is not None and end is not None and start > end:
        raise ValueError(f"start {start} is after end {end}")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end))
    return df.where(cond)


def series_in_range(spark: SparkSession, root: str, codes=tuple(HEADLINE_CODES),
                    start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Raw observations of the named series (exact codes) within an inclusive range."""
    obs = Tables(spark, root)("series_observations")
    return between_dates(obs.where(F.col("series_code").isin(list(codes))), "obs_date",
                         start, end).select("series_code", "agency_code", "obs_date", "value",
                                            "fetched_at")


def align_series_daily(spark: SparkSession, root: str) -> DataFrame:
    """The four headline series outer-aligned per agency and observation date."""
    obs = Tables(spark, root)("series_observations")
    return ts.align_series(obs, HEADLINE_CODES).select("agency_code", "obs_date",
                                                       *HEADLINE_CODES)


def resample_month_last(spark: SparkSession, root: str) -> DataFrame:
    """Month-end value per raw series, with null rows for empty interior months."""
    obs = Tables(spark, root)("series_observations")
    return ts.resample_month_last(obs)


def unknown_series_codes(spark: SparkSession, root: str) -> DataFrame:
    """Raw series codes the indicator catalog does not know, with row counts."""
    t = Tables(spark, root)
    obs = t("series_observations", "series_code", "agency_code", "value")
    known = t("indicators", "indicator_code").withColumnRenamed("indicator_code", "series_code")
    counts = obs.groupBy("series_code").agg(
        F.count(F.lit(1)).alias("row_count"), F.count(nan_to_null("value")).alias("value_count"),
        F.countDistinct("agency_code").alias("agency_count"))
    return counts.join(known, "series_code", "left_anti")


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Observation counts, date span and fetch count per raw series."""
    obs = Tables(spark, root)("series_observations")
    return (obs.groupBy("agency_code", "series_code")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count(nan_to_null("value")).alias("value_count"),
                 F.min("obs_date").alias("first_date"), F.max("obs_date").alias("last_date"),
                 F.countDistinct("fetched_at").alias("fetch_count")))


# ---------------------------------------------------------------- features

FEATURE_COLUMNS = HEADLINE_CODES + ["Inflation_MoM", "Inflation_YoY", "IP_MoM"]


def features_from(obs: DataFrame) -> DataFrame:
    """Headline series per agency and month plus three percent-change features.

    Month values are month-end values; per agency a gap-free monthly index runs
    from its first to its last month with any headline value, and changes use
    forward-filled values.  Only rows with all seven columns survive.
    """
    values = ts.month_last_values(obs.where(F.col("series_code").isin(HEADLINE_CODES)),
                                  ["agency_code", "series_code"])
    wide = ts.to_wide(values, ["agency_code", "month_date"], "series_code",
                      {c: (c, "value") for c in HEADLINE_CODES})
    bounds = wide.groupBy("agency_code").agg(F.min("month_date").alias("first_month"),
                                             F.max("month_date").alias("last_month"))
    grid = ts.month_spine(bounds, ["agency_code"]).join(wide, ["agency_code", "month_date"],
                                                        "left")
    w = Window.partitionBy("agency_code").orderBy("month_date")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cpi = F.last("CPIAUCSL", ignorenulls=True).over(upto)
    ip = F.last("INDPRO", ignorenulls=True).over(upto)
    grid = grid.withColumn("_cpi", cpi).withColumn("_ip", ip)
    grid = (grid.withColumn("Inflation_MoM", pct_change("_cpi", F.lag("_cpi", 1).over(w)))
            .withColumn("Inflation_YoY", pct_change("_cpi", F.lag("_cpi", 12).over(w)))
            .withColumn("IP_MoM", pct_change("_ip", F.lag("_ip", 1).over(w))))
    complete = F.lit(True)
    for c in FEATURE_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    return grid.where(complete).select("agency_code", "month_date", *FEATURE_COLUMNS)


def macro_features(spark: SparkSession, root: str) -> DataFrame:
    """Monthly features per agency: four series and inflation and production changes."""
    return features_from(Tables(spark, root)("series_observations"))


def describe_from(features: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max, to 3 places."""
    long = features.unpivot(["agency_code"], FEATURE_COLUMNS, "column_name", "x")
    x = F.col("x")
    q = F.percentile(x, [0.25, 0.5, 0.75])
    stats = long.groupBy("agency_code", "column_name").agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
        F.min(x).alias("min"), q.alias("_q"), F.max(x).alias("max"))
    def r(c):
        return F.bround(c, 3)

    return stats.select("agency_code", "column_name", "n", r(F.col("mean")).alias("mean"),
                        r(F.col("std")).alias("std"), r(F.col("min")).alias("min"),
                        r(F.col("_q")[0]).alias("p25"), r(F.col("_q")[1]).alias("p50"),
                        r(F.col("_q")[2]).alias("p75"), r(F.col("max")).alias("max"))


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of each feature column per agency."""
    return describe_from(macro_features(spark, root))


RESEARCH_CUTOFF = dt.date(2023, 7, 1)


def research_dataset(spark: SparkSession, root: str, cutoff=RESEARCH_CUTOFF) -> DataFrame:
    """Features joined on month with pooled monthly sentiment and article count."""
    news = Tables(spark, root)("daily_news", "news_date", "sentiment_score")
    feats = macro_features(spark, root)
    if cutoff is not None:
        feats = feats.where(F.col("month_date") <= F.lit(cutoff))
    return feats.join(monthly_sentiment_volume(news), "month_date", "left").select(
        "agency_code", "month_date", *FEATURE_COLUMNS, "News_Sentiment", "Article_Count")


def write_research_dataset(spark: SparkSession, root: str, path: str,
                           cutoff=RESEARCH_CUTOFF) -> str:
    """Export the research dataset as CSV with a header row."""
    return export_csv(research_dataset(spark, root, cutoff), path)


def sentiment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per agency, research months with and without news sentiment."""
    has = F.col("News_Sentiment").isNotNull()
    return (research_dataset(spark, root).groupBy("agency_code")
            .agg(F.count(F.lit(1)).alias("total_months"),
                 F.count_if(has).alias("months_with_sentiment"),
                 F.count_if(~has).alias("months_without")))


def indicator_chart_series(spark: SparkSession, root: str, field: str = "cpi_value"
                           ) -> DataFrame:
    """Month, region and one measure of the wide view, without nulls."""
    allowed = WIDE_OUTPUT[5:]
    if field not in allowed:
        raise ValueError(f"field must be one of {allowed}")
    wide = monthly_region_wide(spark, root)
    return (wide.where(F.col(field).isNotNull())
            .select("month_date", "region_id", "region_name", F.col(field).alias("value")))


# ---------------------------------------------------------------- the same results in SQL
# DuckDB statements over the stored tables registered as views under their
# names.  They restate what the queries above return, in another form, and
# the tests compare both.

MONTHLY_SENTIMENT_SQL = """
SELECT CAST(date_trunc('month', news_date) AS DATE) AS month_date, region_id,
       avg(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END)
           AS avg_monthly_sentiment
FROM daily_news WHERE region_id IS NOT NULL
GROUP BY 1, 2
"""

INDICATOR_CHANGES_SQL = """
WITH m AS (
  SELECT record_id, agency_id, indicator_id, month_date,
         CASE WHEN isnan(indicator_value) THEN NULL ELSE indicator_value END AS v
  FROM monthly_macro_indicators),
prev_month AS (
  SELECT a.record_id, max(b.month_date) AS pm
  FROM m a JOIN m b ON a.agency_id = b.agency_id AND a.indicator_id = b.indicator_id
                   AND b.month_date < a.month_date
  GROUP BY a.record_id)
SELECT a.record_id, a.agency_id, a.indicator_id, a.month_date, a.v AS indicator_value,
       b.v AS previous_value, a.v - b.v AS indicator_mom
FROM m a LEFT JOIN prev_month p ON p.record_id = a.record_id
LEFT JOIN m b ON b.agency_id = a.agency_id AND b.indicator_id = a.indicator_id
             AND b.month_date = p.pm
"""

LABELLED_OBSERVATIONS_SQL = """
SELECT m.record_id, m.month_date, a.agency_code, a.agency_name, r.region_code, r.region_name,
       i.indicator_code, i.indicator_name, i.unit, m.indicator_value
FROM monthly_macro_indicators m
JOIN source_agencies a ON a.agency_id = m.agency_id
JOIN source_regions r ON r.region_id = a.region_id
JOIN indicators i ON i.indicator_id = m.indicator_id
"""

MONTHLY_REGION_WIDE_SQL = f"""
WITH changes AS ({INDICATOR_CHANGES_SQL}),
sent AS ({MONTHLY_SENTIMENT_SQL}),
obs AS (
  SELECT c.month_date, a.region_id, i.indicator_code, c.indicator_value, c.indicator_mom
  FROM changes c
  JOIN source_agencies a ON a.agency_id = c.agency_id
  JOIN source_regions r ON r.region_id = a.region_id
  JOIN indicators i ON i.indicator_id = c.indicator_id)
SELECT o.month_date, o.region_id, r.region_code, r.region_name, r.region_type,
       s.avg_monthly_sentiment,
       max(CASE WHEN indicator_code = 'CPIAUCSL' THEN indicator_value END) AS cpi_value,
       max(CASE WHEN indicator_code = 'CPIAUCSL' THEN indicator_mom END) AS cpi_mom,
       max(CASE WHEN indicator_code = 'UNRATE' THEN indicator_value END) AS unemployment_rate,
       max(CASE WHEN indicator_code = 'UNRATE' THEN indicator_mom END) AS unemployment_rate_mom,
       max(CASE WHEN indicator_code = 'FEDFUNDS' THEN indicator_value END) AS fed_funds_rate,
       max(CASE WHEN indicator_code = 'FEDFUNDS' THEN indicator_mom END) AS fed_funds_rate_mom,
       max(CASE WHEN indicator_code = 'INDPRO' THEN indicator_value END)
           AS industrial_production_value,
       max(CASE WHEN indicator_code = 'INDPRO' THEN indicator_mom END)
           AS industrial_production_mom
FROM obs o
JOIN source_regions r ON r.region_id = o.region_id
LEFT JOIN sent s ON s.month_date = o.month_date AND s.region_id = o.region_id
GROUP BY o.month_date, o.region_id, r.region_code, r.region_name, r.region_type,
         s.avg_monthly_sentiment
"""

MONTHLY_REGION_LONG_SQL = f"""
WITH changes AS ({INDICATOR_CHANGES_SQL}),
sent AS ({MONTHLY_SENTIMENT_SQL})
SELECT c.month_date, c.record_id AS macro_record_id, c.agency_id, a.agency_code, a.agency_name,
       a.region_id, r.region_code, r.region_name, r.region_type, c.indicator_id,
       i.indicator_code, i.indicator_name, i.unit, s.avg_monthly_sentiment,
       c.indicator_value, c.indicator_mom
FROM changes c
JOIN source_agencies a ON a.agency_id = c.agency_id
JOIN source_regions r ON r.region_id = a.region_id
JOIN indicators i ON i.indicator_id = c.indicator_id
JOIN sent s ON s.month_date = c.month_date AND s.region_id = a.region_id
"""

MACRO_COVERAGE_SQL = """
SELECT a.agency_code, count(*) AS total_rows, min(m.month_date) AS earliest,
       max(m.month_date) AS latest
FROM monthly_macro_indicators m JOIN source_agencies a ON a.agency_id = m.agency_id
GROUP BY a.agency_code
"""

FIRST_OBSERVATIONS_TOP_N_SQL = """
SELECT m.record_id, m.month_date, a.agency_code, i.indicator_code, i.indicator_name,
       m.indicator_value, i.unit
FROM monthly_macro_indicators m
JOIN source_agencies a ON a.agency_id = m.agency_id
JOIN indicators i ON i.indicator_id = m.indicator_id
ORDER BY m.month_date, i.indicator_code, m.record_id
LIMIT 5
"""

SERIES_IN_RANGE_SQL = """
SELECT series_code, agency_code, obs_date, value, fetched_at
FROM series_observations
WHERE series_code IN ('CPIAUCSL', 'UNRATE', 'FEDFUNDS', 'INDPRO')
  AND obs_date BETWEEN DATE '2007-01-01' AND DATE '2023-12-31'
"""

UNKNOWN_SERIES_CODES_SQL = """
SELECT series_code, count(*) AS row_count,
       count(CASE WHEN NOT isnan(value) THEN value END) AS value_count,
       count(DISTINCT agency_code) AS agency_count
FROM series_observations
WHERE series_code NOT IN (SELECT indicator_code FROM indicators)
GROUP BY series_code
"""

SERIES_COVERAGE_SQL = """
SELECT agency_code, series_code, count(*) AS row_count,
       count(CASE WHEN NOT isnan(value) THEN value END) AS value_count,
       min(obs_date) AS first_date, max(obs_date) AS last_date,
       count(DISTINCT fetched_at) AS fetch_count
FROM series_observations
GROUP BY agency_code, series_code
"""

MONTH_LAST_SQL = """
WITH usable AS (
  SELECT agency_code, series_code, CAST(date_trunc('month', obs_date) AS DATE) AS month_date,
         obs_date, fetched_at, value
  FROM series_observations WHERE value IS NOT NULL AND NOT isnan(value)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY agency_code, series_code, month_date
                               ORDER BY obs_date DESC, fetched_at DESC) AS rn
  FROM usable)
SELECT agency_code, series_code, month_date, value FROM ranked WHERE rn = 1
"""

RESAMPLE_MONTH_LAST_SQL = f"""
WITH last_values AS ({MONTH_LAST_SQL}),
spans AS (
  SELECT agency_code, series_code, min(month_date) AS lo, max(month_date) AS hi
  FROM last_values GROUP BY 1, 2),
grid AS (
  SELECT agency_code, series_code, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE)
         AS month_date
  FROM spans)
SELECT g.agency_code, g.series_code, g.month_date, v.value
FROM grid g LEFT JOIN last_values v USING (agency_code, series_code, month_date)
"""

ALIGN_SERIES_DAILY_SQL = """
WITH picked AS (
  SELECT * FROM series_observations
  WHERE series_code IN ('CPIAUCSL', 'UNRATE', 'FEDFUNDS', 'INDPRO')),
keys AS (SELECT DISTINCT agency_code, obs_date FROM picked),
best AS (
  SELECT agency_code, obs_date, series_code, value,
         row_number() OVER (PARTITION BY agency_code, obs_date, series_code
                            ORDER BY fetched_at DESC) AS rn
  FROM picked WHERE value IS NOT NULL AND NOT isnan(value))
SELECT k.agency_code, k.obs_date,
       (SELECT value FROM best b WHERE b.agency_code = k.agency_code AND b.obs_date = k.obs_date
        AND b.series_code = 'CPIAUCSL' AND rn = 1) AS CPIAUCSL,
       (SELECT value FROM best b WHERE b.agency_code = k.agency_code AND b.obs_date = k.obs_date
        AND b.series_code = 'UNRATE' AND rn = 1) AS UNRATE,
       (SELECT value FROM best b WHERE b.agency_code = k.agency_code AND b.obs_date = k.obs_date
        AND b.series_code = 'FEDFUNDS' AND rn = 1) AS FEDFUNDS,
       (SELECT value FROM best b WHERE b.agency_code = k.agency_code AND b.obs_date = k.obs_date
        AND b.series_code = 'INDPRO' AND rn = 1) AS INDPRO
FROM keys k
"""

INDICATOR_PCT_CHANGE_SQL = """
WITH m AS (
  SELECT record_id, agency_id, indicator_id, month_date,
         CASE WHEN isnan(indicator_value) THEN NULL ELSE indicator_value END AS v
  FROM monthly_macro_indicators),
mv AS (
  SELECT agency_id, indicator_id, month_date,
         first(v ORDER BY v IS NULL, record_id DESC) AS v
  FROM m GROUP BY agency_id, indicator_id, month_date),
spans AS (
  SELECT agency_id, indicator_id, min(month_date) AS lo, max(month_date) AS hi
  FROM mv GROUP BY agency_id, indicator_id),
grid AS (
  SELECT agency_id, indicator_id,
         CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_date
  FROM spans),
filled AS (
  SELECT g.agency_id, g.indicator_id, g.month_date,
         last_value(mv.v IGNORE NULLS) OVER (
           PARTITION BY g.agency_id, g.indicator_id ORDER BY g.month_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM grid g LEFT JOIN mv ON mv.agency_id = g.agency_id AND mv.indicator_id = g.indicator_id
                          AND mv.month_date = g.month_date),
lagged AS (
  SELECT *, lag(f, 1) OVER w AS f1, lag(f, 12) OVER w AS f12
  FROM filled WINDOW w AS (PARTITION BY agency_id, indicator_id ORDER BY month_date))
SELECT m.record_id, m.agency_id, m.indicator_id, m.month_date,
       CASE WHEN l.f1 = 0 THEN NULL ELSE (l.f / l.f1 - 1) * 100 END AS mom_pct,
       CASE WHEN l.f12 = 0 THEN NULL ELSE (l.f / l.f12 - 1) * 100 END AS yoy_pct
FROM m JOIN lagged l ON l.agency_id = m.agency_id AND l.indicator_id = m.indicator_id
                    AND l.month_date = m.month_date
"""

INDICATOR_CHART_SERIES_SQL = f"""
SELECT month_date, region_id, region_name, cpi_value AS value
FROM ({MONTHLY_REGION_WIDE_SQL}) WHERE cpi_value IS NOT NULL
"""
