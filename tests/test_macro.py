"""Monthly macro analytics against DuckDB and hand-computed cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sentimacro.operators import timeseries as ts
from sentimacro.plans import macro
from sentimacro.session import work_folder
from sentimacro.sources.tables import Tables, table_path


def test_monthly_region_wide_matches_sql(spark, root, same_as_sql):
    n = same_as_sql(macro.monthly_region_wide(spark, root), macro.MONTHLY_REGION_WIDE_SQL)
    assert n > 0


def test_monthly_region_long_matches_sql(spark, root, same_as_sql):
    assert same_as_sql(macro.monthly_region_long(spark, root), macro.MONTHLY_REGION_LONG_SQL) > 0


def test_indicator_changes_matches_sql(spark, root, same_as_sql):
    same_as_sql(macro.indicator_changes(spark, root), macro.INDICATOR_CHANGES_SQL)


def test_monthly_sentiment_matches_sql(spark, root, same_as_sql):
    same_as_sql(macro.monthly_sentiment(spark, root), macro.MONTHLY_SENTIMENT_SQL)


def test_labelled_and_coverage_match_sql(spark, root, same_as_sql):
    same_as_sql(macro.labelled_observations(spark, root), macro.LABELLED_OBSERVATIONS_SQL)
    same_as_sql(macro.macro_coverage(spark, root), macro.MACRO_COVERAGE_SQL)
    same_as_sql(macro.first_observations_top_n(spark, root), macro.FIRST_OBSERVATIONS_TOP_N_SQL)


def test_raw_series_queries_match_sql(spark, root, same_as_sql):
    same_as_sql(macro.series_in_range(spark, root), macro.SERIES_IN_RANGE_SQL)
    same_as_sql(macro.unknown_series_codes(spark, root), macro.UNKNOWN_SERIES_CODES_SQL)
    same_as_sql(macro.series_coverage(spark, root), macro.SERIES_COVERAGE_SQL)
    same_as_sql(macro.resample_month_last(spark, root), macro.RESAMPLE_MONTH_LAST_SQL)


def _stored(spark, rows):
    schema = "record_id long, month_date date, agency_id long, indicator_id long, indicator_value double"
    return spark.createDataFrame(rows, schema)


def test_difference_and_percent_on_a_gap(spark):
    d = dt.date
    stored = _stored(spark, [(1, d(2020, 1, 1), 1, 1, 100.0), (2, d(2020, 3, 1), 1, 1, 125.0)])
    diff = {r.record_id: r.indicator_mom for r in ts.period_diff(stored).collect()}
    assert diff == {1: None, 2: 25.0}
    pct = ts.filled_pct_changes(stored, ["agency_id", "indicator_id"], "indicator_value",
                                {"mom": 1}, tie="record_id")
    got = {r.month_date: r.mom for r in pct.collect()}
    assert got == {d(2020, 1, 1): None, d(2020, 2, 1): 0.0, d(2020, 3, 1): 25.0}


def test_percent_change_of_zero_base_is_null(spark):
    d = dt.date
    stored = _stored(spark, [(1, d(2020, 1, 1), 1, 1, 0.0), (2, d(2020, 2, 1), 1, 1, 5.0)])
    pct = ts.filled_pct_changes(stored, ["agency_id", "indicator_id"], "indicator_value",
                                {"mom": 1}, tie="record_id")
    assert [r.mom for r in pct.orderBy("month_date").collect()] == [None, None]


def test_month_last_ignores_null_and_nan(spark):
    d = dt.date
    ts_ = dt.datetime(2024, 1, 1)
    obs = spark.createDataFrame(
        [("A", "X", d(2020, 1, 5), 1.0, ts_), ("A", "X", d(2020, 1, 20), 2.0, ts_),
         ("A", "X", d(2020, 1, 31), None, ts_), ("A", "X", d(2020, 1, 30), float("nan"), ts_)],
        "agency_code string, series_code string, obs_date date, value double, fetched_at timestamp")
    got = ts.resample_month_last(obs).collect()
    assert [(r.month_date, r.value) for r in got] == [(d(2020, 1, 1), 2.0)]


def test_wide_takes_each_maximum_separately(spark):
    d = dt.date
    labelled = spark.createDataFrame(
        [(d(2020, 2, 1), 1, "CPIAUCSL", 20.0, 10.0), (d(2020, 2, 1), 1, "CPIAUCSL", 51.0, 1.0)],
        "month_date date, region_id long, indicator_code string, indicator_value double, "
        "indicator_mom double")
    wide = ts.to_wide(labelled, ["month_date", "region_id"], "indicator_code",
                      {"cpi_value": ("CPIAUCSL", "indicator_value"),
                       "cpi_mom": ("CPIAUCSL", "indicator_mom")}).first()
    assert (wide.cpi_value, wide.cpi_mom) == (51.0, 10.0)


def test_features_drop_warm_up_year(spark):
    d = dt.date
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for m in range(14):
        month = d(2020 + m // 12, m % 12 + 1, 1)
        for code in ["CPIAUCSL", "UNRATE", "FEDFUNDS", "INDPRO"]:
            rows.append((code, "A", month, 100.0 + m, t0))
    obs = spark.createDataFrame(rows, "series_code string, agency_code string, obs_date date, "
                                      "value double, fetched_at timestamp")
    feats = macro.features_from(obs).collect()
    assert len(feats) == 2
    assert abs(feats[0].Inflation_YoY - ((112.0 / 100.0 - 1) * 100)) < 1e-9 or \
        abs(feats[1].Inflation_YoY - ((112.0 / 100.0 - 1) * 100)) < 1e-9


def test_describe_quartiles(spark):
    feats = spark.createDataFrame([("A", float(x)) for x in [1, 2, 3, 4]],
                                  "agency_code string, x double")
    long = feats.groupBy("agency_code").agg(
        F.bround(F.stddev_samp("x"), 3).alias("std"),
        F.percentile("x", [0.25, 0.5, 0.75]).alias("q")).first()
    assert long.std == 1.291
    assert list(long.q) == [1.75, 2.5, 3.25]


def test_long_view_keeps_a_stored_nan(spark, small_root):
    t = Tables(spark, small_root)
    stored = t("monthly_macro_indicators").withColumn("indicator_value", F.lit(float("nan")))
    changed = work_folder(spark, "test-root")
    for name in ("source_regions", "source_agencies", "indicators", "daily_news"):
        t(name).write.parquet(table_path(changed, name))
    stored.write.parquet(table_path(changed, "monthly_macro_indicators"))
    rows = macro.monthly_region_long(spark, changed)
    assert not rows.isEmpty()
    assert rows.where("not isnan(indicator_value) or indicator_mom is not null").isEmpty()
