"""Features against a pandas brute force; sketches against exact answers within their bounds."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sentimacro.functions.text import raw_title_key, title_key
from sentimacro.plans import macro, news, retrieval
from sentimacro.sources.tables import table_path

CODES = ["CPIAUCSL", "UNRATE", "FEDFUNDS", "INDPRO"]


def _pandas_features(obs: pd.DataFrame) -> pd.DataFrame:
    obs = obs[obs.series_code.isin(CODES) & obs.value.notna()].copy()
    obs["month"] = pd.to_datetime(obs.obs_date).dt.to_period("M").dt.to_timestamp()
    obs = obs.sort_values(["obs_date", "fetched_at"])
    best = obs.groupby(["agency_code", "series_code", "month"]).tail(1)
    out = []
    for agency, g in best.groupby("agency_code"):
        wide = g.pivot(index="month", columns="series_code", values="value")
        wide = wide.reindex(columns=CODES)
        wide = wide.reindex(pd.date_range(wide.index.min(), wide.index.max(), freq="MS"))
        cpi, ip = wide.CPIAUCSL.ffill(), wide.INDPRO.ffill()
        with np.errstate(divide="ignore", invalid="ignore"):
            wide["Inflation_MoM"] = (cpi / cpi.shift(1) - 1) * 100
            wide["Inflation_YoY"] = (cpi / cpi.shift(12) - 1) * 100
            wide["IP_MoM"] = (ip / ip.shift(1) - 1) * 100
        wide = wide.replace([np.inf, -np.inf], np.nan).dropna()
        wide["agency_code"] = agency
        out.append(wide.rename_axis("month_date").reset_index())
    return pd.concat(out, ignore_index=True)


def _close(a, b, tol=1e-9):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return abs(a - b) <= tol * max(1.0, abs(b))


def test_macro_features_against_pandas(spark, root):
    obs = pd.read_parquet(table_path(root, "series_observations"))
    want = _pandas_features(obs)
    got = macro.macro_features(spark, root).toPandas()
    assert len(got) == len(want) > 0
    got["month_date"] = pd.to_datetime(got.month_date)
    merged = want.merge(got, on=["agency_code", "month_date"], suffixes=("_w", "_g"))
    assert len(merged) == len(want)
    for c in macro.FEATURE_COLUMNS:
        assert all(_close(g, w) for g, w in zip(merged[c + "_g"], merged[c + "_w"])), c


def test_describe_against_pandas(spark, root):
    obs = pd.read_parquet(table_path(root, "series_observations"))
    feats = _pandas_features(obs)
    got = {(r.agency_code, r.column_name): r for r in macro.describe_features(spark, root).collect()}
    n = 0
    for agency, g in feats.groupby("agency_code"):
        d = g[macro.FEATURE_COLUMNS].describe()
        for c in macro.FEATURE_COLUMNS:
            r = got[(agency, c)]
            assert r.n == int(d.loc["count", c])
            for stat, field in [("mean", "mean"), ("std", "std"), ("min", "min"), ("25%", "p25"),
                                ("50%", "p50"), ("75%", "p75"), ("max", "max")]:
                w = d.loc[stat, c]
                if isinstance(w, float) and math.isnan(w):
                    assert getattr(r, field) is None
                else:
                    assert abs(getattr(r, field) - round(w, 3)) <= 0.0011, (agency, c, field)
            n += 1
    assert n == len(got)


def test_research_dataset_against_pandas(spark, root):
    obs = pd.read_parquet(table_path(root, "series_observations"))
    feats = _pandas_features(obs)
    feats = feats[feats.month_date <= pd.Timestamp("2023-07-01")]
    dn = pd.read_parquet(table_path(root, "daily_news"))
    dn["month_date"] = pd.to_datetime(dn.news_date).dt.to_period("M").dt.to_timestamp()
    vol = dn.groupby("month_date").sentiment_score.agg(["mean", "count"]).reset_index()
    want = feats.merge(vol, on="month_date", how="left")
    got = macro.research_dataset(spark, root).toPandas()
    got["month_date"] = pd.to_datetime(got.month_date)
    merged = want.merge(got, on=["agency_code", "month_date"])
    assert len(merged) == len(want) == len(got)
    assert all(_close(g, w) for g, w in zip(merged.News_Sentiment, merged["mean"]))
    counts = merged.Article_Count.fillna(-1).astype(int)
    assert (counts == merged["count"].fillna(-1).astype(int)).all()
    cov = {r.agency_code: r for r in macro.sentiment_coverage(spark, root).collect()}
    for agency, g in merged.groupby("agency_code"):
        assert cov[agency].total_months == len(g)
        assert cov[agency].months_with_sentiment == int(g["mean"].notna().sum())


def test_distinct_titles_within_bound(spark, root):
    exact = (spark.read.parquet(table_path(root, "daily_news"))
             .selectExpr("trunc(news_date, 'MM') AS month_date", "title")
             .withColumn("k", title_key("title")).groupBy("month_date")
             .agg(F.countDistinct("k").alias("n")))
    exact = {r.month_date: r.n for r in exact.collect()}
    for r in news.approx_distinct_titles_per_month(spark, root).collect():
        assert abs(r.approx_distinct_titles - exact[r.month_date]) <= max(2, 0.05 * exact[r.month_date])


def test_quantiles_within_bound(spark, root):
    dn = pd.read_parquet(table_path(root, "daily_news"))
    dn = dn[dn.region_id.notna() & dn.sentiment_score.notna()]
    for r in news.approx_sentiment_quantiles(spark, root).collect():
        scores = np.sort(dn[dn.region_id == r.region_id].sentiment_score.to_numpy())
        n = len(scores)
        assert r.scored_count == n
        slack = max(1, 0.01 * n)
        for q, v in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            positions = np.nonzero(scores == v)[0] + 1
            assert len(positions) and min(abs(positions - q * n)) <= slack + 1


def test_top_titles_within_bound(spark, root):
    raw = spark.read.parquet(table_path(root, "raw_news"))
    total = raw.count()
    exact = {r.k: r["count"] for r in raw.select(raw_title_key("title").alias("k"))
             .groupBy("k").count().collect()}
    top = news.approx_top_titles(spark, root).collect()
    listed = {r.title_key for r in top}
    for r in top:
        assert abs(r.est_count - exact[r.title_key]) <= 0.001 * total
    heavy = {k for k, c in exact.items() if c > 0.01 * total}
    assert heavy <= listed or len(listed) == 10


def _resolve(p):
    out = []
    for seg in p.split("/"):
        if seg == ".":
            continue
        if seg == ".." and out and out[-1] != "..":
            out.pop()
        else:
            out.append(seg)
    return "/".join(out)


def test_allowed_pointers_against_python(spark, root):
    dn = pd.read_parquet(table_path(root, "daily_news"))
    files = set(pd.read_parquet(table_path(root, "raw_news")).source_file)
    want = {a: (_resolve(p), _resolve(p).startswith("lake/") and _resolve(p) in files)
            for a, p in zip(dn.article_id, dn.lake_pointer_url) if isinstance(p, str)}
    got = {r.article_id: (r.resolved_path, r.allowed)
           for r in retrieval.allowed_article_pointers(spark, root).collect()}
    assert got == want
    assert any(not ok for _, ok in got.values()) and any(ok for _, ok in got.values())
