"""Properties on generated tables: round trips and invariance under repartitioning."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sentimacro.operators import scoring as sc
from sentimacro.operators import timeseries as ts
from sentimacro.operators.ids import assign_ids
from sentimacro.plans import news
from sentimacro.sources.tables import table_path

from conftest import spark_rows

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.one_of(st.none(), st.floats(-1e6, 1e6, allow_nan=False))


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 40), values, values), min_size=1,
                max_size=30, unique_by=lambda r: (r[0], r[1])))
def test_unpivot_reverses_pivot_for_values(spark, rows):
    wide = spark.createDataFrame(
        [(f"a{a}", dt.date(2000, 1, 1) + dt.timedelta(days=d), x, y) for a, d, x, y in rows],
        "agency_code string, obs_date date, X double, Y double")
    long = ts.to_long(wide, ["agency_code", "obs_date"], ["X", "Y"])
    back = ts.to_wide(long, ["agency_code", "obs_date"], "series_code",
                      {"X": ("X", "value"), "Y": ("Y", "value")})
    kept = wide.where("X IS NOT NULL OR Y IS NOT NULL")
    assert spark_rows(back.select(*kept.columns)) == spark_rows(kept)


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), min_size=0, max_size=60),
       st.integers(1, 7))
def test_ids_are_dense_ordered_and_partition_free(spark, rows, parts):
    df = spark.createDataFrame(rows or [(0, 0)], "a long, b long")
    if not rows:
        df = df.limit(0)
    got = assign_ids(df.repartition(parts), ["a", "b"], "id", 100, partitions=parts).collect()
    ids = sorted(r.id for r in got)
    assert ids == list(range(101, 101 + len(rows)))
    by_id = [(r.a, r.b) for r in sorted(got, key=lambda r: r.id)]
    assert by_id == sorted(rows)


@SETTINGS
@given(st.integers(1, 9))
def test_month_last_ignores_partitioning(spark, small_root, parts):
    obs = spark.read.parquet(table_path(small_root, "series_observations"))
    one = ts.resample_month_last(obs)
    many = ts.resample_month_last(obs.repartition(parts))
    assert spark_rows(one) == spark_rows(many)


def test_resumed_scoring_equals_one_shot(spark, small_root):
    prepared = news.prepare_news_for_scoring(spark, small_root)
    once = sc.score_articles(prepared).select("article_id", "probs", "sentiment_score", "label")
    store = tempfile.mkdtemp(prefix="resume-")
    empty = spark.read.parquet(table_path(small_root, "model_outputs")).limit(0)
    empty.write.parquet(table_path(store, "model_outputs"))
    news.run_resumable_scoring(spark, small_root, store, factory=sc.char_count_scorer)
    done = spark.read.parquet(table_path(store, "model_outputs"))
    resumed = sc.checkpoint_scores(done).join(done.select("article_id", "probs"), "article_id")
    got = resumed.select("article_id", "probs", "sentiment_score", "label")
    assert spark_rows(got) == spark_rows(once.dropDuplicates(["article_id"]))
