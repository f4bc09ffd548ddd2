"""Shared fixtures: one local Spark session, data folders and a DuckDB comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from sentimacro.session import build_session

TABLE_NAMES = ["source_regions", "source_agencies", "indicators", "series_observations",
               "monthly_macro_indicators", "raw_news", "model_outputs", "daily_news", "users",
               "companies", "user_access", "assets", "asset_arrivals", "grant_requests"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="sentimacro-test-ckpt-")
    session = build_session("local[4]", shuffle_partitions=4,
                            conf={"spark.checkpoint.dir": ckpt,
                                  "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="wh-")})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_root():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(root, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of(records, columns):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c]) for c in columns))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(df):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


@pytest.fixture(scope="session")
def same_as_sql(duck):
    """Assert that a Spark DataFrame holds the same rows as a DuckDB statement."""

    def check(df, sql, columns=None):
        cols, got = spark_rows(df if columns is None else df.select(*columns))
        cur = duck.execute(sql)
        names = [d[0] for d in cur.description]
        want = rows_of([dict(zip(names, r)) for r in cur.fetchall()], cols)
        assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
        for g, w in zip(got, want):
            assert g == w, f"{g} != {w}"
        return len(got)

    return check
