"""Data-quality reports over the dimension, access, series and news tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.operators import quality as q
from sentimacro.operators.ingest import requested_rows, series_candidates
from sentimacro.plans.ingest import CANDIDATES_SQL
from sentimacro.plans.macro import DEFAULT_END, DEFAULT_START
from sentimacro.sources.tables import MAX_LENGTHS, NOT_NULL, ROLES, SCHEMAS, Tables

# (table, key columns, compare ignoring case and trailing spaces)
KEY_RULES = [
    ("source_regions", ["region_id"], False),
    ("source_regions", ["region_code"], False),
    ("source_agencies", ["agency_id"], False),
    ("source_agencies", ["agency_code"], False),
    ("indicators", ["indicator_id"], False),
    ("indicators", ["indicator_code"], False),
    ("monthly_macro_indicators", ["record_id"], False),
    ("monthly_macro_indicators", ["month_date", "agency_id", "indicator_id"], False),
    ("users", ["user_id"], False),
    ("users", ["username"], True),
    ("users", ["email"], True),
    ("companies", ["company_id"], False),
    ("companies", ["company_name"], False),
    ("user_access", ["access_id"], False),
    ("user_access", ["user_id", "role_id", "company_id", "region_id"], False),
    ("daily_news", ["article_id"], False),
    ("assets", ["asset_id"], False),
]

# (child table, column, parent table, parent key); a None parent means the role catalog.
FOREIGN_KEYS = [
    ("source_agencies", "region_id", "source_regions", "region_id"),
    ("daily_news", "region_id", "source_regions", "region_id"),
    ("user_access", "region_id", "source_regions", "region_id"),
    ("assets", "region_id", "source_regions", "region_id"),
    ("monthly_macro_indicators", "agency_id", "source_agencies", "agency_id"),
    ("monthly_macro_indicators", "indicator_id", "indicators", "indicator_id"),
    ("user_access", "user_id", "users", "user_id"),
    ("user_access", "company_id", "companies", "company_id"),
    ("assets", "company_id", "companies", "company_id"),
    ("user_access", "role_id", None, None),
]

ROW_IDS = {"source_regions": "region_id", "source_agencies": "agency_id",
           "indicators": "indicator_id", "monthly_macro_indicators": "record_id",
           "daily_news": "article_id", "users": "user_id", "companies": "company_id",
           "user_access": "access_id", "assets": "asset_id"}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Primary and natural key values held by more than one row.

    Each key reads only its own columns and groups them as they are; text is made for
    repeated values alone.
    """
    t = Tables(spark, root)
    return _union([q.duplicate_keys(t(table, *columns), table, columns, ignore_case)
                   for table, columns, ignore_case in KEY_RULES])


def orphan_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose foreign key names a missing parent row."""
    t = Tables(spark, root)
    frames = []
    for child, column, parent, key in FOREIGN_KEYS:
        rows = t(child, ROW_IDS[child], column)
        if parent is None:
            frames.append(q.orphans(rows, child, column, ROW_IDS[child],
                                    allowed=[rid for rid, _ in ROLES]))
        else:
            frames.append(q.orphans(rows, child, column, ROW_IDS[child], t(parent, key), key))
    return _union(frames)


def domain_violation_report(spark: SparkSession, root: str) -> DataFrame:
    """Regions whose type is neither country nor continent."""
    regions = Tables(spark, root)("source_regions", "region_id", "region_code", "region_type")
    return q.domain_violations(regions, "region_type", ["country", "continent"])


def column_violation_report(spark: SparkSession, root: str) -> DataFrame:
    """Cells that break a not-null rule or a maximum text length."""
    t = Tables(spark, root)
    return _union([q.column_violations(t(table), table, ROW_IDS[table]) for table in NOT_NULL])


def asset_insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Assets an insert-if-absent load in id order would reject, and the kept id."""
    assets = Tables(spark, root)("assets", "asset_id", "asset_name", "as_of_date")
    return q.insert_if_absent_rejects(assets, ["asset_name", "as_of_date"], "asset_id").select(
        "asset_id", "asset_name", "as_of_date", "kept_asset_id")


def ignored_revisions(spark: SparkSession, root: str, codes=None, start=DEFAULT_START,
                      end=DEFAULT_END) -> DataFrame:
    """Stored values the raw feed now reports differently, left unchanged by the load."""
    t = Tables(spark, root)
    rows = requested_rows(t("series_observations"), codes, start, end)
    cand = series_candidates(rows, t("source_agencies"), t("indicators"))
    stored = t("monthly_macro_indicators")
    keys = ["month_date", "agency_id", "indicator_id"]
    joined = stored.join(cand.withColumnRenamed("indicator_value", "incoming_value"), keys)
    stored_v = F.col("indicator_value")
    differs = stored_v.isNull() | (stored_v != F.col("incoming_value"))
    return joined.where(differs).select("record_id", stored_v.alias("stored_value"),
                                        "incoming_value")


# ---------------------------------------------------------------- the same results in SQL

DOMAIN_VIOLATION_REPORT_SQL = """
SELECT region_id, region_code, region_type FROM source_regions
WHERE lower(rtrim(region_type)) NOT IN ('country', 'continent')
"""

ASSET_INSERT_IF_ABSENT_SQL = """
SELECT a.asset_id, a.asset_name, a.as_of_date,
       (SELECT min(b.asset_id) FROM assets b
        WHERE b.asset_name = a.asset_name AND b.as_of_date = a.as_of_date) AS kept_asset_id
FROM assets a
WHERE EXISTS (SELECT 1 FROM assets b WHERE b.asset_name = a.asset_name
              AND b.as_of_date = a.as_of_date AND b.asset_id < a.asset_id)
"""

ORPHAN_REPORT_SQL = """
SELECT 'source_agencies' AS table_name, 'region_id' AS column_name, agency_id AS row_id,
       region_id AS missing_id FROM source_agencies
WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM source_regions)
UNION ALL
SELECT 'daily_news', 'region_id', article_id, region_id FROM daily_news
WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM source_regions)
UNION ALL
SELECT 'user_access', 'region_id', access_id, region_id FROM user_access
WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM source_regions)
UNION ALL
SELECT 'assets', 'region_id', asset_id, region_id FROM assets
WHERE region_id IS NOT NULL AND region_id NOT IN (SELECT region_id FROM source_regions)
UNION ALL
SELECT 'monthly_macro_indicators', 'agency_id', record_id, agency_id FROM monthly_macro_indicators
WHERE agency_id NOT IN (SELECT agency_id FROM source_agencies)
UNION ALL
SELECT 'monthly_macro_indicators', 'indicator_id', record_id, indicator_id
FROM monthly_macro_indicators WHERE indicator_id NOT IN (SELECT indicator_id FROM indicators)
UNION ALL
SELECT 'user_access', 'user_id', access_id, user_id FROM user_access
WHERE user_id NOT IN (SELECT user_id FROM users)
UNION ALL
SELECT 'user_access', 'company_id', access_id, company_id FROM user_access
WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies)
UNION ALL
SELECT 'assets', 'company_id', asset_id, company_id FROM assets
WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM companies)
UNION ALL
SELECT 'user_access', 'role_id', access_id, role_id FROM user_access
WHERE role_id NOT IN (1, 2, 3)
"""

IGNORED_REVISIONS_SQL = f"""
WITH cand AS ({CANDIDATES_SQL})
SELECT m.record_id, m.indicator_value AS stored_value, c.indicator_value AS incoming_value
FROM monthly_macro_indicators m
JOIN cand c ON c.month_date = m.month_date AND c.agency_id = m.agency_id
           AND c.indicator_id = m.indicator_id
WHERE m.indicator_value IS NULL OR m.indicator_value <> c.indicator_value
"""


def _key_text_sql(col: str, dtype: str, ignore_case: bool) -> str:
    if dtype == "date":
        text = f"strftime({col}, '%Y-%m-%d')"
    elif ignore_case:
        text = f"lower(rtrim({col}))"
    else:
        text = f"CAST({col} AS VARCHAR)"
    return f"coalesce({text}, 'NULL')"


def _duplicate_key_sql() -> str:
    parts = []
    for table, cols, ci in KEY_RULES:
        types = {f.name: f.dataType.simpleString() for f in SCHEMAS[table].fields}
        texts = [_key_text_sql(c, types[c], ci) for c in cols]
        parts.append(f"SELECT '{table}' AS table_name, '{','.join(cols)}' AS key_columns, "
                     f"concat_ws('|', {', '.join(texts)}) AS key_text, count(*) AS row_count "
                     f"FROM {table} GROUP BY {', '.join(texts)} HAVING count(*) > 1")
    return "\nUNION ALL\n".join(parts)


def _column_violation_sql() -> str:
    parts = []
    for table, cols in NOT_NULL.items():
        rid = ROW_IDS[table]
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {rid} AS row_id, "
                         f"'null' AS problem FROM {table} WHERE {c} IS NULL")
        for c, n in MAX_LENGTHS.get(table, {}).items():
            parts.append(f"SELECT '{table}', '{c}', {rid}, 'too_long' FROM {table} "
                         f"WHERE length({c}) > {n}")
    return "\nUNION ALL\n".join(parts)


DUPLICATE_KEY_REPORT_SQL = _duplicate_key_sql()
COLUMN_VIOLATION_REPORT_SQL = _column_violation_sql()
