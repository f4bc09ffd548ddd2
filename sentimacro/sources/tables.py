"""Stored tables: schemas, widths and the scan helper.

A table named ``name`` lives at ``<root>/<name>.parquet``; that path may be a
single Parquet file or a folder of part files written by a load.  Scans
select only the columns a job needs, so Parquet column pruning and filter
pushdown reach the files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, D, DBL, B, TS = (T.LongType(), T.StringType(), T.DateType(), T.DoubleType(),
                       T.BooleanType(), T.TimestampType())


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PROBS = T.ArrayType(T.StructType([T.StructField("label", S), T.StructField("score", DBL)]))

SCHEMAS: dict[str, T.StructType] = {
    "source_regions": _schema(("region_id", L), ("region_code", S), ("region_name", S),
                              ("region_type", S), ("created_at", D)),
    "source_agencies": _schema(("agency_id", L), ("agency_code", S), ("agency_name", S),
                               ("region_id", L)),
    "indicators": _schema(("indicator_id", L), ("indicator_code", S), ("indicator_name", S),
                          ("unit", S)),
    "series_observations": _schema(("series_code", S), ("agency_code", S), ("obs_date", D),
                                   ("value", DBL), ("fetched_at", TS)),
    "monthly_macro_indicators": _schema(("record_id", L), ("month_date", D), ("agency_id", L),
                                        ("indicator_id", L), ("indicator_value", DBL)),
    "raw_news": _schema(("source_file", S), ("row_no", L), ("article_id", L), ("title", S),
                        ("tag", S), ("time_text", S), ("content", S)),
    "model_outputs": _schema(("article_id", L), ("batch_no", L), ("model_id", S),
                             ("scored_at", TS), ("probs", PROBS), ("error", S)),
    "daily_news": _schema(("article_id", L), ("news_date", D), ("title", S), ("source_name", S),
                          ("region_id", L), ("sentiment_score", DBL), ("sentiment_label", S),
                          ("lake_pointer_url", S)),
    "users": _schema(("user_id", L), ("username", S), ("password_hash", S), ("salt", S),
                     ("email", S), ("first_name", S), ("last_name", S), ("is_active", B),
                     ("created_at", D), ("updated_at", D)),
    "companies": _schema(("company_id", L), ("company_name", S), ("created_at", D)),
    "user_access": _schema(("access_id", L), ("user_id", L), ("role_id", L), ("company_id", L),
                           ("region_id", L), ("created_at", D)),
    "assets": _schema(("asset_id", L), ("asset_name", S), ("asset_class", S), ("region_id", L),
                      ("company_id", L), ("market_value", T.DecimalType(18, 2)),
                      ("currency_code", S), ("as_of_date", D), ("notes", S), ("created_at", TS)),
    "roles": _schema(("role_id", L), ("role_name", S), ("description", S), ("created_at", D)),
}

# Maximum text lengths of the stored schema, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "source_regions": {"region_code": 10, "region_name": 100, "region_type": 20},
    "source_agencies": {"agency_code": 50, "agency_name": 200},
    "indicators": {"indicator_code": 100, "indicator_name": 200, "unit": 50},
    "daily_news": {"title": 500, "source_name": 100, "sentiment_label": 50,
                   "lake_pointer_url": 500},
    "users": {"username": 100, "password_hash": 255, "salt": 255, "email": 255,
              "first_name": 100, "last_name": 100},
    "companies": {"company_name": 200},
    "assets": {"asset_name": 200, "asset_class": 100, "currency_code": 3, "notes": 500},
}

# Columns that must never be null in the stored schema.
NOT_NULL: dict[str, list[str]] = {
    "source_regions": ["region_id", "region_code", "region_name", "region_type", "created_at"],
    "source_agencies": ["agency_id", "agency_code", "agency_name", "region_id"],
    "indicators": ["indicator_id", "indicator_code", "indicator_name"],
    "monthly_macro_indicators": ["record_id", "month_date", "agency_id", "indicator_id"],
    "daily_news": ["article_id", "news_date"],
    "users": ["user_id", "username", "password_hash", "salt", "email", "is_active",
              "created_at", "updated_at"],
    "companies": ["company_id", "company_name", "created_at"],
    "user_access": ["access_id", "user_id", "role_id", "created_at"],
    "assets": ["asset_id", "asset_name", "asset_class", "as_of_date", "created_at"],
}

# The role catalog: ids and names of the three roles a grant can carry.
ROLES = [(1, "admin"), (2, "general"), (3, "company")]

# The four headline series and the wide column pair each one fills.
HEADLINE_CODES = ["CPIAUCSL", "UNRATE", "FEDFUNDS", "INDPRO"]
WIDE_COLUMNS = {
    "CPIAUCSL": ("cpi_value", "cpi_mom"),
    "UNRATE": ("unemployment_rate", "unemployment_rate_mom"),
    "FEDFUNDS": ("fed_funds_rate", "fed_funds_rate_mom"),
    "INDPRO": ("industrial_production_value", "industrial_production_mom"),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Scan a stored table, keeping only ``columns`` when given.

    Known tables are read with their declared schema, which skips the footer
    inference job a schema-less read starts.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def stored_or_empty(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A known table of a store; one that was never written has no rows."""
    try:
        return read_table(spark, root, name)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy access to the tables under one root folder.

    ``loaded`` gives DataFrames that stand in for the tables of their names.
    """

    def __init__(self, spark: SparkSession, root: str, loaded: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.loaded = loaded or {}

    def __call__(self, name: str, *columns: str) -> DataFrame:
        if name in self.loaded:
            return self.loaded[name].select(*columns or "*")
        return read_table(self.spark, self.root, name, list(columns) or None)
