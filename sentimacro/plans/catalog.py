"""Publishing: namespaces, stored tables and the analytic and access views.

Stored tables become external catalog tables over their Parquet paths
(created only when absent); views are replaced on every call, as temporary
views named ``<namespace>_<view>`` because a DataFrame plan cannot be stored
as a permanent view.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.plans import access, macro
from sentimacro.session import work_folder
from sentimacro.sources.tables import table_path

NAMESPACES = {
    "core": ["source_regions", "source_agencies", "indicators", "monthly_macro_indicators",
             "daily_news", "assets"],
    "auth": ["users", "companies", "user_access"],
    "analytics": [],
}

VIEWS = {
    "analytics": {"monthly_region_long": macro.monthly_region_long,
                  "monthly_region_wide": macro.monthly_region_wide},
    "auth": {"user_permissions": access.user_permissions,
             "user_access_summary": access.user_access_summary,
             "user_login": access.user_login_view},
}


def _entry(rows: DataFrame, namespace: str, name: str, kind: str, location: str | None) -> DataFrame:
    return rows.select(F.lit(namespace).alias("namespace"), F.lit(name).alias("name"),
                       F.lit(kind).alias("kind"), F.lit(location).cast("string").alias("location"),
                       "row_count")


def publish_catalog(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Create namespaces and absent tables, replace views; list what is published.

    Tables come with the location that the catalog reads them from, which an earlier call
    may have set, and their rows there.
    """
    base = location or work_folder(spark, "catalog")
    listed = []
    for ns, tables in NAMESPACES.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{base}/{ns}.db'")
        for name in tables:
            path = table_path(root, name)
            spark.sql(f"CREATE TABLE IF NOT EXISTS {ns}.{name} USING parquet "
                      f"OPTIONS (path '{path}')")
            described = spark.sql(f"DESCRIBE TABLE EXTENDED {ns}.{name}")
            location = described.where("col_name = 'Location'").first().data_type
            rows = spark.table(f"{ns}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
            listed.append(_entry(rows, ns, name, "table", location))
    for ns, views in VIEWS.items():
        for name, build in views.items():
            build(spark, root).createOrReplaceTempView(f"{ns}_{name}")
            uncounted = spark.range(1).select(F.lit(None).cast("long").alias("row_count"))
            listed.append(_entry(uncounted, ns, name, "view", None))
    return reduce(DataFrame.unionByName, listed)
