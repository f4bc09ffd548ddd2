"""Seeded catalog rows and the stored schema's column defaults.

Small literal tables (the role catalog, a handful of regions or indicators a
deployment starts with) are created from rows; the defaults the stored
schema declares (creation and update dates, UTC creation time, active flag)
are filled where a row leaves them out.  ``now`` pins those defaults in
tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.sources.tables import ROLES, SCHEMAS

# Descriptions of the three roles of the role catalog.
ROLE_DESCRIPTIONS = {
    "admin": "Sees every region and asset, or those of the regions on the grant",
    "general": "Sees the monthly views and news of granted regions",
    "company": "Sees the assets of granted companies",
}


def with_defaults(df: DataFrame, table: str, now: dt.datetime | None = None) -> DataFrame:
    """Fill the stored schema's defaults for columns missing from ``df`` or null in it."""
    today = F.lit(now.date()) if now else F.current_date()
    stamp = F.lit(now).cast("timestamp") if now else F.current_timestamp()
    defaults = {"created_at": stamp if table == "assets" else today, "updated_at": today,
                "is_active": F.lit(True)}
    out = df
    for field in SCHEMAS[table].fields:
        if field.name in defaults:
            value = defaults[field.name]
            if field.name in out.columns:
                value = F.coalesce(F.col(field.name), value)
            out = out.withColumn(field.name, value.cast(field.dataType))
        elif field.name not in out.columns:
            out = out.withColumn(field.name, F.lit(None).cast(field.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[table].fields])


def seed_table(spark: SparkSession, table: str, rows: list[tuple], columns: list[str],
               now: dt.datetime | None = None) -> DataFrame:
    """A stored table from literal rows naming ``columns``; other columns get defaults."""
    types = {f.name: f.dataType.simpleString() for f in SCHEMAS[table].fields}
    ddl = ", ".join(f"{c} {types[c]}" for c in columns)
    return with_defaults(spark.createDataFrame(rows, ddl), table, now)


def role_table(spark: SparkSession, now: dt.datetime | None = None) -> DataFrame:
    """The role catalog: admin, general and company."""
    rows = [(rid, name, ROLE_DESCRIPTIONS[name]) for rid, name in ROLES]
    return seed_table(spark, "roles", rows, ["role_id", "role_name", "description"], now)
