"""Integrity rules as reports of violating rows.

Parquet tables enforce no keys or checks, so each rule is a query that
returns the rows breaking it; loaders refuse to write when any exist.  Each
rule reads its table once: key rules are one grouped aggregate, column rules
one projection that emits a row per broken cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimacro.sources.tables import MAX_LENGTHS, NOT_NULL


def _as_text(c: str, dtype: str):
    text = F.date_format(c, "yyyy-MM-dd") if dtype == "date" else F.col(c).cast("string")
    return F.coalesce(text, F.lit("NULL"))


def duplicate_keys(df: DataFrame, table: str, columns: list[str],
                   ignore_case: bool = False) -> DataFrame:
    """Key values held by two or more rows; nulls count as equal to each other."""
    keys = df.select(*[F.lower(F.rtrim(c)).alias(c) if ignore_case else c for c in columns])
    held = keys.groupBy(*columns).agg(F.count(F.lit(1)).alias("row_count")).where("row_count > 1")
    return held.select(F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("key_columns"),
                       F.concat_ws("|", *[_as_text(c, dtype) for c, dtype in keys.dtypes]).alias("key_text"),
                       "row_count")


def orphans(child: DataFrame, table: str, column: str, row_id: str,
            parent: DataFrame | None = None, parent_key: str | None = None,
            allowed: list | None = None) -> DataFrame:
    """Child rows whose non-null ``column`` names no parent key (or no allowed value)."""
    rows = child.where(F.col(column).isNotNull()).select(
        F.col(row_id).cast("long").alias("row_id"), F.col(column).cast("long").alias("missing_id"))
    if allowed is not None:
        bad = rows.where(~F.col("missing_id").isin(allowed))
    else:
        keys = parent.select(F.col(parent_key).cast("long").alias("missing_id")).distinct()
        bad = rows.join(keys, "missing_id", "left_anti")
    return bad.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                      "row_id", "missing_id")


def domain_violations(df: DataFrame, column: str, allowed: list[str],
                      ignore_case: bool = True) -> DataFrame:
    """Rows whose ``column`` is outside ``allowed`` (case and trailing spaces ignored)."""
    value = F.lower(F.rtrim(F.col(column))) if ignore_case else F.col(column)
    wanted = [a.lower() for a in allowed] if ignore_case else allowed
    return df.where(value.isNull() | ~value.isin(wanted))


def column_violations(df: DataFrame, table: str, row_id: str,
                      not_null: list[str] | None = None,
                      max_lengths: dict[str, int] | None = None) -> DataFrame:
    """One row per broken cell: (table_name, column_name, row_id, problem)."""
    not_null = NOT_NULL.get(table, []) if not_null is None else not_null
    max_lengths = MAX_LENGTHS.get(table, {}) if max_lengths is None else max_lengths
    checks = []
    for c in not_null:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"),
                                                         F.lit("null").alias("problem"))))
    for c, n in max_lengths.items():
        checks.append(F.when(F.length(F.col(c)) > n, F.struct(F.lit(c).alias("column_name"),
                                                               F.lit("too_long").alias("problem"))))
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, row_id long, problem string")
    broken = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return (df.select(F.col(row_id).cast("long").alias("row_id"), F.explode(broken).alias("_v"))
            .select(F.lit(table).alias("table_name"), F.col("_v.column_name").alias("column_name"),
                    "row_id", F.col("_v.problem").alias("problem")))


def insert_if_absent_rejects(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Rows an insert-if-absent load in ``order`` would reject, with the kept row's id."""
    kept = df.groupBy(*keys).agg(F.min(order).alias("kept_" + order))
    return (df.select(order, *keys).join(kept, keys)
            .where(F.col(order) != F.col("kept_" + order)))
