"""Dimension joins: labelling observations with agency, region and indicator rows.

``source_regions`` is a fixed catalog (it does not grow with the data), so it
is broadcast explicitly.  Agencies and indicators grow with the number of
series; their join strategy is left to adaptive execution, which broadcasts
them only when the measured shuffle size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def label_observations(macro: DataFrame, agencies: DataFrame, regions: DataFrame,
                       indicators: DataFrame) -> DataFrame:
    """Inner star join: rows whose agency, agency region and indicator all exist."""
    a = agencies.select("agency_id", "agency_code", "agency_name", "region_id")
    r = F.broadcast(regions.select("region_id", "region_code", "region_name", "region_type"))
    i = indicators.select("indicator_id", "indicator_code", "indicator_name", "unit")
    return macro.join(a, "agency_id").join(r, "region_id").join(i, "indicator_id")


def with_region_columns(df: DataFrame, regions: DataFrame,
                        columns=("region_code", "region_name", "region_type"),
                        how: str = "inner") -> DataFrame:
    r = F.broadcast(regions.select("region_id", *columns))
    return df.join(r, "region_id", how)


def natural_key(c):
    """Natural keys compare ignoring case and trailing spaces."""
    return F.lower(F.rtrim(c))


def link_by_name(rows: DataFrame, links: list[tuple], exact: tuple = ()) -> DataFrame:
    """Replace natural-key columns by surrogate ids of dimension rows.

    Each link is ``(row_column, dim, dim_name_column, dim_id_column, optional)``.
    A row whose name matches no dimension row drops silently, as an
    ``INSERT ... SELECT`` over an inner join would; with ``optional`` a null
    name gives a null id instead of dropping the row.  Row columns named in
    ``exact`` compare as they are, the others ignoring case and trailing spaces.
    """
    out = rows
    for row_col, dim, name_col, id_col, optional in links:
        key = f"_key_{row_col}"
        key_of = F.col if row_col in exact else lambda c: natural_key(F.col(c))
        d = dim.select(key_of(name_col).alias(key), F.col(id_col).alias(id_col))
        d = d.groupBy(key).agg(F.min(id_col).alias(id_col))
        out = out.withColumn(key, key_of(row_col))
        if optional:
            out = (out.join(d, key, "left")
                   .where(F.col(row_col).isNull() | F.col(id_col).isNotNull()))
        else:
            out = out.join(d, key)
        out = out.drop(key, row_col)
    return out
