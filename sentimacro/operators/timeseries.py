"""Time-series operators: month-end resampling, alignment, reshaping and changes.

Every operator partitions by its series key, so the work spreads over series;
per-series windows hold at most one row per month of the series' span.
Aggregations are declarative (``max_by``, conditional ``max``), so Spark runs
them as partial aggregates before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentimacro.functions.values import month_start, nan_to_null, pct_change


def month_last_values(obs: DataFrame, keys: list[str], date: str = "obs_date",
                      value: str = "value", revision: str = "fetched_at") -> DataFrame:
    """Month-end value per series key and month.

    The value of the row with the latest date, then the latest revision time,
    among the month's rows whose value is neither null nor NaN.  Months with no
    such row give no row.  Output: ``keys``, ``month_date``, ``value``.
    """
    v = nan_to_null(value)
    return (obs.where(v.isNotNull())
            .groupBy(*keys, month_start(date).alias("month_date"))
            .agg(F.max_by(v, F.struct(F.col(date), F.col(revision))).alias("value")))


def month_spine(bounds: DataFrame, keys: list[str], first: str = "first_month",
                last: str = "last_month") -> DataFrame:
    """One row per key and month from ``first`` to ``last`` inclusive."""
    months = F.explode(F.sequence(F.col(first), F.col(last), F.expr("INTERVAL 1 MONTH")))
    return bounds.select(*keys, months.alias("month_date"))


def resample_month_last(obs: DataFrame, keys: list[str] = ("agency_code", "series_code"),
                        date: str = "obs_date", value: str = "value",
                        revision: str = "fetched_at") -> DataFrame:
    """Month-end value per series with null rows for empty months inside its span."""
    keys = list(keys)
    values = month_last_values(obs, keys, date, value, revision)
    bounds = values.groupBy(*keys).agg(F.min("month_date").alias("first_month"),
                                       F.max("month_date").alias("last_month"))
    spine = month_spine(bounds, keys)
    return spine.join(values, keys + ["month_date"], "left").select(*keys, "month_date", "value")


def align_series(obs: DataFrame, codes: list[str], keys: list[str] = ("agency_code",),
                 date: str = "obs_date", code: str = "series_code", value: str = "value",
                 revision: str = "fetched_at") -> DataFrame:
    """Outer-align series on date: one value column per code, in one aggregate.

    A (key, date) appears when any row of the listed codes has it, even one
    with only null values; each column holds the value of the latest revision
    among rows with a usable value.
    """
    keys = list(keys)
    v = nan_to_null(value)
    cols = []
    for c in codes:
        hit = (F.col(code) == F.lit(c)) & v.isNotNull()
        cols.append(F.max_by(F.when(hit, v), F.when(hit, F.col(revision))).alias(c))
    return (obs.where(F.col(code).isin(codes))
            .groupBy(*keys, F.col(date))
            .agg(*cols))


def to_long(wide: DataFrame, ids: list[str], codes: list[str], code: str = "series_code",
            value: str = "value", keep_nulls: bool = False) -> DataFrame:
    """Unpivot value columns to (code, value) rows; nulls drop unless kept."""
    long = wide.unpivot(ids, codes, code, value)
    if not keep_nulls:
        long = long.where(nan_to_null(value).isNotNull())
    return long


def wide_to_observations(wide: DataFrame, agency_code: str, fetched_at, codes: list[str],
                         date: str = "Date") -> DataFrame:
    """Observations in the raw feed's long form from a date-indexed wide frame.

    Nulls are kept, so that a load still checks every requested code even when
    all of its values are missing; the load drops them after that check.
    """
    long = to_long(wide, [date], codes, "series_code", "value", keep_nulls=True)
    return long.select("series_code", F.lit(agency_code).alias("agency_code"),
                       F.col(date).cast("date").alias("obs_date"),
                       F.col("value").cast("double").alias("value"),
                       F.lit(fetched_at).cast("timestamp").alias("fetched_at"))


def to_wide(long: DataFrame, keys: list[str], code: str, columns: dict[str, dict[str, str]]
            ) -> DataFrame:
    """Pivot by conditional ``max``: ``columns`` maps output name to (code, source column).

    Each output column takes its own maximum, so a value and its change may
    come from different rows.  Codes not named add no values but still create
    their key's row.
    """
    aggs = [F.max(F.when(F.col(code) == F.lit(c), F.col(src))).alias(out)
            for out, (c, src) in columns.items()]
    return long.groupBy(*keys).agg(*aggs)


def previous_stored(df: DataFrame, keys: list[str], order: str, value: str) -> DataFrame:
    """Adds ``previous_value``: the value at the series' greatest earlier ``order`` date.

    Gaps are not filled.  A range frame that ends one day before the row keeps
    rows sharing a date from seeing each other.
    """
    w = (Window.partitionBy(*keys).orderBy(F.unix_date(F.col(order)))
         .rangeBetween(Window.unboundedPreceding, -1))
    return df.withColumn("previous_value", F.last(F.col(value)).over(w))


def period_diff(df: DataFrame, keys: list[str] = ("agency_id", "indicator_id"),
                order: str = "month_date", value: str = "indicator_value",
                out: str = "indicator_mom") -> DataFrame:
    """Value minus the previous stored value of the same series; NaN counts as null."""
    df = df.withColumn(value, nan_to_null(value))
    df = previous_stored(df, list(keys), order, value)
    return df.withColumn(out, F.col(value) - F.col("previous_value"))


def filled_pct_changes(stored: DataFrame, keys: list[str], value: str, lags: dict[str, int],
                       order: str = "month_date", tie: str | None = None) -> DataFrame:
    """Percent changes over a gap-free monthly index with forward fill.

    Per series, an index runs from the first to the last stored month; each
    month carries the latest non-null value at or before it.  For every index
    month, ``out = (f(m) / f(m - k) - 1) * 100`` for each ``out: k`` in
    ``lags``.  Output: keys, month_date, filled, and one column per lag.
    """
    v = nan_to_null(value)
    month_value = stored.groupBy(*keys, F.col(order).alias("month_date")).agg(
        (F.max_by(v, F.when(v.isNotNull(), F.col(tie))) if tie else F.max(v)).alias("month_value"))
    bounds = month_value.groupBy(*keys).agg(F.min("month_date").alias("first_month"),
                                            F.max("month_date").alias("last_month"))
    spine = month_spine(bounds, keys).join(month_value, keys + ["month_date"], "left")
    w = Window.partitionBy(*keys).orderBy("month_date")
    filled = F.last("month_value", ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = spine.withColumn("filled", filled)
    for name, k in lags.items():
        out = out.withColumn(name, pct_change("filled", F.lag("filled", k).over(w)))
    return out
