"""Column expressions for numbers, dates and display text.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so that averages skip it and it cannot win a max."""
    c = col_(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def month_start(d) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(col_(d), "MM")


def pct_change(value, base) -> Column:
    """(value / base - 1) * 100; null when either is null or the base is 0."""
    return (F.try_divide(col_(value), col_(base)) - F.lit(1.0)) * F.lit(100.0)


def sign_class(x) -> Column:
    """'positive' for x >= 0, 'negative' below 0, null for null."""
    x = col_(x)
    return F.when(x >= 0, F.lit("positive")).when(x < 0, F.lit("negative"))


def null_if_empty_list(arr) -> Column:
    """A sorted, ', '-joined text of an array; null when the array is empty."""
    arr = col_(arr)
    return F.when(F.size(arr) > 0, F.array_join(F.array_sort(arr), ", "))


def display_date(d) -> Column:
    """A date as two-digit day, English month abbreviation and year: 03 Feb 2020."""
    return F.date_format(col_(d), "dd MMM yyyy")


DASH = "—"


def text_or_dash(s) -> Column:
    s = col_(s)
    return F.when(s.isNull() | (s == ""), F.lit(DASH)).otherwise(s)


def score_text(label, score) -> Column:
    """'label (0.125)' with three decimals, half to even; the label alone without a score.

    The exact binary value is rounded.  The score is split into two parts whose
    products with 1000 are exact, and the sign of what they leave over a half decides.
    """
    lab = text_or_dash(label)
    sc = nan_to_null(score)
    high = F.rint(sc * float(1 << 26)) / float(1 << 26)
    thousandths = F.floor(high * 1000).cast("double")
    over = (high * 1000 - thousandths - 0.5) + (sc - high) * 1000
    up = (over > 0) | ((over == 0) & (thousandths % 2 != 0))
    shown = F.format_string("%.3f", (thousandths + F.when(up, 1.0).otherwise(0.0)) / 1000)
    return F.when(sc.isNull(), lab).otherwise(F.concat(lab, F.lit(" ("), shown, F.lit(")")))
