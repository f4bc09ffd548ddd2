"""Day-first date reading for landed news.

Accepted, after trimming: ``d/M/yyyy`` with one or two digit day and month,
optionally followed by a space and ``H:mm`` or ``H:mm:ss``, or ISO
``yyyy-MM-dd``.  The text must name a real calendar date (31/02/2019 does
not).  The lenient form gives null; the strict form fails the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentimacro.functions.values import col_

DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: ([01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)?$"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"


def parse_day_first(s) -> Column:
    """The date named by ``s``, or null when it is not readable."""
    t = F.trim(col_(s))
    dmy = t.rlike(DAY_FIRST)
    iso = t.rlike(ISO_DATE)
    day = F.when(dmy, F.regexp_extract(t, DAY_FIRST, 1)).when(iso, F.regexp_extract(t, ISO_DATE, 3))
    month = F.when(dmy, F.regexp_extract(t, DAY_FIRST, 2)).when(iso, F.regexp_extract(t, ISO_DATE, 2))
    year = F.when(dmy, F.regexp_extract(t, DAY_FIRST, 3)).when(iso, F.regexp_extract(t, ISO_DATE, 1))
    iso_text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(dmy | iso, F.try_to_date(iso_text, "yyyy-MM-dd"))


def parse_day_first_strict(s) -> Column:
    """As ``parse_day_first``, but a present, unreadable text fails the query."""
    parsed = parse_day_first(s)
    return F.when(col_(s).isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("unreadable date: "), col_(s))).cast("date"))
