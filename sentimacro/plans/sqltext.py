"""Reusable DuckDB text fragments for the SQL that restates the plans' results.

They restate the column rules in DuckDB's dialect: RE2 regular expressions,
where ``\\s`` is ASCII only, so the white-space class is spelled out.
"""

from __future__ import annotations

WS_CLASS = r"[\s\x0b\x1c-\x1f\x85\p{Z}]"
DAY_FIRST_RE = r"^(\d{1,2})/(\d{1,2})/(\d{4})( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?$"
ISO_RE = r"^(\d{4})-(\d{2})-(\d{2})$"


def day_first_date(col: str) -> str:
    """DuckDB expression: the day-first or ISO date named by ``col``, or NULL."""
    t = f"trim({col})"
    return (f"CASE WHEN regexp_matches({t}, '{DAY_FIRST_RE}') THEN TRY_CAST("
            f"regexp_extract({t}, '{DAY_FIRST_RE}', 3) || '-' || "
            f"lpad(regexp_extract({t}, '{DAY_FIRST_RE}', 2), 2, '0') || '-' || "
            f"lpad(regexp_extract({t}, '{DAY_FIRST_RE}', 1), 2, '0') AS DATE) "
            f"WHEN regexp_matches({t}, '{ISO_RE}') THEN TRY_CAST({t} AS DATE) END")


def title_key(col: str) -> str:
    """DuckDB expression: null to empty, spaces collapsed, trimmed, lower-cased, cut to 500."""
    return (f"substr(lower(trim(regexp_replace(coalesce({col}, ''), '{WS_CLASS}+', ' ', 'g'))), "
            f"1, 500)")


def missing(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'nan', 'null'))"


def no_nan(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def net_score(probs: str) -> str:
    return (f"coalesce(list_sum([p.score FOR p IN {probs} IF p.label = 'positive']), 0) - "
            f"coalesce(list_sum([p.score FOR p IN {probs} IF p.label = 'negative']), 0)")


def top_label(probs: str) -> str:
    return (f"[p.label FOR p IN {probs} IF p.score = list_max([q.score FOR q IN {probs}])][1]")
