"""Text normalization for titles, model input and file pointers.

Python's ``\\s`` covers Unicode white space and the separators U+001C to
U+001F; Java's does not by default, so the class is spelled out with the
Unicode flag.  Spark's ``trim`` removes only spaces, which is enough once
every run of white space has become one space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentimacro.functions.values import col_

WHITE_SPACE = r"[\s\x{1c}-\x{1f}]"
WS_RUN = r"(?U)" + WHITE_SPACE + "+"
NON_ASCII_RUN = r"[^\x{00}-\x{7f}]+"
EDGE_WS = r"(?U)^" + WHITE_SPACE + "+|" + WHITE_SPACE + "+$"

# Tokens that mark a missing text field in landed CSV files.
MISSING_TOKENS = ["", "NA", "N/A", "NULL", "NaN", "nan", "null"]


def truncate(s, n: int) -> Column:
    """The first ``n`` characters."""
    return F.substring(col_(s), 1, n)


def collapse_ws(s) -> Column:
    """Every run of white space becomes one space, then spaces are trimmed."""
    return F.trim(F.regexp_replace(col_(s), WS_RUN, " "))


def strip_ws(s) -> Column:
    """Leading and trailing white space removed; inner spacing kept."""
    return F.regexp_replace(col_(s), EDGE_WS, "")


def title_key(s, width: int = 500) -> Column:
    """Dedup key of a title: null as empty, spaces collapsed, trimmed, lower-cased, cut."""
    return truncate(F.lower(collapse_ws(F.coalesce(col_(s), F.lit("")))), width)


def raw_title_key(s, width: int = 500) -> Column:
    """Key of a landed title: cut to the stored width first, then as ``title_key``."""
    return title_key(truncate(F.coalesce(col_(s), F.lit("")), width), width)


def match_title(s) -> Column:
    """Title for content lookup: null as empty, only surrounding white space stripped."""
    return strip_ws(F.coalesce(col_(s), F.lit("")))


def clean_text(s) -> Column:
    """Non-ASCII runs to one space, white-space runs to one space, trimmed."""
    return collapse_ws(F.regexp_replace(col_(s), NON_ASCII_RUN, " "))


def model_input(title, body, width: int = 512) -> Column:
    """Cleaned title, '. ', cleaned body, cut to the model's input width."""
    return truncate(F.concat(clean_text(title), F.lit(". "), clean_text(body)), width)


def is_missing(s) -> Column:
    """True for null, empty and the tokens CSV readers treat as missing."""
    s = col_(s)
    return s.isNull() | s.isin(MISSING_TOKENS)


def resolve_path(p) -> Column:
    """Resolve '.' and '..' segments of a slash path as text, without file access.

    A '.' segment is dropped and a '..' removes the segment before it; a '..'
    with nothing (or only kept '..' segments) before it stays.
    """
    segments = F.split(col_(p), "/", -1)
    empty = F.array().cast("array<string>")

    def step(acc, seg):
        removable = (F.size(acc) > 0) & (F.element_at(acc, -1) != F.lit(".."))
        return (F.when(seg == ".", acc)
                .when((seg == "..") & removable, F.slice(acc, 1, F.size(acc) - 1))
                .otherwise(F.concat(acc, F.array(seg))))

    resolved = F.aggregate(segments, empty, step)
    return F.when(col_(p).isNotNull(), F.array_join(resolved, "/"))
