"""Retrieval: entitled slices, paging and lookup of article content in landed files.

File pointers are never opened.  A pointer is usable only when its textually
resolved path is under the lake root and equals a landed ``source_file``;
content is then found by joining stored articles to landed rows, so no path
taken from a row reaches a file system call.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentimacro.functions.dates import parse_day_first
from sentimacro.functions.text import match_title, resolve_path

NEWS_COLUMNS = ["article_id", "news_date", "title", "source_name", "region_id",
                "sentiment_score", "sentiment_label", "lake_pointer_url"]


def news_order() -> list:
    """Newest first, then the highest id first, so ties are repeatable."""
    return [F.col("news_date").desc(), F.col("article_id").desc()]


def in_regions(df: DataFrame, region_ids, column: str = "region_id") -> DataFrame:
    """Rows whose region is listed; an empty or missing list means no filter."""
    if not region_ids:
        return df
    return df.where(F.col(column).isin([int(r) for r in region_ids]))


def choose_regions(visible: DataFrame, choice: str = "Global") -> DataFrame:
    """'Global' keeps every visible region; another name keeps that region only."""
    if choice == "Global":
        return visible
    return visible.where(F.col("region_name") == choice)


def news_slice(news: DataFrame, selected: DataFrame, start, end) -> DataFrame:
    """News in [start, end] whose region is selected; null-region news never appears."""
    # At most the fixed region catalog, so the news never moves for it.
    s = F.broadcast(selected.select("region_id").distinct())
    return (news.where(F.col("news_date").between(F.lit(start), F.lit(end)))
            .join(s, "region_id", "left_semi").select(*NEWS_COLUMNS))


def top_n(df: DataFrame, order: list, n: int = 5, tail: bool = False) -> DataFrame:
    """The first n rows in ``order``, or the last n (still listed in ``order``) with ``tail``.

    ``tail`` reverses column names given as text; pass Column orderings only
    without it.

    Planned as a top-k per partition and a merge of the k-row heads, with no
    global sort.
    """
    if not tail:
        return df.orderBy(*order).limit(n)
    flipped = [F.col(c).desc() if isinstance(c, str) else c for c in order]
    return df.orderBy(*flipped).limit(n).orderBy(*order)


def page_of(slice_: DataFrame, order: list, page: int = 1, size: int = 20, day: str = "news_date") -> DataFrame:
    """One page of an ordered slice with its position, total rows and total pages.

    ``order`` starts with the non-null ``day``, newest first.  Rows are counted per day, and only the
    days that hold the page are sorted, so a late page costs no more than the first.
    """
    if page < 1 or size < 1:
        raise ValueError("page and size must be positive")
    first = (page - 1) * size
    # One row per day: the window runs over the calendar, never over the slice.
    newer = Window.orderBy(F.desc(day)).rowsBetween(Window.unboundedPreceding, -1)
    days = slice_.groupBy(day).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(newer), F.lit(0)))
    holds = (F.col("before") < first + size) & (F.col("before") + F.col("n") > first)
    found = days.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.min(F.when(holds, F.col("before"))).alias("before"),
                     F.min(F.when(holds, F.col(day))).alias("oldest"), F.max(F.when(holds, F.col(day))).alias("newest")).first()
    inside = slice_.where(F.col(day).between(F.lit(found.oldest), F.lit(found.newest)))
    rows = inside.orderBy(*order).offset(first - found.before if found.oldest else 0).limit(size)
    return rows.select(*slice_.columns,
                       (F.row_number().over(Window.orderBy(*order)) + F.lit(first)).cast("long").alias("position"),
                       F.lit(found.total).cast("long").alias("total_rows"),
                       F.lit(max(1, math.ceil(found.total / size))).cast("long").alias("total_pages"))


def pointer_check(news: DataFrame, raw: DataFrame, lake_root: str = "lake/") -> DataFrame:
    """Each pointer's resolved path and whether it is a landed file inside the root."""
    files = raw.select(F.col("source_file").alias("resolved_path")).distinct() \
        .withColumn("_landed", F.lit(True))
    resolved = (news.where(F.col("lake_pointer_url").isNotNull())
                .select("article_id", "lake_pointer_url",
                        resolve_path("lake_pointer_url").alias("resolved_path")))
    return (resolved.join(files, "resolved_path", "left")
            .select("article_id", "lake_pointer_url", "resolved_path",
                    (F.col("resolved_path").startswith(lake_root)
                     & F.coalesce(F.col("_landed"), F.lit(False))).alias("allowed")))


def article_content(news: DataFrame, raw: DataFrame, default_file: str,
                    lake_root: str = "lake/") -> DataFrame:
    """The landed row behind each stored article, found by title.

    Candidate files, in order: the usable pointer, then the default file.  In
    the first candidate with a title match, a row whose date text reads as the
    stored date wins, then the lowest row number.  The landed side is first
    reduced to one row per (file, title, date) and per (file, title), so
    repeated headlines do not multiply the join.
    """
    checked = pointer_check(news, raw, lake_root).where("allowed").select(
        "article_id", F.col("resolved_path").alias("_pointer"))
    stored = (news.where(F.col("title").isNotNull())
              .select("article_id", "news_date", match_title("title").alias("_key"))
              .join(checked, "article_id", "left"))
    candidates = stored.select(
        "article_id", "news_date", "_key",
        F.explode(F.array(F.struct(F.col("_pointer").alias("file"), F.lit(0).alias("rank")),
                          F.struct(F.lit(default_file).alias("file"), F.lit(1).alias("rank"))
                          )).alias("_c"))
    candidates = candidates.select("article_id", "news_date", "_key",
                                   F.col("_c.file").alias("source_file"),
                                   F.col("_c.rank").alias("rank")).where(
        F.col("source_file").isNotNull())

    landed = raw.select("source_file", "row_no", match_title("title").alias("_key"),
                        parse_day_first("time_text").alias("_date"))
    per_date = (landed.groupBy("source_file", "_key", F.col("_date").alias("news_date"))
                .agg(F.min("row_no").alias("_dated_row")))
    by_date = per_date.where(F.col("news_date").isNotNull())
    by_title = per_date.groupBy("source_file", "_key").agg(F.min("_dated_row").alias("_any_row"))

    matched = (candidates.join(by_title, ["source_file", "_key"])
               .join(by_date, ["source_file", "_key", "news_date"], "left")
               .select("article_id", "source_file", "rank",
                       F.coalesce("_dated_row", "_any_row").alias("row_no")))
    best = matched.groupBy("article_id").agg(
        F.min_by(F.struct("source_file", "row_no"), F.col("rank")).alias("_b"))
    picked = best.select("article_id", F.col("_b.source_file").alias("source_file"),
                         F.col("_b.row_no").alias("row_no"))
    body = raw.select("source_file", "row_no", "title", "tag", "time_text", "content")
    return (picked.join(body, ["source_file", "row_no"]).dropDuplicates(["article_id"])
            .select("article_id", "source_file", "row_no", "title", "tag", "time_text",
                    "content"))
