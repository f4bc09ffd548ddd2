"""Main text of web pages by the distribution of text over lines.

A page becomes lines: one per block of text, with blank lines where one part
of the page ends and another begins.  The text length of a sliding window of
lines surges where the article starts and dives to nothing where it ends.  Where
the longest text lies in an article element, all text in such elements is the article.
Elsewhere it reaches from the first surge to the last dive and over the rest of
the element around them, so a title or a closing line in a part of its own stays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Lines in the sliding window.
WINDOW = 3
#: Text surges where a stretch of lines holds this share of the longest stretch's characters.
SURGE_SHARE = 0.2

#: A comment, a declaration, or a tag.  In a tag a quote opens a value only right after an equals sign.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|"
                    r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CLASSES = re.compile(r"""\b(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

#: Elements whose content is code or data, read up to their own end tag.
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "math", "title",
       "object", "canvas", "audio", "video"}
#: Elements that never belong to an article's text.
ASIDE = {"nav", "aside", "footer", "form", "button", "select", "dialog", "menu", "head"}
#: Words in class, id or role names that mark such parts.
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb",
               "breadcrumbs", "comment", "comments", "consent", "contentinfo", "cookie", "cookies",
               "disqus", "footer", "gdpr", "menu", "modal", "nav", "navbar", "navigation",
               "newsletter", "notice", "pagination", "popup", "promo", "promotion", "related",
               "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored",
               "subscribe", "toolbar", "widget"}
#: Elements that start and end a block of text.
BLOCKS = {"address", "blockquote", "caption", "dd", "dt", "figcaption", "h1", "h2", "h3", "h4", "h5",
          "h6", "hr", "legend", "li", "p", "pre", "summary", "td", "th", "tr", "details", "dl",
          "fieldset", "figure", "ol", "tbody", "tfoot", "thead", "ul"}
#: Elements that hold blocks; where they begin or end outside an article, its text may too.
PARTS = {"article", "body", "center", "div", "header", "html", "main", "section", "table"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
         "source", "track", "wbr"}


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element and all it holds lies outside the article's own text.

    Inside an article only a whole class or role name counts: ``related-work`` and a heading's id are content.
    """
    if tag in ASIDE or (tag == "header" and not in_article):
        return True
    if not attributes or tag in ("html", "body", "article", "main"):
        return False
    found = (_CLASSES if in_article else _NAMES).findall(attributes)
    names = " ".join(filter(None, (x for m in found for x in m)))
    words = names.lower().split() if in_article else re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", names).lower())
    return not ASIDE_NAMES.isdisjoint(words) or bool(_HIDDEN.search(attributes))


def page_lines(html: str) -> tuple[list[tuple[str, bool]], list[tuple[int, int]], int | None]:
    """Lines of text, the range of lines in each part of the page, and the main heading's line.

    Each line says whether it lies in an article element; blank lines part the page.
    The main heading is the first of the highest rank.
    """
    lines: list[tuple[str, bool]] = []
    parts: list[tuple[int, int]] = []
    opened: list[tuple[str, int]] = []
    unclosed: Counter[str] = Counter()
    headings: list[tuple[str, int]] = []
    inline: list[str] = []
    depth = 0  # of open article and main elements
    skipped, nested = "", 0
    at = 0

    def end_block(parts: bool) -> None:
        text = " ".join(unescape("".join(inline)).split())
        inline.clear()
        if text:
            lines.append((text, depth > 0))
        if parts and not depth:
            lines.extend([("", False)] * WINDOW)

    # No tag ends after the last bracket, so none is looked for there.
    last = html.rfind(">") + 1
    while match := _TOKEN.search(html, at, last):
        if not skipped:
            inline.append(html[at:match.start()])
        at = match.end()
        if not match[2]:
            if match[0].startswith("<!--") and not match[0].endswith("-->"):
                at = len(html)
            continue
        closing, tag = bool(match[1]), match[2].lower()
        if skipped:
            # A paragraph also ends where another block begins.
            ends = tag == skipped or skipped == "p" and (tag in BLOCKS or tag in PARTS)
            if ends and (closing or skipped == "p"):
                nested -= 1
            elif tag == skipped:
                nested += 1
            if nested:
                continue
            was, skipped = skipped, ""
            if closing or was != "p":
                continue
        if closing:
            if tag in ("article", "main") and depth:
                end_block(False)
                depth -= 1
            if tag in BLOCKS or tag in PARTS:
                end_block(tag in PARTS)
            if re.fullmatch("h[1-6]", tag) and lines:
                headings.append((tag, len(lines) - 1))
            while unclosed[tag]:
                name, start = opened.pop()
                unclosed[name] -= 1
                parts.append((start, len(lines)))
                if name == tag:
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "br":
            inline.append(" ")
        elif tag not in _VOID and not match[3].endswith("/") and _is_aside(tag, match[3], depth > 0):
            end_block(False)
            skipped, nested = tag, 1
        elif tag in BLOCKS or tag in PARTS:
            end_block(tag in PARTS)
            depth += tag in ("article", "main")
            if tag in PARTS:
                opened.append((tag, len(lines)))
                unclosed[tag] += 1
    if not skipped:
        inline.append(html[at:].partition("<!--")[0])
    end_block(False)
    parts += [(start, len(lines)) for _, start in opened]
    return lines, parts, min(headings)[1] if headings else None


def main_text(html: str) -> str:
    """The article's blocks joined by blank lines; empty if the page has no text."""
    lines, parts, heading = page_lines(html)
    sizes = np.array([0, *(len(text) for text, _ in lines), *[0] * WINDOW])
    # Text in the window that starts at each line; zero means WINDOW blank lines follow.
    totals = np.cumsum(sizes)
    ahead = totals[WINDOW:] - totals[:-WINDOW]
    filled = np.concatenate([[0], ahead > 0, [0]])
    surges = np.flatnonzero(np.diff(filled) == 1)
    dives = np.flatnonzero(np.diff(filled) == -1)
    if not len(surges):
        return ""
    weights = totals[dives] - totals[surges]
    longest = int(np.argmax(weights))
    if any(inside for _, inside in lines[surges[longest]:dives[longest]]):
        return "\n\n".join(text for text, inside in lines if text and inside)
    full = np.flatnonzero(weights >= SURGE_SHARE * weights[longest])
    filled_lines = np.flatnonzero(sizes[1:])
    low, high = np.searchsorted(filled_lines, [surges[full[0]], dives[full[-1]]])
    first, last = int(filled_lines[low]), int(filled_lines[high - 1])
    before = int(filled_lines[low - 1]) if low else -1
    after = int(filled_lines[high]) if high < len(filled_lines) else len(lines)
    title = first if heading is None else heading
    # The smallest part around the range and the heading that holds further text.
    around = [(end - start, start, end) for start, end in parts
              if start <= min(first, title) and end > max(last, title) and (start <= before or end > after)]
    _, start, end = min(around, default=(0, 0, len(lines)))
    return "\n\n".join(text for text, _ in lines[start:end] if text)


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every row of ``pages``.

    A null or empty page has empty text.  Repeated rows stay; further columns are ignored.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column("html")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return rows.mapInArrow(extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text and its length in code points for every stored page."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    return extract_pages(pages).withColumn("n_chars", F.length("text").cast("long"))
