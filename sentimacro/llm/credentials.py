"""Secrets in texts, with weak parts of a credential reported only together.

Three kinds are clear on their own: an assignment to a name such as
``password``, an access key identifier, and a long hexadecimal string.  Other
parts of a credential look like ordinary text when alone: a token of mixed
characters, a user name, a server address.  These weak candidates are joined
with their complements by interval: one counts only if a part of another role lies
within ``SCOPE`` characters of it in the same text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Characters between two parts of one credential, at most.
SCOPE = 300


def _either_case(words: str) -> str:
    """A pattern for ASCII letters in either case."""
    return re.sub("[a-z]", lambda m: f"[{m[0].upper()}{m[0]}]", words)


_NAMED = (_either_case("(password|passwd|secret|token|api_?key)")
          + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Clear kinds in report order: pattern, the group whose length counts, its least length.
CLEAR = {"assign": (re.compile(_NAMED), 2, 12),
         "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
         "hex": (re.compile("[0-9a-f]{16,}"), 0, 16)}
_NAME = r"""["']?\x20*[:=]\x20*["']?"""
#: Weak kinds by role.  A secret mixes digits with letters of both cases; all looks ahead end with the token.
WEAK = {"secret": re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])"
                             r"(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])"),
        "identifier": re.compile(_either_case("(?:user(?:name)?|login|client_id|account)") + _NAME
                                 + r"[A-Za-z0-9_.@-]{3,}"),
        "endpoint": re.compile(r"[a-z][a-z0-9+]{1,15}://[^\s\"'<>]+|"
                               + _either_case("(?:host|server|endpoint)") + _NAME
                               + r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+(?::[0-9]+)?")}
KINDS = [*CLEAR, *WEAK]
#: The part of a credential that each kind is.
_ROLE = {"assign": "secret", "hex": "secret", "access": "identifier"}
#: Texts without a match hold no clear kind and no weak secret, so nothing to report.
_ANY = (_NAMED.removesuffix("+)") + r"{12})|AKIA[A-Z0-9]{14}|[0-9a-f]{16}|[A-Za-z0-9+/_=-]{20}")

SPANS = "array<struct<kind string, start int, end int>>"


def _near(spans: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of ``spans`` have one of ``others`` within the scope (both as start, end rows)."""
    if not len(spans) or not len(others):
        return np.zeros(len(spans), bool)
    order = np.argsort(others[:, 0], kind="stable")
    starts, reach = others[order, 0], np.maximum.accumulate(others[order, 1])
    last = np.searchsorted(starts, spans[:, 1] + SCOPE, side="right") - 1
    return (last >= 0) & (reach[np.maximum(last, 0)] >= spans[:, 0] - SCOPE)


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All reported spans of a text as (kind, start, end) in code points, end exclusive."""
    spans = {kind: [m.span() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
             for kind, (pattern, group, least) in CLEAR.items()}
    clear = np.array([s for found in spans.values() for s in found], np.int64).reshape(-1, 2)
    weak = {kind: np.array([m.span() for m in pattern.finditer(text)], np.int64).reshape(-1, 2)
            for kind, pattern in WEAK.items()}
    # A weak match inside or across a clear span is that span again.
    order = np.argsort(clear[:, 0], kind="stable")
    starts, reach = clear[order, 0], np.maximum.accumulate(clear[order, 1]) if len(clear) else clear[:, 1]
    for kind, found in weak.items():
        last = np.searchsorted(starts, found[:, 1]) - 1
        covered = (last >= 0) & (reach[np.maximum(last, 0)] > found[:, 0]) if len(clear) else False
        weak[kind] = found[~np.broadcast_to(covered, len(found))]
    roles = {role: np.concatenate([weak[role], *[np.array(spans[k], np.int64).reshape(-1, 2)
                                                  for k, r in _ROLE.items() if r == role]])
             for role in WEAK}
    linked = {"secret": _near(weak["secret"], roles["identifier"])
              | _near(weak["secret"], roles["endpoint"]),
              "identifier": _near(weak["identifier"], roles["secret"]),
              "endpoint": _near(weak["endpoint"], roles["secret"])
              & _near(weak["endpoint"], roles["identifier"])}
    for kind, found in weak.items():
        spans[kind] = found[linked[kind]].tolist()
    rows = [(start, KINDS.index(kind), end) for kind, found in spans.items() for start, end in found]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(rows)]


def _found(texts: pa.Array) -> Iterator[tuple[str, list]]:
    """Each text with its spans; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    likely = pc.match_substring_regex(texts, _ANY)
    for text, look in zip(texts, likely.to_pylist()):
        yield text, find_spans(text.as_py()) if look else []


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: each reported part of a credential.

    Spans are ordered by start, then kind.  A null or empty text has none.
    Rows with a null or repeated doc_id are searched like any others; further columns are ignored.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for k, a, b in spans]
                     for _, spans in _found(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)],
                                             ["doc_id", "spans"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(search, f"doc_id long, spans {SPANS}")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by its kind in angle brackets.

    Rows, their order and all other columns stay, except ``n_chars``, which is
    counted anew where it exists.  Overlapping spans are replaced as one.
    """
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema])
    at = docs.columns.index("text")

    def masked(text: str, spans: list) -> str:
        parts, done = [], 0
        for kind, start, end in spans:
            if start >= done:
                parts += [text[done:start], f"<{kind}>"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [masked(text.as_py(), spans) if spans else None
                     for text, spans in _found(batch.column(at))]
            new = pc.coalesce(pa.array(texts, batch.column(at).type), batch.column(at))
            yield batch.set_column(at, batch.schema.field(at), new)

    out = docs.mapInArrow(search, schema)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def _joined(spans) -> F.Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and all spans of the secrets in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    clear = F.filter("spans", lambda s: s["kind"].isin(*CLEAR))
    return find_secrets(docs).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in CLEAR],
        F.sha2(_joined(clear), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
