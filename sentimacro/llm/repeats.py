"""Removal of long passages that an earlier text already holds.

A passage is any string of a fixed number of bytes inside one text.  It is repeated if its
longest previous factor, the longest match that starts earlier in the corpus,
covers it.  Longest previous factors come from a suffix array: the earlier match is
with the nearest smaller position before or after in suffix order.

One suffix array of the whole corpus would not fit a task, so equal passages are first
brought together.  Each passage has an anchor that depends on its bytes alone, and neighbouring
passages with one anchor travel as a stretch:

1. Stretches are compared as wholes.  All but the first of equal stretches are repeated; copies of
   texts end here, and a task passes on only its own first one.
2. Stretches that share an anchor and differ, as at the edges of a common passage, go to
   one suffix array.

A few anchors may occur in a large share of all texts.  Their passages are dealt out one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.llm.text_arrays import prefix_hashes, slices, span_hashes, text_buffers
from sentimacro.session import staged

#: Bytes of the short strings whose hashes choose each passage's anchor.
ANCHOR = 16
#: An anchor is common if a millionth of all stretches have it and at least this many.  Each task
#: reports the anchors that it sees more often than ``SEEN_OFTEN``.
COMMON = 50_000
SEEN_OFTEN = 100
#: Bytes in one suffix array, if no single anchor has more.
ARRAY_BYTES = 1 << 21
#: A spot holds a text's version, a start and a number of passages in one integer.
_COUNT_BITS, _START_BITS, _VERSION_BITS = 7, 36, 20


class Stretches(NamedTuple):
    """Runs of neighbouring passages with one anchor: text row, first start, passages, hashes."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    content: np.ndarray


def cut_stretches(raw: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[Stretches]:
    """Cut all passages of ``length`` bytes of every text into runs that share an anchor.

    A passage's anchor is the short string in it with the smallest hash, the first of equals.  It
    depends on the passage alone, so equal passages have equal anchors at equal places.  All
    passages of a run hold the same place of the text, so no two of them are equal.
    """
    wide = length - ANCHOR + 1
    for low, high in slices(offsets):
        part, cuts = raw[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low]
        if len(part) < length:
            continue
        prefix = prefix_hashes(part)
        at = np.arange(len(part) - ANCHOR + 1)
        hashes = span_hashes(prefix, at, at + ANCHOR)
        bits = np.uint64(len(part).bit_length())
        ranked = (hashes >> bits << bits) | at.astype(np.uint64)
        # Smallest in each window of `wide`: the tail of one block against the head of the next.
        blocks = np.full(-(-len(ranked) // wide) * wide, np.iinfo(np.uint64).max, np.uint64)
        blocks[:len(ranked)] = ranked
        blocks = blocks.reshape(-1, wide)
        heads = np.minimum.accumulate(blocks, axis=1).ravel()
        tails = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        passages = len(part) - length + 1
        least = np.minimum(tails[:passages], heads[wide - 1:wide - 1 + passages])
        place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        row = np.repeat(np.arange(high - low), np.diff(cuts))[:passages]
        inside = np.arange(passages) + length <= cuts[row + 1]
        begins = inside.copy()
        begins[1:] &= (place[1:] != place[:-1]) | ~inside[:-1]
        starts = np.flatnonzero(begins)
        ends = np.append(np.flatnonzero(~inside), passages)
        stops = np.minimum(np.append(starts[1:], passages), ends[np.searchsorted(ends, starts)])
        yield Stretches(low + row[starts], starts - cuts[row[starts]], stops - starts,
                        hashes[place[starts]], span_hashes(prefix, starts, stops + length - 1))


def suffix_ranks(raw: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the suffixes at ``places`` by their first ``length`` bytes.

    Prefix doubling: ranks by 8 bytes give those by 16, and so on.  Only places that a later
    step reads are ranked.
    """
    steps, size = [], length
    while size > 8:
        half = 8
        while 2 * half < size:
            half *= 2
        steps.append((half, size - half))
        size = half
    needed = [places]
    for _, shift in steps:
        marks = np.zeros(len(raw), bool)
        marks[needed[-1]] = marks[needed[-1] + shift] = True
        needed.append(np.flatnonzero(marks))
    padded = np.append(raw, np.zeros(8, np.uint8)).astype(np.uint64)
    words = np.zeros(len(needed[-1]), np.uint64)
    for byte in range(8):
        words = words << np.uint64(8) | padded[needed[-1] + byte]
    ranks = np.zeros(len(raw), np.uint64)
    ranks[needed[-1]] = np.unique(words, return_inverse=True)[1]
    for (_, shift), at in zip(reversed(steps), reversed(needed[:-1])):
        pairs = ranks[at] << np.uint64(32) | ranks[at + shift]
        ranks[at] = np.unique(pairs, return_inverse=True)[1]
    return ranks[places]


def earlier_matches(raw: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes at ascending ``places`` have a longest previous factor of ``length`` or more.

    In suffix order with ties in text order, every suffix of a tie but the first follows a
    smaller position that matches all ``length`` bytes.  For the first, the nearest smaller positions
    on both sides lie outside the tie and match fewer.
    """
    ranks = suffix_ranks(raw, places, length)
    order = np.argsort(ranks, kind="stable")
    previous = np.zeros(len(places), bool)
    previous[order[1:]] = ranks[order[1:]] == ranks[order[:-1]]
    return previous


def _firsts(group: np.ndarray, doc_id: np.ndarray, spot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by group and then place in the corpus, and which rows in it begin a group."""
    order = np.lexsort((spot, doc_id, group))
    begins = np.ones(len(order), bool)
    begins[1:] = group[order[1:]] != group[order[:-1]]
    return order, begins


_STRETCHES = "doc_id long, spot long, anchor long, content long"
_NAMES = ["doc_id", "spot", "anchor", "content"]


def _batches(*columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    for low in range(0, len(columns[0]), 100_000):
        yield pa.RecordBatch.from_arrays([pa.array(c[low:low + 100_000].view(np.int64)) for c in columns],
                                         _NAMES[:len(columns)])


def _common_anchors(docs: DataFrame, length: int, common: int, seen_often: int) -> np.ndarray:
    """Anchors that a large share of stretches have: at most a million."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [np.zeros(0, np.uint64)]
        for batch in batches:
            found += [s.anchor for s in cut_stretches(*text_buffers(batch.column("text")), length)]
        anchors, counts = np.unique(np.concatenate(found), return_counts=True)
        often = counts > seen_often
        yield pa.RecordBatch.from_pydict({"anchor": pa.array(np.append(anchors[often], 0).view(np.int64)),
                                          "n": pa.array(np.append(counts[often], 0)),
                                          "all": pa.array([0] * int(often.sum()) + [int(counts.sum())], pa.int64())})

    counts = staged(docs.select("text").mapInArrow(count, "anchor long, n long, all long"), "anchor-counts")
    least = max(common, int(counts.agg(F.sum("all")).first()[0] or 0) // 1_000_000)
    rows = counts.groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("anchor")
    return np.sort(np.array([row.anchor for row in rows.toLocalIterator()], np.int64)).view(np.uint64)


def _stretch_rows(docs: DataFrame, length: int, common: np.ndarray) -> DataFrame:
    """All stretches; those that repeat one of the same task have content and anchor 0."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            numbers = batch.column("doc_id").to_numpy()
            versions = batch.column("version").to_numpy()
            raw, offsets = text_buffers(batch.column("text"))
            for s in cut_stretches(raw, offsets, length):
                spread = np.isin(s.anchor, common)
                for chosen, single in ((~spread, False), (spread, True)):
                    row, start, count, anchor, content = (column[chosen] for column in s)
                    if single and len(row):
                        each = np.repeat(np.arange(len(row)), count)
                        start = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
                        row, count = row[each], np.ones(len(each), np.int64)
                        text_from, text_to = offsets[row.min()], offsets[row.max() + 1]
                        at = offsets[row] - text_from + start
                        content = span_hashes(prefix_hashes(raw[text_from:text_to]), at, at + length)
                        anchor = content
                    spot = (versions[row] << _START_BITS | start) << _COUNT_BITS | count
                    parts.append((numbers[row], spot, anchor, content))
        if not parts:
            return
        doc_id, spot, anchor, content = map(np.concatenate, zip(*parts))
        parts.clear()
        order, begins = _firsts(content, doc_id, spot)
        again = order[~begins]
        anchor[again] = content[again] = 0
        yield from _batches(doc_id, spot, anchor, content)

    return docs.mapInArrow(cut, _STRETCHES)


def _compare_stretches(stretches: DataFrame) -> DataFrame:
    """Repeated stretches with anchor 0, and first ones that share their anchor with others."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if not parts:
            return
        doc_id, spot, anchor, content = map(np.concatenate, zip(*parts))
        parts.clear()
        known = content == 0
        order, begins = _firsts(content, doc_id, spot)
        again = np.concatenate([order[~begins & ~known[order]], np.flatnonzero(known)])
        first = order[begins & ~known[order]]
        _, inverse, counts = np.unique(anchor[first], return_inverse=True, return_counts=True)
        shared = first[counts[inverse] > 1]
        yield from _batches(doc_id[again], spot[again], np.zeros(len(again), np.int64))
        yield from _batches(doc_id[shared], spot[shared], anchor[shared])

    # Rows that are settled already go anywhere.
    place = F.when(F.col("content") == 0, F.xxhash64("doc_id", "spot")).otherwise(F.col("anchor"))
    return stretches.repartition(place).mapInArrow(compare, "doc_id long, spot long, anchor long")


def _match_stretches(docs: DataFrame, shared: DataFrame, length: int) -> DataFrame:
    """Spots of the repeated passages among stretches that share an anchor and differ."""
    mask = (1 << _COUNT_BITS) - 1

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, cuts = text_buffers(batch.column("text"))
            lists = batch.column("stretches")
            spots, anchors = (lists.values.field(i).to_numpy() for i in (0, 1))
            rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            low = lists.offsets[0].as_py()
            spots, anchors = spots[low:low + len(rows)], anchors[low:low + len(rows)]
            start = cuts[rows] + (spots >> _COUNT_BITS & (1 << _START_BITS) - 1)
            size = (spots & mask) + length - 1
            for at in range(0, len(rows), 20_000):
                part = slice(at, at + 20_000)
                sizes = size[part]
                offsets = np.concatenate([[0], np.cumsum(sizes)])
                source = np.repeat(start[part] - offsets[:-1], sizes) + np.arange(offsets[-1])
                data = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(raw[source])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(batch.column("doc_id").to_numpy()[rows[part]]), pa.array(spots[part]),
                     pa.array(anchors[part]), data.cast(pa.binary())], ["doc_id", "spot", "anchor", "data"])

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def matched(rows: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            raw, cuts = _binary_buffers(rows.column("data"))
            spots = rows.column("spot").to_numpy()
            counts = spots & mask
            each = np.repeat(np.arange(len(counts)), counts)
            step = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
            again = earlier_matches(raw, cuts[each] + step, length)
            # Neighbouring repeated passages leave as one spot.
            begins = again.copy()
            begins[1:] &= ~again[:-1] | (each[1:] != each[:-1])
            ends = again.copy()
            ends[:-1] &= ~again[1:] | (each[1:] != each[:-1])
            begin, end = np.flatnonzero(begins), np.flatnonzero(ends)
            own = each[begin]
            spot = spots[own] - counts[own] + (step[begin] << _COUNT_BITS) + end - begin + 1
            yield from _batches(rows.column("doc_id").to_numpy()[own], spot)

        for batch in batches:
            while len(batch):
                anchors = batch.column("anchor").to_numpy()
                size = sum(part.column("data").nbytes for part in held)
                sizes = pc.binary_length(batch.column("data")).to_numpy().cumsum()
                full = np.searchsorted(sizes, ARRAY_BYTES - size)
                # A suffix array ends where the anchor changes.
                last = held[-1].column("anchor")[-1].as_py() if held else anchors[0]
                changes = np.flatnonzero(np.append(last, anchors[:-1]) != anchors)
                after = changes[changes >= full]
                if not len(after):
                    held.append(batch)
                    break
                cut = int(after[0])
                held.append(batch.slice(0, cut))
                yield from matched(pa.Table.from_batches(held).combine_chunks().to_batches()[0]) \
                    if sum(map(len, held)) else ()
                held, batch = [], batch.slice(cut)
        if sum(map(len, held)):
            yield from matched(pa.Table.from_batches(held).combine_chunks().to_batches()[0])

    lists = (shared.withColumn("version", _version_of("spot")).groupBy("doc_id", "version")
             .agg(F.collect_list(F.struct("spot", "anchor")).alias("stretches")))
    return (docs.join(lists, ["doc_id", "version"]).select("doc_id", "text", "stretches")
            .mapInArrow(load, "doc_id long, spot long, anchor long, data binary")
            .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "spot")
            .mapInArrow(match, "doc_id long, spot long"))


def _binary_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls and the offsets between its values."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return raw, (offsets - offsets[0]).astype(np.int64)


def _version_of(spot: str):
    return F.shiftrightunsigned(spot, _COUNT_BITS + _START_BITS)


def remove_repeats(docs: DataFrame, length: int = 100, common: int = COMMON,
                   seen_often: int = SEEN_OFTEN) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the bytes of repeated passages.

    A passage of ``length`` bytes is repeated if it also starts earlier: in a row with a
    smaller doc_id, or earlier in the same text.  Passages are judged on the texts as given.  The result
    has ``doc_id``, ``n_bytes``, the removed runs ``spans`` (start, end) and the remaining bytes
    ``kept``.  A null text is empty.  A null doc_id counts as the smallest; rows that repeat both doc_id and
    text are judged alike, and other texts with one doc_id follow an arbitrary fixed order.
    """
    numbered = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc_id"),
                           F.coalesce("text", F.lit("")).alias("text"))
    # Tells apart different texts with one doc_id.
    numbered = numbered.withColumn("version", F.shiftrightunsigned(F.xxhash64("text"), 64 - _VERSION_BITS))
    stretches = _stretch_rows(numbered, length, _common_anchors(numbered, length, common, seen_often))
    compared = staged(_compare_stretches(stretches), "stretches")
    matched = _match_stretches(numbered, compared.where("anchor <> 0"), length)
    spots = compared.where("anchor = 0").select("doc_id", "spot").unionByName(matched)
    removed = (spots.withColumn("version", _version_of("spot")).groupBy("doc_id", "version")
               .agg(F.collect_list("spot").alias("spots")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            raw, cuts = text_buffers(batch.column("text"))
            spans, kept = [], []
            lists = batch.column("spots")
            for row in range(len(batch)):
                text = raw[cuts[row]:cuts[row + 1]]
                found = []
                if lists[row].is_valid:
                    spots = np.sort(lists[row].values.to_numpy())
                    starts = spots >> _COUNT_BITS & (1 << _START_BITS) - 1
                    ends = starts + (spots & (1 << _COUNT_BITS) - 1) + length - 1
                    reach = np.maximum.accumulate(ends)
                    begins = np.flatnonzero(np.append(True, starts[1:] > reach[:-1]))
                    found = list(zip(starts[begins].tolist(), reach[np.append(begins[1:] - 1, -1)].tolist()))
                edges = [0, *(edge for pair in found for edge in pair), len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(cuts)), pa.array(spans, span), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    joined = numbered.join(removed, ["doc_id", "version"], "left").select("doc_id", "text", "spots")
    out = joined.mapInArrow(cut, "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary")
    return out.withColumn("doc_id", F.when(F.col("doc_id") != F.lit(-(1 << 63)), F.col("doc_id")))


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document without 100-byte passages that occur earlier."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    length = F.expr("aggregate(spans, 0L, (total, span) -> total + span.end - span.start)")
    return remove_repeats(docs).select("doc_id", "n_bytes", length.alias("n_removed"),
                                       F.size("spans").cast("long").alias("n_spans"),
                                       F.sha2("kept", 256).alias("kept_sha256"))
