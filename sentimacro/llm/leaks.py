"""Removal of benchmark items that leaked into training texts.

All items go into one suffix automaton over words.  A text's words are streamed through
it, which gives the longest match that ends at each word.  A match of a whole window of words marks
them as leaked; an item with fewer words is a window of its own.

The automaton has a bounded size.  A larger collection is cut into parts, and texts pass one
part after another.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from sentimacro.llm.text_arrays import prefix_hashes, slices, span_hashes, text_buffers, word_spans
from sentimacro.session import staged

WINDOW = 10
#: Words in one automaton: about 100 MB in each task.
PART_WORDS = 1 << 18
#: Words hold digits, letters a-z after lower-casing, and everything outside ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD_BYTES = np.array([chr(byte).isalnum() or byte > 127 for byte in range(256)])

#: Texts that leaks cover more than this share of are dropped whole.
MOST_LEAKED = 0.5

LEAK_TYPE = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("begin", pa.int64()), ("end", pa.int64())])
NEW = ["n_words", "leaks", "leaked_items"]


class ItemAutomaton:
    """A suffix automaton of word lists, each with the name of its item."""

    def __init__(self, items: Iterable[tuple[str | None, list[str]]], window: int):
        self.window = window
        words = [(name, text) for name, text in items if text]
        numbers: dict[str, int] = {}
        coded = [[numbers.setdefault(word, len(numbers)) for word in text] for _, text in words]
        self._add_all(coded)
        self.least = min([window, *map(len, coded)])
        self._mark([name for name, _ in words], coded)
        self._number_hashes(list(numbers))

    def _add_all(self, texts: list[list[int]]) -> None:
        """Build states with the length of their longest string, suffix links and transitions."""
        steps: list[dict[int, int]] = [{}]
        length, link = [0], [-1]

        def state(size: int, copied: dict[int, int], suffix: int) -> int:
            steps.append(dict(copied))
            length.append(size)
            link.append(suffix)
            return len(length) - 1

        def split(at: int | None, word: int) -> int:
            """The state for the string of ``at`` and ``word`` alone, parted from longer ones if need be."""
            old = steps[at][word]
            if length[old] == length[at] + 1:
                return old
            new = state(length[at] + 1, steps[old], link[old])
            link[old] = new
            while at >= 0 and steps[at].get(word) == old:
                steps[at][word] = new
                at = link[at]
            return new

        for text in texts:
            last = 0
            for word in text:
                if word in steps[last]:
                    last = split(last, word)
                    continue
                new, at = state(length[last] + 1, {}, 0), last
                while at >= 0 and word not in steps[at]:
                    steps[at][word] = new
                    at = link[at]
                if at >= 0:
                    link[new] = split(at, word)
                last = new
        self.length, self.link = length, link
        self.size = max((word for text in texts for word in text), default=0) + 1
        self.go = {at * self.size + word: to for at, found in enumerate(steps) for word, to in found.items()}

    def _mark(self, names: list[str | None], texts: list[list[int]]) -> None:
        """Note each window's items, and which states are whole items shorter than a window."""
        length, link = self.length, self.link
        order = sorted(range(1, len(length)), key=length.__getitem__)
        #: The state on the way to the root that holds the last `window` words.
        self.holder = list(range(len(length)))
        for at in order:
            if length[link[at]] >= self.window:
                self.holder[at] = self.holder[link[at]]
        self.items: dict[int, set[str | None]] = defaultdict(set)
        short = set()
        for name, text in zip(names, texts):
            if len(text) < self.window:
                at = 0
                for word in text:
                    at = self.go[at * self.size + word]
                short.add(at)
                self.items[at].add(name)
            for _, at, matched in self.matches(text):
                if matched >= self.window:
                    self.items[self.holder[at]].add(name)
        #: The nearest whole short item on the way to the root, itself included.
        self.whole = [0] * len(length)
        for at in order if short else ():
            self.whole[at] = at if at in short else self.whole[link[at]]
        self.has_short = bool(short)

    def _number_hashes(self, words: list[str]) -> None:
        """Hashes by which words of texts find their numbers, and the top bits that occur."""
        raw, cuts = text_buffers(pa.array(words, pa.string()))
        hashes = span_hashes(prefix_hashes(raw), cuts[:-1], cuts[1:])
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order
        self.tops = np.zeros(1 << 16, bool)
        self.tops[(hashes >> np.uint64(48)).astype(np.int64)] = True

    def word_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, -1 for words of no item."""
        numbers = np.full(len(hashes), -1, np.int64)
        maybe = np.flatnonzero(self.tops[(hashes >> np.uint64(48)).astype(np.int64)])
        if len(maybe) and len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
            found = self.hashes[at] == hashes[maybe]
            numbers[maybe[found]] = self.numbers[at[found]]
        return numbers

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """After each word: its place, the state, and the length of the longest match that ends there."""
        go, link, length, size = self.go, self.link, self.length, self.size
        at = matched = 0
        for place, word in enumerate(words):
            to = go.get(at * size + word)
            while to is None and at:
                at = link[at]
                matched = length[at]
                to = go.get(at * size + word)
            at, matched = (0, 0) if to is None else (to, matched + 1)
            yield place, at, matched

    def leaks(self, words: list[int]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word ranges inside windows, by their ends, and the states that name the items."""
        ranges, states = [], set()
        for place, at, matched in self.matches(words):
            if matched >= self.window:
                ranges.append((place + 1 - self.window, place + 1))
                states.add(self.holder[at])
            if self.has_short:
                whole = self.whole[at] if matched == self.length[at] else self.whole[self.link[at]] if at else 0
                while whole:
                    ranges.append((place + 1 - self.length[whole], place + 1))
                    states.add(whole)
                    whole = self.whole[self.link[whole]]
        return ranges, states


def joined(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that touch or overlap as one."""
    out: list[list[int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], stop)
        else:
            out.append([start, stop])
    return [(start, stop) for start, stop in out]


def _words(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of texts: hashes of all words, the first word of each text, and byte spans in it."""
    raw, cuts = text_buffers(column)
    for low, high in slices(cuts):
        part, offsets = raw[cuts[low]:cuts[high]], cuts[low:high + 1] - cuts[low]
        folded = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint8)
        starts, ends = word_spans(folded, offsets, WORD_BYTES)
        firsts = np.searchsorted(starts, offsets)
        yield span_hashes(prefix_hashes(folded), starts, ends), firsts, np.stack([starts, ends], 1) \
            - np.repeat(offsets[:-1], np.diff(firsts))[:, None]


def text_leaks(automaton: ItemAutomaton, column: pa.Array) -> Iterator[tuple[int, list, set[str], np.ndarray]]:
    """Words, leaked word ranges, names of leaked items and byte spans of words, for every text."""
    for hashes, firsts, spans in _words(column):
        numbers = automaton.word_numbers(hashes)
        # Only runs of known words inside one text can match; the automaton is at its root elsewhere.
        known = numbers >= 0
        edges = np.unique(np.concatenate([firsts, np.flatnonzero(known[1:] != known[:-1]) + 1]))
        starts, stops = edges[:-1], edges[1:]
        runs = np.flatnonzero(known[starts] & (stops - starts >= automaton.least))
        owners = np.searchsorted(firsts, starts[runs], side="right") - 1
        found: dict[int, tuple[list, set]] = {}
        for text, start, stop in zip(owners.tolist(), starts[runs].tolist(), stops[runs].tolist()):
            ranges, states = automaton.leaks(numbers[start:stop].tolist())
            if ranges:
                shift = start - int(firsts[text])
                all_ranges, all_states = found.setdefault(text, ([], set()))
                all_ranges += [(a + shift, b + shift) for a, b in ranges]
                all_states |= states
        for text, (first, stop) in enumerate(pairwise(firsts.tolist())):
            ranges, states = found.get(text, ((), ()))
            names = {name for state in states for name in automaton.items[state] if name is not None}
            yield stop - first, joined(ranges), names, spans[first:stop]


def _parts(items: DataFrame, window: int) -> Iterator[list[tuple[str | None, list[str]]]]:
    """Items as lists of words, in parts of at most ``PART_WORDS``; a longer item is cut into overlapping ones."""
    part, size = [], 0
    rows = items.select(F.col("item_id").cast("string"), "text").where("text is not null")
    for name, text in rows.toLocalIterator(prefetchPartitions=False):
        words = WORD.findall(re.sub("[A-Z]+", lambda found: found[0].lower(), text))
        step = PART_WORDS - window + 1
        for start in range(0, max(len(words) - window + 1, 1), step):
            piece = words[start:start + PART_WORDS]
            if part and size + len(piece) > PART_WORDS:
                yield part
                part, size = [], 0
            part.append((name, piece))
            size += len(piece)
    yield part


def _marked(docs: DataFrame, automaton: ItemAutomaton, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with the leaks of one part of the items added to earlier ones."""
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    names = docs.columns
    types = [pa.int64(), pa.list_(LEAK_TYPE), pa.list_(pa.string())]

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(names.index("text"))
            texts = column.cast(pa.large_binary())
            earlier = ([batch.column(names.index(name)).to_pylist() for name in NEW[1:]] if NEW[1] in names
                       else [[()] * len(batch)] * 2)
            out = [], [], []
            for row, (words, ranges, items, spans) in enumerate(text_leaks(shared.value, column)):
                ranges = joined([*ranges, *((leak["start"], leak["stop"]) for leak in earlier[0][row])])
                leaks = []
                if ranges:
                    # Characters start at every byte that continues none.
                    raw = np.frombuffer(texts[row].as_buffer(), np.uint8)
                    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
                    leaks = [{"start": start, "stop": stop, "begin": int(characters[spans[start, 0]]),
                              "end": int(characters[spans[stop - 1, 1]])} for start, stop in ranges]
                for values, value in zip(out, (words, leaks, sorted({*items, *earlier[1][row]}))):
                    values.append(value)
            yield pa.RecordBatch.from_arrays([*(batch.column(names.index(name)) for name in keep),
                                              *map(pa.array, out, types)], [*keep, *NEW])

    kinds = from_arrow_schema(pa.schema(list(zip(NEW, types))))
    return docs.mapInArrow(mark, StructType([*docs.select(*keep).schema, *kinds]))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_words``, ``leaks`` and ``leaked_items`` to the rows of ``docs`` (text and any others).

    ``leaks`` are ranges inside a window of ``window`` words of an item (item_id, text), or inside a whole
    shorter item: ``start`` and ``stop`` count words, ``begin`` and ``end`` characters, from 0 with exclusive ends.
    ``leaked_items`` names the items, sorted as text.  Letters A-Z count as lower case.  ``keep`` chooses the
    columns of ``docs`` to return (all); columns named like the new ones are replaced.

    A null text has no words.  Items without words match nothing, items without id are found but not
    named, and rows that share an id are one item.  Without items or documents nothing is found.
    """
    docs = docs.drop(*NEW)
    keep = [name for name in keep or docs.columns if name not in NEW]
    docs = docs.select(*dict.fromkeys([*keep, "text"]))
    parts = _parts(items, window)
    part = next(parts)
    while (more := next(parts, None)) is not None:
        docs = staged(_marked(docs, ItemAutomaton(part, window), docs.drop(*NEW).columns), "leaks")
        part = more
    return _marked(docs, ItemAutomaton(part, window), keep)


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                 most: float = MOST_LEAKED) -> DataFrame:
    """``docs`` without leaked passages; texts that these cover more than ``most`` of are dropped whole.

    Passages are those that ``find_leaks`` finds, and its rules for odd rows hold.  What stands before
    and after a passage stays as it is.  All other rows, null texts included, are unchanged.
    """
    found = find_leaks(docs, items, window)
    covered = F.aggregate("leaks", F.lit(0).cast("long"), lambda total, leak: total + leak["stop"] - leak["start"])
    ends = F.concat(F.array(F.lit(0).cast("long")), F.col("leaks.end"))
    starts = F.concat(F.col("leaks.begin"), F.array(F.length("text").cast("long")))
    pieces = F.zip_with(ends, starts, lambda end, start: F.substring(
        F.col("text"), (end + 1).cast("int"), (start - end).cast("int")))
    text = F.when(F.size("leaks") > 0, F.array_join(pieces, "")).otherwise(F.col("text"))
    return found.where(covered <= most * F.col("n_words")).withColumn("text", text).select(*docs.drop(*NEW).columns)


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words stand in benchmark items, and which items."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"), keep=["doc_id"])
    hit = F.aggregate("leaks", F.lit(0).cast("long"), lambda total, leak: total + leak["stop"] - leak["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("leaked_items", ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"))
