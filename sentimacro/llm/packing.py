"""Packing documents into training sequences of one length.

Documents are balanced over windows by multiway differencing (Karmarkar and
Karp): every document starts as a partition of the windows that fills one of
them, and the two partitions with the largest imbalance are merged again and
again, the fullest window of one onto the emptiest of the other.  The windows
come out nearly equal, so a group of documents that holds almost as many tokens as its
windows leaves almost no padding.  Most documents stay whole.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimacro.llm.tokens import crc_of_ids, encoded_slices, vocabulary_path
from sentimacro.session import staged

#: Windows balanced together.  More leave less padding where the count has to rise by one.
GROUP_WINDOWS = 256
#: Tokens that a group leaves free in each window on average, so that windows that
#: differ by a few tokens still fit.
FREE_TOKENS = 6


def difference_windows(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Assign items to ``windows`` windows of nearly equal sums; returns each item's window."""
    count = len(lengths)
    if windows <= 1 or not count:
        return np.zeros(count, np.int64)
    # A slot's content is a tree: nodes below `count` are items, others join two nodes.
    joined: list[tuple[int, int]] = []
    heap = []
    for item, length in enumerate(lengths.tolist()):
        sums, nodes = np.zeros(windows, np.int64), np.full(windows, -1, np.int64)
        sums[-1], nodes[-1] = length, item
        heap.append((-length, item, sums, nodes))
    heapq.heapify(heap)
    for turn in range(count, 2 * count - 1):
        _, _, sums, nodes = heapq.heappop(heap)
        _, _, other_sums, other_nodes = heapq.heappop(heap)
        sums, other_nodes = sums + other_sums[::-1], other_nodes[::-1]
        both = np.flatnonzero((nodes >= 0) & (other_nodes >= 0))
        merged = np.maximum(nodes, other_nodes)
        merged[both] = count + len(joined) + np.arange(len(both))
        joined.extend(zip(nodes[both].tolist(), other_nodes[both].tolist()))
        order = np.argsort(sums, kind="stable")
        sums = sums[order]
        heapq.heappush(heap, (int(sums[0] - sums[-1]), turn, sums, merged[order]))
    window = np.zeros(count + len(joined), np.int64)
    final = heap[0][3]
    window[final[final >= 0]] = np.flatnonzero(final >= 0)
    for node in range(len(joined) - 1, -1, -1):
        window[list(joined[node])] = window[count + node]
    return window[:count]


def pack_lengths(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (item, start, length) that hold all items of at most ``capacity``.

    The count starts at the least that can hold the total and rises by one if a
    window is overfull.  If that does not help either, as with many items of just over half a
    window, the surplus of overfull windows is cut off and moved to where there is room.
    """
    least = max(1, -(-int(lengths.sum()) // capacity))
    for windows in (least, least + 1):
        assigned = difference_windows(lengths, windows)
        sums = np.bincount(assigned, weights=lengths, minlength=windows)
        if sums.max(initial=0) <= capacity:
            break
    else:
        windows = least
        assigned = difference_windows(lengths, windows)
    packed: list[list[tuple[int, int, int]]] = [[] for _ in range(windows)]
    room, surplus = [capacity] * windows, []
    for item, (window, length) in enumerate(zip(assigned.tolist(), lengths.tolist())):
        fits = min(length, room[window])
        if fits or not length:
            packed[window].append((item, 0, fits))
            room[window] -= fits
        if fits < length:
            surplus.append((item, fits, length - fits))
    open_windows = [w for w in range(windows) if room[w]]
    for item, start, length in surplus:
        while length:
            window = open_windows[-1]
            fits = min(length, room[window])
            packed[window].append((item, start, fits))
            room[window] -= fits
            start, length = start + fits, length - fits
            if not room[window]:
                open_windows.pop()
    return [pieces for pieces in packed if pieces]


_PIECES = ("part int, sequence long, doc_id long, start long, length long, offset long, "
           "doc_tokens long, ids_crc32 long, ids binary")


class _Packer:
    """Gathers pieces of documents and emits full groups of windows as they fill up."""

    def __init__(self, part: int, capacity: int, keep_ids: bool):
        self.part, self.capacity, self.keep_ids = part, capacity, keep_ids
        self.target = GROUP_WINDOWS * (capacity - min(FREE_TOKENS, capacity // 8))
        self.pool: list[tuple] = []
        self.held, self.sequence = 0, 0
        self.rows: list[tuple] = []

    def add(self, doc_id, start: int, doc_tokens: int, ids: np.ndarray) -> None:
        """Takes a piece; whole windows of it leave at once."""
        whole = len(ids) // self.capacity * self.capacity
        for at in range(0, whole, self.capacity):
            self._emit([(doc_id, start + at, doc_tokens, ids[at:at + self.capacity])])
        ids, start = ids[whole:], start + whole
        while self.held + len(ids) >= self.target:
            cut = self.target - self.held
            self.pool.append((doc_id, start, doc_tokens, ids[:cut]))
            self.pack()
            ids, start = ids[cut:], start + cut
        if len(ids):
            self.pool.append((doc_id, start, doc_tokens, ids.copy()))
            self.held += len(ids)

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            self.rows.append((self.part, self.sequence, doc_id, start, len(ids), offset, doc_tokens,
                              crc_of_ids(ids), ids.astype("<u4").tobytes() if self.keep_ids else None))
            offset += len(ids)
        self.sequence += 1

    def pack(self) -> None:
        """Balances what is held over windows."""
        pool = [piece for piece in self.pool if len(piece[3])]
        lengths = np.array([len(piece[3]) for piece in pool], np.int64)
        for window in pack_lengths(lengths, self.capacity) if pool else []:
            self._emit([(pool[i][0], pool[i][1] + a, pool[i][2], pool[i][3][a:a + n])
                        for i, a, n in window])
        self.pool, self.held = [], 0

    def leave(self) -> None:
        """Passes on what does not fill a group, with its ids and no sequence."""
        self.rows += [(self.part, None, doc_id, start, len(ids), None, doc_tokens, None,
                       ids.astype("<u4").tobytes()) for doc_id, start, doc_tokens, ids in self.pool]
        self.pool, self.held = [], 0

    def taken(self) -> pa.RecordBatch:
        """The rows since the last call."""
        names = [field.split()[0] for field in _PIECES.split(", ")]
        kinds = [pa.int32(), *[pa.int64()] * 7, pa.binary()]
        columns = list(zip(*self.rows)) or [[] for _ in names]
        self.rows = []
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 2,
                   keep_ids: bool = True) -> DataFrame:
    """Pack every row of ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Each text is followed by ``end_id``; a null text is empty, so it is that id
    alone.  The result has one row per piece of a document: where it starts in the document,
    its length, its sequence and offset there, the document's token count, its
    checksum, and with ``keep_ids`` its ids as little-endian unsigned 32-bit
    integers.  Rows with a repeated or null doc_id are packed like any others.

    Every task packs its own documents in groups of ``GROUP_WINDOWS`` windows, so texts
    are never shuffled.  What does not fill a task's last group moves on, in proportion
    to the number of tasks, and is packed together.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(TaskContext.get().partitionId(), capacity, keep_ids)
        for batch in batches:
            numbers = batch.column("doc_id").to_pylist()
            for low, high, ids, cuts in encoded_slices(batch, vocabulary, end_id):
                for row in range(low, high):
                    own = ids[cuts[row - low]:cuts[row - low + 1]]
                    packer.add(numbers[row], 0, len(own), own)
                yield packer.taken()
        packer.leave()
        yield packer.taken()

    def second(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(-1 - TaskContext.get().partitionId(), capacity, keep_ids)
        for batch in batches:
            for row in batch.to_pylist():
                packer.add(row["doc_id"], row["start"], row["doc_tokens"],
                           np.frombuffer(row["ids"], "<u4"))
            yield packer.taken()
        packer.pack()
        yield packer.taken()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    packed = staged(rows.mapInArrow(first, _PIECES), "packed")
    left = packed.where(F.col("sequence").isNull())
    tokens = left.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = 1 + int(tokens // (8 * GROUP_WINDOWS * capacity))
    rest = staged(left.repartition(tasks).mapInArrow(second, _PIECES), "packed-rest")
    pieces = packed.where(F.col("sequence").isNotNull()).unionByName(rest)
    # One row per task: the window runs over tasks, never over documents.
    sizes = pieces.groupBy("part").agg((F.max("sequence") + 1).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    return (pieces.join(F.broadcast(bases), "part")
            .withColumn("sequence_id", F.col("base") + F.col("sequence"))
            .drop("part", "base", "sequence", *([] if keep_ids else ["ids"])))


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens, one row per piece."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, vocabulary_path(), keep_ids=False)
