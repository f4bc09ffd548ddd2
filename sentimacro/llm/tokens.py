"""Token ids of whole documents, and their flat binary files.

Encoding goes through the ``tokenizers`` library.  For a vocabulary that drops
white space, a text's ids are those of its white-space separated pieces in
order.  Corpora repeat their words, so each distinct piece of a batch is encoded
once and its ids are gathered for every occurrence.

The binary format of ``write_token_files`` is three memory-mappable files per
part, all little-endian and without headers:

* ``.ids``: the ids of all documents one after another, unsigned 16-bit where the
  vocabulary allows it and 32-bit otherwise;
* ``.off``: unsigned 64-bit id offsets, one more than there are documents;
* ``.doc``: signed 64-bit document ids.

Parts follow each other in ascending document id.  A part's first position in
the whole corpus is the prefix sum of the id counts of the parts before it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentimacro.llm.text_arrays import (prefix_hashes, slices, span_hashes, text_buffers,
                                         word_spans)
from sentimacro.session import staged, work_folder

VOCABULARY = "word_bpe_49k.json"
#: Pieces whose ids a worker keeps between batches; beyond it the table starts anew.
KEPT_PIECES = 1 << 20
#: By byte: 1 in Latin letters (a lead byte 0xC3 and what may follow it), 2 in punctuation
#: that closes a word, 0 in anything else.
_KINDS = np.zeros(256, np.int8)
_KINDS[[*range(65, 91), *range(97, 123), 0xC3, *range(0x80, 0xC0)]] = 1
_KINDS[list(b".,!;:?%#$&*()|")] = 2
#: Letters before this one have the same lower case with or without context.
LATIN_END = "\u0250"
#: Byte-level vocabularies write printable Latin-1 bytes as themselves and number the
#: others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class _PieceTable:
    """A vectorized hash table from 64-bit piece hashes to codes 0, 1, 2, ..."""

    def __init__(self, pieces: int) -> None:
        size = 1 << (2 * pieces - 1).bit_length()
        self.mask = np.uint64(size - 1)
        self.keys = np.zeros(size, np.uint64)
        self.codes = np.zeros(size, np.int32)
        self.room, self.used = pieces, 0

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The code of each hash, or -1."""
        found = np.full(len(hashes), -1, np.int32)
        at, open_rows = hashes & self.mask, np.arange(len(hashes))
        while len(open_rows):
            keys = self.keys[at]
            hit = keys == hashes[open_rows]
            found[open_rows[hit]] = self.codes[at[hit]]
            go = ~hit & (keys != 0)
            open_rows, at = open_rows[go], (at[go] + np.uint64(1)) & self.mask
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Gives new distinct hashes the next codes in their order."""
        codes = np.arange(self.used, self.used + len(hashes), dtype=np.int32)
        self.used += len(hashes)
        at = hashes & self.mask
        while len(hashes):
            free = np.flatnonzero(self.keys[at] == 0)
            slots, first = np.unique(at[free], return_index=True)
            placed = free[first]
            self.keys[slots], self.codes[slots] = hashes[placed], codes[placed]
            rest = np.ones(len(hashes), bool)
            rest[placed] = False
            hashes, codes = hashes[rest], codes[rest]
            at = (at[rest] + np.uint64(1)) & self.mask


class PieceEncoder:
    """Encodes texts with a vocabulary that splits at white space and drops it.

    A word of Latin letters with closing punctuation is two pieces, as the
    vocabulary splits there in any case; every other word is one.  The encoder keeps the
    ids of up to ``KEPT_PIECES`` distinct pieces by their 64-bit hashes.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.width = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self._reset()

    def _reset(self, pieces: int = 0) -> None:
        self.table = _PieceTable(max(pieces, KEPT_PIECES))
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat = np.zeros(0, self.width)

    def _learn(self, pieces: list[str]) -> None:
        """Appends the ids of new pieces."""
        tokenize, found, other = self.model.tokenize, [], []
        for at, piece in enumerate(pieces):
            if piece.isalpha() and (piece.isascii() or max(piece) < LATIN_END
                                    and is_normalized("NFC", piece)):
                piece = piece.lower()
                if not piece.isascii():
                    piece = piece.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                found.append([token.id for token in tokenize(piece)])
            else:
                found.append(None)
                other.append(at)
        encoded = self.tokenizer.encode_batch_fast([pieces[i] for i in other],
                                                   add_special_tokens=False)
        for at, one in zip(other, encoded):
            found[at] = one.ids
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        starts = len(self.flat) + np.cumsum(sizes) - sizes
        fresh = np.fromiter(chain.from_iterable(found), self.width, int(sizes.sum()))
        self.starts = np.concatenate([self.starts, starts])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, fresh])

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the offsets between texts."""
        starts, ends = word_spans(raw, offsets)
        # Where each word's leading letters end, and whether only punctuation follows.
        kinds = _KINDS[raw]
        odd = np.flatnonzero((raw[1:] == 0x97) | (raw[1:] == 0xB7)) + 1
        kinds[odd[raw[odd - 1] == 0xC3]] = 0
        breaks = np.append(np.flatnonzero(kinds != 1), len(raw))
        core = np.minimum(breaks[np.searchsorted(breaks, starts)], ends)
        closing = np.concatenate([[0], np.cumsum(kinds == 2, dtype=np.int64)])
        split = (core > starts) & (closing[ends] - closing[core] == ends - core)
        core = np.where(split, core, ends)
        folded, exact = prefix_hashes(raw, fold_case=True), prefix_hashes(raw)
        hashes = np.where(split, span_hashes(folded, starts, core), span_hashes(exact, starts, ends))
        tails = np.flatnonzero(core < ends)
        tail_hashes = span_hashes(exact, core[tails], ends[tails])

        all_hashes = np.concatenate([hashes, tail_hashes])
        low, high = np.concatenate([starts, core[tails]]), np.concatenate([core, ends[tails]])
        codes = self.table.find(all_hashes)
        fresh = np.flatnonzero(codes < 0)
        if len(fresh):
            distinct, first = np.unique(all_hashes[fresh], return_index=True)
            if self.table.used + len(distinct) > self.table.room:
                self._reset(len(np.unique(all_hashes)))
                return self.encode(raw, offsets)
            data, rows = raw.tobytes(), fresh[first]
            self._learn([data[a:b].decode() for a, b in zip(low[rows].tolist(), high[rows].tolist())])
            self.table.add(distinct)
            codes[fresh] = self.table.find(all_hashes[fresh])

        # Each word's pieces in place: a word with a closing run has two.
        place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(core < ends)])[:-1]
        ordered = np.empty(len(codes), np.int64)
        ordered[place], ordered[place[tails] + 1] = codes[:len(starts)], codes[len(starts):]
        sizes = self.sizes[ordered]
        total = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self.starts[ordered] - total[:-1], sizes) + np.arange(total[-1])
        first_word = np.searchsorted(starts, offsets)
        return self.flat[source], total[np.append(place, len(codes))[first_word]]


_ENCODERS: dict[str, PieceEncoder] = {}


def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def encoded_slices(batch: pa.RecordBatch, path: str, end_id: int,
                   text: str = "text") -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of a batch with their ids, each text closed by ``end_id``."""
    raw, cuts = text_buffers(batch.column(text))
    for low, high in slices(cuts):
        ids, offsets = encoder(path).encode(raw[cuts[low]:cuts[high]], cuts[low:high + 1] - cuts[low])
        closed = np.full(len(ids) + high - low, end_id, ids.dtype)
        rows = np.repeat(np.arange(high - low), np.diff(offsets))
        closed[np.arange(len(ids)) + rows] = ids
        yield low, high, closed, offsets + np.arange(high - low + 1)


def crc_of_ids(ids: np.ndarray) -> int:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())


_PARTS = ("part int, folder string, name string, width int, n_docs long, n_ids long")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 1,
                      partitions: int | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into flat files and return the list of parts.

    Rows are dealt to parts by ranges of document id and sorted inside them.
    Null ids come first and repeated ids follow the order of their texts; a null
    text is empty.  Each attempt of a task writes files of its own name and the
    list keeps those of the attempt that succeeded, so a lost executor leaves at
    most unlisted files.  The result has one row per part, with the position
    ``base`` of its first id and the first row number ``first_doc``.
    """
    spark = docs.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = pafs.FileSystem.from_uri(folder if "://" in folder or ":/" in folder
                                               else f"file://{folder}")
        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex[:12]}"
        store.create_dir(root, recursive=True)
        width, count, done = 0, 0, 0
        with (store.open_output_stream(f"{root}/{name}.ids") as ids_file,
              store.open_output_stream(f"{root}/{name}.off") as off_file,
              store.open_output_stream(f"{root}/{name}.doc") as doc_file):
            off_file.write(np.zeros(1, "<u8").tobytes())
            for batch in batches:
                numbers = batch.column("doc_id").fill_null(NULL_ID).to_numpy(zero_copy_only=False)
                for low, high, ids, offsets in encoded_slices(batch, vocabulary, end_id):
                    width = ids.dtype.itemsize
                    ids_file.write(ids.astype(f"<u{width}").tobytes())
                    off_file.write((offsets[1:] + done).astype("<u8").tobytes())
                    doc_file.write(numbers[low:high].astype("<i8").tobytes())
                    done, count = done + len(ids), count + high - low
        if count:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()),
                                              "folder": [folder], "name": [name],
                                              "width": pa.array([width], pa.int32()),
                                              "n_docs": [count], "n_ids": [done]})

    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .repartitionByRange(parts, "doc_id", F.xxhash64("text"))
            .sortWithinPartitions("doc_id", "text"))
    listed = staged(rows.mapInArrow(write, _PARTS), "token-parts")
    # One row per part: the window runs over the list of files, never over documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return listed.withColumns({"base": F.coalesce(F.sum("n_ids").over(before), F.lit(0)),
                               "first_doc": F.coalesce(F.sum("n_docs").over(before), F.lit(0))})


#: Stands for a null document id in the ``.doc`` files.
NULL_ID = -(1 << 63)


def _mapped(store: pafs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's values: memory-mapped where it lies on a mounted disk, else read."""
    if store.get_file_info(path).size == 0:
        return np.zeros(0, kind)
    if isinstance(store, pafs.LocalFileSystem):
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(parts: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start, n_tokens, ids_crc32."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                uri = row["folder"]
                store, root = pafs.FileSystem.from_uri(uri if "://" in uri or ":/" in uri
                                                       else f"file://{uri}")
                path = f"{root}/{row['name']}"
                ids = _mapped(store, f"{path}.ids", f"<u{row['width']}")
                offsets = _mapped(store, f"{path}.off", "<u8").astype(np.int64)
                numbers = _mapped(store, f"{path}.doc", "<i8")
                for low in range(0, len(numbers), 10_000):
                    high = min(low + 10_000, len(numbers))
                    cuts = offsets[low:high + 1]
                    sums = [crc_of_ids(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
                    found = np.asarray(numbers[low:high])
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(found, mask=found == NULL_ID),
                        "start": pa.array(cuts[:-1] + row["base"]),
                        "n_tokens": pa.array(np.diff(cuts)),
                        "ids_crc32": pa.array(sums, pa.int64())})

    # With a number given, adaptive execution leaves the parts in tasks of their own.
    spread = parts.repartition(max(parts.count(), 1), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as flat token files, read them back and sum up each document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    folder = work_folder(spark, "token-files")
    return read_token_files(write_token_files(docs, folder, vocabulary_path()))
