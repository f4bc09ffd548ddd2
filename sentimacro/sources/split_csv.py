"""CSV records of files that many tasks read at once.

Spark cuts a text file into splits at line feeds, but a quoted field may hold line feeds too.  A split alone
can't tell whether it starts inside such a field.  So each one is read twice:

1. Every split reports where it would end if it started outside a quoted field, and if it started inside one.
   Chaining these reports along a file gives every split's true start and the number of its first record.
2. Every split parses the records that lie in it.  The few that cross an edge are put together from their pieces.

The reports are one small row per split, whatever the records' number.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.session import staged

#: Closed fields, each with its comma, and then a quoted field that the line leaves open.
_LEFT_OPEN = re.compile(r'(?:(?:"(?:[^"]++|"")*+"[^,]*+|[^",][^,]*+)?,)*+"(?:[^"]++|"")*+')


def csv_rows(text: str) -> list[list[str]]:
    """Records of a CSV text without empty lines; quoted line breaks stay as they are.

    Records end at a line feed, with or without a carriage return before it.  The reader would also end them
    at a carriage return alone, so a character that the text lacks stands in for it.
    """
    csv.field_size_limit(sys.maxsize)
    alone = re.compile("\r(?!\n)")
    if not alone.search(text):
        return [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    other = next(c for c in map(chr, range(0xE000, 0x10FFFF)) if c not in text)
    lines = io.StringIO(alone.sub(other, text), newline="")
    return [[field.replace(other, "\r") for field in row] for row in csv.reader(lines) if row]


def left_open(line: str, inside: bool) -> bool:
    """Whether a line leaves a quoted field open, given whether it starts ``inside`` one."""
    if '"' not in line:
        return inside
    return _LEFT_OPEN.fullmatch('"' + line if inside else line) is not None


def _begins_record(line: str, inside: bool) -> bool:
    return not inside and line not in ("", "\r")


def _report_splits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per split: state after it and records begun in it, for both states before it, and its first record."""
    place, ends, begun, first = None, [False, True], [0, 0], []

    def report() -> pd.DataFrame:
        names = (csv_rows("".join(f"{line}\n" for line in first)) or [[]])[0]
        return pd.DataFrame({"source_file": [place[0]], "split": [place[1]], "ends": [ends], "begun": [begun],
                             "header": [names if place[1] == 0 else None]})

    for batch in batches:
        for path, split, line in zip(batch["source_file"], batch["split"], batch["line"]):
            if (path, split) != place:
                if place is not None:
                    yield report()
                place, ends, begun, first = (path, split), [False, True], [0, 0], []
            begun = [n + _begins_record(line, inside) for n, inside in zip(begun, ends)]
            if split == 0 and begun[0] <= 1:
                first.append(line)
            ends = [left_open(line, inside) for inside in ends]
    if place is not None:
        yield report()


def _chain(splits: pd.DataFrame) -> pd.DataFrame:
    """True start of every split of one file and the number of the first record begun in it."""
    splits = splits.sort_values("split")
    inside, number, starts = False, 0, []
    for ends, begun in zip(splits["ends"], splits["begun"]):
        starts.append((inside, number))
        number += int(begun[int(inside)])
        inside = bool(ends[int(inside)])
    splits["inside"], splits["number"] = zip(*starts)
    return splits[["source_file", "split", "inside", "number", "header"]]


def _parse_splits(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Records that lie in one split as ``fields``, and pieces of the others as ``piece``."""
    place, inside, number, whole, current, started = None, False, 0, [], [], True

    def rows(last: bool) -> pd.DataFrame:
        """What is complete so far; at the end of a split also the record that it leaves open."""
        found = csv_rows("".join(f"{line}\n" for line in whole))
        out = [(number - len(found) + i, fields, None) for i, fields in enumerate(found)]
        if last and current:
            out.append((number - (not started), None, "\n".join(current)))
        frame = pd.DataFrame(out, columns=["row_no", "fields", "piece"])
        return frame.assign(source_file=place[0], split=place[1])[["source_file", "split", "row_no", "fields", "piece"]]

    # ``number`` is that of the next record to close here; one that ``started`` in an earlier split has the one before.
    for batch in batches:
        for path, split, line, begins_inside, first in zip(*(batch[c] for c in (
                "source_file", "split", "line", "inside", "number"))):
            if (path, split) != place:
                if place is not None:
                    yield rows(last=True)
                place, inside, number, whole, current = (path, split), begins_inside, first, [], []
                started = not inside
            if not inside and not _begins_record(line, inside):
                continue
            current.append(line)
            inside = left_open(line, inside)
            if inside:
                continue
            if started:
                whole += current
                number += 1
            else:
                yield pd.DataFrame({"source_file": [path], "split": [split], "row_no": [number - 1],
                                    "fields": [None], "piece": ["\n".join(current)]})
            current, started = [], True
        if place is not None:
            yield rows(last=False)
            whole = []
    if place is not None:
        yield rows(last=True)


def _join_pieces(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"source_file": batch["source_file"], "row_no": batch["row_no"],
                            "fields": [csv_rows(text if left_open(text, False) else f"{text}\n")[0]
                                       for text in batch["text"]]})


def read_split_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Records of all CSV files under ``path``, and their headers.

    Records have ``source_file``, ``row_no`` (from 1 in each file) and ``fields``; headers have ``source_file``
    and ``header``, the names in a file's first record.  That record has to end in the file's first split.
    A file without text has no header.  A last field whose quote never closes loses its final line feed.  How files are cut (``spark.sql.files.maxPartitionBytes``) never
    changes the result.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"))
    reports = lines.mapInPandas(_report_splits, "source_file string, split long, ends array<boolean>, "
                                                "begun array<long>, header array<string>")
    splits = staged(reports.groupBy("source_file").applyInPandas(
        _chain, "source_file string, split long, inside boolean, number long, header array<string>"), "csv-splits")
    # One row per split: a few bytes for every spark.sql.files.maxPartitionBytes of text.
    starts = F.broadcast(splits.drop("header"))
    parsed = staged(lines.join(starts, ["source_file", "split"]).mapInPandas(
        _parse_splits, "source_file string, split long, row_no long, fields array<string>, piece string"), "csv-records")
    pieces = (parsed.where("piece is not null").groupBy("source_file", "row_no")
              .agg(F.sort_array(F.collect_list(F.struct("split", "piece"))).alias("pieces"))
              .select("source_file", "row_no", F.array_join("pieces.piece", "\n").alias("text")))
    crossing = pieces.mapInPandas(_join_pieces, "source_file string, row_no long, fields array<string>")
    records = parsed.where("piece is null").select("source_file", "row_no", "fields").unionByName(crossing)
    return records.where("row_no > 0"), splits.where("split = 0").select("source_file", "header")
