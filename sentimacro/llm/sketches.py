"""Count-min sketches of 64-bit values, reduced to which counters reached a given count.

A sketch never counts too low.  With a least count of one it is a Bloom filter: a value that is not in it was
never seen.  With two, a value that is not in it was seen once at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sentimacro.llm.text_arrays import mix

#: Every value has one counter in each row of a sketch.
ROWS = 4
#: Counters that travel together when the sketches of all tasks are added up.
BLOCK = 1 << 16


def _cells(values: np.ndarray, bits: int) -> np.ndarray:
    """The counter of each value in every row of a sketch with ``2 ** bits`` counters a row."""
    seeds = mix(np.arange(1, ROWS + 1, dtype=np.uint64))[:, None]
    return (mix(values.view(np.uint64)[None, :] ^ seeds) >> np.uint64(64 - bits)).astype(np.int64)


def sketch_of(values: DataFrame, bits: int, least: int) -> np.ndarray:
    """One bit per counter for the one column of ``values``: set where the count is ``least`` or more.

    Each task counts in ``4 * 2 ** bits`` bytes, and an eighth of that reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros((ROWS, 1 << bits), np.uint8)
        for batch in batches:
            for row, cells in zip(counters, _cells(batch.column(0).to_numpy(zero_copy_only=False), bits)):
                found, times = np.unique(cells, return_counts=True)
                row[found] = np.minimum(row[found] + times, least)
        for block, part in enumerate(counters.reshape(-1, BLOCK)):
            if part.any():
                yield pa.RecordBatch.from_pydict({"block": [block], "counters": [part.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, data in zip(*(column.to_pylist() for column in batch.columns)):
                part = np.frombuffer(data, np.uint8)
                sums[block] = np.minimum(sums[block] + part, least) if block in sums else part
        for block, part in sums.items():
            yield pa.RecordBatch.from_pydict({"block": [block], "reached": [np.packbits(part >= least).tobytes()]})

    parts = (values.mapInArrow(count, "block long, counters binary").repartition("block")
             .mapInArrow(add, "block long, reached binary"))
    sketch = np.zeros((ROWS << bits) // 8, np.uint8)
    for block, reached in parts.collect():
        sketch[block * BLOCK // 8:(block + 1) * BLOCK // 8] = np.frombuffer(reached, np.uint8)
    return sketch


def reached(sketch: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value may have reached the sketch's least count; where not, it surely has not."""
    width = 8 * len(sketch) // ROWS
    cells = _cells(values, width.bit_length() - 1) + width * np.arange(ROWS)[:, None]
    return ((sketch[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).astype(bool).all(axis=0)
