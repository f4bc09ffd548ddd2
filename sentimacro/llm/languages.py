"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a fixed-length window, each
keeps its strongest response, and a softmax layer turns these into language
probabilities.  The network is trained in NumPy on labelled text.  A document is cut
into windows from start to end, and its probabilities are the windows' mean.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.llm.text_arrays import slices, text_buffers

WINDOW_BYTES = 128
FILTERS = {2: 8, 3: 8, 4: 8}
#: Windows evaluated at once; their responses stay in a processor's cache.
CHUNK = 64
#: Labelled rows the network learns from, at most; they are chosen by a hash of their text.
TRAINING_ROWS = 12_000
UNDETERMINED = "und"


class ByteNetwork:
    """Byte filters, max pooling and softmax, with Adam updates."""

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.weights = {f"filter{w}": rng.normal(0, 0.35, (w, 256, n)).astype(np.float32)
                        for w, n in FILTERS.items()}
        for table in self.weights.values():
            table[:, 0] = 0  # byte 0 pads short windows
        self.weights["dense"] = rng.normal(0, 0.1, (sum(FILTERS.values()), len(labels))).astype(np.float32)
        self.weights["bias"] = np.zeros(len(labels), np.float32)

    def pooled(self, windows: np.ndarray, where: bool = False):
        """Each filter's strongest response, and with ``where`` its position."""
        best, places = [], []
        for width in FILTERS:
            table = self.weights[f"filter{width}"]
            span = windows.shape[1] - width + 1
            response = np.take(table[0], windows[:, :span], axis=0, mode="clip")
            for offset in range(1, width):
                response += np.take(table[offset], windows[:, offset:offset + span], axis=0, mode="clip")
            if where:
                places.append(response.argmax(axis=1))
            best.append(response.max(axis=1))
        found = np.maximum(np.concatenate(best, axis=1), 0)
        return (found, places) if where else found

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of each window."""
        scores = self.pooled(windows) @ self.weights["dense"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def _gradients(self, windows: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        features, places = self.pooled(windows, where=True)
        scores = features @ self.weights["dense"] + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = scores / scores.sum(axis=1, keepdims=True)
        error[np.arange(len(wanted)), wanted] -= 1
        error /= len(wanted)
        found = {"dense": features.T @ error, "bias": error.sum(axis=0)}
        back = (error @ self.weights["dense"].T) * (features > 0)
        rows, at = np.arange(len(wanted))[:, None], 0
        for (width, count), place in zip(FILTERS.items(), places):
            gradient = np.zeros_like(self.weights[f"filter{width}"])
            part = back[:, at:at + count]
            for offset in range(width):
                np.add.at(gradient[offset], (windows[rows, place + offset], np.arange(count)), part)
            gradient[:, 0] = 0
            found[f"filter{width}"] = gradient
            at += count
        return found

    def fit(self, windows: np.ndarray, wanted: np.ndarray, steps: int = 900, batch: int = 128,
            rate: float = 0.01, seed: int = 11) -> ByteNetwork:
        """Train on windows with the indices of their labels."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(v) for k, v in self.weights.items()}
        second = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = rng.integers(0, len(windows), batch)
            pace = rate * (1 - step / (steps + 1))
            for name, gradient in self._gradients(windows[rows], wanted[rows]).items():
                first[name] += 0.1 * (gradient - first[name])
                second[name] += 0.01 * (gradient * gradient - second[name])
                ahead = first[name] / (1 - 0.9 ** step)
                self.weights[name] -= pace * ahead / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-7)
        return self


def cut_windows(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows from start to end, and each text's first window.

    The last window of a text is filled up with byte 0; an empty text has one such window.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(-(-sizes // WINDOW_BYTES), 1)
    first = np.concatenate([[0], np.cumsum(counts)])
    windows = np.zeros(first[-1] * WINDOW_BYTES, np.uint8)
    windows[np.repeat(first[:-1] * WINDOW_BYTES - offsets[:-1], sizes) + np.arange(len(raw))] = raw
    return windows.reshape(-1, WINDOW_BYTES), first[:-1]


def train_network(labelled: DataFrame, rows: int = TRAINING_ROWS) -> ByteNetwork | None:
    """Fit a network on (text, lang) rows; None if no row has both.

    At most ``rows`` texts are used, those with the smallest hashes, each with one window's worth of
    characters from a place that its hash chooses.  Hashes over a bound that about twice as many texts keep to
    are dropped where they are read, so what reaches the driver doesn't grow with the table.
    """
    labelled = labelled.where("lang is not null and text <> ''")
    share = min(1.0, (2 * rows + 1000) / max(labelled.count(), 1))
    place = F.expr(f"1 + pmod(xxhash64(text, 5), greatest(length(text) - {WINDOW_BYTES}, 1))")
    sample = (labelled.select("lang", F.substring(F.col("text"), place.cast("int"), F.lit(WINDOW_BYTES)).alias("part"),
                      F.xxhash64("text", F.lit(3)).alias("turn"))
              .where(F.col("turn") <= min(int(share * 2 ** 64) - 2 ** 63, 2 ** 63 - 1))
              .orderBy("turn", "lang", "part").limit(rows).toPandas())
    if not len(sample):
        return None
    labels = sorted(sample["lang"].unique())
    raw, offsets = text_buffers(pa.array(sample["part"], pa.string()))
    windows, first = cut_windows(raw, offsets)
    wanted = np.searchsorted(np.array(labels, object), sample["lang"].to_numpy(object))
    return ByteNetwork(labels).fit(windows[first], wanted)


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from the whole of each ``text``.

    A text that is null or has no letter, and every text without a network, is
    ``und`` with score 0.  All rows and columns stay; columns that already bear one
    of the two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index("text")

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at)
            raw, offsets = text_buffers(texts)
            means = [np.zeros((0, len(network.labels)))]
            for low, high in slices(offsets, 1 << 16):
                windows, first = cut_windows(raw[offsets[low]:offsets[high]],
                                             offsets[low:high + 1] - offsets[low])
                found = np.concatenate([network.probabilities(windows[a:a + CHUNK])
                                        for a in range(0, len(windows), CHUNK)])
                counts = np.diff(np.append(first, len(windows)))
                means.append(np.add.reduceat(found.astype(np.float64), first) / counts[:, None])
            mean = np.concatenate(means)
            lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            best = pa.array(np.array(network.labels, object)[mean.argmax(axis=1)], pa.string())
            score = pa.array(np.minimum(mean.max(axis=1, initial=0), 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pc.if_else(lettered, best, UNDETERMINED), pc.if_else(lettered, score, 0.0)],
                [f"c{i}" for i in range(len(batch.columns) + 2)])

    if network is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    schema = docs.withColumns({"lang_pred": F.lit(None).cast("string"),
                               "score": F.lit(None).cast("double")}).schema
    return docs.mapInArrow(identify, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    The third held out is chosen by a checksum of the document id, so the prediction can be
    measured on texts that the network has not seen.
    """
    docs = (spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
            .withColumn("held_out", held_out("doc_id")))
    network = train_network(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), network).drop("text")


def held_out(doc_id: str) -> F.Column:
    """Whether a document belongs to the third that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))
