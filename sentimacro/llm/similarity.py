"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two sets that overlap enough must share tokens among their rarest ones, so
only a prefix of each set, in one global order, is indexed.  Tokens that
many sets hold would bring together texts that share one passage.  They
are indexed in pairs instead, behind a longer prefix.  Texts that meet in the
index form clusters, and inside a cluster whole sets are compared, so no link is missed or invented.

Steps: equal sets are merged first.  Most texts resemble no other.  A sample of all shingles, chosen by
hash, finds them: a set with more shingles of its own than similar sets may differ in links with none.
Only the other sets are loaded and indexed.  A share of their shingles, chosen by hash again, come first in the
global order, by rising frequency, and the others follow by hash.  Shingles are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentimacro.llm.components import connected_components
from sentimacro.llm.sketches import reached, sketch_of
from sentimacro.llm.text_arrays import mix, prefix_hashes, slices, span_hashes, text_buffers, word_spans
from sentimacro.session import staged

#: Shingles in the sample that finds sets without any similar one, and those counted for the index, as multiples
#: of the share that similar sets may differ in.  A prefix takes that share, so it can choose the rarer
#: half of the counted ones.
SAMPLED, COUNTED = 1.5, 2
#: Texts whose shingles are held at once.
PART_ROWS = 2048
#: The filter of sets to load holds four bits for each, and at most 32 MB.
FILTER_BITS = range(18, 27)
#: Tokens in more sets than this are indexed in pairs.
FREQUENT = 200
#: Pairs are formed inside this many classes of frequent tokens; each class costs one more
#: token of prefix and divides the number of pairs.
CLASSES = 8
#: Shingles compared in one task; larger clusters are cut into blocks, and every two blocks meet.
BLOCK_SHINGLES = 3_000_000


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text; one with fewer words is a single shingle."""
    raw, cuts = text_buffers(column)
    for low, high in slices(cuts):
        part, offsets = raw[cuts[low]:cuts[high]], cuts[low:high + 1] - cuts[low]
        starts, ends = word_spans(part, offsets)
        hashes = span_hashes(prefix_hashes(part, fold_case=True), starts, ends)
        first = np.searchsorted(starts, offsets)
        runs = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for step in range(words):
            runs = mix(runs * np.uint64(31) + hashes[step:step + len(runs)])
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(runs[a:b - words + 1])
            elif b > a:
                yield mix(np.array([hash(tuple(hashes[a:b].tolist())) & (2 ** 64 - 1)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)


def _hash_below(times: float, percent: int) -> np.uint64:
    """The hash below which a share of all shingles lies: ``times`` what similar sets may differ in."""
    return np.uint64(min(times * (100 - percent) / 100, 0.99) * 2.0 ** 64)


def _set_key(shingles: np.ndarray) -> int:
    """A hash of a whole set."""
    if not len(shingles):
        return 0
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Size and key of every document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(shingles), _set_key(shingles)) for shingles in shingle_sets(batch.column("text"), words)]
            columns = [pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n", "key"])

    return docs.mapInArrow(describe, "doc_id long, n long, key long")


def _own_shingles(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``key`` and ``own``: how many sampled shingles no other set has, where there are any.

    Every ``PART_ROWS`` texts send each shingle on once, or twice with different sets if it has several, so
    frequent shingles stay few.
    """
    end = _hash_below(SAMPLED, percent)

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), PART_ROWS):
                yield first_owners(batch.column("text").slice(low, PART_ROWS))

    def first_owners(texts: pa.Array) -> pa.RecordBatch:
        sampled, keys = [np.zeros(0, np.uint64)], [0]
        for shingles in shingle_sets(texts, words):
            sampled.append(shingles[:np.searchsorted(shingles, end)].copy())
            keys.append(_set_key(shingles))
        tokens, owner = np.concatenate(sampled), np.repeat(np.array(keys, np.int64), [len(s) for s in sampled])
        order = np.argsort(tokens)
        tokens, owner = tokens[order], owner[order]
        starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1])[:len(tokens)])
        if len(starts):
            low, high = np.minimum.reduceat(owner, starts), np.maximum.reduceat(owner, starts)
            several = low != high
            tokens = np.concatenate([tokens[starts], tokens[starts[several]]])
            owner = np.concatenate([low, high[several]])
        return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(owner)], ["token", "key"])

    sole = (docs.mapInArrow(owners, "token long, key long").repartition("token").groupBy("token")
            .agg(F.min("key").alias("key"), F.max("key").alias("last")).where("key = last"))
    return sole.groupBy("key").agg(F.count(F.lit(1)).alias("own"))


def _load(docs: DataFrame, chosen: DataFrame, words: int, percent: int) -> DataFrame:
    """The sets of the documents in ``chosen`` (doc_id, key, n): all shingles, and how many come first in the order.

    A filter of bounded size keeps most other texts out of the shuffle.
    """
    bits = min(max(chosen.count().bit_length(), FILTER_BITS[0]), FILTER_BITS[-1])
    wanted = docs.sparkSession.sparkContext.broadcast(sketch_of(chosen.select("doc_id"), bits, least=1))
    end = _hash_below(COUNTED, percent)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(reached(wanted.value, batch.column("doc_id").to_numpy(zero_copy_only=False))))
            for low in range(0, len(batch), PART_ROWS):
                part = batch.slice(low, PART_ROWS)
                sets = list(shingle_sets(part.column("text"), words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(map(_set_key, sets), pa.int64()),
                     pa.array([np.searchsorted(s, end) for s in sets], pa.int64()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "key", "counted", "shingles"])

    loaded = docs.where("doc_id is not null").mapInArrow(
        load, "doc_id long, key long, counted long, shingles array<long>")
    return loaded.join(chosen, ["doc_id", "key"]).dropDuplicates(["doc_id", "key"])


def _short(percent: int) -> int:
    """Largest set that may share only ``CLASSES`` tokens, all in different classes, with a similar one.

    It is 0 if sets that share so few are similar only when equal.
    """
    return 100 * CLASSES // percent if 100 * CLASSES >= percent * (CLASSES + 1) else 0


def _signatures(sets: DataFrame, percent: int) -> DataFrame:
    """Index entries (sig, key): single rare tokens and pairs of frequent ones in each prefix.

    Short sets are indexed by all pairs, others by those inside a class.
    """
    sets = sets.select("key", "n", F.expr("slice(shingles, 1, cast(counted as int))").alias("tokens"), F.expr(f"""
        slice(shingles, cast(counted as int) + 1, cast(greatest(0,
            n - ceil({percent} * n / 100) + 1 - greatest(0, counted - {CLASSES})) as int))""").alias("others"))
    tokens = sets.select("key", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    found = (tokens.join(shared, "token").groupBy("key")
             .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("shared")))
    prefix = sets.join(found, "key", "left").withColumns({
        "rare": F.expr(f"transform(filter(shared, t -> t.df <= {FREQUENT}), t -> t.token)"),
        "common": F.expr(f"transform(filter(shared, t -> t.df > {FREQUENT}), t -> t.token)"),
        "need": F.expr(f"n - ceil({percent} * n / 100) + 1 - size(tokens) + coalesce(size(shared), 0)")})
    prefix = prefix.withColumns({"rare": F.coalesce("rare", F.expr("cast(array() as array<bigint>)")),
                                 "common": F.coalesce("common", F.expr("cast(array() as array<bigint>)"))})
    # Tokens of one set only stand first in the order and need no entry.
    cut = prefix.where("need > 0").select(
        "key", "n", F.expr("slice(rare, 1, cast(need as int))").alias("single"),
        F.expr(f"slice(common, 1, cast(if(need > size(rare), need - size(rare) + {CLASSES}, 0) as int))").alias("paired"),
        F.expr(f"""slice(others, 1, cast(greatest(
            need - size(rare) - greatest(size(common) - {CLASSES}, 0), 0) as int))""").alias("last"))
    pairs = F.expr(f"""flatten(transform(paired, (t, i) -> transform(
        filter(paired, (u, j) -> j < i and (n <= {_short(percent)} or pmod(u, {CLASSES}) = pmod(t, {CLASSES}))),
        u -> xxhash64(u, t))))""")
    entries = F.concat(F.transform("single", lambda t: F.xxhash64(t)), pairs,
                       F.transform("last", lambda t: F.xxhash64(t)))
    return cut.select("key", F.explode(entries).alias("sig"))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers of all ranges of ``counts`` steps from ``starts``, one range after the other."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def link_sets(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which are similar directly or through others.

    Similar sets share one of their rarest tokens, so each set is compared with those alone that it
    meets in an index of these.  What a comparison has reached leaves the index, so a group of
    copies costs little more than one comparison each.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    cuts = np.cumsum(sizes) - sizes
    _, flat, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(frequency), np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    # Each set's tokens by rising frequency.
    flat = np.sort(np.repeat(np.arange(len(sets)), sizes) * len(rank) + rank[flat]) % len(rank)
    heads = sizes + percent * sizes // -100 + 1
    marks, waiting = np.zeros(len(rank), bool), np.ones(len(sets), bool)
    links, queue, left, indexed, seed = [], [], len(sets), 2 * len(sets) + 1, 0
    while left:
        if 2 * left < indexed:
            rows, indexed = np.flatnonzero(waiting), left
            tokens = flat[_ranges(cuts[rows], heads[rows])]
            order = np.argsort(tokens, kind="stable")
            holders = np.repeat(rows, heads[rows])[order]
            begins = np.searchsorted(tokens[order], np.arange(len(rank) + 1))
        if queue:
            at = queue.pop()
        else:
            while not waiting[seed]:
                seed += 1
            at, left = seed, left - 1
            waiting[at] = False
        rare = flat[cuts[at]:cuts[at] + heads[at]]
        met = holders[_ranges(begins[rare], begins[rare + 1] - begins[rare])]
        met = np.unique(met[waiting[met]])
        if not len(met):
            continue
        marks[flat[cuts[at]:cuts[at] + sizes[at]]] = True
        both = np.add.reduceat(marks[flat[_ranges(cuts[met], sizes[met])]],
                               np.cumsum(sizes[met]) - sizes[met], dtype=np.int64)
        marks[flat[cuts[at]:cuts[at] + sizes[at]]] = False
        near = met[100 * both >= percent * (sizes[at] + sizes[met] - both)]
        links += [(int(keys[at]), int(keys[i])) for i in near]
        queue += near.tolist()
        waiting[near] = False
        left -= len(near)
    return links


def _verified_links(members: DataFrame, percent: int) -> DataFrame:
    """Links between the sets of each task; ``members`` has task, key and shingles."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, keys, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = link_sets(np.array(keys, np.int64), sets, percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in found], pa.int64()),
                                               "b": pa.array([b for _, b in found], pa.int64())})

        for batch in batches:
            for next_task, key, shingles in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                                batch.column(2)):
                if next_task != task:
                    yield links()
                    task, keys, sets = next_task, [], []
                keys.append(key)
                sets.append(shingles.values.to_numpy().copy())
        yield links()

    return members.repartition("task").sortWithinPartitions("task").mapInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (doc_id, text).

    Documents link when the intersection of their shingle sets is at least
    ``percent`` of the union; a component is named by its smallest doc_id.  Letters A-Z count as lower case.
    A text without words has an empty set and links with nothing, as does a row
    without doc_id, whose component is null.  Repeated rows link like any equal texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = staged(_describe(docs, words), "shingle-sets")
    distinct = (described.where("n > 0 and doc_id is not null").groupBy("key")
                .agg(F.min("doc_id").alias("doc_id"), F.min("n").alias("n")))
    chosen = staged(distinct.join(_own_shingles(docs, words, percent), "key", "left")
                    .where(f"coalesce(own, 0) <= n - ceil({percent} * n / 100)").drop("own"), "sets-to-compare")
    sets = staged(_load(docs, chosen, words, percent), "distinct-sets")

    entries = staged(_signatures(sets, percent), "set-index")
    least = entries.groupBy("sig").agg(F.min("key").alias("b"), F.max("key").alias("last")).where("b < last")
    clusters = connected_components(entries.join(least, "sig").select(F.col("key").alias("a"), "b"))

    # Every two blocks of a cluster meet in one task; most clusters are one block.
    members = clusters.join(chosen.select("n", F.col("key").alias("node")), "node")
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    block = F.expr("cast(pmod(xxhash64(node), blocks) as int)")
    tasks = F.expr("""transform(sequence(0, blocks - 1),
        other -> xxhash64(component, least(block, other), greatest(block, other)))""")
    placed = members.join(sizes, "component").withColumn("block", block).select(
        F.col("node").alias("key"), F.explode(tasks).alias("task"))
    linked = connected_components(_verified_links(
        placed.join(sets, "key").select("task", "key", "shingles"), percent))

    roots = (chosen.select("key", "doc_id").join(linked, F.col("key") == F.col("node"))
             .select("key", "doc_id", F.col("component").alias("root")))
    names = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_key = (distinct.join(roots.join(names, "root").select("key", "component_id"), "key", "left")
              .select("key", F.coalesce("component_id", "doc_id").alias("component_id")))
    alone = F.col("n") == 0
    return (described.select("doc_id", F.col("n").alias("n_shingles"), "n",
                             F.when(~alone & F.col("doc_id").isNotNull(), F.col("key")).alias("key"))
            .join(by_key, "key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), words=3, percent=90)
