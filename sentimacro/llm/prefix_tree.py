"""The tree of prefixes that conversations share, for reuse of computed prefixes.

A prefix is the first turns of a conversation.  Most long prefixes belong to one conversation only.
A count-min sketch of all prefix digests finds most of these: its estimate is never too
low, so an estimate of one proves that a prefix is alone.  Such tails become tree nodes where
they are read.  Only prefixes that may be shared are shuffled and grouped exactly.

The sketch has a fixed size.  If a corpus outgrows it, estimates rise and more prefixes
take the exact way; the tree is the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentimacro.llm.sketches import reached, sketch_of
from sentimacro.llm.turns import TURN_ORDER, ordered_turns
from sentimacro.session import staged

#: The sketch takes 16 MB while counting and 2 MB when read.
SKETCH_BITS = 22
#: Conversation ids in one step of a node's hash are at most this many.
ENDS_BITS = 16


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation, the empty one included.

    A prefix has a 128-bit digest (``a``, ``b``): its turns' hashes, each mixed with its place.
    ``parent`` is ``a`` of the prefix before it, ``words`` counts its last text, ``n`` all turns.
    """
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = ordered_turns(turns, F.xxhash64(F.lit(2), "role", "text").alias("other"), words.alias("words"))
    ids = rows.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null")
                              .select(F.col("conv_id").cast("long").alias("conv_id")))
    rows = rows.withColumn("real", F.lit(1)).unionByName(
        ids.distinct().withColumns({"real": F.lit(0), "words": F.lit(0).cast("long")}), allowMissingColumns=True)
    one = Window.partitionBy("conv_id")
    so_far = one.orderBy("real", *TURN_ORDER)
    numbered = rows.withColumns({"depth": F.row_number().over(so_far).cast("long") - 1,
                                 "n": F.count(F.lit(1)).over(one) - 1})

    def digest(column: str):
        placed = F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(F.xxhash64("depth", column))
        return F.bit_xor(placed).over(so_far.rowsBetween(Window.unboundedPreceding, 0))

    digested = numbered.withColumns({"a": digest("digest"), "b": digest("other")})
    return digested.select("conv_id", "depth", "n", "a", "b", "words",
                           F.coalesce(F.lag("a").over(so_far), F.lit(0).cast("long")).alias("parent"))


def _screened(found: DataFrame, sketch: np.ndarray) -> DataFrame:
    """``found`` with ``tail``: the prefix and the one before it have one conversation."""
    shared = found.sparkSession.sparkContext.broadcast(sketch)
    names = found.columns

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, parent = (reached(shared.value, batch.column(names.index(name)).to_numpy(zero_copy_only=False))
                           for name in ("a", "parent"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(~own & ~parent)], [*names, "tail"])

    schema = ", ".join(f"{name} {kind}" for name, kind in found.dtypes)
    return found.mapInArrow(screen, f"{schema}, tail boolean")


def _ends(found: DataFrame) -> DataFrame:
    """Per node (a, b) the hash of the ids of the conversations that end there, ascending."""
    chunks = (found.where("depth = n").withColumn("chunk", F.shiftright("conv_id", ENDS_BITS))
              .groupBy("a", "b", "chunk")
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None

        def result() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"a": [node[0]], "b": [node[1]], "ends": [state.hexdigest()]})

        for batch in batches:
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if node == (a, b):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    yield result()
                node, state = (a, b), sha256(ids.encode())
        if node:
            yield result()

    return (chunks.repartition("a", "b").sortWithinPartitions("a", "b", "chunk").select("a", "b", "ids")
            .mapInArrow(digest, "a long, b long, ends string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None,
                sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is named by its depth and the smallest conversation that starts with it.  It
    has its parent's ``conv_id`` (null for the empty prefix), the number of conversations, of children and of
    childless nodes below it (itself included), the words that computing its subtree once
    per node instead of once per conversation saves, and a hash of the conversations that end there.

    ``conversations`` may name more conversations (conv_id), which have no turns.  Repeated rows
    are turns of their own.  Null roles and texts count as empty, rows without conv_id
    are ignored, and without conversations there are no nodes.  ``ordered_turns`` says how ties are ordered.
    More ``sketch_bits`` spare a large corpus some shuffling.
    """
    found = staged(prefixes(turns, conversations), "prefixes")
    screened = _screened(found, sketch_of(found.select("a"), sketch_bits, least=2))
    nothing = F.sha2(F.lit(""), 256)
    alone = screened.where("tail").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).alias("n_convs"),
        (F.col("depth") < F.col("n")).cast("long").alias("n_children"), F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_tokens"),
        F.when(F.col("depth") == F.col("n"), F.sha2(F.col("conv_id").cast("string"), 256))
        .otherwise(nothing).alias("ends_sha256"))

    possible = staged(screened.where("not tail").drop("tail", "parent"), "shared-prefixes")
    groups = possible.groupBy("a", "b").agg(
        F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("all"),
        F.count_if(F.col("depth") == F.col("n")).alias("ending"))
    # From a conversation's last prefix to its first.  A conversation speaks for a node if no smaller one is there.
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    speaks = F.col("conv_id") == F.col("first")
    deeper_near = F.lag("depth").over(up) == F.col("depth") + 1
    above_near = F.lead("depth").over(up) == F.col("depth") - 1
    told = possible.join(groups, ["a", "b"]).withColumn("speaks", speaks).select(
        "a", "b", "conv_id", "depth",
        F.when(F.col("depth") > 0, F.when(above_near, F.lead("first").over(up)).otherwise(F.col("conv_id")))
        .alias("parent_conv_id"),
        F.when(deeper_near, F.lag("speaks").over(up)).otherwise(F.col("depth") < F.col("n")).alias("child"),
        F.first((F.col("depth") < F.col("n")) | (F.col("speaks") & (F.col("all") == F.col("ending"))))
        .over(up).alias("leaf"),
        F.sum(F.when(F.col("speaks"), 0).otherwise(F.col("words"))).over(up).alias("saved"))
    nodes = told.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.min("parent_conv_id").alias("parent_conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.count_if("child").alias("n_children"), F.count_if("leaf").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"))
    exact = (nodes.join(_ends(possible), ["a", "b"], "left")
             .withColumn("ends_sha256", F.coalesce("ends", nothing)).drop("a", "b", "ends"))
    return alone.unionByName(exact)
