"""The order of turns in a conversation, shared by the operators that read conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sort columns inside a conversation, all ascending with nulls first.
TURN_ORDER = ["turn", "role", "opening", "digest"]


def ordered_turns(turns: DataFrame, *more: Column) -> DataFrame:
    """``conv_id``, ``turn`` and ``role`` of every row, what ``TURN_ORDER`` sorts by, and ``more``.

    Rows go by turn, null first.  Rows of one turn go by role, the first 32 characters of the text, and
    a hash of both, so only equal rows can change places and whole texts need not be sorted.
    Null roles and texts count as empty.  Rows without ``conv_id`` are in no conversation.
    """
    filled = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return filled.select("conv_id", "turn", "role", F.left("text", F.lit(32)).alias("opening"),
                         F.xxhash64(F.lit(1), "role", "text").alias("digest"), *more)
