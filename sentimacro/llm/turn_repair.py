"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional system turn and then pairs of a user and an assistant turn,
or no turns at all.  Each turn is kept, given another role or deleted, and empty turns may be inserted.
The cheapest edits win; of equally cheap ones those whose initials come first in the alphabet.

One integer holds both: its high digits are the cost, and its low digits the initials,
left-aligned and filled up with zeros.  The smallest integer on a path from the last turn
back to the first is then the answer, and no other rule is needed.

A conversation passes its task twice in one sorted run: first a few bytes per turn, which
decide the edits, then the texts, which are edited one by one.  So a task never holds more than
one text and those few bytes per turn.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentimacro.llm.turns import TURN_ORDER, ordered_turns

DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Further cost of a text that stays although it is cut off.
CUT_OFF_COST = 5
_DIGIT = 3  # bits for one initial
#: What came last: nothing, a system, a user or an assistant turn; and what the next chat turn leads to.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Bytes of text in one batch of results.
BATCH_BYTES = 1 << 20

REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
_REPORT_TYPE = pa.struct([(name, pa.string() if name == "audit" else pa.int64()) for name in REPORT])


def cheapest_edits(turns: Iterable[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and initials of the best edits of a list of (role initial, must go, cut off)."""
    turns = list(turns)
    width = _DIGIT * (2 * len(turns) + 2)  # at most one insertion beside each turn is ever useful
    letters = (1 << width) - 1

    def edit(letter: str, then: int | None, more: int = 0) -> int | None:
        if then is None:
            return None
        cost = (then >> width) + COSTS[letter] + more
        return cost << width | (DELETE + INSERT + KEEP + REROLE).index(letter) + 1 << width - _DIGIT \
            | (then & letters) >> _DIGIT

    def least(*ways: int | None) -> int | None:
        return min((way for way in ways if way is not None), default=None)

    def with_insertion(best: list[int | None]) -> list[int | None]:
        return [least(best[last], edit(INSERT, best[NEXT[last]])) for last in range(4)]

    after = with_insertion([0, None, None, 0])
    for initial, must_go, cut_off in reversed(turns):
        best = []
        for last in range(4):
            ways = [edit(DELETE, after[last])]
            if not must_go:
                more = CUT_OFF_COST if cut_off else 0
                ways.append(edit(REROLE, after[NEXT[last]], more))
                if initial == "s" and last == NOTHING:
                    ways.append(edit(KEEP, after[SYSTEM], more))
                elif initial == ROLES[NEXT[last]][0]:
                    ways.append(edit(KEEP, after[NEXT[last]], more))
            best.append(least(*ways))
        after = with_insertion(best)
    low, audit = after[NOTHING] & letters, []
    for shift in range(width - _DIGIT, -1, -_DIGIT):
        digit = low >> shift & (1 << _DIGIT) - 1
        if not digit:
            break
        audit.append("DIKR"[digit - 1])
    return after[NOTHING] >> width, "".join(audit)


@dataclass
class _Conversation:
    """What is kept of one conversation while its turns pass by."""

    conv_id: int
    edits: list[tuple[str, bool, bool]] = field(default_factory=list)
    seen: set[tuple[int, int]] = field(default_factory=set)
    turns: list[int] = field(default_factory=lambda: [0, 0, 0])  # first, last, distinct
    counts: dict[str, int] = field(default_factory=lambda: dict.fromkeys(REPORT[1:5], 0))
    audit: str | None = None
    cost: int = 0
    at: int = 0
    last: int = NOTHING
    position: int = 0

    def note(self, turn: int | None, initial: str, ending: str, text_key: tuple[int, int]) -> None:
        """Take in the short form of the next turn; its first fault counts."""
        fault = ("blank" if not ending else "duplicate" if text_key in self.seen
                 else None if ending in ".!?" else "truncated")
        self.seen.add(text_key)
        if fault:
            self.counts[fault] += 1
        if self.edits and self.edits[-1][0] + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.edits.append((initial, fault in ("blank", "duplicate"), fault == "truncated"))
        if turn is not None:
            first, last, distinct = self.turns
            self.turns = [turn if not distinct else first, turn, distinct + (not distinct or turn != last)]

    def decide(self) -> None:
        if self.audit is None:
            self.cost, self.audit = cheapest_edits(self.edits)

    def inserted(self) -> Iterator[tuple]:
        """Turns to insert here."""
        while self.audit[self.at:self.at + 1] == INSERT:
            yield self._turn(INSERT, None, "")

    def edited(self, role: str, text: str) -> Iterator[tuple]:
        """What the next original turn becomes, after any insertion before it."""
        yield from self.inserted()
        letter = self.audit[self.at]
        if letter == DELETE:
            self.at += 1
        else:
            yield self._turn(letter, role if letter == KEEP else None, text)

    def _turn(self, letter: str, role: str | None, text: str) -> tuple:
        self.at += 1
        self.position += 1
        self.last = SYSTEM if role is not None and role[:1] == "s" else NEXT[self.last]
        return self.conv_id, self.position, letter, ROLES[self.last] if role is None else role, text, None

    def report(self) -> tuple:
        first, last, distinct = self.turns
        values = {"gaps": last - first + 1 - distinct if distinct else 0, **self.counts,
                  "cost": self.cost, "audit": self.audit}
        return self.conv_id, None, None, None, None, values


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    now = None
    for batch in batches:
        for conv_id, with_text, turn, role, ending, digest, other, text in zip(
                *(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now:
                    yield from now.inserted()
                    yield now.report()
                now = _Conversation(conv_id)
            if with_text:
                now.decide()
                yield from now.edited(role, text)
            else:
                now.note(turn, role[:1], ending, (digest, other))
    if now:
        yield from now.inserted()
        yield now.report()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired turns of every conversation in ``turns`` (conv_id, turn, role, text), and a report on it.

    Rows of a conversation stand together: its repaired turns by ``position`` from 1, with the ``edit`` that each
    one took, then one row without position whose ``report`` counts the original turns' faults:

    - ``gaps``: turn numbers missing between the first and the last,
    - ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` (no closing mark) turns,
      each turn in the first group that fits,
    - ``illegal``: neighbours whose roles don't follow each other,
    - ``cost`` and ``audit``: cost and initials of the edits.

    Null roles and texts count as empty, repeated rows as duplicates, and rows without conv_id are ignored.  An
    empty table gives none.  ``ordered_turns`` says how ties are ordered.
    """
    ending = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1)).alias("ending")
    rows = ordered_turns(turns, F.xxhash64(F.lit(2), "role", "text").alias("other"), ending, "text")
    twice = (rows.withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("text", F.when(F.col("with_text"), F.col("text"))))
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string()), ("report", _REPORT_TYPE)])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)

        waiting, size = [], 0
        for row in _repaired(batches):
            waiting.append(row)
            size += 100 + len(row[4] or "")
            if size > BATCH_BYTES:
                yield packed(waiting)
                waiting, size = [], 0
        yield packed(waiting)

    report = ", ".join(f"{name}: {'string' if name == 'audit' else 'bigint'}" for name in REPORT)
    return (twice.repartition("conv_id").sortWithinPartitions("conv_id", "with_text", *TURN_ORDER)
            .select("conv_id", "with_text", "turn", "role", "ending", "digest", "other", "text")
            .mapInArrow(repair, f"""conv_id long, position long, edit string, role string, text string,
                report struct<{report}>"""))
