"""Conversation operators against brute force; all turns are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import product

import pytest

from sentimacro.llm import prefix_tree, sketches, turn_repair


def digest(ids):
    return sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def brute_tree(conversations):
    """Nodes from all prefixes of {conv_id: [(role, text), ...]}."""
    members = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
    rows = []
    for node, ids in members.items():
        below = [other for other in members if other[:len(node)] == node]
        childless = lambda at: not any(len(o) == len(at) + 1 and o[:len(at)] == at for o in members)
        saved = sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o)
        rows.append((min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids),
                     sum(len(o) == len(node) + 1 for o in below), sum(map(childless, below)), saved,
                     digest(c for c in ids if len(conversations[c]) == len(node))))
    return sorted(rows, key=str)


@pytest.mark.parametrize("bits", [16, prefix_tree.SKETCH_BITS])
def test_tree_matches_all_prefixes(spark, monkeypatch, bits):
    monkeypatch.setattr(prefix_tree, "ENDS_BITS", 3)
    rng = random.Random(4)
    turns = [("user", "a b"), ("assistant", "c"), ("user", ""), ("", "d  e\nf")]
    conversations = {i: rng.choices(turns, k=rng.randint(1, 6)) for i in range(60)}
    conversations |= {i: conversations[0] for i in range(60, 90)}
    rows = [(c, i, role or None, text or None, "own") for c, all_turns in conversations.items()
            for i, (role, text) in enumerate(all_turns)]
    rows = [(c, None if i == 0 else i, *rest) for c, i, *rest in rows] + [(None, 1, "user", "lost", "own")]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, words string")
    more = spark.createDataFrame([(500,), (501,), (3,), (None,)], "conv_id long")
    found = prefix_tree.prefix_tree(frame, more, bits).collect()
    assert sorted(map(tuple, found), key=str) == brute_tree(conversations | {500: [], 501: []})
    assert prefix_tree.prefix_tree(frame.limit(0)).count() == 0


def test_screening_never_loses_a_shared_prefix(spark):
    """With very few counters most estimates are too high, and none is too low."""
    digests = spark.range(0, 40_000).selectExpr("xxhash64(id div if(id < 2000, 2, 1)) a")
    sketch = sketches.sketch_of(digests, 16, least=2)
    single = ~sketches.reached(sketch, digests.toPandas()["a"].to_numpy())
    assert not single[:2000].any() and single[2000:].sum() > 5_000


def best_edits(turns):
    """Cheapest edits by trying all, with up to two insertions in a row."""
    legal = re.compile(r"(s?(ua)+)?")
    best = None
    options = [["D"] if gone else ["D", "K", "Ru", "Ra"] for _, gone, _ in turns]
    inserts = ["", "u", "a", "ua", "au"]
    for chosen in product(*options):
        for added in product(inserts, repeat=len(turns) + 1):
            roles, audit, cost = added[0], "I" * len(added[0]), 5 * len(added[0])
            for edit, more, (initial, _, cut_off) in zip(chosen, added[1:], turns):
                cost += {"D": 2, "K": 0, "R": 1}[edit[0]] + 5 * len(more) + 5 * (cut_off and edit != "D")
                roles += {"D": "", "K": initial or "?"}.get(edit, edit[1:]) + more
                audit += edit[0] + "I" * len(more)
            if legal.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_cheapest_edits_match_all_edits():
    rng = random.Random(6)
    assert turn_repair.cheapest_edits([]) == (0, "")
    for _ in range(150):
        turns = [(rng.choice(["s", "u", "a", "u", "a", "t", ""]), rng.random() < 0.2, rng.random() < 0.2)
                 for _ in range(rng.randint(1, 3))]
        assert turn_repair.cheapest_edits(turns) == best_edits(turns), turns
    turns = [("u", False, False), ("u", False, False), ("s", False, False), ("a", False, True)]
    assert turn_repair.cheapest_edits(turns) == best_edits(turns)
    assert turn_repair.cheapest_edits([("u", False, False), ("a", False, False)] * 3000) == (0, "K" * 6000)


def test_repaired_turns_and_reports(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
            (2, None, "user", "Hi."), (2, 1, "user", "Hi."), (2, 4, "tool", "Well."),
            (3, 5, "user", " \n"), (4, 1, None, None), (5, 0, "assistant", "Yes?"), (5, 2, "user", "cut off"),
            (None, 1, "user", "lost.")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    found = turn_repair.repair_conversations(frame).collect()
    turns = sorted((r.conv_id, r.position, r.edit, r.role, r.text) for r in found if r.position)
    assert turns == [(1, 1, "K", "system", "Be kind."), (1, 2, "K", "user", "Hi."), (1, 3, "K", "assistant", "Hello!"),
                     (2, 1, "K", "user", "Hi."), (2, 2, "R", "assistant", "Well.")]
    reports = {r.conv_id: tuple(r.report) for r in found if r.report}
    assert reports == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 0, 1, 0, 2, 3, "KDR"), 3: (0, 1, 0, 0, 0, 2, "D"),
                       4: (0, 1, 0, 0, 0, 2, "D"), 5: (1, 0, 0, 1, 0, 4, "DD")}
    assert turn_repair.repair_conversations(frame.limit(0)).count() == 0
