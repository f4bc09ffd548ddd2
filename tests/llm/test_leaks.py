"""Leaked benchmark items against a scan of every window; all texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from sentimacro.llm import leaks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))


def scanned(text, items, window):
    """Words, hit words and item names, from all windows of all items."""
    words, hit, names = words_of(text), set(), set()
    for name, item in items:
        item = words_of(item)
        size = min(window, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for start in range(len(words) - size + 1 if size else 0):
            if tuple(words[start:start + size]) in windows:
                hit |= set(range(start, start + size))
                names |= {name} - {None}
    return len(words), hit, sorted(names)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(3)
    draw = lambda n: rng.choices(["the", "Cat", "sat", "été", "on", "7", "mat"], k=n)
    items = [(str(i), ", ".join(draw(rng.choice([1, 2, 3, 5, 6, 9, 30])))) for i in range(12)]
    items[0] = ("0", "unique")
    items += [("0", "mat mat mat mat mat"), (None, "seven eight nine ten"), ("20", None), ("21", "...")]
    texts = [" ".join(draw(rng.randint(0, 60))) for _ in range(120)]
    texts += [None, "", "?!", "seven EIGHT-nine/ten", "a unique b", items[3][1] * 300, items[5][1], items[5][1]]
    return list(enumerate(texts)), items


@pytest.mark.parametrize("window", [1, 4, 10])
@pytest.mark.parametrize("part_words", [30, leaks.PART_WORDS])
def test_leaks_match_a_full_scan(spark, tables, monkeypatch, window, part_words):
    monkeypatch.setattr(leaks, "PART_WORDS", part_words)
    texts, items = tables
    docs = spark.createDataFrame([(i, t, "own") for i, t in texts], "doc_id long, text string, leaks string")
    found = leaks.find_leaks(docs, spark.createDataFrame(items, "item_id string, text string"), window)
    assert found.columns == ["doc_id", "text", "n_words", "leaks", "leaked_items"]
    for row in found.collect():
        hit = {i for leak in row.leaks for i in range(leak.start, leak.stop)}
        assert (row.n_words, hit, row.leaked_items) == scanned(texts[row.doc_id][1], items, window)
        for leak in row.leaks:
            assert words_of(row.text[leak.begin:leak.end]) == words_of(row.text)[leak.start:leak.stop]


def test_removal_keeps_the_rest(spark):
    item = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"Élan before. {item.upper()}! After all these other words that stay here now, quite a few more."),
            (2, item), (3, None), (4, "clean text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(5, item)], "item_id long, text string")
    kept = {row.doc_id: row.text for row in leaks.remove_leaks(docs, items).collect()}
    assert kept == {1: rows[0][1].replace(item.upper(), ""), 3: None, 4: "clean text"}
    assert leaks.find_leaks(docs, items.limit(0)).where("size(leaks) > 0").count() == 0
    assert leaks.remove_leaks(docs.limit(0), items).count() == 0
