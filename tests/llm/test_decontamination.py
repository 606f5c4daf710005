"""Benchmark passages in documents against a look-up of every window, on made-up texts."""

from __future__ import annotations

import random
import re

from jobtide.llm import decontamination

LOWER = {c: c + 32 for c in range(65, 91)}


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def every_window(docs, items):
    """Per document: id, number of words, places of windows, items found."""
    windows = {}
    for item, text in items:
        words = words_of(text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(str(item))
    found = []
    for doc_id, text in docs:
        words, hits, of = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if (items_here := windows.get(tuple(words[i:i + size]))):
                    hits.add((i, i + size))
                    of |= items_here
        found.append((doc_id, len(words), tuple(sorted(hits)), tuple(sorted(of))))
    return sorted(found, key=str)


def results(found):
    return sorted(((r.doc_id, r.n_words, tuple(map(tuple, r.hits)), tuple(r["items"])) for r in found.collect()), key=str)


def test_words_are_split_alike():
    text = "".join(map(chr, range(1, 700))) + "Straße 12,5"
    assert [w.decode() for w in decontamination.split_words(text)] == words_of(text)


def test_finds_what_every_window_finds(spark):
    rnd = random.Random(4)
    vocabulary = ["a", "b", "c", "Dé", "5", "the"]
    text = lambda n: "".join(rnd.choice(vocabulary) + rnd.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([1, 2, 4, 5, 6, 9, 10, 11, 14, 30])] + [(3, text(3)), (50, None), (51, "--"), (52, "")]
    docs = [(i, text(rnd.randint(0, 300))) for i in range(40)] + [(1, None), (2, ""), (None, items[7][1]), (5, items[9][1]), (5, items[9][1])]
    docs += [(60, "x " + items[9][1][:40]), (61, "z " * 30_000 + items[8][1])]
    table = spark.createDataFrame(docs, "doc_id int, text string").selectExpr("*", "1 AS row", "'clash' AS items", "2 AS shingle")
    asked = spark.createDataFrame(items, "item_id int, text string")
    assert results(decontamination.find_benchmark_items(table, asked)) == every_window(docs, items)
    assert results(decontamination.find_benchmark_items(table.limit(0), asked)) == []
    clean = decontamination.find_benchmark_items(table, asked.limit(0))
    assert clean.where("size(hits) > 0 OR size(items) > 0").count() == 0 and clean.count() == len(docs)
