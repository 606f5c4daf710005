"""Periodic runs against a search of every lag, on made-up word lists."""

from __future__ import annotations

import random

import pytest

from jobtide.llm import periodic_runs


def every_run(words):
    """Runs found lag by lag, as the definition has it."""
    runs, n = [], len(words)
    for period in range(1, n // 3 + 1):
        i = period
        while i < n:
            if words[i] != words[i - period]:
                i += 1
                continue
            start = i - period
            while i < n and words[i] == words[i - period]:
                i += 1
            run = words[start:i]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(24, 3 * period) and not smaller:
                runs.append((start, len(run), period))
    return sorted(runs, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 30])
def test_all_runs_are_found(letters):
    rnd = random.Random(letters)
    for _ in range(300):
        words = []
        while len(words) < rnd.randint(0, 250):
            pattern = [rnd.randrange(letters) for _ in range(rnd.randint(1, 40))]
            words += (pattern * 130)[:rnd.choice([3, 30, rnd.randint(1, 130)])]
        assert [tuple(r) for r in periodic_runs.periodic_runs(words).tolist()] == every_run(words)


def test_long_text_of_one_word_is_one_run():
    assert periodic_runs.periodic_runs(["a"] * 1_000_000).tolist() == [[0, 1_000_000, 1]]


def test_documents_keep_first_period_only(spark):
    rows = [(1, "so " + "a b c " * 9 + "end", 5), (1, "so " + "a b c " * 9 + "end", 5), (2, None, 5), (3, "", 5), (None, "a  b\tc", 5),
            (4, "x " * 30 + "y " * 24, 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    found = {(r.doc_id, r.n_words, tuple(map(tuple, r.runs)), r.collapsed) for r in periodic_runs.find_runs(docs).collect()}
    assert found == {(1, 29, ((1, 27, 3),), "so a b c end"), (2, 0, (), ""), (3, 0, (), ""), (None, 3, (), "a b c"),
                     (4, 54, ((0, 30, 1), (30, 24, 1)), "x y")}
    report = {r.doc_id: r for r in periodic_runs.run_report(docs).collect()}
    assert (report[4].start, report[4].length, report[4].exponent_milli) == (0, 30, 30_000)
    assert report[2].period is None and report[2].n_runs == 0
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
