"""Repetitive stretches of text: runs of words that keep a period, and texts without the repeats.

A run is a longest stretch in which every word equals the one a fixed number of
words before it, at least three times over. It shows as a diagonal: word after word
has an earlier occurrence at the same lag. Following all earlier occurrences of a
frequent word would take quadratic time, so an occurrence counts only if the words
after it agree as well, as many as every run of that period must have in common.
Such an occurrence is the nearest one exactly when its lag is the run's smallest
period, so each word extends at most one diagonal for each doubling of the
period, and a text of n words takes O(n log² n) steps however often its words recur.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.llm.encoding import id_and_text

SHORTEST = 24  # words in a run, at least
PERIODS = 3  # times that a run holds its period, at least
# Words that agree at a diagonal's end in the first pass. Runs of period p hold p + 16 words for p up to
# 8 by their shortest length, and from there to 16 since they hold three periods.
FIRST_CONTEXT = 16
RESULT = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _rename(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Small numbers that are equal exactly where both arrays are."""
    return np.unique(a * (int(b.max()) + 1) + b, return_inverse=True)[1]


def _nearest_before(names: np.ndarray) -> np.ndarray:
    """Distance from each element to the nearest earlier one of the same name; 0 if there is none."""
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    lags = np.zeros(len(names), np.int64)
    lags[order[1:][same]] = (order[1:] - order[:-1])[same]
    return lags


def periodic_runs(words: list) -> np.ndarray:
    """All runs of a list of words as rows (start, length, period), by start, then period."""
    found = [np.empty((0, 3), np.int64)]
    if len(words) >= SHORTEST:
        number = dict(zip(words, range(len(words))))
        names = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        context, shortest_lag = 1, 1
        while len(names) > context:
            names = _rename(names[:-context], names[context:])  # of twice as many words from each place on
            context *= 2
            if names.max() == len(names) - 1:
                break  # nothing recurs, so nothing longer does
            if context < FIRST_CONTEXT:
                continue
            lags = _nearest_before(names)
            lags[(lags < shortest_lag) | (lags > context)] = 0
            first = np.flatnonzero((lags != 0) & (lags != np.append(0, lags[:-1])))
            ends = np.flatnonzero((lags != 0) & (lags != np.append(lags[1:], 0))) + context
            period = lags[first]
            length = ends - first + period
            long = length >= np.maximum(SHORTEST, PERIODS * period)
            found.append(np.stack([first - period, length, period], axis=1)[long])
            shortest_lag = context + 1
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list, runs: np.ndarray) -> list:
    """The words that no run holds after its first period."""
    if not len(runs):
        return words
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` of every document.

    Words are what stands between ASCII white space; they are numbered from 0.
    ``collapsed`` has those left when each run keeps only its first period, with
    single spaces between them. Null and empty texts have no words. Repeated rows
    stay; other columns are ignored.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(run)), ("collapsed", pa.string())])

    def table(held):
        ids, counts, runs, texts = zip(*held)
        every = np.concatenate(runs)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(list(map(len, runs)))), pa.int32()),
                                         pa.StructArray.from_arrays([pa.array(c) for c in every.T], fields=list(run)))
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), lists, pa.array(texts, pa.string())],
                                          schema=schema)

    def find(batches):
        held, size = [], 0
        for doc_id, text in id_and_text(batches):
            words = text.encode().split()
            runs = periodic_runs(words)
            held.append((doc_id, len(words), runs, b" ".join(without_repeats(words, runs)).decode()))
            size += len(text)
            if size >= 8 << 20 or len(held) >= 10_000:
                yield table(held)
                held, size = [], 0
        if held:
            yield table(held)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(find, RESULT)


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's most repetitive run, with digests of all runs and of the text without repeats.

    The most repetitive run holds its period most often; of equals the first counts,
    then the one of the shortest period. Its four columns are null without a run.
    """
    def oftener(best, r):
        return F.when(best["period"].isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)

    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    report = find_runs(docs).withColumn("best", F.aggregate("runs", none, oftener))
    return report.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
