"""Upkeep jobs against plain versions, on the given tables and on posts made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
import re

import pytest

from jobtide import schemas, vocab
from jobtide.operators import bursts, discovery, reach
from jobtide.plans import upkeep
from jobtide.session import scratch_path
from jobtide.streaming import jobs

from .compare import assert_same, duck, spark_rows

START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def posts(spark, rows):
    return spark.createDataFrame([tuple(r.get(f) for f in schemas.TWEETS.fieldNames()) for r in rows], schemas.TWEETS)


def names(spark, *rows):
    return spark.createDataFrame(rows, schemas.KNOWN_NAMES)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure_removes_everything_once(spark, small_dir, folder):
    tables_dir, out = os.path.join(os.path.dirname(small_dir), folder), scratch_path(spark, "upkeep")
    report = upkeep.erase_accounts(spark, tables_dir, out_dir=out)
    assert_same(report, duck(tables_dir), upkeep.ERASE_ACCOUNTS_SQL)
    kept = {r.table_name: r.kept for r in report.collect()}
    again = upkeep.erase_accounts(spark, f"{out}/erased").collect()
    assert {r.table_name: (r.removed, r.kept) for r in again} == {t: (0, n) for t, n in kept.items()}


def edits_of(a, b):
    """Fewest single-character edits, by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, old[j] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_misspelled_places_equal_brute_force(spark):
    rnd = random.Random(11)
    places = ["Palo Alto", "San Jose", "Berkeley", "East Bay", "Ayr", "Bay Area", "Éze sur Mer"]
    texts = ["PaloAlto", "San José", "berkeley!", "Sanjose Ayr", "Ay", "the eastbay", "Sab Jose, Ba Area", "", None, "Oakland, Berkeley", "pal o alto"]
    for _ in range(300):
        place = list(rnd.choice(places))
        for _ in range(rnd.randint(0, 2)):
            at = rnd.randrange(len(place))
            place[at:at + rnd.randint(0, 1)] = rnd.choice(["", "x", " ", "é"])
        texts.append(f"{rnd.choice(['x', 'in the', 'Ayr'])} {''.join(place)} {rnd.choice(['', 'now', 'bay'])}")
    rows = posts(spark, [{"post_id": i, "text": t} for i, t in enumerate(texts)] + [{"post_id": -1, "text": "Berkeley", "city": "Rome"}])
    tokens = lambda t: [w.lower() for w in re.findall(r"[^\W_]+", t)]
    cities = re.compile("|".join(vocab.term_pattern(c) for c in vocab.CITIES), re.I | re.A)
    expected = {}
    for i, text in enumerate(texts):
        if text and not cities.search(text):
            found = []
            words = tokens(text)
            for (a, b), place in itertools.product(itertools.combinations(range(len(words) + 1), 2), places):
                want = " ".join(tokens(place))
                n = edits_of(" ".join(words[a:b]), want)
                if n == 0 or n == 1 and len(want) >= 5:
                    found.append((n, a, -len(place), place))
            if found:
                expected[i] = (min(found)[3], min(found)[0])
    got = discovery.places_spelled_otherwise(rows, names(spark, *((p, "LOCATION") for p in places), ("Xx", "ORGANIZATION")))
    assert {r.post_id: (r.location, r.edits) for r in got.collect()} == expected
    assert expected[0] == ("Palo Alto", 1) and expected[1] == ("San Jose", 1) and expected[2] == ("Berkeley", 0)


def test_new_companies_are_found_by_where_they_stand(spark):
    known, new = [f"Known{c} Works" for c in "abcdefgh"], ["Blue Door", "Øre Bakery"]
    texts = [f"Chef {word} {name} in {city}" for name in known + new for word in ("at", "with") for city in ("Oakland", "Some Town")]
    texts += ["CHEF AT blue door", "Looking for a Pastry Chef in Some Town", None, "", "Rare at Once"]
    rows = posts(spark, [{"post_id": i, "text": t} for i, t in enumerate(texts)])
    mentions = spark.createDataFrame([(1, 0, "knownH works ", "ORGANIZATION", None, None)], schemas.ENTITY_MENTIONS)
    found = discovery.discover_companies(rows, names(spark, *((k, "ORGANIZATION") for k in known[:-1])), mentions)
    assert {r.name: r.posts for r in found.collect()} == {"Blue Door": 5, "Øre Bakery": 4}


def best_bursts(windows, share, price):
    """The best set of runs by trying every cut, for one word."""
    n = len(windows)
    gain = [r * math.log(2) - d * math.log1p(share) for d, r in windows]
    best = [(0.0, ())] * (n + 1)
    for end in range(1, n + 1):
        best[end] = best[end - 1]
        for start in range(end):
            weight = sum(gain[start:end]) - price
            if best[start][0] + weight > best[end][0] + 1e-12:
                best[end] = (best[start][0] + weight, (*best[start][1], (start, end, weight)))
    return best[n][1]


def test_planted_bursts_are_found_with_start_and_end(spark):
    rnd = random.Random(12)
    rows, windows = [], {w: [] for w in ("surge", "twice", "steady", "once")}
    busy = [k for k in range(40) if k not in (7, 8)]  # two windows hold no posts
    for k in busy:
        size = rnd.randint(5, 30)
        chance = {"surge": 0.9 if 10 <= k < 14 else 0.05, "twice": 0.8 if k in (2, 3, 30) else 0.04, "steady": 0.5, "once": 0.01}
        held = [[w for w in chance if rnd.random() < chance[w]] for _ in range(size)]
        rows += [{"post_id": len(rows), "created_at": START + dt.timedelta(hours=20 * k + 1), "text": " ".join(h + h) or None} for h in held]
        for w in windows:
            windows[w].append((size, sum(w in h for h in held)))
    first = spark.sql("SELECT window(TIMESTAMP '2025-06-01 01:00:00', '20 hours').start AS s").first().s
    expected = set()
    for word, counts in windows.items():
        share = sum(r for _, r in counts) / sum(d for d, _ in counts)
        for a, b, weight in best_bursts(counts, share, math.log(len(busy))):
            at = lambda k: first + dt.timedelta(hours=20 * k)
            expected.add((word, at(busy[a]), at(busy[b - 1] + 1), sum(r for _, r in counts[a:b]), round(weight, 6)))
    found = bursts.word_bursts(posts(spark, rows + [{"post_id": -1, "text": "surge"}])).collect()
    assert {(*r[:4], round(r.weight, 6)) for r in found} == expected
    assert {("surge", first + dt.timedelta(hours=200)), ("twice", first + dt.timedelta(hours=40))} <= {e[:2] for e in expected}


def test_account_reach_within_five_percent_and_stored_once(spark):
    rnd = random.Random(13)
    rows = [{"post_id": i, "author": rnd.choice(["", None, *(f"a{rnd.randint(0, 3000)}" for _ in range(9))]),
             "created_at": START + dt.timedelta(hours=rnd.randint(0, 119))} for i in range(9000)]
    times = [(3, 24), (1, 48), (2, 72), (5, 72), (4, 400)]
    runs = spark.createDataFrame([(i, str(START + dt.timedelta(hours=h))[:19], 24) for i, h in times] + [(9, "never", 24)], schemas.EXTRACT_RUNS)
    path = scratch_path(spark, "reach")
    for _ in range(2):
        reach.store_run_accounts(runs, posts(spark, rows), path)
    assert spark.read.parquet(path).count() == 5
    seen = {i: {r["author"] for r in rows if r["author"] and h - 24 < (r["created_at"] - START).total_seconds() / 3600 <= h} for i, h in times}
    got = {(r.first_run, r.last_run): r.accounts for r in reach.account_reach(spark, path).collect()}
    order = [i for i, _ in times]
    assert set(got) == {(a, b) for k, a in enumerate(order) for b in order[k:]}
    for (a, b), accounts in got.items():
        exact = len(set().union(*(seen[i] for i in order[order.index(a):order.index(b) + 1])))
        assert abs(accounts - exact) <= 0.05 * exact


def test_closed_windows_are_published_once_also_after_a_restart(spark):
    """Made-up statuses in three files; the stream is stopped after the first and started again."""
    landing, p = scratch_path(spark, "landing"), jobs.paths(scratch_path(spark, "closed"))

    def land(fetches):
        body = lambda i, at, text: (f'{{"id":{i},"text":"{text}","created_at":"{at:%a %b %d %H:%M:%S} +0000 {at:%Y}",'
                                    '"entities":{"urls":[{"expanded_url":"HTTP://L"},{"expanded_url":"http://l"}],"hashtags":[]}}')
        rows = [(fetch, START, "q", 1, body(i, START + dt.timedelta(hours=h), text)) for fetch, i, h, text in fetches]
        spark.createDataFrame(rows, schemas.STATUS_FEED).coalesce(1).write.mode("append").parquet(landing)

    def read_on():
        jobs.start_closed_trends(spark, landing, p["closed_trends"], p["ckpt_closed_trends"], files_per_batch=1).awaitTermination()
        return spark_rows(jobs.read_closed_trends(spark, p["closed_trends"]))

    land([(1, 10, 5, "chef"), (2, 11, 6, "chef cook"), (3, 10, 5, "changed")])
    land([(4, 12, 30, "baker"), (5, 13, 7, "late but open chef")])
    land([(6, 14, 100, "newest")])
    before = read_on()
    counts = {(r[1], r[2]): r[3] for r in before}
    assert counts[("word", "chef")] == 3 and ("word", "changed") not in counts and ("word", "newest") not in counts
    assert counts[("word", "baker")] == 1 and sum(r[3] for r in before if r[1] == "url") == 8
    land([(7, 15, 5, "too late"), (8, 16, 200, "end")])
    after = read_on()
    assert before - after == before - before and {r[2] for r in after - before} == {"newest", "http://l"}
