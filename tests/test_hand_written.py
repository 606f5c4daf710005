"""Jobs on hand-written rows with their expected answers. All statuses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import random
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators import discovery, extract, ingest, reports, search, tagger
from jobtide.operators.runs import late_posts
from jobtide.plans import extraction
from jobtide.session import scratch_path
from jobtide.sources import statuses
from jobtide.sources.listing_store import ListingStore
from jobtide.sources.post_store import PostStore
from jobtide.sources.tables import read_table, scan_scoped, stored_copy

START = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def feed(spark, bodies):
    rows = [(i, START + dt.timedelta(minutes=17 * i), "q", 1, b) for i, b in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, schemas.STATUS_FEED)


def test_only_one_json_object_is_a_status(spark):
    when = "Sun Jun 01 00:01:14 +0000 2025"
    bodies = [f'{{"id":5,"created_at":"{when}"}}', '{"id":5} trailing', '{"id":5},{"id":6}', '{"id":5', "[1,2]", "7",
              "'a'", '{"text":"x"}', '{"id":5}', None, "", ' {"id":8} \n']
    found = {r.fetch_id: r.reason for r in statuses.quarantine_statuses(feed(spark, bodies)).collect()}
    assert found == {2: "malformed", 3: "malformed", 4: "malformed", 5: "missing_id", 6: "missing_id", 7: "malformed",
                     8: "missing_id", 9: "bad_time", 10: "malformed", 11: "malformed", 12: "bad_time"}
    assert sorted(r.fetch_id for r in statuses.normalize_statuses(feed(spark, bodies)).collect()) == [1, 9, 12]


def test_polls_go_on_to_the_last_fetch_even_when_unreadable(spark):
    raw = feed(spark, ['{"id":5}', "{broken", "{broken", "{broken"])
    polls = ingest.poll_cursor_replay(statuses.normalize_statuses(raw), raw).collect()
    assert sorted(r.poll for r in polls) == [1, 2, 3, 4]


def test_quality_counters_of_made_up_posts(spark, tmp_path):
    texts = [None, "", " ", "Sales HTTP://a.example", "developer http://b.example", "http ://no.link", "HTTPS"]
    rows = posts(spark, [{"post_id": i, "text": t, "namespace": "default", "ancestor": "root"} for i, t in enumerate(texts)])
    expected = {"empty_tweets": 2, "no_job": 3, "no_url": 2}
    assert extract.extraction_counters(rows).first().asDict() == expected
    rows.write.parquet(str(tmp_path / "tweets.parquet"))
    listings = extraction.extract_basic_listings(spark, str(tmp_path), out_dir=str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "basic_listings_counters")).first().asDict() == expected
    assert {r.post_id: r.job_url for r in listings.collect()}[3] == ""  # only the count reads links in any case


def test_late_posts_are_those_that_no_run_saw(spark):
    rnd = random.Random(1)
    at = lambda hours: START + dt.timedelta(hours=hours, microseconds=rnd.choice([0, 1, 999_999]))
    rows = [{"post_id": i, "created_at": at(rnd.randint(-50, 300)) if i % 9 else None, "stored_at": at(rnd.randint(-60, 320))} for i in range(800)]
    launched = [(k, at(h), hours) for k, (h, hours) in enumerate([(20, 20), (0, 5), (100, 90), (101, 1), (101, 1), (260, 30), (200, 20)])]
    runs = [(k, t.strftime("%Y-%m-%d %H:%M:%S.%f"), hours) for k, t, hours in launched] + [(9, "soon", 900)]
    saw = lambda r: r["created_at"] is not None and any(
        r["stored_at"] <= t and r["created_at"].replace(microsecond=0) > t - dt.timedelta(hours=hours) for _, t, hours in launched)
    found = late_posts(posts(spark, rows), spark.createDataFrame(runs, schemas.EXTRACT_RUNS))
    assert sorted(r.post_id for r in found.collect()) == [r["post_id"] for r in rows if not saw(r)]
    assert late_posts(posts(spark, rows), spark.createDataFrame([], schemas.EXTRACT_RUNS)).count() == len(rows)


def test_ranks_of_wanted_listings_equal_those_of_whole_result_lists(spark):
    rnd = random.Random(2)
    listings = [(place, [rnd.choice("ab") for _ in range(rnd.randint(0, 2))] + ["Anything"] * (place % 7 == 0), rnd.choice(["x", "y", None, "Bay Area"]))
                for place in range(1, 120)]
    results = lambda job, location: [p for p, jobs, at in listings if (job == "Anything" or job in jobs) and location in ("Bay Area", at)]
    kinds = [(job, location) for job in ("a", "b", "none", "Anything") for location in ("x", "y", "Bay Area")]
    expected = {(*kind, p, n) for kind in kinds for n, p in enumerate(results(*kind), 1) if p % 3}
    wanted = spark.createDataFrame([e[:3] for e in expected], "job string, location string, place bigint")
    ranked = spark.createDataFrame(listings, "place bigint, job_titles array<string>, location string")
    assert {tuple(r) for r in search.ranks_among_results(ranked, wanted, span=10).collect()} == expected


def test_append_keeps_one_listing_of_a_post_repeated_in_its_batch(spark):
    row = {"text": "t", "job_titles": [], "company": "c", "location": "l", "job_urls": [], "processed_at": START}
    fields = [f for f in schemas.JOB_LISTINGS.fields if f.name in schemas.LISTING_COLUMNS]
    batch = spark.createDataFrame([tuple(({"post_id": i} | row)[f.name] for f in fields) for i in (1, 1, 2, None, None)],
                                  type(schemas.JOB_LISTINGS)(fields))
    store = ListingStore(spark, scratch_path(spark, "store")).create(spark.createDataFrame([], schemas.JOB_LISTINGS))
    store.append(batch)
    store.append(batch.where("post_id is not null"))
    assert sorted((r.post_id or 0) for r in store.read().collect()) == [0, 0, 1, 2]


def test_extraction_shuffles_nothing(spark, small_dir):
    plan = io.StringIO()
    with redirect_stdout(plan):
        extraction.build_listings(spark, small_dir).explain()
    assert "Exchange" not in plan.getvalue()


def posts(spark, rows):
    """Made-up posts from dicts; columns that a dict leaves out are null."""
    return spark.createDataFrame([tuple(r.get(f) for f in schemas.TWEETS.fieldNames()) for r in rows], schemas.TWEETS)


def test_reposts_differ_only_in_case_links_and_mentions(spark):
    texts = ["Hiring @ann http://a.b/1", "hiring @BOB https://c.d", "hiring  @bob http://c.d", " \n", " \n", None, None]
    rows = posts(spark, [{"post_id": i, "text": t, "author": "x" if i < 2 else None} for i, t in enumerate(texts, 1)])
    assert sorted(map(tuple, reports.repost_clusters(rows).collect())) == [(1, 1, 2, 1), (2, 1, 2, 1)]


def test_title_spellings_count_as_one_title_once_a_post(spark):
    rows = posts(spark, [{"post_id": 1, "text": "DevOps, dev ops and VicePresident/", "created_at": START},
                         {"post_id": 2, "text": "dev\tOPS", "created_at": START}, {"post_id": 3, "text": "devops"}])
    assert {r.title: r["count"] for r in reports.title_trends(rows).collect()} == {"dev ops": 2, "vice president/": 1}


def test_busiest_accounts_are_ranked_with_ties_by_name(spark):
    rows = posts(spark, [{"post_id": i, "author": a, "city": "Oakland", "text": "t", "created_at": START}
                         for i, a in enumerate(["b", "a", "c", "c", "", None])])
    found = reports.hiring_accounts(rows, k=2).orderBy("rank").collect()
    assert [(r.rank, r.account, r.listings) for r in found] == [(1, "c", 2), (2, "a", 1)]
    assert found[0].week == dt.date(2025, 5, 26)


def test_post_store_keeps_the_scope_of_its_posts(spark, small_dir):
    given = read_table(spark, small_dir, "tweets")
    store = PostStore(spark, scratch_path(spark, "posts")).create(given)
    new = given.agg((F.max("post_id") + 1).alias("post_id")).select(
        "post_id", *[F.lit(None).cast(schemas.TWEETS[c].dataType).alias(c) for c in schemas.POST_COLUMNS[1:]],
        F.lit(1).cast("bigint").alias(ingest.SEQ))
    store.upsert(new)
    scoped = given.where("namespace = 'default' and ancestor = 'root'").count()
    assert scan_scoped(spark, store.path).count() == scoped + 1
    assert scan_scoped(spark, store.path, "ns1").count() == given.where("namespace = 'ns1' and ancestor = 'root'").count()


def test_learned_tags_of_posts_never_annotated(spark):
    rows = posts(spark, [{"post_id": i, "text": t} for i, t in enumerate(
        ["Acme here", "ACME works hiring in old town", "Listed Inc. and Acme", "Twice a place", None])])
    said = [(0, 0, "Acme", "ORGANIZATION"), (7, 0, "acme ", "ORGANIZATION"), (8, 0, "Acme", "ORGANIZATION"), (8, 1, "Old Town", "LOCATION"),
            (9, 0, "Old Town", "LOCATION"), (9, 1, "Once", "LOCATION"), (6, 0, "Twice", "LOCATION"), (5, 0, "Twice", "ORGANIZATION"), (0, 2, "here", "OTHER")]
    mentions = spark.createDataFrame([(*m, None, None) for m in said], schemas.ENTITY_MENTIONS)
    names = spark.createDataFrame([("Listed", "ORGANIZATION")], schemas.KNOWN_NAMES)
    assert {tuple(r) for r in tagger.train_entity_tagger(mentions, rows, names).collect()} == {
        (1, 0, "Acme", "ORGANIZATION"), (1, 4, "Old Town", "LOCATION"), (2, 0, "Listed", "ORGANIZATION"), (2, 3, "Acme", "ORGANIZATION")}


@pytest.mark.parametrize("job", ["tagger", "discovery"])
def test_learned_names_are_broadcast_and_never_the_tokens_of_posts(spark, job):
    """Posts and annotations made up for the test; most annotations name the same few companies."""
    texts = [{"post_id": i, "text": f"Chef {i * 7919} at Known{i % 5} Works and Blue Door in hall {i * 104729}"} for i in range(3000)]
    rows = stored_copy(posts(spark, texts), "posts")
    said = [(-i, 0, f"Known{i % 5} Works", "ORGANIZATION", None, None) for i in range(1, 20000)]
    mentions = stored_copy(spark.createDataFrame(said, schemas.ENTITY_MENTIONS), "mentions")
    names = stored_copy(spark.createDataFrame([("Listed", "ORGANIZATION")], schemas.KNOWN_NAMES), "names")
    if job == "tagger":
        found = tagger.train_entity_tagger(mentions, rows, names)
    else:
        found = discovery.discover_companies(rows, names, mentions)
    plan = found._jdf.queryExecution().executedPlan().toString()
    sides = re.findall(r"BroadcastHashJoin \[token#\d+\], \[token#\d+\], Inner, (\w+)", plan)
    assert sides == ["BuildRight"]


def test_tagger_scores_count_each_name_of_a_post_once(spark):
    """All annotated posts are held out, so only the listed names are known."""
    rows = posts(spark, [{"post_id": 1, "text": "Acme and Other at acme"}, {"post_id": 2, "text": "Acme"}])
    said = [(1, 0, "acme", "ORGANIZATION"), (1, 0, "acme", "ORGANIZATION"), (1, 1, "New", "LOCATION"), (2, 0, "", "LOCATION")]
    mentions = spark.createDataFrame([(*m, None, None) for m in said], schemas.ENTITY_MENTIONS)
    names = spark.createDataFrame([("Acme", "ORGANIZATION"), ("Other", "LOCATION")], schemas.KNOWN_NAMES)
    assert tuple(tagger.holdout_scores(mentions, rows, names, 100).first()) == (1, 3, 2, 1 / 3, 1 / 2)
