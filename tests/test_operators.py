"""Operators on small hand-built rows, odd ones included.

All posts, names and statuses below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.functions.ranking import top_k, with_global_rank
from jobtide.operators import entities, extract, filters, ingest, runs, search, trends
from jobtide.sources import statuses

UTC = dt.timezone.utc


def posts(spark, rows):
    """Posts from (post_id, text, author, city, urls, hashtags, created_at) tuples."""
    full = [(r + (None,) * (7 - len(r))) for r in rows]
    df = spark.createDataFrame(full, "post_id long, text string, author string, city string, "
                                     "urls array<string>, hashtags array<string>, created_at timestamp")
    return df.withColumn("country", F.lit(""))


def by_id(df, col):
    return {r["post_id"]: r[col] for r in df.collect()}


def test_job_titles_follow_priority_and_spelling(spark):
    df = posts(spark, [(1, "SALES Associate, sales Director"), (2, "start immediately"),
                       (3, "Vice President of Marketing"), (4, "Vice President/Recruiter"),
                       (5, None), (6, ""), (7, "Full\tStack\nEngineer and DevOps"), (8, "dev  ops")])
    got = by_id(extract.tag_job_titles(df), "job_titles")
    assert got[1] == ["SALES", "Associate", "sales", "Director"]
    assert got[2] == ["media"]
    assert got[3] == ["Marketing"]
    assert got[4] == ["Vice President/", "Recruiter"]
    assert got[5] == [] and got[6] == []
    assert got[7] == ["Full\tStack\nEngineer", "DevOps"]
    assert got[8] == []


def test_location_rules(spark):
    nbsp = " "
    df = posts(spark, [
        (1, "Hiring in Berkeley", None, None), (2, "Hiring in PaloAlto", None, ""),
        (3, "Hiring in San José", None, "\t"), (4, "Hiring in Palo   Alto and Oakland", None, nbsp),
        (5, "", None, None), (6, "", None, "  "), (7, "any text", None, " Fremont "),
        (8, "   ", None, None), (9, "SANJOSE or san francisco", None, None),
    ])
    got = by_id(extract.resolve_location(df), "location")
    assert got[1] == got[2] == got[3] == "San Francisco"
    assert got[4] == "Palo   Alto"
    assert got[5] is None and got[6] == "  "
    assert got[7] == " Fremont "
    assert got[8] == "San Francisco"
    assert got[9] == "SANJOSE"


def test_links_and_first_url(spark):
    df = posts(spark, [(1, "see HTTP://A.b and http://X.y/Z?q=1 next", None, None, ["HTTP://A.B/Path", None, "x"]),
                       (2, None, None, None, None), (3, "nohttp here http")])
    links = by_id(extract.normalize_links(df), "job_urls")
    assert links[1] == ["http://a.b/path", None, "x"] and links[2] == []
    first = by_id(extract.first_text_url(df), "job_url")
    assert first == {1: "http://X.y/Z?q=1", 2: "", 3: ""}


def test_build_listings_keeps_every_post(spark):
    df = posts(spark, [(1, None, None, None), (2, "Chef wanted", "acme", "Oakland", ["U"])])
    out = extract.build_listings(df, "2025-07-29 12:00:00").orderBy("post_id").collect()
    assert len(out) == 2
    assert (out[0].text, out[0].company, out[0].location, out[0].job_titles, out[0].job_urls) == ("", "", None, [], [])
    assert (out[1].company, out[1].location, out[1].job_urls) == ("acme", "Oakland", ["u"])
    assert out[1].processed_at.replace(tzinfo=None) == dt.datetime(2025, 7, 29, 12)


def test_basic_listing_and_counters(spark):
    df = posts(spark, [(1, "SAN JOSÉ developer http://x", "a"), (2, None), (3, ""), (4, "   "),
                       (5, "SALES in sanjose HTTP://y")])
    got = {r.post_id: r for r in extract.build_listings_basic(df).collect()}
    assert got[1].location == "SAN JOSÉ" and got[1].job_titles == ["developer"] and got[1].job_url == "http://x"
    assert got[2].location == "San Jose" and got[2].text == ""
    assert got[5].location == "sanjose" and got[5].job_url == ""
    c = extract.extraction_counters(df).first()
    assert (c.empty_tweets, c.no_job, c.no_url) == (2, 1, 1)


def test_words_and_pairs(spark):
    df = posts(spark, [(1, "zebra the apple mango"), (2, "We're at José's; ' x"), (3, None),
                       (4, "hiring HIRING hiring https://lnk.example/AbC")])
    words = {(r.post_id, r.word) for r in trends.post_words(df).collect()}
    assert {w for p, w in words if p == 2} == {"we're", "jos", "'s", "'"}
    assert {w for p, w in words if p == 4} == {"hiring", "lnk", "example", "abc"}
    pairs = sorted((r.w1, r.w2) for r in trends.post_word_pairs(df).where("post_id = 1").collect())
    assert pairs == [("apple", "mango"), ("apple", "zebra"), ("mango", "zebra")]
    n = len({w for p, w in words if p == 4})
    assert trends.post_word_pairs(df).where("post_id = 4").count() == n * (n - 1) // 2


def test_pair_score_example(spark):
    pairs = spark.createDataFrame([("a", "b", 2)], "w1 string, w2 string, count long")
    shares = spark.createDataFrame([("a", 0.5), ("b", 0.25), ("c", 0.0)], "word string, percent double")
    row = trends.score_word_pairs(pairs, shares).first()
    assert round(row.log_weight, 6) == 1.386294
    zero = spark.createDataFrame([("a", "c", 3)], "w1 string, w2 string, count long")
    assert trends.score_word_pairs(zero, shares).count() == 0


def test_recent_posts_bounds(spark):
    run = dt.datetime(2025, 7, 29, 12, tzinfo=UTC)
    cut = run - dt.timedelta(hours=20)
    df = posts(spark, [(1, "a", None, None, None, None, cut), (2, "a", None, None, None, None, cut + dt.timedelta(seconds=1)),
                       (3, "a", None, None, None, None, cut + dt.timedelta(microseconds=500_000)),
                       (4, "a", None, None, None, None, run + dt.timedelta(days=3)), (5, "a")])
    assert sorted(r.post_id for r in filters.recent_posts(df, "2025-07-29 12:00:00", 20).collect()) == [2, 4]


def test_recent_posts_filter_reaches_parquet(spark, small_dir):
    from jobtide.sources.tables import read_table

    plan = filters.recent_posts(read_table(spark, small_dir, "tweets"), "2025-07-29 12:00:00", 20) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def status(i, **kw):
    body = {"id": i, "text": f"post {i}", "created_at": "Sun Jun 01 00:01:14 +0000 2025",
            "user": {"screen_name": "u"}, "entities": {"urls": [{"expanded_url": "U"}], "hashtags": [{"text": "h"}]},
            "place": None}
    body.update(kw)
    return json.dumps(body)


def test_status_normalization_and_quarantine(spark):
    rows = [(1, status(10)), (2, status(11, id="11")), (3, status(12)[:40]), (4, status(13, created_at="yesterday")),
            (5, status(14, user=None, entities=None, place={"name": "Oakland"})), (6, status(15, id=1.5)),
            (7, status(16, place={"country": "United States"}))]
    raw = spark.createDataFrame([(f, dt.datetime(2025, 6, 1, tzinfo=UTC), "q", 1, b) for f, b in rows],
                                schemas.STATUS_FEED)
    norm = {r.fetch_id: r for r in statuses.normalize_statuses(raw).collect()}
    assert sorted(norm) == [1, 4, 5, 7]
    assert norm[1].created_at.replace(tzinfo=None) == dt.datetime(2025, 6, 1, 0, 1, 14)
    assert norm[1].country == "" and norm[1].city == "" and norm[1].hashtags == ["h"]
    assert norm[4].created_at is None
    assert norm[5].author is None and norm[5].urls == [] and norm[5].city == "Oakland" and norm[5].country is None
    assert norm[7].city is None and norm[7].country == "United States"
    bad = {r.fetch_id: r.reason for r in statuses.quarantine_statuses(raw).collect()}
    assert bad == {2: "missing_id", 3: "malformed", 4: "bad_time", 6: "missing_id"}


def test_quarantine_rerun_appends_nothing(spark):
    rows = [(1, status(10)), (2, status(11, id="11")), (3, status(12)[:40])]
    raw = spark.createDataFrame([(f, dt.datetime(2025, 6, 1, tzinfo=UTC), "q", 1, b) for f, b in rows],
                                schemas.STATUS_FEED)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "quarantine")
    first = sorted(r.fetch_id for r in statuses.write_quarantine(raw, path).collect())
    more = raw.unionByName(spark.createDataFrame([(4, dt.datetime(2025, 6, 1, tzinfo=UTC), "q", 1, "nope")],
                                                 schemas.STATUS_FEED))
    again = sorted(r.fetch_id for r in statuses.write_quarantine(more, path).collect())
    assert first == [2, 3] and again == [2, 3, 4]


def test_picks_and_enrichment(spark):
    ents = spark.createDataFrame(
        [(1, 0, "Acme", "ORGANIZATION"), (1, 2, "Beta ", "ORGANIZATION"), (1, 2, "Alpha", "ORGANIZATION"),
         (1, 1, "Oakland", "LOCATION"), (1, 1, "Oakland", "LOCATION"), (2, 0, "Bob", "PERSON"),
         (3, 0, "", "ORGANIZATION")], "post_id long, pos int, name string, type string")
    picks = {r.post_id: (r.org, r.loc) for r in entities.pick_entities(ents).collect()}
    assert picks == {1: ("Beta ", "Oakland"), 2: ("", ""), 3: ("", "")}
    listings = spark.createDataFrame(
        [("k1", 1, "c1", None), ("k2", 2, "c2", None), ("k3", None, "c3", None), ("k4", 4, "c4", None),
         ("k5", 3, "c5", "Here")], "listing_key string, post_id long, company string, location string")
    out = {r.listing_key: (r.company, r.location) for r in entities.enrich_listings(listings, entities.pick_entities(ents)).collect()}
    assert out == {"k1": ("Beta ", "Oakland"), "k2": ("c2", ""), "k3": ("c3", None), "k4": ("c4", None),
                   "k5": ("c5", "Here")}


def test_gazetteer_tagging(spark):
    names = spark.createDataFrame([("Oakland", "LOCATION"), ("Fremont", "LOCATION"), ("Acme Labs", "ORGANIZATION"),
                                   ("Acme", "ORGANIZATION"), ("San Jose", "LOCATION")], "name string, type string")
    df = posts(spark, [(1, "Oakland or Fremont"), (2, "ACME labs, acme-labs in san   jose"), (3, None), (4, "")])
    got = sorted((r.post_id, r.pos, r.name) for r in entities.tag_entities(df, names).collect())
    assert got == [(1, 0, "Oakland"), (1, 2, "Fremont"), (2, 0, "Acme Labs"), (2, 2, "Acme Labs"), (2, 5, "San Jose")]


def test_global_rank_matches_row_number(spark):
    rows = [(i, f"c{(i * 7) % 5}", None if i % 4 == 0 else i % 3, f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "i long, company string, post_id long, listing_key string").repartition(7)
    order = search.company_order(True)
    got = {r.listing_key: r["rank"] for r in with_global_rank(df, order, num_partitions=5).collect()}
    want = {r.listing_key: r.rn for r in df.withColumn("rn", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    top = top_k(df, order, 3).orderBy("rank").collect()
    assert [r.listing_key for r in top] == [k for k, _ in sorted(want.items(), key=lambda kv: kv[1])[:3]]


def test_latest_write_wins(spark):
    cur = posts(spark, [(1, "old"), (2, "keep")]).withColumn(ingest.SEQ, F.lit(None).cast("long"))
    batch = posts(spark, [(1, "new", None), (1, "newer", "x"), (3, "added")]) \
        .withColumn(ingest.SEQ, F.when(F.col("text") == "newer", 9).when(F.col("text") == "new", 5).otherwise(1))
    merged = by_id(ingest.merge_posts(cur, batch), "text")
    assert merged == {1: "newer", 2: "keep", 3: "added"}
    again = by_id(ingest.merge_posts(ingest.merge_posts(cur, batch), batch), "text")
    assert again == merged


def test_dedupe_reruns_keeps_first_write(spark):
    t = dt.datetime(2025, 6, 1, tzinfo=UTC)
    df = spark.createDataFrame(
        [("b", 1, "default", "root", t), ("a", 1, "default", "root", t), ("c", 1, "default", "root", t + dt.timedelta(1)),
         ("d", 1, "ns1", "root", t + dt.timedelta(2)), ("e", None, "default", "root", t), ("f", None, "default", "root", t)],
        "listing_key string, post_id long, namespace string, ancestor string, processed_at timestamp")
    assert sorted(r.listing_key for r in runs.dedupe_listing_reruns(df).collect()) == ["a", "d", "e", "f"]


def test_search_answers_match_brute_force(spark):
    listings = spark.createDataFrame(
        [("k1", 1, "Zed", "Oakland", ["Developer", "Developer"]), ("k2", 2, "Acme", "Oakland", ["Chef"]),
         ("k3", None, "Zed", None, ["Developer"]), ("k4", 4, "Zed", "Fremont", [])],
        "listing_key string, post_id long, company string, location string, job_titles array<string>")
    reqs = spark.createDataFrame(
        [(1, "Anything", "Bay Area"), (2, "Developer", None), (3, "Developer", "Oakland"), (4, "developer", ""),
         (5, "", "Fremont"), (6, "Chef", "Nowhere"), (7, None, "Oakland")],
        "request_id long, jobtype string, joblocation string")
    got = {r.request_id: (r.matches, r.first_key) for r in search.answer_search_requests(reqs, listings).collect()}
    assert got == {1: (4, "k1"), 2: (2, "k1"), 3: (1, "k1"), 4: (0, None), 5: (1, "k4"), 6: (0, None),
                   7: (2, "k1")}


@pytest.mark.parametrize("skew", [0.0, 0.33])
def test_frequent_links_guarantee(spark, skew):
    from jobtide.operators import sketches

    n = 30000
    urls = []
    for i in range(n):
        if i < int(skew * n):
            urls.append("http://hot")
        elif i % 3 == 0:
            urls.append(f"http://warm{i % 40}")
        else:
            urls.append(f"http://cold{i}")
    df = spark.createDataFrame([(i, [u]) for i, u in enumerate(urls)], "post_id long, urls array<string>").repartition(6)
    phi, eps = 0.001, 0.0001
    est = {r.url: r.est_count for r in sketches.approx_top_urls(df, phi, eps).collect()}
    exact = {r.url: r["count"] for r in trends.url_counts(df).collect()}
    for url, c in exact.items():
        if c >= phi * n:
            assert url in est
        if c < (phi - eps) * n:
            assert url not in est
    for url, e in est.items():
        assert abs(e - exact[url]) <= eps * n


def test_frequent_pairs_and_distinct_words(spark):
    from jobtide.operators import sketches

    texts = [f"alpha beta w{i % 50} z{i}" for i in range(2000)] + [None, ""]
    df = posts(spark, [(i, t, None, None, None, None, dt.datetime(2025, 6, 1 + i % 3, tzinfo=UTC))
                       for i, t in enumerate(texts)])
    total = df.count()
    exact = {(r.w1, r.w2): r["count"] for r in trends.pair_counts(df).collect()}
    got = {(r.w1, r.w2): r.est_count for r in sketches.approx_pair_counts(df, 0.002, 0.0002).collect()}
    for pair, c in exact.items():
        if c >= 0.002 * total:
            assert pair in got and abs(got[pair] - c) <= 0.0002 * total
    assert all(exact.get(p, 0) >= (0.002 - 0.0002) * total for p in got)
    approx = {r.day: r.distinct_words for r in sketches.approx_distinct_words_per_day(df).collect()}
    words = trends.post_words(df).join(df.select("post_id", "created_at"), "post_id")
    true = {r.day: r.n for r in words.groupBy(F.to_date("created_at").alias("day"))
            .agg(F.count_distinct("word").alias("n")).collect()}
    for day, n in true.items():
        assert abs(approx[day] - n) <= 0.05 * n
