"""Streams stopped and restarted on the same checkpoint give the batch answer.

The statuses are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile


from jobtide import schemas
from jobtide.operators import ingest
from jobtide.operators.filters import hiring_posts_predicate
from jobtide.sources import statuses
from jobtide.sources.listing_store import ListingStore
from jobtide.sources.post_store import PostStore, block_bits_for
from jobtide.streaming import jobs

UTC = dt.timezone.utc


def body(i, hours, text="Hiring a chef in San Francisco #Hiring", tag="Hiring"):
    when = dt.datetime(2025, 6, 1, tzinfo=UTC) + dt.timedelta(hours=hours)
    return json.dumps({"id": i, "text": text, "created_at": when.strftime("%a %b %d %H:%M:%S +0000 %Y"),
                       "user": {"screen_name": f"u{i}"},
                       "entities": {"urls": [{"expanded_url": f"http://X/{i}"}], "hashtags": [{"text": tag}]},
                       "place": None})


# Three landing files in fetch order; post 2 is fetched again later, post 9 arrives very late.
FILES = [
    [(1, 0, body(1, 1)), (2, 0, body(2, 2)), (3, 0, "{broken")],
    [(4, 0, body(2, 2, text="Hiring a chef in San Francisco again #hiring")), (5, 0, body(5, 30, tag="jobs"))],
    [(6, 0, body(6, 80)), (7, 0, body(9, 3)), (8, 0, body(1, 1, text="chef in sf"))],
]


def write_file(spark, folder, rows):
    df = spark.createDataFrame([(f, dt.datetime(2025, 6, 5, tzinfo=UTC), "q", 1, b) for f, _, b in rows],
                               schemas.STATUS_FEED)
    df.coalesce(1).write.mode("append").parquet(folder)


def all_rows(spark):
    return spark.createDataFrame([(f, dt.datetime(2025, 6, 5, tzinfo=UTC), "q", 1, b) for rows in FILES
                                  for f, _, b in rows], schemas.STATUS_FEED)


def test_ingest_restart_equals_batch(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "landing")
    p = jobs.paths(os.path.join(root, "s"))
    seed = spark.createDataFrame([(100, "stored", "a", [], [], "", "", None)],
                                 "post_id long, text string, author string, hashtags array<string>, "
                                 "urls array<string>, country string, city string, created_at timestamp")
    store = PostStore(spark, p["store"], block_bits=3).create(seed)
    write_file(spark, src, FILES[0])
    run = dict(files_per_batch=1, quarantine_path=p["quarantine"])
    jobs.start_ingest(spark, src, store, p["ckpt_ingest"], **run).awaitTermination()
    for rows in FILES[1:]:
        write_file(spark, src, rows)
    jobs.start_ingest(spark, src, store, p["ckpt_ingest"], **run).awaitTermination()
    jobs.start_ingest(spark, src, store, p["ckpt_ingest"], **run).awaitTermination()
    set_aside = sorted(map(tuple, spark.read.parquet(p["quarantine"]).select("fetch_id", "reason", "body").collect()))
    assert set_aside == sorted(map(tuple, statuses.quarantine_statuses(all_rows(spark)).collect()))
    assert set_aside == [(3, "malformed", "{broken")]
    got = {r.post_id: r.text for r in store.posts().collect()}
    kept = statuses.normalize_statuses(all_rows(spark)).where(hiring_posts_predicate())
    want_rows = ingest.latest_per_post(ingest.sequence_batch(kept).select(*schemas.POST_COLUMNS, ingest.SEQ))
    want = {r.post_id: r.text for r in want_rows.collect()}
    want[100] = "stored"
    assert got == want
    assert got[2].endswith("again #hiring")


def test_listings_restart_keeps_first_fetch_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "landing")
    p = jobs.paths(os.path.join(root, "s"))
    store = ListingStore(spark, p["listings"], block_bits=3).create(spark.createDataFrame([], schemas.JOB_LISTINGS))
    write_file(spark, src, FILES[0])
    jobs.start_listings(spark, src, store, p["ckpt_listings"], files_per_batch=1).awaitTermination()
    for rows in FILES[1:]:
        write_file(spark, src, rows)
    jobs.start_listings(spark, src, store, p["ckpt_listings"], files_per_batch=1).awaitTermination()
    jobs.start_quarantine(spark, src, p["quarantine"], p["ckpt_quarantine"], files_per_batch=1).awaitTermination()
    jobs.start_quarantine(spark, src, p["quarantine"], p["ckpt_quarantine"], files_per_batch=1).awaitTermination()
    set_aside = spark.read.parquet(p["quarantine"]).select("fetch_id", "reason", "body").collect()
    assert sorted(map(tuple, set_aside)) == [(3, "malformed", "{broken")]
    out = store.read().collect()
    ids = sorted(r.post_id for r in out)
    assert ids == sorted(set(ids))
    texts = {r.post_id: r.text for r in out}
    assert texts[2] == "Hiring a chef in San Francisco #Hiring"
    assert set(ids) == {1, 2, 5, 6, 9}


def test_trends_restart_counts_each_post_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    src = os.path.join(root, "landing")
    p = jobs.paths(os.path.join(root, "s"))
    write_file(spark, src, FILES[0])
    jobs.start_trends(spark, src, p["trends"], p["ckpt_trends"], files_per_batch=1).awaitTermination()
    for rows in FILES[1:]:
        write_file(spark, src, rows)
    jobs.start_trends(spark, src, p["trends"], p["ckpt_trends"], files_per_batch=1).awaitTermination()
    got = {(r.window_start.replace(tzinfo=None), r.kind, r.item): r["count"]
           for r in jobs.read_trends(spark, p["trends"]).collect()}
    first_window = dt.datetime(2025, 6, 1, 0)
    assert got[(first_window, "word", "chef")] == 3
    assert got[(first_window, "url", "http://x/2")] == 1
    assert sum(v for (w, k, _), v in got.items() if k == "url") == 5


def test_first_fetch_counts_within_one_batch(spark):
    """Two fetches of a post in one batch, the later one in a larger file: the first one's words and links count."""
    root = tempfile.mkdtemp(prefix="run-")
    src, p = os.path.join(root, "landing"), jobs.paths(os.path.join(root, "s"))
    later = [(12, 0, body(7, 1, text="later words " * 50))] + [(20 + i, 0, body(20 + i, 1, text="")) for i in range(30)]
    write_file(spark, src, later)
    write_file(spark, src, [(11, 0, body(7, 1, text="first chef"))])
    jobs.start_trends(spark, src, p["trends"], p["ckpt_trends"]).awaitTermination()
    write_file(spark, src, [(99, 0, body(7, 1, text="much later"))])
    jobs.start_trends(spark, src, p["trends"], p["ckpt_trends"]).awaitTermination()
    words = {r.item for r in jobs.read_trends(spark, p["trends"]).where("kind = 'word'").collect()}
    assert words == {"first", "chef"}


def test_counted_posts_are_stored_in_few_files(spark):
    """Forty made-up posts of five id blocks in one batch: a file for each block, and one more where a task ends inside a block."""
    root = tempfile.mkdtemp(prefix="run-")
    src, p = os.path.join(root, "landing"), jobs.paths(os.path.join(root, "s"))
    write_file(spark, src, [(i, 0, body(i, 1)) for i in range(40)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        jobs.start_trends(spark, src, p["trends"], p["ckpt_trends"], block_bits=3).awaitTermination()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    counted = spark.read.parquet(f"{p['trends']}_posts").where("batch_id = 0")
    assert counted.count() == 40 and len(counted.select("post_id").inputFiles()) <= 5 + 3 + 1


def test_posts_of_many_years_are_stored_in_few_blocks(spark):
    """Made-up ids from 3,000 default blocks: few folders, and an upsert still replaces a stored post."""
    columns = "post_id long, text string, author string, hashtags array<string>, urls array<string>, " \
              "country string, city string, created_at timestamp"
    rows = [(i << 48, "stored", "a", [], [], "", "", None) for i in range(3000)]
    posts = spark.createDataFrame(rows, columns)
    bits = block_bits_for(posts)
    store = PostStore(spark, os.path.join(tempfile.mkdtemp(prefix="run-"), "store"), bits).create(posts)
    assert store.read().select("id_block").distinct().count() <= 128
    store.upsert(spark.createDataFrame([(7 << 48, "newer", "a", [], [], "", "", None)], columns).selectExpr("*", "1L as ingest_seq"))
    got = {r.post_id: r.text for r in store.posts().collect()}
    assert len(got) == store.posts().count() == 3000
    assert [i for i, text in got.items() if text == "newer"] == [7 << 48]
    assert block_bits_for(posts.limit(0)) == block_bits_for(posts.where("post_id < 100 << 48")) == 48
