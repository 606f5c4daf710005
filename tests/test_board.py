"""The board cycle and the refresh of final listings: stops, reruns and untouched files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators import entities
from jobtide.plans import board
from jobtide.session import scratch_path
from jobtide.sources.final_store import FinalListingStore
from jobtide.sources.listing_store import ListingStore
from jobtide.sources.post_store import PostStore
from jobtide.sources.step_log import StepLog
from jobtide.sources.tables import read_table

from .compare import assert_same, duck, spark_rows

WIDE = 52  # bits of ids in a block: a few blocks for two months of posts


class Stop(Exception):
    """Stands for a job that was ended from outside."""


class StoppingLog(StepLog):
    """Stops once before or after it enters a step, so each step is the last one of some attempt."""

    def __init__(self, spark, folder, recorded: bool):
        super().__init__(spark, folder)
        self.recorded, self.stopped = recorded, set()

    def _enter(self, step, *rest):
        first = step not in self.stopped
        self.stopped.add(step)
        if first and not self.recorded:
            raise Stop
        super()._enter(step, *rest)
        if first:
            raise Stop


class Board:
    """Fresh stores with the given tables in them."""

    def __init__(self, spark, tables_dir):
        self.spark = spark
        self.posts = PostStore(spark, scratch_path(spark, "posts"), WIDE).create(read_table(spark, tables_dir, "tweets"))
        self.listings = ListingStore(spark, scratch_path(spark, "listings"), WIDE).create(read_table(spark, tables_dir, "job_listings"))
        self.final = FinalListingStore(spark, scratch_path(spark, "final"), WIDE)
        self.feed, self.mentions = (read_table(spark, tables_dir, t) for t in ("status_feed", "entity_mentions"))
        self.quarantine = scratch_path(spark, "quarantine")

    def cycle(self, log, **options):
        return board.run_board_cycle(log, self.posts, self.listings, self.final, self.feed, self.mentions, self.quarantine, **options)

    def tables(self):
        return [spark_rows(t) for t in (self.posts.posts(), self.listings.listings(), self.final.read(), self.spark.read.parquet(self.quarantine))]

    def files(self):
        return sorted(self.final.read().inputFiles())


@pytest.fixture(scope="module")
def whole(spark, small_dir):
    """A board after one cycle without stops."""
    done = Board(spark, small_dir)
    done.polled = done.cycle(StepLog(spark, scratch_path(spark, "cycle")))
    return done


@pytest.mark.parametrize("recorded", [True, False])
def test_cycle_goes_on_after_a_stop_at_every_step(spark, small_dir, whole, recorded):
    stopped, log, stops = Board(spark, small_dir), StoppingLog(spark, scratch_path(spark, "cycle"), recorded), 0
    while True:
        try:
            polled = stopped.cycle(log)
            break
        except Stop:
            stops += 1
    assert stops == len(log.finished()) == 9
    assert polled == whole.polled
    assert stopped.tables() == whole.tables()


def test_second_cycle_changes_nothing(spark, whole):
    tables, files = whole.tables(), whole.files()
    assert whole.cycle(StepLog(spark, scratch_path(spark, "cycle"))) == 0
    assert whole.cycle(StepLog(spark, scratch_path(spark, "cycle")), refresh_hours=4) == 0
    assert whole.tables() == tables and whole.files() == files


def test_polled_posts_are_published(spark, whole):
    new = whole.posts.read().where("ingest_seq IS NOT NULL AND created_at > TIMESTAMP '2025-07-29 16:00:00'").select("post_id")
    assert new.count() > 0
    assert new.join(whole.final.read(), "post_id", "left_anti").count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_returns_what_is_new_and_completes_the_table(spark, small_dir, folder):
    tables_dir = os.path.join(os.path.dirname(small_dir), folder)
    listings, mentions = (read_table(spark, tables_dir, t) for t in ("job_listings", "entity_mentions"))
    before = F.lit("2025-07-30 08:00:00").cast("timestamp")
    store = FinalListingStore(spark, scratch_path(spark, "final"))
    store.replace(store.merged(entities.final_listings(listings.where(F.col("processed_at") < before),
                                                       mentions.where(F.col("annotated_at") < before)).checkpoint()))
    old = {f for f in store.read().inputFiles()}
    fresh = board.refresh_final_listings(store, listings, mentions)
    assert_same(fresh.select("listing_key", "post_id", "company", "location", "processed_at"), duck(tables_dir), board.REFRESH_FINAL_LISTINGS_SQL)
    complete = spark_rows(entities.final_listings(listings, mentions), schemas.JOB_LISTINGS.fieldNames())
    assert spark_rows(store.read()) == complete
    files = set(store.read().inputFiles())
    assert old & files and old - files  # some blocks were written again, others kept their files
    board.refresh_final_listings(store, listings, mentions)
    assert set(store.read().inputFiles()) == files


def test_refresh_counts_old_annotations_and_rewrites_one_block(spark):
    """Made-up listings: one gets a late annotation without an organization, one has no post id."""
    at = "2025-01-01 00:00:00"
    listings = spark.sql(f"""SELECT * FROM VALUES ('a', 1L, 'Old', 'Here'), ('b', {1 << 60}L, 'Other', 'There'), ('c', NULL, 'None', NULL)
        AS t(listing_key, post_id, company, location)""").selectExpr(
        "listing_key", "post_id", "'' AS text", "array('x') AS job_titles", "company", "location", "array() :: array<string> AS job_urls",
        f"TIMESTAMP '{at}' AS processed_at", "'default' AS namespace", "'root' AS ancestor")
    said = spark.sql(f"""SELECT * FROM VALUES (1L, 0, 'Acme', 'ORGANIZATION', TIMESTAMP '{at}'), (1L, 5, 'Rome', 'LOCATION', TIMESTAMP '2025-07-30 08:00:00'),
        (NULL, 1, 'Nobody', 'ORGANIZATION', TIMESTAMP '2025-07-30 09:00:00') AS t(post_id, pos, name, type, annotated_at)""")
    store = FinalListingStore(spark, scratch_path(spark, "final"))
    store.replace(store.merged(listings.checkpoint()))
    old = set(store.read().inputFiles())
    fresh = board.refresh_final_listings(store, listings, said)
    assert [(r.listing_key, r.company, r.location) for r in fresh.collect()] == [("a", "Acme", "Here")]
    assert len(old - set(store.read().inputFiles())) == 1
    assert {(r.listing_key, r.company) for r in store.read().collect()} == {("a", "Acme"), ("b", "Other"), ("c", "None")}
