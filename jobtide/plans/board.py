"""The job board's regular runs: one whole cycle, and the refresh of final listings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobtide.operators import entities, extract, filters
from jobtide.plans import ingest
from jobtide.plans import sql_parts as _q
from jobtide.session import scratch_path
from jobtide.sources import statuses
from jobtide.sources.final_store import FinalListingStore
from jobtide.sources.listing_store import ListingStore
from jobtide.sources.post_store import PostStore
from jobtide.sources.step_log import StepLog

CYCLE_TS = "2025-07-30 12:00:00"
LOOKBACK_HOURS = 20
REFRESH_HOURS = 4


def refresh_final_listings(store: FinalListingStore, listings: DataFrame, mentions: DataFrame, now=CYCLE_TS,
                           hours: int = REFRESH_HOURS) -> DataFrame:
    """Enrich what is new since ``now - hours``, and update the final listings with it.

    A listing is refreshed when it was processed since then or its post was annotated since
    then. Returns the refreshed listings, also those that stay as they were.
    """
    log = StepLog(listings.sparkSession, scratch_path(listings.sparkSession, "refresh"))
    fresh = log.rows("refreshed listings", lambda: entities.refreshed_listings(listings, mentions, now, hours))
    store.replace(log.rows("changed blocks", lambda: store.merged(fresh)))
    return fresh


def run_board_cycle(log: StepLog, posts: PostStore, listings: ListingStore, final: FinalListingStore, feed: DataFrame,
                    mentions: DataFrame, quarantine_path: str, run_ts=CYCLE_TS, hours: int = LOOKBACK_HOURS,
                    refresh_hours: int | None = None) -> int:
    """Poll new statuses, extract listings from recent posts, enrich and publish them; return the number of posts polled.

    The log belongs to one cycle. A cycle that was stopped anywhere goes on with its log after
    the last finished step, and a finished one does nothing. A new cycle with the
    same feed and run time changes nothing either. With ``refresh_hours``, only listings new
    or newly annotated within these hours are enriched, else all.
    """
    log.done("bad statuses set aside", lambda: statuses.write_quarantine(feed, quarantine_path))
    polled = log.rows("polled posts", lambda: ingest.new_hiring_posts(posts, feed))
    merged = log.rows("changed post blocks", lambda: posts.merged(polled))
    log.done("posts stored", lambda: posts.replace(merged))

    new = log.rows("recent listings", lambda: extract.build_listings(filters.recent_posts(posts.posts(), run_ts, hours), run_ts))
    log.done("listings stored", lambda: listings.append(new))

    def enriched():
        if refresh_hours is None:
            return entities.final_listings(listings.listings(), mentions)
        return entities.refreshed_listings(listings.listings(), mentions, run_ts, refresh_hours)

    fresh = log.rows("enriched listings", enriched)
    changed = log.rows("changed final blocks", lambda: final.merged(fresh))
    log.done("final listings stored", lambda: final.replace(changed))
    return log.finished()["polled posts"].n_rows


# Reference SQL (DuckDB) stating which listings a refresh returns.
REFRESH_FINAL_LISTINGS_SQL = f"""WITH {_q.FINAL_CTE},
cut AS (SELECT TIMESTAMPTZ '{CYCLE_TS}+00' - INTERVAL {REFRESH_HOURS} HOUR AS at)
SELECT listing_key, post_id, company, location, processed_at FROM final, cut
WHERE processed_at >= cut.at
   OR post_id IN (SELECT post_id FROM entity_mentions, cut WHERE annotated_at >= cut.at AND post_id IS NOT NULL)"""
