"""Every job with reference SQL returns exactly the rows its SQL states."""

from __future__ import annotations

import pytest

from jobtide.plans import enrichment as en
from jobtide.plans import extraction as ex
from jobtide.plans import ingest as ig
from jobtide.plans import reports as rp
from jobtide.plans import search as se
from jobtide.plans import trends as tr

from .compare import assert_same, duck

CASES = {
    "tag_job_titles": (ex.tag_job_titles, ex.TAG_JOB_TITLES_SQL),
    "resolve_location": (ex.resolve_location, ex.RESOLVE_LOCATION_SQL),
    "normalize_links": (ex.normalize_links, ex.NORMALIZE_LINKS_SQL),
    "build_listings": (ex.build_listings, ex.BUILD_LISTINGS_SQL),
    "first_text_url": (ex.first_text_url, ex.FIRST_TEXT_URL_SQL),
    "build_listings_basic": (ex.build_listings_basic, ex.BUILD_LISTINGS_BASIC_SQL),
    "extraction_counters": (ex.extraction_counters, ex.EXTRACTION_COUNTERS_SQL),
    "scan_posts": (ex.scan_posts, ex.SCAN_POSTS_SQL),
    "scan_scoped": (ex.scan_scoped, ex.SCAN_SCOPED_SQL),
    "search_posts": (ex.search_posts, ex.SEARCH_POSTS_SQL),
    "recent_posts": (ex.recent_posts, ex.RECENT_POSTS_SQL),
    "listings_since": (ex.listings_since, ex.LISTINGS_SINCE_SQL),
    "listings_display": (ex.listings_display, ex.LISTINGS_DISPLAY_SQL),
    "extract_basic_listings": (ex.extract_basic_listings, ex.EXTRACT_BASIC_LISTINGS_SQL),
    "post_words": (tr.post_words, tr.POST_WORDS_SQL),
    "post_word_pairs": (tr.post_word_pairs, tr.POST_WORD_PAIRS_SQL),
    "post_urls": (tr.post_urls, tr.POST_URLS_SQL),
    "word_counts": (tr.word_counts, tr.WORD_COUNTS_SQL),
    "word_shares": (tr.word_shares, tr.WORD_SHARES_SQL),
    "url_counts": (tr.url_counts, tr.URL_COUNTS_SQL),
    "pair_counts": (tr.pair_counts, tr.PAIR_COUNTS_SQL),
    "score_word_pairs": (tr.score_word_pairs, tr.SCORE_WORD_PAIRS_SQL),
    "top_words": (tr.top_words, tr.TOP_WORDS_SQL),
    "top_urls": (tr.top_urls, tr.TOP_URLS_SQL),
    "top_word_pairs": (tr.top_word_pairs, tr.TOP_WORD_PAIRS_SQL),
    "export_word_counts": (tr.export_word_counts, tr.EXPORT_WORD_COUNTS_SQL),
    "replay_extract_runs": (tr.replay_extract_runs, tr.REPLAY_EXTRACT_RUNS_SQL),
    "trend_snapshots_per_run": (tr.trend_snapshots_per_run, tr.TREND_SNAPSHOTS_PER_RUN_SQL),
    "write_trend_tables": (tr.write_trend_tables, tr.WRITE_TREND_TABLES_SQL),
    "search_location_job_asc": (se.search_location_job_asc, se.SEARCH_LOCATION_JOB_ASC_SQL),
    "search_job_location_desc": (se.search_job_location_desc, se.SEARCH_JOB_LOCATION_DESC_SQL),
    "search_location": (se.search_location, se.SEARCH_LOCATION_SQL),
    "search_job": (se.search_job, se.SEARCH_JOB_SQL),
    "search_all": (se.search_all, se.SEARCH_ALL_SQL),
    "staged_by_location_job": (se.staged_by_location_job, se.STAGED_BY_LOCATION_JOB_SQL),
    "listings_newest_first": (se.listings_newest_first, se.LISTINGS_NEWEST_FIRST_SQL),
    "location_job_facets": (se.location_job_facets, se.LOCATION_JOB_FACETS_SQL),
    "search_quality_by_opens": (se.search_quality_by_opens, se.SEARCH_QUALITY_BY_OPENS_SQL),
    "answer_search_requests": (se.answer_search_requests, se.ANSWER_SEARCH_REQUESTS_SQL),
    "dedupe_listing_reruns": (se.dedupe_listing_reruns, se.DEDUPE_LISTING_RERUNS_SQL),
    "title_trends_per_window": (rp.title_trends_per_window, rp.TITLE_TRENDS_PER_WINDOW_SQL),
    "hiring_accounts_per_city": (rp.hiring_accounts_per_city, rp.HIRING_ACCOUNTS_PER_CITY_SQL),
    "repost_clusters": (rp.repost_clusters, rp.REPOST_CLUSTERS_SQL),
    "audit_stored_listings": (rp.audit_stored_listings, rp.AUDIT_STORED_LISTINGS_SQL),
    "pick_entities": (en.pick_entities, en.PICK_ENTITIES_SQL),
    "enrich_listings": (en.enrich_listings, en.ENRICH_LISTINGS_SQL),
    "enrich_listings_with_entities": (en.enrich_listings_with_entities, en.ENRICH_LISTINGS_WITH_ENTITIES_SQL),
    "tag_entities": (en.tag_entities, en.TAG_ENTITIES_SQL),
    "enrich_listings_by_gazetteer": (en.enrich_listings_by_gazetteer, en.ENRICH_LISTINGS_BY_GAZETTEER_SQL),
    "normalize_statuses": (ig.normalize_statuses, ig.NORMALIZE_STATUSES_SQL),
    "validate_status_feed": (ig.validate_status_feed, ig.VALIDATE_STATUS_FEED_SQL),
    "union_batches": (ig.union_batches, ig.UNION_BATCHES_SQL),
    "latest_post_id": (ig.latest_post_id, ig.LATEST_POST_ID_SQL),
    "posts_since_id": (ig.posts_since_id, ig.POSTS_SINCE_ID_SQL),
    "poll_cursor_replay": (ig.poll_cursor_replay, ig.POLL_CURSOR_REPLAY_SQL),
    "backfill_slices": (ig.backfill_slices, ig.BACKFILL_SLICES_SQL),
    "cap_per_slice": (ig.cap_per_slice, ig.CAP_PER_SLICE_SQL),
    "slice_counts": (ig.slice_counts, ig.SLICE_COUNTS_SQL),
    "running_distinct_posts": (ig.running_distinct_posts, ig.RUNNING_DISTINCT_POSTS_SQL),
    "match_hashtag_list": (ig.match_hashtag_list, ig.MATCH_HASHTAG_LIST_SQL),
}


@pytest.fixture(scope="module")
def cons(small_dir, odd_dir):
    return {"small": (small_dir, duck(small_dir)), "odd": (odd_dir, duck(odd_dir))}


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, cons, name, tables):
    fn, sql = CASES[name]
    folder, con = cons[tables]
    assert_same(fn(spark, folder), con, sql)
