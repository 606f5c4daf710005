"""Extraction jobs over a folder of tables: posts to listings.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame; the
defaults are the production run parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas
from jobtide.operators import extract, filters
from jobtide.operators.runs import late_posts
from jobtide.plans import sql_parts as _q
from jobtide.session import output_path
from jobtide.sources.listing_store import ListingStore
from jobtide.sources.tables import read_table, scan_scoped as _scan_scoped, table_path

RUN_TS = "2025-07-29 12:00:00"
LOOKBACK_HOURS = 20
CATCH_UP_TS = "2025-08-20 12:00:00"


def _tweets(spark, tables_dir):
    return read_table(spark, tables_dir, "tweets")


def scan_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole post store, read with its declared schema."""
    return read_table(spark, tables_dir, "tweets")


def scan_scoped(spark: SparkSession, tables_dir: str, namespace: str = "default",
                ancestor: str = "root") -> DataFrame:
    """Posts of one storage scope."""
    df = _scan_scoped(spark, table_path(tables_dir, "tweets"), namespace, ancestor)
    return df.select("post_id", "text", "author", "created_at", "namespace", "ancestor")


def search_posts(spark: SparkSession, tables_dir: str, city: str = "San Francisco") -> DataFrame:
    """Ids of posts that mention the city and carry a search hashtag."""
    return filters.search_posts(_tweets(spark, tables_dir), city).select("post_id")


def recent_posts(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS,
                 hours: int = LOOKBACK_HOURS) -> DataFrame:
    """Posts of the look-back before the run time (no upper bound)."""
    return filters.recent_posts(_tweets(spark, tables_dir), run_ts, hours).select("post_id", "created_at")


def listings_since(spark: SparkSession, tables_dir: str, now: str = "2025-07-30 12:00:00",
                   hours: int = 4) -> DataFrame:
    """Stored listings processed in the last ``hours`` (inclusive cutoff)."""
    listings = read_table(spark, tables_dir, "job_listings")
    return filters.listings_since(listings, now, hours).select("listing_key", "post_id", "processed_at")


def tag_job_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.tag_job_titles(_tweets(spark, tables_dir))


def resolve_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.resolve_location(_tweets(spark, tables_dir))


def normalize_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.normalize_links(_tweets(spark, tables_dir))


def build_listings(spark: SparkSession, tables_dir: str, run_ts: str = RUN_TS) -> DataFrame:
    """One listing per post, stamped with the run time."""
    return extract.build_listings(_tweets(spark, tables_dir), run_ts)


def extract_recent(posts: DataFrame, store: ListingStore, run_ts=RUN_TS, hours: int = LOOKBACK_HOURS,
                   namespace: str = "default", ancestor: str = "root") -> DataFrame:
    """The main extraction run: append a listing for each recent post that has none in the scope.

    Returns the appended listings. Running again with the same posts appends nothing.
    """
    recent = filters.recent_posts(posts, run_ts, hours)
    return store.append(extract.build_listings(recent, run_ts), namespace, ancestor).select(*schemas.LISTING_COLUMNS)


def extract_late(posts: DataFrame, runs: DataFrame, store: ListingStore, run_ts=CATCH_UP_TS,
                 namespace: str = "default", ancestor: str = "root") -> DataFrame:
    """The catch-up run: append a listing for each post that no logged run saw and that has none in the scope.

    Returns the appended listings. Running again appends nothing.
    """
    late = late_posts(posts, runs)
    return store.append(extract.build_listings(late, run_ts), namespace, ancestor).select(*schemas.LISTING_COLUMNS)


def first_text_url(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.first_text_url(_tweets(spark, tables_dir))


def build_listings_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.build_listings_basic(_tweets(spark, tables_dir))


def extraction_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.extraction_counters(_tweets(spark, tables_dir))


def listings_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract.listings_display(read_table(spark, tables_dir, "job_listings"))


def run_basic_extraction(spark: SparkSession, posts: DataFrame, out_path: str) -> tuple[DataFrame, dict]:
    """Write basic listings of ``posts`` to ``out_path`` and count data quality.

    The counters are gathered with ``observe`` while the listings are
    written, so the posts are read once.
    """
    from pyspark.sql import Observation

    from jobtide.functions import text as tx
    from jobtide import vocab

    obs = Observation("extraction_counters")
    text = F.col("text")
    empty = tx.is_empty_text(text)
    no_title = ~F.coalesce(text.rlike(tx.vocabulary_regex(vocab.BASIC_JOB_TITLES)), F.lit(False))
    observed = posts.observe(
        obs,
        F.count_if(empty).alias("empty_tweets"),
        F.count_if(~empty & no_title).alias("no_job"),
        F.count_if(~empty & ~tx.has_link(text)).alias("no_url"),
    )
    listings = extract.build_listings_basic(observed)
    listings.write.mode("overwrite").parquet(out_path)
    return spark.read.schema(listings.schema).parquet(out_path), dict(obs.get)


COUNTERS = "empty_tweets bigint, no_job bigint, no_url bigint"


def extract_basic_listings(spark: SparkSession, tables_dir: str, namespace: str = "default",
                           ancestor: str = "root", out_dir: str | None = None) -> DataFrame:
    """Basic listings of one scope, written to a table with a table of the run's counters beside it.

    Returns the written listings; ``<out>_counters`` holds one row with
    ``empty_tweets``, ``no_job`` and ``no_url``.
    """
    posts = _scan_scoped(spark, table_path(tables_dir, "tweets"), namespace, ancestor)
    path = output_path(spark, out_dir, "basic_listings")
    listings, counters = run_basic_extraction(spark, posts, path)
    spark.createDataFrame([counters], COUNTERS).write.mode("overwrite").parquet(f"{path}_counters")
    return listings


# Reference SQL (DuckDB) stating the results of the jobs above.
TAG_JOB_TITLES_SQL = f"SELECT post_id, {_q.titles('text')} AS job_titles FROM tweets"
RESOLVE_LOCATION_SQL = f"SELECT post_id, {_q.location('text', 'city')} AS location FROM tweets"
NORMALIZE_LINKS_SQL = f"SELECT post_id, {_q.links('urls')} AS job_urls FROM tweets"
BUILD_LISTINGS_SQL = f"SELECT {_q.listing_select(RUN_TS)} FROM tweets"
FIRST_TEXT_URL_SQL = f"SELECT post_id, {_q.first_link('text')} AS job_url FROM tweets"
BUILD_LISTINGS_BASIC_SQL = f"""
SELECT post_id, coalesce(text, '') AS text, {_q.titles('text', _q.BASIC_TITLES_RE)} AS job_titles,
       coalesce(author, '') AS company,
       coalesce(nullif(regexp_extract(text, '{_q.BASIC_CITIES_RE}', 0), ''), 'San Jose') AS location,
       {_q.first_link('text')} AS job_url
FROM tweets"""
EXTRACTION_COUNTERS_SQL = f"""
SELECT count(*) FILTER (WHERE text IS NULL OR text = '') AS empty_tweets,
       count(*) FILTER (WHERE text <> '' AND NOT regexp_matches(text, '{_q.BASIC_TITLES_RE}')) AS no_job,
       count(*) FILTER (WHERE text <> '' AND NOT regexp_matches(text, '(?i){_q.URL_RE}')) AS no_url
FROM tweets"""
SCAN_POSTS_SQL = "SELECT * FROM tweets"
SCAN_SCOPED_SQL = """
SELECT post_id, text, author, created_at, namespace, ancestor FROM tweets
WHERE namespace = 'default' AND ancestor = 'root'"""
SEARCH_POSTS_SQL = f"""
SELECT DISTINCT post_id FROM tweets
WHERE {_q.mentions('text', 'San Francisco')} AND {_q.has_tag('hashtags')}"""
RECENT_POSTS_SQL = f"""
SELECT post_id, created_at FROM tweets
WHERE created_at IS NOT NULL
  AND date_trunc('second', created_at) > TIMESTAMPTZ '{RUN_TS}+00' - INTERVAL {LOOKBACK_HOURS} HOUR"""
LISTINGS_SINCE_SQL = """
SELECT listing_key, post_id, processed_at FROM job_listings
WHERE processed_at >= TIMESTAMPTZ '2025-07-30 12:00:00+00' - INTERVAL 4 HOUR"""
LISTINGS_DISPLAY_SQL = """
SELECT listing_key,
       coalesce(array_to_string(list_filter(job_titles, lambda x: x IS NOT NULL), ', '), '') AS job_list,
       coalesce(array_to_string(list_filter(job_urls, lambda x: x IS NOT NULL), ', '), '') AS job_url
FROM job_listings"""
EXTRACT_BASIC_LISTINGS_SQL = BUILD_LISTINGS_BASIC_SQL + " WHERE namespace = 'default' AND ancestor = 'root'"
