"""Ingest jobs: statuses to posts, polls, backfills and the post store.

The store-writing jobs (``poll_ingest``, ``backfill_city_days``,
``upsert_statuses``) take an existing ``PostStore`` and a raw status
DataFrame, so a scheduler can point them at the production store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas, vocab
from jobtide.operators import backfill, filters, ingest
from jobtide.plans import sql_parts as _q
from jobtide.session import checkpoint_root, output_path
from jobtide.sources import statuses
from jobtide.sources.post_store import PostStore
from jobtide.sources.tables import read_table

BACKFILL_START = "2025-07-01"
BACKFILL_END = "2025-07-09"
CAP = 100


def _feed(spark, tables_dir):
    return read_table(spark, tables_dir, "status_feed")


def _normalized(spark, tables_dir):
    return statuses.normalize_statuses(_feed(spark, tables_dir))


def normalize_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _normalized(spark, tables_dir).select("fetch_id", *schemas.POST_COLUMNS)


def validate_status_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write quarantined statuses to their own table and return it."""
    return statuses.write_quarantine(_feed(spark, tables_dir), output_path(spark, out_dir, "status_quarantine"))


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First fetch of each post id across all query batches.

    One aggregation over the whole feed gives the same rows as concatenating
    the per-query batches first, without splitting the feed by query.
    """
    feed = _normalized(spark, tables_dir).select("post_id", "fetch_id", "text", "created_at")
    return ingest.union_batches([feed])


def latest_post_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.latest_post_id(read_table(spark, tables_dir, "tweets"))


def posts_since_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _normalized(spark, tables_dir)
    out = filters.posts_since_id(feed, read_table(spark, tables_dir, "tweets"))
    return out.select("fetch_id", "post_id", "text", "created_at")


def poll_cursor_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.poll_cursor_replay(_normalized(spark, tables_dir), _feed(spark, tables_dir))


def _tweets(spark, tables_dir):
    return read_table(spark, tables_dir, "tweets")


def backfill_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.backfill_slices(_tweets(spark, tables_dir), vocab.BACKFILL_CITIES, BACKFILL_START,
                                    BACKFILL_END).select("city", "day", "post_id")


def _capped(spark, posts):
    slices = backfill.backfill_slices(posts, vocab.BACKFILL_CITIES, BACKFILL_START, BACKFILL_END)
    return backfill.cap_per_slice(slices, CAP)


def _grid(spark):
    return backfill.slice_grid(spark, vocab.BACKFILL_CITIES, BACKFILL_START, BACKFILL_END)


def cap_per_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _capped(spark, _tweets(spark, tables_dir)).select("city", "day", "rank", "post_id")


def slice_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = backfill.slice_counts(_capped(spark, _tweets(spark, tables_dir)), _grid(spark))
    return out.select("city", "day", "fetched", "distinct_ids")


def running_distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.running_distinct_posts(_capped(spark, _tweets(spark, tables_dir)), _grid(spark))


def match_hashtag_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return backfill.match_hashtag_list(_tweets(spark, tables_dir), read_table(spark, tables_dir, "tag_list"))


def latest_fetch_per_post(normalized: DataFrame) -> DataFrame:
    """One row per post id: its last fetch, with the fetch order as write sequence."""
    seq = ingest.sequence_batch(normalized)
    return ingest.latest_per_post(seq.select(*schemas.POST_COLUMNS, ingest.SEQ))


def upsert_statuses(store: PostStore, raw_feed: DataFrame) -> int:
    """Upsert every parsed status (last fetch wins) into the store."""
    return store.upsert(latest_fetch_per_post(statuses.normalize_statuses(raw_feed)))


def new_hiring_posts(store: PostStore, raw_feed: DataFrame) -> DataFrame:
    """Hiring posts of the feed above the store's id cursor: its highest post id at this moment."""
    cursor = store.max_post_id().scalar()
    above = cursor.isNull() | (F.col("post_id") > cursor)
    return latest_fetch_per_post(statuses.normalize_statuses(raw_feed).where(filters.hiring_posts_predicate() & above))


def poll_ingest(spark: SparkSession, store: PostStore, raw_feed: DataFrame,
                quarantine_path: str | None = None) -> DataFrame:
    """One scheduled poll: parse, set bad bodies aside, keep new hiring posts, upsert.

    Returns the kept posts.
    """
    if quarantine_path:
        statuses.write_quarantine(raw_feed, quarantine_path)
    checkpoint_root(spark)
    batch = new_hiring_posts(store, raw_feed).checkpoint(eager=True)
    store.upsert(batch)
    return batch


def backfill_into_store(spark: SparkSession, store: PostStore, raw_feed: DataFrame,
                        cities=vocab.BACKFILL_CITIES, start: str = BACKFILL_START, end: str = BACKFILL_END,
                        cap: int = CAP, report_path: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Backfill: cap each city-day slice of the feed's hiring posts and upsert them.

    Returns (per-post summary, per-slice counts); with ``report_path`` the
    counts are also written there.
    """
    checkpoint_root(spark)
    posts = latest_fetch_per_post(statuses.normalize_statuses(raw_feed))
    slices = backfill.backfill_slices(posts, cities, start, end)
    capped = backfill.cap_per_slice(slices, cap).checkpoint(eager=True)
    grid = backfill.slice_grid(spark, cities, start, end)
    kept = posts.join(capped.select("post_id").distinct(), "post_id", "left_semi")
    store.upsert(kept.withColumn("source", F.lit("backfill")))
    counts = backfill.slice_counts(capped, grid)
    if report_path:
        counts.write.mode("overwrite").parquet(report_path)
        counts = spark.read.schema(counts.schema).parquet(report_path)
    return backfill.backfill_summary(capped, grid), counts


# Reference SQL (DuckDB) stating the results of the jobs above.
NORMALIZE_STATUSES_SQL = (f"WITH {_q.PARSED_CTE} SELECT fetch_id, post_id, text, author, hashtags, urls, "
                          "country, city, created_at FROM normalized")
VALIDATE_STATUS_FEED_SQL = f"""WITH {_q.PARSED_CTE}
SELECT fetch_id, CASE WHEN NOT valid THEN 'malformed' WHEN post_id IS NULL THEN 'missing_id'
                      ELSE 'bad_time' END AS reason, body
FROM parsed WHERE NOT valid OR post_id IS NULL OR created_at IS NULL"""
UNION_BATCHES_SQL = f"""WITH {_q.PARSED_CTE}
SELECT post_id, fetch_id, text, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY fetch_id) AS r FROM normalized) WHERE r = 1"""
LATEST_POST_ID_SQL = "SELECT max(post_id) AS max_id FROM tweets"
POSTS_SINCE_ID_SQL = f"""WITH {_q.PARSED_CTE}
SELECT fetch_id, post_id, text, created_at FROM normalized
WHERE (SELECT max(post_id) FROM tweets) IS NULL OR post_id > (SELECT max(post_id) FROM tweets)"""
POLL_CURSOR_REPLAY_SQL = f"""WITH RECURSIVE {_q.PARSED_CTE},
m AS (
  SELECT DISTINCT post_id,
         ceil(epoch_us(fetched_at) - epoch_us(TIMESTAMPTZ '2025-06-01 00:00:00+00')) AS us
  FROM normalized
  WHERE fetched_at > TIMESTAMPTZ '2025-06-01 00:00:00+00'
    AND {_q.mentions('text', 'San Francisco')} AND {_q.has_tag('hashtags')}),
cand AS (SELECT DISTINCT post_id, CAST(floor((us - 1) / 1020000000) + 1 AS INTEGER) AS poll FROM m),
last AS (
  SELECT CAST(floor((epoch_us(max(fetched_at)) - epoch_us(TIMESTAMPTZ '2025-06-01 00:00:00+00') - 1)
                    / 1020000000) + 1 AS INTEGER) AS n FROM status_feed),
polls(poll, taken, cursor) AS (
  SELECT 0, 0::BIGINT, NULL::BIGINT
  UNION ALL
  SELECT p.poll + 1,
         (SELECT least(count(*), 100) FROM cand c WHERE c.poll = p.poll + 1
            AND (p.cursor IS NULL OR c.post_id > p.cursor)),
         greatest(p.cursor, (SELECT max(c.post_id) FROM cand c WHERE c.poll = p.poll + 1
            AND (p.cursor IS NULL OR c.post_id > p.cursor)))
  FROM polls p, last WHERE p.poll < last.n)
SELECT poll, TIMESTAMPTZ '2025-06-01 00:00:00+00' + to_minutes(17 * poll) AS poll_at, taken, cursor
FROM polls WHERE poll >= 1"""
_SLICES = f"""cities(idx, city) AS (VALUES (0, 'Palo Alto'), (1, 'Mountain View'), (2, 'cupertino')),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-07-01', DATE '2025-07-09', INTERVAL 1 DAY) t(d)),
grid AS (SELECT row_number() OVER (ORDER BY idx, day) AS seq, city, day FROM cities, days),
sl AS (
  SELECT c.city, CAST(t.created_at AT TIME ZONE 'UTC' AS DATE) AS day, t.post_id, t.created_at
  FROM tweets t JOIN cities c ON {_q.mentions('t.text', 'x').replace("'x'", 'lower(c.city)')}
  WHERE t.created_at IS NOT NULL AND {_q.has_tag('t.hashtags')}
    AND t.created_at >= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND t.created_at < TIMESTAMPTZ '2025-07-09 00:00:00+00'),
capped AS (
  SELECT * FROM (SELECT city, day, post_id,
                        row_number() OVER (PARTITION BY city, day ORDER BY created_at DESC, post_id DESC) AS rank
                 FROM sl) WHERE rank <= 100)"""
BACKFILL_SLICES_SQL = f"WITH {_SLICES} SELECT city, day, post_id FROM sl"
CAP_PER_SLICE_SQL = f"WITH {_SLICES} SELECT city, day, rank, post_id FROM capped"
SLICE_COUNTS_SQL = f"""WITH {_SLICES}
SELECT g.city, g.day, count(c.post_id) AS fetched, count(DISTINCT c.post_id) AS distinct_ids
FROM grid g LEFT JOIN capped c ON g.city = c.city AND g.day = c.day GROUP BY g.city, g.day"""
RUNNING_DISTINCT_POSTS_SQL = f"""WITH {_SLICES}
SELECT g.seq, g.city, g.day,
       (SELECT count(DISTINCT c.post_id) FROM capped c JOIN grid g2 ON c.city = g2.city AND c.day = g2.day
        WHERE g2.seq <= g.seq) AS seen
FROM grid g"""
MATCH_HASHTAG_LIST_SQL = """
WITH listed AS (SELECT DISTINCT lower(regexp_replace(tag, '^#', '')) AS tag FROM tag_list),
t AS (SELECT post_id, unnest(hashtags) AS h FROM tweets)
SELECT DISTINCT t.post_id FROM t JOIN listed ON lower(t.h) = listed.tag"""
