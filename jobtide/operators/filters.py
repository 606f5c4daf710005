"""Row filters over posts and listings.

Each is a ``where`` on plain columns so Catalyst pushes what it can into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide import vocab
from jobtide.functions import text as tx
from jobtide.functions.time import after_lookback, ts_lit


def hiring_posts_predicate(city: str = vocab.POLL_CITY, tags=vocab.SEARCH_TAGS) -> Column:
    """Text mentions ``city`` (case folded, as a substring) and a hashtag is a search tag."""
    return tx.mentions(F.col("text"), city) & tx.has_any_tag(F.col("hashtags"), tags)


def search_posts(posts: DataFrame, city: str = vocab.POLL_CITY, tags=vocab.SEARCH_TAGS) -> DataFrame:
    """Posts that mention ``city`` and carry any of ``tags``, ignoring case."""
    return posts.where(hiring_posts_predicate(city, tags))


def latest_post_id(posts: DataFrame) -> DataFrame:
    """One row: ``max_id``, the highest stored post id (null when empty).

    A global max plans as a partial max per task and one final merge.
    """
    return posts.agg(F.max("post_id").alias("max_id"))


def posts_since_id(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Feed rows whose id is above the highest stored id; all when nothing is stored.

    The stored maximum is a scalar subquery: it is computed once and applied
    as a literal bound in the feed's filter.
    """
    cursor = stored.agg(F.max("post_id")).scalar()
    return feed.where(cursor.isNull() | (F.col("post_id") > cursor))


def recent_posts(posts: DataFrame, run_ts, hours: int = 20) -> DataFrame:
    """Posts whose time, cut to whole seconds, is strictly after ``run_ts - hours``.

    There is no upper bound, and null times never pass.
    """
    run_at = run_ts if isinstance(run_ts, Column) else ts_lit(run_ts)
    return posts.where(F.col("created_at").isNotNull() & after_lookback(F.col("created_at"), run_at, hours))


def listings_since(listings: DataFrame, now, hours: int = 4) -> DataFrame:
    """Listings processed at or after ``now - hours`` (the cutoff itself is kept)."""
    now_at = now if isinstance(now, Column) else ts_lit(now)
    cutoff = now_at - F.make_interval(hours=F.lit(hours))
    return listings.where(F.col("processed_at") >= cutoff)
