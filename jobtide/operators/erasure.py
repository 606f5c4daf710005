"""Erasing accounts: their posts, and all that was derived from them, in every table.

First the ids of all posts to erase are gathered from the three tables that name an
account. Each table is then joined with them once, which marks its rows; marked rows are
left out when the table is written anew.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.sources import statuses

GONE = "_gone"


def _folded(name: Column) -> Column:
    return F.translate(name, ascii_uppercase, ascii_lowercase)


def _is_one_of(name: Column, accounts: list[str]) -> Column:
    """Whether a name is one of the accounts, ignoring the case of ASCII letters; false for null."""
    return F.coalesce(F.exists(F.array(*map(F.lit, accounts)), lambda a: _folded(a) == _folded(name)), F.lit(False))


def _marked(rows: DataFrame, erased: DataFrame, otherwise: Column, row_key: str) -> DataFrame:
    """``rows`` with GONE: true for rows of erased posts, else ``otherwise``.

    Rows without a post id get a negative one from their own key, so they spread over the join.
    """
    spread = F.coalesce(F.col("post_id"), -1 - F.pmod(F.xxhash64(row_key), F.lit(1 << 40)))
    known = erased.select(F.col("post_id").alias("_post"), F.lit(True).alias("_erased"))
    return rows.join(known, spread == F.col("_post"), "left").withColumn(
        GONE, F.coalesce("_erased", otherwise)).drop("_post", "_erased")


def marked_for_erasure(tables: dict[str, DataFrame], accounts: list[str]) -> dict[str, DataFrame]:
    """The five tables with a column ``_gone`` for rows to remove.

    A post is erased if one of the accounts wrote it by ``tweets`` or by its parsed status, or is the
    company of one of its listings. Removed with it are its statuses, listings,
    annotations and the openings of its listings; also listings of these companies without
    a post, and unreadable statuses that contain one of the names.
    """
    tweets, listings, mentions, opens = (tables[t] for t in ("tweets", "job_listings", "entity_mentions", "listing_opens"))
    feed = statuses.with_reason(tables["status_feed"])
    is_post = F.col("reason").isNull() | (F.col("reason") == "bad_time")
    written_by = [(tweets, "author"), (feed.where(is_post), "author"), (listings, "company")]
    owned = [rows.where(_is_one_of(F.col(name), accounts)).select("post_id") for rows, name in written_by]
    erased = owned[0].union(owned[1]).union(owned[2]).where(F.col("post_id").isNotNull()).distinct()

    never = F.lit(False)
    named = F.exists(F.array(*map(F.lit, accounts)), lambda a: F.contains(_folded(F.col("body")), _folded(a)))
    orphaned = F.col("post_id").isNull() & _is_one_of(F.col("company"), accounts)
    marked_listings = _marked(listings, erased, orphaned, "listing_key")
    gone_keys = marked_listings.where(GONE).select(F.col("listing_key").alias("_key")).distinct()
    marked_feed = _marked(feed.withColumn("post_id", F.when(is_post, F.col("post_id"))), erased, ~is_post & F.coalesce(named, never), "fetch_id")
    return {
        "tweets": _marked(tweets, erased, never, "author"),
        "status_feed": marked_feed.select(*tables["status_feed"].columns, GONE),
        "job_listings": marked_listings,
        "entity_mentions": _marked(mentions, erased, never, "name"),
        "listing_opens": opens.join(gone_keys, opens["listing_key"] == gone_keys["_key"], "left").withColumn(
            GONE, F.col("_key").isNotNull()).drop("_key"),
    }
