"""Reports over posts and stored listings: reposts, title trends, busiest accounts, stale listings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide import vocab
from jobtide.functions import text as tx
from jobtide.functions.time import utc_date
from jobtide.operators import extract

MENTION_PATTERN = "@[A-Za-z0-9_]+"
LINK_MARK, MENTION_MARK = "\u0001", "\u0002"  # control characters, which posts do not hold
COMPARED = ("text", "job_titles", "company", "location", "job_urls")


def title_entries(text: Column, titles=vocab.JOB_TITLES) -> Column:
    """Distinct vocabulary entries named in a text, with one space between words."""
    spelled = {t.replace("~", "").replace("+", ""): t.replace("~", " ").replace("+", " ") for t in titles}
    entries = F.create_map(*[F.lit(part) for pair in spelled.items() for part in pair])
    squeezed = F.transform(tx.all_matches(text, titles),
                           lambda t: entries[F.lower(F.regexp_replace(t, vocab.WHITESPACE_CLASS, ""))])
    return F.array_distinct(squeezed)


def title_trends(posts: DataFrame, window: str = "20 hours") -> DataFrame:
    """(window_start, title, count): posts of each window of post time that name a title."""
    timed = posts.where(F.col("created_at").isNotNull())
    named = timed.select(F.window("created_at", window).getField("start").alias("window_start"),
                         F.explode(title_entries(F.col("text"))).alias("title"))
    return named.groupBy("window_start", "title").agg(F.count(F.lit(1)).alias("count"))


def hiring_accounts(posts: DataFrame, k: int = 10) -> DataFrame:
    """(location, week, rank, account, listings): the ``k`` busiest accounts per location and week.

    Listings are counted before anything is ranked, so a dominant account costs
    one row per task. Posts without an author or a time are left out.
    """
    usable = posts.where((F.col("author") != "") & F.col("created_at").isNotNull())
    counts = (usable.select(extract.location_col(F.col("text"), F.col("city")).alias("location"),
                            F.trunc(utc_date(F.col("created_at")), "week").alias("week"),
                            F.col("author").alias("account"))
              .groupBy("location", "week", "account").agg(F.count(F.lit(1)).alias("listings")))
    busiest = Window.partitionBy("location", "week").orderBy(F.desc("listings"), "account")
    ranked = counts.withColumn("rank", F.row_number().over(busiest)).where(F.col("rank") <= k)
    return ranked.select("location", "week", "rank", "account", "listings")


def repost_clusters(posts: DataFrame) -> DataFrame:
    """(post_id, cluster_id, posts, accounts): posts that share a text but for case, links and mentions.

    Texts are compared by their SHA-256, so only digests are shuffled. Texts
    without a visible character, and those of a single post, are left out.
    """
    plain = F.regexp_replace(F.lower("text"), tx.URL_PATTERN, LINK_MARK)
    plain = F.regexp_replace(plain, MENTION_PATTERN, MENTION_MARK)
    keyed = (posts.where(F.col("text").rlike(r"[^ \t\n\r\f\x0B]"))
             .select("post_id", "author", F.sha2(plain, 256).alias("_text")))
    clusters = keyed.groupBy("_text").agg(
        F.min("post_id").alias("cluster_id"), F.count(F.lit(1)).alias("posts"),
        F.count_distinct("author").alias("accounts")).where(F.col("posts") > 1)
    return keyed.select("post_id", "_text").join(clusters, "_text").drop("_text")


def stale_listings(listings: DataFrame, posts: DataFrame) -> DataFrame:
    """(listing_key, post_id, differs): listings that extraction would write differently today.

    ``differs`` names the columns that would change, or only ``post_id`` when the
    post is missing. Listings without a post id skip the join.
    """
    gone = F.array(F.lit("post_id"))
    today = extract.build_listings(posts, F.lit(None)).select(
        "post_id", F.struct(*COMPARED).alias("_today"))
    joined = listings.where(F.col("post_id").isNotNull()).join(today, "post_id", "left")
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_today.{c}")), F.lit(c)) for c in COMPARED]))
    differs = F.when(F.col("_today").isNull(), gone).otherwise(changed)
    found = joined.select("listing_key", "post_id", differs.alias("differs")).where(F.size("differs") > 0)
    orphans = listings.where(F.col("post_id").isNull()).select("listing_key", "post_id", gone.alias("differs"))
    return found.unionByName(orphans)
