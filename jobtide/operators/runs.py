"""Replays of logged extraction runs, and rerun clean-up of listings.

A post belongs to a run's window when its time lies in
(run_at - hours, run_at]. Windows are matched to posts with an equi-join on
hour buckets: each run is expanded to the hours its window touches, each
post falls in one hour, and the exact bounds are checked after the join.
The join never pairs every post with every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide import vocab
from jobtide.functions import text as tx
from jobtide.functions.time import parse_utc_text, utc_date, whole_seconds

_HOUR = 3600


def parsed_runs(runs: DataFrame) -> DataFrame:
    """(run_id, run_at, hours): run times read as UTC, null when unreadable."""
    return runs.select("run_id", parse_utc_text(F.col("run_ts")).alias("run_at"), "hours")


def _run_hours(runs: DataFrame) -> DataFrame:
    """(run_id, run_at, hours, hour): every hour bucket a run's window touches."""
    lo = F.floor((F.unix_seconds("run_at") - F.col("hours") * F.lit(_HOUR)) / F.lit(_HOUR))
    hi = F.floor(F.unix_seconds("run_at") / F.lit(_HOUR))
    ok = runs.where(F.col("run_at").isNotNull() & F.col("hours").isNotNull() & (F.col("hours") >= 0))
    return ok.select("run_id", "run_at", "hours",
                     F.explode(F.sequence(lo.cast("bigint"), hi.cast("bigint"))).alias("hour"))


def window_posts(posts: DataFrame, runs: DataFrame, extra=()) -> DataFrame:
    """(run_id, post_id, *extra) for every post inside a run's window.

    Posts from before the first window or after the last one go before anything
    is worked out for them.
    """
    hours = _run_hours(runs)
    ct = F.col("created_at")
    first, last = (hours.agg(end("hour")).scalar() for end in (F.min, F.max))
    near = (ct >= F.timestamp_seconds(first * _HOUR)) & (ct < F.timestamp_seconds((last + 1) * _HOUR))
    p = posts.where(near).select("post_id", "created_at", *extra,
                                           F.floor(F.unix_seconds(ct) / F.lit(_HOUR)).cast("bigint").alias("hour"))
    j = p.join(hours, "hour")
    inside = (whole_seconds(ct) > (F.col("run_at") - F.make_interval(hours=F.col("hours")))) & (ct <= F.col("run_at"))
    return j.where(inside).select("run_id", "post_id", *extra)


def _sight(runs: DataFrame) -> DataFrame:
    """(day, after, run_at, earliest): how far back posts were still seen, by when they were stored.

    A post stored in ``(after, run_at]`` was there for that run and all later ones, so some run
    saw it if it was written later than the earliest of their look-backs. Each stretch has a row for
    every day that it touches. One row a run is small enough for a window without partition key.
    """
    pr = parsed_runs(runs).where(F.col("run_at").isNotNull())
    starts = pr.groupBy("run_at").agg(F.min(F.col("run_at") - F.make_interval(hours=F.col("hours"))).alias("_from"))
    order = Window.orderBy("run_at")
    stretches = starts.select(
        "run_at", F.lag("run_at").over(order).alias("after"),
        F.min("_from").over(order.rowsBetween(0, Window.unboundedFollowing)).alias("earliest"))
    first = F.unix_date(utc_date(F.coalesce("after", "run_at")))
    return stretches.select(F.explode(F.sequence(first, F.unix_date(utc_date(F.col("run_at"))))).alias("day"),
                            "after", "run_at", "earliest")


def late_posts(posts: DataFrame, runs: DataFrame) -> DataFrame:
    """Posts that no run saw: stored after the runs that looked back far enough, or without a time.

    A run sees what is stored by then and was written, cut to whole seconds, after ``run_at - hours``.
    Each post is looked up in the one stretch between runs in which it was stored, so posts are
    never paired with all runs. Repeated and unreadable runs change nothing.
    """
    sight = _sight(runs)
    first_day = sight.agg(F.min("day")).scalar()
    day = F.greatest(F.unix_date(utc_date(F.col("stored_at"))), first_day)  # the first run also saw what was older
    seen = ((day == sight["day"]) & (F.col("stored_at") <= sight["run_at"])
            & (sight["after"].isNull() | (F.col("stored_at") > sight["after"]))
            & (whole_seconds(F.col("created_at")) > sight["earliest"]))
    return posts.join(sight, seen, "left_anti")


def replay_extract_runs(runs: DataFrame, posts: DataFrame, listings: DataFrame) -> DataFrame:
    """(run_id, run_at, window_posts, stored, missing) for every logged run."""
    pr = parsed_runs(runs)
    wp = window_posts(posts, pr)
    listed = listings.where(F.col("post_id").isNotNull()).select("post_id").distinct()
    per_run = wp.groupBy("run_id").agg(F.count(F.lit(1)).alias("window_posts"))
    missing = wp.join(listed, "post_id", "left_anti").groupBy("run_id").agg(F.count(F.lit(1)).alias("missing"))
    stored = listings.groupBy(F.col("processed_at").alias("run_at")).agg(F.count(F.lit(1)).alias("stored"))
    out = (pr.join(per_run, "run_id", "left").join(missing, "run_id", "left")
           .join(stored, "run_at", "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id", "run_at",
        F.coalesce(F.col("window_posts").cast("bigint"), zero).alias("window_posts"),
        F.when(F.col("run_at").isNull(), zero).otherwise(F.coalesce(F.col("stored").cast("bigint"), zero))
        .alias("stored"),
        F.coalesce(F.col("missing").cast("bigint"), zero).alias("missing"))


def trend_snapshots_per_run(runs: DataFrame, posts: DataFrame, k: int = 10,
                            stopwords=vocab.STOPWORDS) -> DataFrame:
    """(run_id, rank, word, percent): each run's top words over its window posts.

    Words are extracted once per post in any window, and the per-run
    top k is a window group limit, so only k rows per run and task move.
    """
    pr = parsed_runs(runs)
    with_words = posts.select("post_id", "created_at", tx.words(F.col("text"), stopwords).alias("_ws"))
    wp = window_posts(with_words, pr, extra=("_ws",))
    totals = wp.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    counts = (wp.select("run_id", F.explode("_ws").alias("word"))
              .groupBy("run_id", "word").agg(F.count(F.lit(1)).alias("_c")))
    shares = counts.join(totals, "run_id").select("run_id", "word", (F.col("_c") / F.col("_n")).alias("percent"))
    order = Window.partitionBy("run_id").orderBy(F.col("percent").desc(), F.col("word"))
    ranked = shares.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= k).select("run_id", "rank", "word", "percent")


def dedupe_listing_reruns(listings: DataFrame) -> DataFrame:
    """Listings without rerun copies: the first write of each post per scope.

    "First" is the earliest processing time, then the smallest key. Listings
    without a post id are all kept and skip the grouping.
    """
    cols = [c for c in listings.columns]
    keyed = listings.where(F.col("post_id").isNotNull())
    unkeyed = listings.where(F.col("post_id").isNull())
    rest = [c for c in cols if c not in ("post_id", "namespace", "ancestor")]
    first = keyed.groupBy("post_id", "namespace", "ancestor").agg(
        F.min_by(F.struct(*rest), F.struct("processed_at", "listing_key")).alias("_r"))
    kept = first.select("post_id", "namespace", "ancestor", *[F.col(f"_r.{c}").alias(c) for c in rest])
    return kept.select(*cols).unionByName(unkeyed.select(*cols))
