"""Ingest: merging fetched batches into the post store, and the poller's cursor.

"Latest write wins" is expressed as one aggregation per post id keeping the
row with the greatest write sequence (``max_by``), so repeated fetches of a
popular post are reduced in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide import schemas, vocab
from jobtide.functions.time import ts_lit
from jobtide.operators.filters import hiring_posts_predicate

SEQ = "ingest_seq"


def latest_per_post(rows: DataFrame, seq: str = SEQ, columns=None) -> DataFrame:
    """One row per ``post_id``: the whole row with the greatest ``seq``.

    Rows with a null ``seq`` (rows already stored before sequencing) lose to
    any sequenced row.
    """
    columns = [c for c in (columns or rows.columns) if c != "post_id"]
    payload = F.struct(*[F.col(c) for c in columns])
    order = F.struct(F.col(seq).isNotNull(), F.col(seq))
    agg = rows.groupBy("post_id").agg(F.max_by(payload, order).alias("_r"))
    return agg.select("post_id", *[F.col(f"_r.{c}").alias(c) for c in columns])


def merge_posts(current: DataFrame, batch: DataFrame, seq: str = SEQ) -> DataFrame:
    """Upsert ``batch`` into ``current``: a batch row replaces the whole stored row.

    Both carry the post columns and ``seq``; stored rows without a sequence
    have it null. The result has one row per post id of either input.
    """
    cols = list(schemas.POST_COLUMNS) + [seq]
    both = current.select(*cols).unionByName(batch.select(*cols))
    return latest_per_post(both, seq)


def union_batches(batches: list[DataFrame], distinct: bool = True, order_col: str = "fetch_id") -> DataFrame:
    """Concatenate fetched batches; with ``distinct`` keep the first fetch of each id."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    if not distinct:
        return out
    cols = [c for c in out.columns if c != "post_id"]
    agg = out.groupBy("post_id").agg(F.min_by(F.struct(*cols), F.col(order_col)).alias("_r"))
    return agg.select("post_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def poll_cursor_replay(feed: DataFrame, fetches: DataFrame, start="2025-06-01 00:00:00", every_minutes: int = 17,
                       per_poll: int = 100, city: str = vocab.POLL_CITY, tags=vocab.SEARCH_TAGS) -> DataFrame:
    """(poll, poll_at, taken, cursor): the scheduled poller replayed over a feed.

    Poll k runs at ``start + k * every`` and sees rows fetched since poll k-1.
    ``fetches`` is the raw feed: polls go on to its last fetch, readable or not.
    A poll takes the ``per_poll`` largest new matching ids above its cursor and
    moves the cursor to the largest taken. Because the largest candidate is
    always taken, each cursor is the running maximum of the polls' largest
    matching ids, so the replay needs no loop: per-poll maxima, a running max
    over the poll table (one row per poll), and a count of candidates above
    the previous cursor.
    """
    t0 = ts_lit(start)
    step = every_minutes * 60
    step_us = F.lit(step * 1_000_000)

    def polls_until(ts):
        # index of the first poll at or after ts (ts later than start)
        return (F.floor((F.unix_micros(ts) - F.unix_micros(t0) - F.lit(1)) / step_us) + F.lit(1)).cast("int")

    poll_of = polls_until(F.col("fetched_at"))
    rows = feed.where(F.col("post_id").isNotNull() & (F.col("fetched_at") > t0))
    matching = (rows.where(hiring_posts_predicate(city, tags))
                .select(poll_of.alias("poll"), "post_id").distinct())

    last = fetches.agg(F.max("fetched_at").alias("_last"))
    n_polls = polls_until(F.col("_last"))
    polls = last.where(F.col("_last") > t0).select(F.explode(F.sequence(F.lit(1), n_polls)).alias("poll"))

    top = matching.groupBy("poll").agg(F.max("post_id").alias("_m"))
    per = polls.join(top, "poll", "left")
    upto = Window.orderBy("poll").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("poll").rowsBetween(Window.unboundedPreceding, -1)
    cursors = per.select("poll", F.max("_m").over(upto).alias("cursor"),
                         F.max("_m").over(before).alias("_prev"))
    cand = matching.join(cursors.select("poll", "_prev"), "poll").where(
        F.col("_prev").isNull() | (F.col("post_id") > F.col("_prev")))
    counts = cand.groupBy("poll").agg(F.count(F.lit(1)).alias("_c"))
    out = cursors.join(counts, "poll", "left")
    poll_at = F.timestamp_seconds(F.unix_seconds(t0) + F.col("poll") * F.lit(step))
    return out.select(F.col("poll").cast("int"), poll_at.alias("poll_at"),
                      F.least(F.coalesce("_c", F.lit(0)), F.lit(per_poll)).cast("bigint").alias("taken"),
                      F.col("cursor").cast("bigint"))


def sequence_batch(batch: DataFrame, seq_col: str = "fetch_id") -> DataFrame:
    """Add the write sequence of fetched rows (their fetch order)."""
    return batch.withColumn(SEQ, F.col(seq_col).cast("bigint"))
