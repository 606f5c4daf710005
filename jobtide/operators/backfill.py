"""Backfill by city and day: slices, caps, counts and running totals.

A post joins a slice through the cities its text names, found with one
array expression per post, so no posts-by-cities join is formed. The slice
grid (cities x days) comes from the parameters and is tiny.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide import vocab
from jobtide.functions import text as tx
from jobtide.functions.time import ts_lit, utc_date


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def slice_grid(spark: SparkSession, cities=vocab.BACKFILL_CITIES, start="2025-07-01",
               end="2025-07-09") -> DataFrame:
    """(seq, city_idx, city, day): every slice in fetch order, days in [start, end)."""
    first, last = _as_date(start), _as_date(end)
    days = [first + dt.timedelta(days=i) for i in range((last - first).days)]
    rows = [(ci, c, d) for ci, c in enumerate(cities) for d in days]
    grid = spark.createDataFrame(rows, "city_idx int, city string, day date")
    order = Window.orderBy("city_idx", "day")
    return grid.withColumn("seq", F.row_number().over(order).cast("int"))


def backfill_slices(posts: DataFrame, cities=vocab.BACKFILL_CITIES, start="2025-07-01",
                    end="2025-07-09", tags=vocab.SEARCH_TAGS) -> DataFrame:
    """(city, day, post_id, created_at, city_idx) for each slice a hiring post falls in.

    The day range is a plain bound on ``created_at`` and reaches the Parquet
    scan; a post naming two searched cities lands in both slices.
    """
    lo = ts_lit(dt.datetime.combine(_as_date(start), dt.time()))
    hi = ts_lit(dt.datetime.combine(_as_date(end), dt.time()))
    ct = F.col("created_at")
    inside = posts.where(ct.isNotNull() & (ct >= lo) & (ct < hi) & tx.has_any_tag(F.col("hashtags"), tags))
    city_arr = F.array(*[F.struct(F.lit(i).alias("city_idx"), F.lit(c).alias("city"))
                         for i, c in enumerate(cities)])
    low = F.lower(F.col("text"))
    named = F.filter(city_arr, lambda c: F.coalesce(low.contains(F.lower(c.getField("city"))), F.lit(False)))
    per = inside.select("post_id", "created_at", F.explode(named).alias("_c"))
    return per.select(F.col("_c.city").alias("city"), utc_date(ct).alias("day"), "post_id",
                      "created_at", F.col("_c.city_idx").alias("city_idx"))


def cap_per_slice(slices: DataFrame, n: int = 100) -> DataFrame:
    """(city, day, rank, post_id, city_idx): the newest ``n`` posts of each slice.

    ``row_number() <= n`` plans as a window group limit, so every task keeps at
    most ``n`` rows per slice before the shuffle; a crowded slice never
    gathers more than ``n`` rows per task.
    """
    order = Window.partitionBy("city", "day").orderBy(F.col("created_at").desc(), F.col("post_id").desc())
    ranked = slices.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= n).select("city", "day", "rank", "post_id", "city_idx")


def slice_counts(capped: DataFrame, grid: DataFrame) -> DataFrame:
    """(city, day, fetched, distinct_ids) for every slice of the grid, 0 when empty."""
    per = capped.groupBy("city", "day").agg(F.count(F.lit(1)).alias("fetched"),
                                            F.count_distinct("post_id").alias("distinct_ids"))
    out = grid.join(per, ["city", "day"], "left")
    return out.select("seq", "city", "day", F.coalesce("fetched", F.lit(0)).cast("bigint").alias("fetched"),
                      F.coalesce("distinct_ids", F.lit(0)).cast("bigint").alias("distinct_ids"))


def running_distinct_posts(capped: DataFrame, grid: DataFrame) -> DataFrame:
    """(seq, city, day, seen): distinct posts fetched up to each slice, in fetch order.

    Each post counts at its first slice; the per-slice counts are summed
    over the grid, which has one row per slice.
    """
    with_seq = capped.join(grid.select("city", "day", "seq"), ["city", "day"])
    first = with_seq.groupBy("post_id").agg(F.min("seq").alias("seq"))
    new_per_slice = first.groupBy("seq").agg(F.count(F.lit(1)).alias("_new"))
    per = grid.join(new_per_slice, "seq", "left")
    running = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return per.select(F.col("seq").cast("int"), "city", "day",
                      F.sum(F.coalesce("_new", F.lit(0))).over(running).cast("bigint").alias("seen"))


def backfill_summary(capped: DataFrame, grid: DataFrame) -> DataFrame:
    """(post_id, first_city, first_day, slices) per distinct kept post."""
    with_seq = capped.join(grid.select("city", "day", "seq"), ["city", "day"])
    agg = with_seq.groupBy("post_id").agg(
        F.min(F.struct("seq", "city", "day")).alias("_f"), F.count(F.lit(1)).alias("slices"))
    return agg.select("post_id", F.col("_f.city").alias("first_city"), F.col("_f.day").alias("first_day"),
                      F.col("slices").cast("int"))


def match_hashtag_list(posts: DataFrame, tag_list: DataFrame) -> DataFrame:
    """(post_id) of posts carrying any listed hashtag, ignoring '#' and case.

    The list is reduced to distinct folded tags and joined to the exploded
    post hashtags as a semi join, so each post appears once.
    """
    listed = tag_list.select(F.lower(F.regexp_replace("tag", "^#", "")).alias("tag")).distinct()
    tags = posts.select("post_id", F.explode(F.array_distinct(tx.folded_tags(F.col("hashtags")))).alias("tag"))
    return tags.join(listed, "tag", "left_semi").select("post_id").distinct()
