"""Approximate trend statistics with bounded memory per task.

* Distinct words per day: HyperLogLog++ (``approx_count_distinct``).
* Frequent links: a mergeable frequent-items sketch (``approx_top_k``).
* Frequent word pairs: a pair can only be frequent if both its words are,
  so pairs are formed only among each post's frequent words (the a-priori
  property), which keeps the pair table far below the full quadratic one.
  Counts of the candidate pairs are exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide import vocab
from jobtide.functions import text as tx
from jobtide.functions.time import utc_date
from jobtide.operators import trends


def approx_distinct_words_per_day(posts: DataFrame, rsd: float = 0.01,
                                  stopwords=vocab.STOPWORDS) -> DataFrame:
    """(day, distinct_words): estimated distinct words per UTC day of posting."""
    dated = posts.where(F.col("created_at").isNotNull()).select(
        utc_date(F.col("created_at")).alias("day"), tx.words(F.col("text"), stopwords).alias("_ws"))
    exploded = dated.select("day", F.explode_outer("_ws").alias("word"))
    return exploded.groupBy("day").agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_top_urls(posts: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """(url, est_count): every link with count >= phi*N, none below (phi-eps)*N.

    A sketch that tracks m items is wrong by at most 3.5 * N / m, so m is chosen
    to keep that within half of eps, and the threshold lies in the middle.
    """
    links = trends.post_urls(posts)
    most = math.ceil(1 / (phi - eps)) + 1  # no more links can have such a share
    top = F.call_function("approx_top_k", F.col("url"), F.lit(most), F.lit(max(most, math.ceil(7 / eps))))
    found = links.agg(F.count(F.lit(1)).alias("_total"), top.alias("_top"))
    listed = found.select("_total", F.inline("_top").alias("url", "est_count"))
    return listed.where(F.col("url").isNotNull() & (F.col("est_count") >= F.lit(phi - eps / 2) * F.col("_total"))).select(
        "url", F.col("est_count").cast("double").alias("est_count"))


def approx_pair_counts(posts: DataFrame, phi: float = 0.002, eps: float = 0.0002,
                       stopwords=vocab.STOPWORDS) -> DataFrame:
    """(w1, w2, est_count): word pairs in at least phi of all posts.

    Candidate pairs come only from words in at least phi of posts; their
    counts are exact, so the estimate error is zero (within eps).
    """
    total = posts.agg(F.count(F.lit(1))).scalar()
    pw = trends.post_words(posts, stopwords)
    frequent = (pw.groupBy("word").agg(F.count(F.lit(1)).alias("_c"))
                .where(F.col("_c") >= F.lit(phi) * total).select("word"))
    kept = pw.join(frequent, "word", "left_semi")
    per_post = kept.groupBy("post_id").agg(F.array_sort(F.collect_list("word")).alias("_ws"))
    per_post = per_post.where(F.size("_ws") > 1)
    firsts = per_post.select("_ws", F.posexplode("_ws").alias("_i", "w1"))
    rest = F.slice("_ws", F.col("_i") + F.lit(2), F.size("_ws") - F.col("_i") - F.lit(1))
    pairs = firsts.select("w1", F.explode(rest).alias("w2"))
    counts = pairs.groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("_c"))
    return counts.where(F.col("_c") >= F.lit(phi) * total).select(
        "w1", "w2", F.col("_c").cast("double").alias("est_count"))
