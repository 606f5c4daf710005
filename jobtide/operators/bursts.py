"""Bursts of words: stretches of time in which a word was unusually frequent.

In each window a word either keeps its usual share of posts or has doubled odds.
A window's gain says how much better the second explains its posts; starting a burst
costs the logarithm of the number of windows. The best choice of bursts is found in one
pass over a word's windows, kept as the best result with and without an open burst.
Windows without the word lower an open burst by their number of posts, which comes
from running totals, so only windows with the word are visited.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide import vocab
from jobtide.functions import text as tx

BURSTS = "array<struct<start_at: timestamp, last: timestamp, posts: bigint, weight: double>>"
# The best result without an open burst, and the best one with a burst that lasts to the window before.
STATE = (f"struct<total: double, bursts: {BURSTS}, base: double, earlier: {BURSTS}, start_at: timestamp, last: timestamp, "
         "posts: bigint, weight: double, upto: bigint>")


def _step(state: Column, window: Column, share: Column, price: Column) -> Column:
    """The state after one more window with the word."""
    usual = F.log1p(share)
    gain = window["n"] * math.log(2) - window["posts"] * usual
    kept = state["weight"] - (window["before"] - state["upto"]) * usual + gain
    new = gain - price
    goes_on = F.coalesce(state["base"] + kept >= state["total"] + new, F.lit(False))

    def chosen(old: Column, fresh: Column) -> Column:
        return F.when(goes_on, old).otherwise(fresh)

    opened = F.struct(
        chosen(state["base"], state["total"]).alias("base"), chosen(state["earlier"], state["bursts"]).alias("earlier"),
        chosen(state["start_at"], window["at"]).alias("start_at"), window["at"].alias("last"),
        chosen(state["posts"] + window["n"], window["n"]).alias("posts"), chosen(kept, new).alias("weight"))

    def closed(run: Column) -> Column:
        better = run["base"] + run["weight"] > state["total"]
        burst = F.array(F.struct(*(run[c].alias(c) for c in ("start_at", "last", "posts", "weight"))))
        return F.struct(
            F.when(better, run["base"] + run["weight"]).otherwise(state["total"]).alias("total"),
            F.when(better, F.concat(run["earlier"], burst)).otherwise(state["bursts"]).alias("bursts"),
            *(run[c].alias(c) for c in ("base", "earlier", "start_at", "last", "posts", "weight")),
            (window["before"] + window["posts"]).alias("upto"))

    return F.transform(F.array(opened), closed)[0].cast(STATE)


def word_bursts(posts: DataFrame, window: str = "20 hours", stopwords=vocab.STOPWORDS) -> DataFrame:
    """(word, start_at, end_at, posts, weight): each word's bursts over all posts with a time.

    ``posts`` counts the burst's posts with the word; ``weight`` is the sum of its
    windows' gains less the price of a burst. A word's bursts do not overlap and together
    have the greatest weight; most words have none.
    """
    timed = posts.where(F.col("created_at").isNotNull()).select(
        F.window("created_at", window).getField("start").alias("at"), tx.words(F.col("text"), stopwords).alias("_words"))
    sizes = timed.groupBy("at").agg(F.count(F.lit(1)).alias("posts"))
    earlier = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)  # one row per window of time
    windows = sizes.select("at", "posts", F.coalesce(F.sum("posts").over(earlier), F.lit(0)).alias("before"))
    total, price = sizes.agg(F.sum("posts")).scalar(), sizes.agg(F.ln(F.count(F.lit(1)))).scalar()

    counts = timed.select("at", F.explode("_words").alias("word")).groupBy("at", "word").agg(F.count(F.lit(1)).alias("n"))
    words = counts.join(windows, "at").groupBy("word").agg(
        F.array_sort(F.collect_list(F.struct("at", "n", "posts", "before"))).alias("_windows"),
        (F.sum("n") / total).alias("_share"), price.alias("_price"))
    nothing = F.struct(F.lit(0.0), F.array(), *[F.lit(None)] * 7).cast(STATE)
    found = F.aggregate("_windows", nothing, lambda state, w: _step(state, w, F.col("_share"), F.col("_price")), lambda state: state["bursts"])
    return words.select("word", F.explode(found).alias("_b")).select(
        "word", "_b.start_at", (F.col("_b.last") + F.expr(f"INTERVAL {window}")).alias("end_at"), "_b.posts", "_b.weight")
