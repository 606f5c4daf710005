"""Word, link and word-pair trends.

Counts are plain ``groupBy`` aggregations, which Spark runs as a partial
aggregation in every task before the shuffle, so a word found in most posts
costs one row per task, not one per post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide import vocab
from jobtide.functions import text as tx
from jobtide.functions.ranking import top_k


def post_words(posts: DataFrame, stopwords=vocab.STOPWORDS) -> DataFrame:
    """(post_id, word): each distinct non-stopword word of each post."""
    return posts.select("post_id", F.explode(tx.words(F.col("text"), stopwords)).alias("word"))


def post_word_pairs(posts: DataFrame, stopwords=vocab.STOPWORDS) -> DataFrame:
    """(post_id, w1, w2): every pair of a post's distinct words, w1 < w2.

    The sorted word list is exploded with positions, and each word is paired
    with the words after it, so a post with n words yields n(n-1)/2 rows and
    no self-join is needed.
    """
    ws = posts.select("post_id", F.array_sort(tx.words(F.col("text"), stopwords)).alias("_ws"))
    ws = ws.where(F.size("_ws") > 1)
    firsts = ws.select("post_id", "_ws", F.posexplode("_ws").alias("_i", "w1"))
    rest = F.slice("_ws", F.col("_i") + F.lit(2), F.size("_ws") - F.col("_i") - F.lit(1))
    return firsts.select("post_id", "w1", F.explode(rest).alias("w2"))


def post_urls(posts: DataFrame) -> DataFrame:
    """(post_id, idx, url): each non-null link lower-cased, repeats kept."""
    exploded = posts.select("post_id", F.posexplode("urls").alias("idx", "url"))
    return exploded.where(F.col("url").isNotNull()).select(
        "post_id", F.col("idx").cast("int").alias("idx"), F.lower("url").alias("url"))


def word_counts(posts: DataFrame, stopwords=vocab.STOPWORDS) -> DataFrame:
    """(word, count): number of posts containing each word."""
    return post_words(posts, stopwords).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_shares(posts: DataFrame, stopwords=vocab.STOPWORDS) -> DataFrame:
    """(word, percent): posts containing the word over all posts, as a fraction.

    The denominator counts every post, with or without text; it is a scalar
    subquery, evaluated once.
    """
    total = posts.agg(F.count(F.lit(1))).scalar()
    counts = word_counts(posts, stopwords)
    return counts.select("word", (F.col("count") / total).cast("double").alias("percent"))


def url_counts(posts: DataFrame) -> DataFrame:
    """(url, count): occurrences of each lower-cased link, repeats included."""
    return post_urls(posts).groupBy("url").agg(F.count(F.lit(1)).alias("count"))


def pair_counts(posts: DataFrame, stopwords=vocab.STOPWORDS) -> DataFrame:
    """(w1, w2, count): number of posts containing both words."""
    return post_word_pairs(posts, stopwords).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("count"))


def score_word_pairs(pairs: DataFrame, shares: DataFrame) -> DataFrame:
    """(w1, w2, count, log_weight) with log_weight = count * ln(min(1/p1, 1/p2)).

    Pairs whose word has no share, or a zero share, are dropped.
    """
    s1 = shares.select(F.col("word").alias("w1"), F.col("percent").alias("_p1"))
    s2 = shares.select(F.col("word").alias("w2"), F.col("percent").alias("_p2"))
    j = pairs.join(s1, "w1").join(s2, "w2").where((F.col("_p1") > 0) & (F.col("_p2") > 0))
    weight = F.col("count") * F.ln(F.least(F.lit(1.0) / F.col("_p1"), F.lit(1.0) / F.col("_p2")))
    return j.select("w1", "w2", "count", weight.alias("log_weight"))


def scored_pairs(posts: DataFrame, stopwords=vocab.STOPWORDS) -> DataFrame:
    """Scored word pairs of ``posts``."""
    return score_word_pairs(pair_counts(posts, stopwords), word_shares(posts, stopwords))


def top_words(posts: DataFrame, k: int = 10, stopwords=vocab.STOPWORDS) -> DataFrame:
    """(rank, word, percent): the k highest shares, ties by word."""
    ranked = top_k(word_shares(posts, stopwords), [F.col("percent").desc(), F.col("word")], k)
    return ranked.select(F.col("rank").cast("int"), "word", "percent")


def top_urls(posts: DataFrame, k: int = 10) -> DataFrame:
    """(rank, url, count): the k most frequent links, ties by url."""
    ranked = top_k(url_counts(posts), [F.col("count").desc(), F.col("url")], k)
    return ranked.select(F.col("rank").cast("int"), "url", "count")


def top_word_pairs(posts: DataFrame, k: int = 10, stopwords=vocab.STOPWORDS) -> DataFrame:
    """(rank, w1, w2, count, log_weight): the k best pair scores, rounded to 6 places."""
    scored = scored_pairs(posts, stopwords).withColumn("log_weight", F.round("log_weight", 6))
    ranked = top_k(scored, [F.col("log_weight").desc(), F.col("w1"), F.col("w2")], k)
    return ranked.select(F.col("rank").cast("int"), "w1", "w2", "count", "log_weight")
