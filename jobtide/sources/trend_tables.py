"""Trend tables: the run's top words, links and word pairs, stamped with its time.

Each table is partitioned by a label of the run time ``ts``; writing a run replaces only
that run's partition (dynamic partition overwrite), so reruns never
duplicate rows and other runs stay untouched.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions.time import ts_lit
from jobtide.operators import trends


RUN = "run"


COLUMNS = {"word_trends": "word string, percent double", "url_trends": "url string, count bigint",
           "pair_trends": "w1 string, w2 string, count bigint, log_weight double"}


def _run_label(ts):
    return F.date_format(ts, "yyyyMMdd'T'HHmmss.SSSSSS")


def _write_run(df: DataFrame, path: str) -> None:
    (df.withColumn(RUN, _run_label(F.col("ts"))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(RUN).parquet(path))


def write_trend_tables(posts: DataFrame, out_dir: str, run_ts, k: int = 10) -> dict[str, str]:
    """Write word_trends, url_trends and pair_trends for one run below ``out_dir``."""
    ts = ts_lit(run_ts)
    words = trends.top_words(posts, k).select("word", "percent", ts.alias("ts"))
    urls = trends.top_urls(posts, k).select("url", "count", ts.alias("ts"))
    pairs = trends.top_word_pairs(posts, k).select("w1", "w2", "count", "log_weight", ts.alias("ts"))
    paths = {name: os.path.join(out_dir, name) for name in COLUMNS}
    _write_run(words, paths["word_trends"])
    _write_run(urls, paths["url_trends"])
    _write_run(pairs, paths["pair_trends"])
    return paths


def read_trend_run(spark: SparkSession, paths: dict[str, str], run_ts, k: int = 10) -> DataFrame:
    """The three tables of one run as (kind, rank, w1, w2, value, ts)."""
    ts = ts_lit(run_ts)
    label = _run_label(ts)
    w, u, p = (spark.read.schema(f"{columns}, ts timestamp, {RUN} string").parquet(paths[name]).where(F.col(RUN) == label)
               for name, columns in COLUMNS.items())
    from jobtide.functions.ranking import top_k

    words = top_k(w, [F.col("percent").desc(), F.col("word")], k).select(
        F.lit("word").alias("kind"), F.col("rank").cast("int"), F.col("word").alias("w1"),
        F.lit(None).cast("string").alias("w2"), F.col("percent").cast("double").alias("value"), "ts")
    urls = top_k(u, [F.col("count").desc(), F.col("url")], k).select(
        F.lit("url").alias("kind"), F.col("rank").cast("int"), F.col("url").alias("w1"),
        F.lit(None).cast("string").alias("w2"), F.col("count").cast("double").alias("value"), "ts")
    pairs = top_k(p, [F.col("log_weight").desc(), F.col("w1"), F.col("w2")], k).select(
        F.lit("pair").alias("kind"), F.col("rank").cast("int"), "w1", "w2",
        F.col("log_weight").cast("double").alias("value"), "ts")
    return words.unionByName(urls).unionByName(pairs)
