"""Distinct posting accounts over any stretch of runs, from one small summary per run.

A summary is a HyperLogLog sketch of the authors in a run's window. Sketches of
several runs are united without reading posts again, and an author seen in many
runs still counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtide.operators.runs import parsed_runs, window_posts

SUMMARIES = "run_at timestamp, accounts binary, run_id bigint"
PRECISION = 14  # 2**14 registers: a standard error of 0.8 %


def store_run_accounts(runs: DataFrame, posts: DataFrame, path: str) -> None:
    """Write one summary per run whose time can be read; storing a run again replaces its own."""
    launched = parsed_runs(runs).where(F.col("run_at").isNotNull())
    named = posts.where(F.col("author") != "")
    seen = window_posts(named, launched, extra=("author",)).groupBy("run_id").agg(
        F.hll_sketch_agg("author", PRECISION).alias("accounts"))
    rows = launched.select("run_id", "run_at").join(seen, "run_id", "left").select("run_at", "accounts", "run_id")
    (rows.repartition("run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id").parquet(path))


def account_reach(spark: SparkSession, path: str) -> DataFrame:
    """(first_run, last_run, accounts): estimated distinct authors over every stretch of stored runs.

    Each first run's sketches are united one after another in the order of runs, so a
    longer stretch adds one sketch to the one before.
    """
    order = Window.orderBy("run_at", "run_id")  # one row per run
    stored = spark.read.schema(SUMMARIES).parquet(path).withColumn("_n", F.row_number().over(order))
    first = stored.select(F.col("run_id").alias("first_run"), F.col("_n").alias("_from"))
    stretches = first.join(stored.withColumnRenamed("run_id", "last_run"), F.col("_from") <= F.col("_n"))
    united = F.hll_union_agg("accounts").over(Window.partitionBy("first_run").orderBy("_n"))
    return stretches.select("first_run", "last_run", united.alias("_sketch")).select(
        "first_run", "last_run", F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("double").alias("accounts"))
