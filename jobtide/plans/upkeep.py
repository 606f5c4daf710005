"""Upkeep jobs: erasing accounts, growing the name list, mending locations, bursts and reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobtide.operators import bursts, discovery, erasure, reach
from jobtide.plans import sql_parts as _q
from jobtide.session import output_path
from jobtide.sources.tables import read_table, table_path

ERASED_ACCOUNTS = ["bayjobs_feed"]
ERASABLE = ("tweets", "status_feed", "job_listings", "entity_mentions", "listing_opens")


def erase_accounts(spark: SparkSession, tables_dir: str, accounts: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the five tables that hold posts without anything of the accounts; report the rows removed and kept.

    The new tables lie below ``out_dir/erased`` under their own names, ready to take the place of the old ones.
    """
    target = output_path(spark, out_dir, "erased")
    marked = erasure.marked_for_erasure({t: read_table(spark, tables_dir, t) for t in ERASABLE}, accounts or ERASED_ACCOUNTS)
    report = []
    for name, rows in marked.items():
        seen = Observation(f"erased {name}")
        counted = rows.observe(seen, F.count_if(erasure.GONE).alias("removed"), F.count_if(~F.col(erasure.GONE)).alias("kept"))
        counted.where(~F.col(erasure.GONE)).drop(erasure.GONE).write.parquet(table_path(target, name))
        report.append((name, seen.get["removed"], seen.get["kept"]))
    return spark.createDataFrame(report, "table_name string, removed bigint, kept bigint")


def mend_default_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places for posts that got the default location although their text names one."""
    return discovery.places_spelled_otherwise(read_table(spark, tables_dir, "tweets"), read_table(spark, tables_dir, "known_names"))


def word_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When words surged in posts."""
    return bursts.word_bursts(read_table(spark, tables_dir, "tweets"))


def account_reach_over_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a summary of posting accounts per run, then answer every stretch of runs from the summaries."""
    path = output_path(spark, out_dir, "run_accounts")
    reach.store_run_accounts(read_table(spark, tables_dir, "extract_runs"), read_table(spark, tables_dir, "tweets"), path)
    return reach.account_reach(spark, path)


# Reference SQL (DuckDB) stating the result of the erasure.
_IS_ACCOUNT = "lower({0}) = 'bayjobs_feed'"
ERASE_ACCOUNTS_SQL = f"""WITH {_q.PARSED_CTE.replace("parsed AS", "parsed AS NOT MATERIALIZED", 1)},
erased AS (
  SELECT post_id FROM tweets WHERE {_IS_ACCOUNT.format('author')}
  UNION SELECT post_id FROM normalized WHERE {_IS_ACCOUNT.format('author')}
  UNION SELECT post_id FROM job_listings WHERE post_id IS NOT NULL AND {_IS_ACCOUNT.format('company')}),
marked AS (
  SELECT 'tweets' AS table_name, post_id IN (FROM erased) AS gone FROM tweets
  UNION ALL
  SELECT 'status_feed', CASE WHEN valid AND post_id IS NOT NULL THEN post_id IN (FROM erased)
                             ELSE contains(lower(body), 'bayjobs_feed') END FROM parsed
  UNION ALL
  SELECT 'job_listings', CASE WHEN post_id IS NULL THEN {_IS_ACCOUNT.format('company')} ELSE post_id IN (FROM erased) END FROM job_listings
  UNION ALL
  SELECT 'entity_mentions', post_id IN (FROM erased) FROM entity_mentions
  UNION ALL
  SELECT 'listing_opens', listing_key IN (
    SELECT listing_key FROM job_listings
    WHERE CASE WHEN post_id IS NULL THEN {_IS_ACCOUNT.format('company')} ELSE post_id IN (FROM erased) END) FROM listing_opens)
SELECT table_name, count(*) FILTER (WHERE gone) AS removed, count(*) FILTER (WHERE NOT coalesce(gone, false)) AS kept
FROM marked GROUP BY table_name"""
