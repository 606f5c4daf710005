"""Report jobs over a folder of tables, with their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide import vocab
from jobtide.operators import reports
from jobtide.plans import sql_parts as _q
from jobtide.sources.tables import read_table


def title_trends_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts naming each job title, per 20-hour window of post time."""
    return reports.title_trends(read_table(spark, tables_dir, "tweets"))


def hiring_accounts_per_city(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The accounts with the most listings per location and week."""
    return reports.hiring_accounts(read_table(spark, tables_dir, "tweets"), k)


def repost_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of posts that repeat one advert."""
    return reports.repost_clusters(read_table(spark, tables_dir, "tweets"))


def audit_stored_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings that should be checked or rebuilt."""
    return reports.stale_listings(read_table(spark, tables_dir, "job_listings"),
                                  read_table(spark, tables_dir, "tweets"))


# Reference SQL (DuckDB) stating the results of the jobs above.
_ENTRY = " ".join(f"WHEN regexp_full_match(m, '{vocab.ascii_caseless(vocab.term_pattern(t))}') "
                  f"THEN '{t.replace('~', ' ')}'" for t in vocab.JOB_TITLES)
TITLE_TRENDS_PER_WINDOW_SQL = f"""
WITH m AS (SELECT post_id, created_at, unnest({_q.titles('text')}) AS m FROM tweets WHERE created_at IS NOT NULL)
SELECT time_bucket(INTERVAL 20 HOUR, created_at, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start,
       CASE {_ENTRY} END AS title, count(DISTINCT post_id) AS count
FROM m GROUP BY ALL"""
HIRING_ACCOUNTS_PER_CITY_SQL = f"""
WITH c AS (
  SELECT {_q.location('text', 'city')} AS location, author AS account, count(*) AS listings,
         CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week
  FROM tweets WHERE author <> '' AND created_at IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY location, week ORDER BY listings DESC, account) AS rank FROM c)
SELECT location, week, rank, account, listings FROM r WHERE rank <= 10"""
REPOST_CLUSTERS_SQL = f"""
WITH t AS (
  SELECT post_id, author, regexp_replace(regexp_replace(lower(text), '{_q.URL_RE}', chr(1), 'g'),
                                         '{reports.MENTION_PATTERN}', chr(2), 'g') AS plain
  FROM tweets WHERE regexp_matches(text, '[^ \\t\\n\\r\\f\\x0B]')),
c AS (SELECT plain, min(post_id) AS cluster_id, count(*) AS posts, count(DISTINCT author) AS accounts
      FROM t GROUP BY plain HAVING count(*) > 1)
SELECT post_id, cluster_id, posts, accounts FROM t JOIN c USING (plain)"""
AUDIT_STORED_LISTINGS_SQL = f"""
WITH today AS (SELECT {_q.listing_select('2025-07-29 12:00:00')} FROM tweets),
d AS (
  SELECT l.listing_key, l.post_id, CASE WHEN t.post_id IS NULL THEN ['post_id'] ELSE list_filter([
    {", ".join(f"CASE WHEN l.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in reports.COMPARED)}],
    lambda x: x IS NOT NULL) END AS differs
  FROM job_listings l LEFT JOIN today t ON l.post_id = t.post_id)
SELECT * FROM d WHERE len(differs) > 0"""
