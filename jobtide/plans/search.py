"""Search jobs over the final listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import entities, runs, search
from jobtide.plans import sql_parts as _q
from jobtide.sources.tables import read_table

LOCATION = "Oakland"
JOB = "Developer"


def _final_for(spark: SparkSession, tables_dir: str, job: str | None, location: str | None) -> DataFrame:
    listings = search.prefilter_for_search(read_table(spark, tables_dir, "job_listings"), job, location)
    return entities.final_listings(listings, read_table(spark, tables_dir, "entity_mentions"))


def _search(spark, tables_dir, job, location, descending):
    final = _final_for(spark, tables_dir, job, location)
    return search.search_listings(final, job, location, descending)


def search_location_job_asc(spark: SparkSession, tables_dir: str, location: str = LOCATION,
                            job: str = JOB) -> DataFrame:
    return _search(spark, tables_dir, job, location, descending=False)


def search_job_location_desc(spark: SparkSession, tables_dir: str, job: str = JOB,
                             location: str = LOCATION) -> DataFrame:
    return _search(spark, tables_dir, job, location, descending=True)


def search_location(spark: SparkSession, tables_dir: str, location: str = LOCATION) -> DataFrame:
    return _search(spark, tables_dir, None, location, descending=True)


def search_job(spark: SparkSession, tables_dir: str, job: str = JOB) -> DataFrame:
    return _search(spark, tables_dir, job, None, descending=True)


def search_all(spark: SparkSession, tables_dir: str, job: str = "Anything",
               location: str = "Bay Area") -> DataFrame:
    """The sample front-end request; both values are wildcards."""
    return _search(spark, tables_dir, job, location, descending=True)


def staged_by_location_job(spark: SparkSession, tables_dir: str, location: str = LOCATION) -> DataFrame:
    return search.staged_by_location_job(read_table(spark, tables_dir, "job_listings"), location)


def listings_newest_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.listings_newest_first(read_table(spark, tables_dir, "job_listings"))


def location_job_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search.location_job_facets(_final_for(spark, tables_dir, None, None))


def answer_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    final = _final_for(spark, tables_dir, None, None)
    return search.answer_search_requests(read_table(spark, tables_dir, "search_requests"), final)


def search_quality_by_opens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per kind of search: how often and how far up the results users found something to open."""
    return search.search_quality(read_table(spark, tables_dir, "search_requests"), read_table(spark, tables_dir, "listing_opens"),
                                 _final_for(spark, tables_dir, None, None))


def dedupe_listing_reruns(spark: SparkSession, tables_dir: str) -> DataFrame:
    listings = read_table(spark, tables_dir, "job_listings")
    return runs.dedupe_listing_reruns(
        listings.select("listing_key", "post_id", "namespace", "ancestor", "processed_at"))


# Reference SQL (DuckDB) stating the results of the jobs above.
_ORDER_DESC = "company DESC, post_id ASC NULLS LAST, listing_key"
_ORDER_ASC = "company ASC, post_id ASC NULLS LAST, listing_key"


def _search_sql(where: str, order: str) -> str:
    return (f"WITH {_q.FINAL_CTE} SELECT row_number() OVER (ORDER BY {order}) AS rank, listing_key, company "
            f"FROM final WHERE {where}")


SEARCH_LOCATION_JOB_ASC_SQL = _search_sql("location = 'Oakland' AND list_contains(job_titles, 'Developer')",
                                          _ORDER_ASC)
SEARCH_JOB_LOCATION_DESC_SQL = _search_sql("location = 'Oakland' AND list_contains(job_titles, 'Developer')",
                                           _ORDER_DESC)
SEARCH_LOCATION_SQL = _search_sql("location = 'Oakland'", _ORDER_DESC)
SEARCH_JOB_SQL = _search_sql("list_contains(job_titles, 'Developer')", _ORDER_DESC)
SEARCH_ALL_SQL = _search_sql("true", _ORDER_DESC)
STAGED_BY_LOCATION_JOB_SQL = """
SELECT row_number() OVER (ORDER BY list_min(job_titles), post_id ASC NULLS LAST, listing_key) AS rank,
       listing_key, list_min(job_titles) AS min_title
FROM job_listings WHERE location = 'Oakland' AND len(job_titles) > 0"""
LISTINGS_NEWEST_FIRST_SQL = """
SELECT row_number() OVER (ORDER BY processed_at DESC, post_id ASC NULLS LAST, listing_key) AS rank,
       listing_key, processed_at FROM job_listings"""
LOCATION_JOB_FACETS_SQL = f"""WITH {_q.FINAL_CTE},
t AS (SELECT listing_key, location, unnest(list_distinct(job_titles)) AS title FROM final)
SELECT location, title, count(*) AS listings FROM t GROUP BY location, title"""
ANSWER_SEARCH_REQUESTS_SQL = f"""WITH {_q.FINAL_CTE},
m AS (
  SELECT r.request_id, f.listing_key, f.company, f.post_id FROM search_requests r JOIN final f
    ON (r.jobtype IS NULL OR r.jobtype IN ('', 'Anything') OR list_contains(f.job_titles, r.jobtype))
   AND (r.joblocation IS NULL OR r.joblocation IN ('', 'Bay Area') OR f.location = r.joblocation)),
firsts AS (
  SELECT request_id, count(*) AS matches,
         first(listing_key ORDER BY company DESC, post_id ASC NULLS LAST, listing_key) AS first_key
  FROM m GROUP BY request_id)
SELECT r.request_id, coalesce(f.matches, 0) AS matches, f.first_key
FROM search_requests r LEFT JOIN firsts f USING (request_id)"""
SEARCH_QUALITY_BY_OPENS_SQL = f"""WITH {_q.FINAL_CTE},
asked AS (
  SELECT request_id, coalesce(nullif(jobtype, ''), 'Anything') AS job,
         coalesce(nullif(joblocation, ''), 'Bay Area') AS location FROM search_requests),
kinds AS (SELECT DISTINCT job, location FROM asked JOIN listing_opens USING (request_id)),
results AS (
  SELECT k.job, k.location, f.listing_key,
         row_number() OVER (PARTITION BY k.job, k.location ORDER BY f.{_ORDER_DESC.replace(", ", ", f.")}) AS rank
  FROM kinds k JOIN final f ON (k.job = 'Anything' OR list_contains(f.job_titles, k.job))
                           AND (k.location = 'Bay Area' OR f.location = k.location)),
best AS (
  SELECT a.request_id, min(r.rank) AS rank FROM asked a JOIN listing_opens o USING (request_id)
    JOIN results r ON r.job = a.job AND r.location = a.location AND r.listing_key = o.listing_key
  GROUP BY a.request_id)
SELECT a.job, a.location, count(*) AS requests, count(b.rank) AS opened, avg(coalesce(1 / b.rank, 0)) AS mrr
FROM asked a LEFT JOIN best b USING (request_id) GROUP BY a.job, a.location"""
DEDUPE_LISTING_RERUNS_SQL = """
SELECT listing_key, post_id, namespace, ancestor, processed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY post_id, namespace, ancestor ORDER BY processed_at, listing_key) AS r
  FROM job_listings WHERE post_id IS NOT NULL) WHERE r = 1
UNION ALL
SELECT listing_key, post_id, namespace, ancestor, processed_at FROM job_listings WHERE post_id IS NULL"""
