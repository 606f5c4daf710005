"""Enrichment jobs: entity tagging, entity picks and final listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import entities, tagger
from jobtide.plans import sql_parts as _q
from jobtide.session import output_path
from jobtide.sources.tables import read_table


def tag_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed organization and place names found in post texts."""
    return entities.tag_entities(read_table(spark, tables_dir, "tweets"),
                                 read_table(spark, tables_dir, "known_names"))


def pick_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.pick_entities(read_table(spark, tables_dir, "entity_mentions"))


def final_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored listings after the entity enrichment."""
    return entities.final_listings(read_table(spark, tables_dir, "job_listings"),
                                   read_table(spark, tables_dir, "entity_mentions"))


def enrich_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return final_listings(spark, tables_dir).select("listing_key", "post_id", "company", "location")


def enrich_listings_with_entities(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the final listings table and return it as stored."""
    path = output_path(spark, out_dir, "final_listings")
    final = final_listings(spark, tables_dir)
    final.write.mode("overwrite").partitionBy("namespace", "ancestor").parquet(path)
    stored = spark.read.schema(final.schema).parquet(path)
    return stored.select("listing_key", "post_id", "text", "job_titles", "company", "location",
                         "job_urls", "processed_at")


def enrich_listings_by_gazetteer(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Final listings from listed names found in listing texts, written and read back."""
    listings = read_table(spark, tables_dir, "job_listings")
    enriched = entities.enrich_listings_by_gazetteer(listings, read_table(spark, tables_dir, "known_names"))
    path = output_path(spark, out_dir, "final_listings_gazetteer")
    enriched.write.mode("overwrite").partitionBy("namespace", "ancestor").parquet(path)
    return spark.read.schema(enriched.schema).parquet(path).select("listing_key", "company", "location")


def train_entity_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learned tags of posts the annotator never saw."""
    return tagger.train_entity_tagger(read_table(spark, tables_dir, "entity_mentions"),
                                      read_table(spark, tables_dir, "tweets"),
                                      read_table(spark, tables_dir, "known_names"))


def entity_tagger_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out precision and recall of the learned tagger."""
    return tagger.holdout_scores(read_table(spark, tables_dir, "entity_mentions"),
                                 read_table(spark, tables_dir, "tweets"),
                                 read_table(spark, tables_dir, "known_names"))


# Reference SQL (DuckDB) stating the results of the jobs above.
PICK_ENTITIES_SQL = f"WITH {_q.PICKS_CTE} SELECT post_id, org, loc FROM picks"
ENRICH_LISTINGS_SQL = f"WITH {_q.FINAL_CTE} SELECT listing_key, post_id, company, location FROM final"
ENRICH_LISTINGS_WITH_ENTITIES_SQL = (f"WITH {_q.FINAL_CTE} SELECT listing_key, post_id, text, job_titles, "
                                     "company, location, job_urls, processed_at FROM final")
_TOKENS = r"list_transform(regexp_extract_all({t}, '[\p{{L}}\p{{N}}]+', 0), lambda x: lower(x))"
_MATCHES = """names AS (
  SELECT name, type, {name_tokens} AS toks FROM known_names),
docs AS (SELECT {key} AS key, {text_tokens} AS toks FROM {source} WHERE {text} IS NOT NULL),
pos AS (SELECT key, toks, unnest(generate_series(1, len(toks))) AS p FROM docs),
hits AS (
  SELECT pos.key, pos.p - 1 AS pos, n.name, n.type, len(n.toks) AS nt FROM pos JOIN names n
    ON len(n.toks) > 0 AND pos.toks[pos.p] = n.toks[1] AND pos.toks[pos.p : pos.p + len(n.toks) - 1] = n.toks),
best AS (
  SELECT key, pos, arg_min({{'name': name, 'type': type}}, {{'k': -nt, 'n': name}}) AS b FROM hits GROUP BY key, pos)"""


def _matches(key: str, source: str, text: str) -> str:
    return _MATCHES.format(name_tokens=_TOKENS.format(t="name"), text_tokens=_TOKENS.format(t=text),
                           key=key, source=source, text=text)


TAG_ENTITIES_SQL = (f"WITH {_matches('post_id', 'tweets', 'text')} "
                    "SELECT key AS post_id, pos, b.name AS name, b.type AS type FROM best")
ENRICH_LISTINGS_BY_GAZETTEER_SQL = f"""WITH {_matches('listing_key', 'job_listings', 'text')},
picks AS (
  SELECT key,
         coalesce(max({{'p': pos, 'n': b.name}}) FILTER (WHERE b.type = 'ORGANIZATION').n, '') AS org,
         coalesce(max({{'p': pos, 'n': b.name}}) FILTER (WHERE b.type = 'LOCATION').n, '') AS loc
  FROM best GROUP BY key)
SELECT l.listing_key,
       CASE WHEN p.key IS NOT NULL AND p.org <> '' THEN p.org ELSE l.company END AS company,
       CASE WHEN l.location IS NULL AND p.key IS NOT NULL THEN p.loc ELSE l.location END AS location
FROM job_listings l LEFT JOIN picks p ON l.listing_key = p.key"""
