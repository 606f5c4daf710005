"""Entity tagging from a name list, entity picks, and listing enrichment.

Tagging joins each token of a post, with the few tokens after it, to the
listed names that start with it, and compares the rest of the name in the same
row. So nothing pairs posts with names wholesale, and only full matches are
grouped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions import text as tx
from jobtide.functions.time import ts_lit

ORGANIZATION = "ORGANIZATION"
LOCATION = "LOCATION"


def gazetteer_matches(posts: DataFrame, names: DataFrame, key: str = "post_id",
                      text_col: str = "text") -> DataFrame:
    """Every (key, start position, name) where all tokens of a listed name match.

    The name list is a dimension (fixed, or a learned lexicon); the planner
    broadcasts it when its size allows and otherwise shuffles both sides on the
    first token. ``names`` should be a stored table: the size of names still to be
    worked out from posts is overestimated, and the planner would then broadcast
    the tokens of all posts instead.
    """
    listed = names.select("name", "type", tx.tokens(F.col("name")).alias("_name")).where(F.size("_name") > 0)
    longest = F.coalesce(listed.agg(F.max(F.size("_name"))).scalar(), F.lit(1))
    toks = posts.where(F.col(text_col).isNotNull()).select(key, tx.tokens(F.col(text_col)).alias("_all"))
    toks = toks.select(key, "_all", F.posexplode("_all").alias("pos", "token"))
    toks = toks.select(key, "pos", "token", F.slice("_all", F.col("pos") + 1, longest).alias("_ahead"))
    hits = toks.join(listed.withColumn("token", F.get("_name", F.lit(0))), "token")
    hits = hits.where(F.slice("_ahead", F.lit(1), F.size("_name")) == F.col("_name"))
    return hits.select(key, "pos", "name", "type", F.size("_name").alias("n_tokens"))


def tag_entities(posts: DataFrame, names: DataFrame, key: str = "post_id",
                 text_col: str = "text") -> DataFrame:
    """(key, pos, name, type): at each token position the longest matching name.

    Ties between names of equal length go to the smallest name. Matches may
    overlap; null or empty text gives no rows.
    """
    full = gazetteer_matches(posts, names, key, text_col)
    best = full.groupBy(key, "pos").agg(
        F.min(F.struct((-F.col("n_tokens")).alias("k"), F.col("name"), F.col("type"))).alias("_b"))
    return best.select(key, F.col("pos").cast("int").alias("pos"),
                       F.col("_b.name").alias("name"), F.col("_b.type").alias("type"))


def pick_entities(entities: DataFrame, key: str = "post_id") -> DataFrame:
    """Per post: the last organization and the last place, '' when there is none.

    "Last" is the highest position; a tie at that position takes the
    greatest name. Other entity types are ignored, exact repeats change
    nothing, and names are kept as stored.
    """
    def last_of(kind: str):
        cand = F.when(F.col("type") == F.lit(kind), F.struct(F.col("pos"), F.col("name")))
        return F.coalesce(F.max(cand).getField("name"), F.lit(""))

    return entities.groupBy(key).agg(last_of(ORGANIZATION).alias("org"),
                                     last_of(LOCATION).alias("loc"))


def enrich_listings(listings: DataFrame, picks: DataFrame, key: str = "post_id") -> DataFrame:
    """Merge entity picks into listings; one output row per listing.

    The detected organization replaces the company unless it is ''. The
    detected place fills the location only where it is null, and may fill
    it with ''. Listings without picks pass unchanged.

    Listings without a post id can never match, so they skip the join
    instead of landing together in one join partition.
    """
    cols = listings.columns
    keyed = listings.where(F.col(key).isNotNull())
    unkeyed = listings.where(F.col(key).isNull())
    p = picks.select(F.col(key), F.col("org").alias("_org"), F.col("loc").alias("_loc"),
                     F.lit(True).alias("_picked"))
    joined = keyed.join(p, key, "left")
    merged = joined.select(*[
        (F.when(F.col("_picked") & (F.col("_org") != F.lit("")), F.col("_org")).otherwise(F.col("company"))
         .alias("company")) if c == "company" else
        (F.when(F.col("location").isNull() & F.col("_picked"), F.col("_loc")).otherwise(F.col("location"))
         .alias("location")) if c == "location" else F.col(c)
        for c in cols
    ])
    return merged.unionByName(unkeyed)


def final_listings(listings: DataFrame, mentions: DataFrame) -> DataFrame:
    """Listings enriched with the annotator's entity picks."""
    return enrich_listings(listings, pick_entities(mentions))


def refreshed_listings(listings: DataFrame, mentions: DataFrame, now, hours: int) -> DataFrame:
    """Enriched listings that are new, or whose post has new annotations, since ``now - hours`` (included).

    A listing gets all annotations of its post, older ones too. Only annotations of
    refreshed posts are grouped.
    """
    cutoff = ts_lit(now) - F.make_interval(hours=F.lit(hours))
    annotated = mentions.where((F.col("annotated_at") >= cutoff) & F.col("post_id").isNotNull())
    recent = F.col("processed_at") >= cutoff
    older = listings.where(~recent).join(annotated.select("post_id").distinct(), "post_id", "left_semi")
    changed = listings.where(recent).unionByName(older.select(*listings.columns))
    wanted = changed.where(F.col("post_id").isNotNull()).select("post_id").distinct()
    return enrich_listings(changed, pick_entities(mentions.join(wanted, "post_id", "left_semi")))


def gazetteer_picks(listings: DataFrame, names: DataFrame) -> DataFrame:
    """Entity picks per listing from names found in its text (no annotator)."""
    tagged = tag_entities(listings, names, key="listing_key")
    return pick_entities(tagged, key="listing_key")


def enrich_listings_by_gazetteer(listings: DataFrame, names: DataFrame) -> DataFrame:
    """Listings enriched with names from ``names`` found in their own text."""
    return enrich_listings(listings, gazetteer_picks(listings, names), key="listing_key")
