"""Names that posts use but no list has: new employers, and places in other spellings.

Employers are recognised by where their names stand. In "Chef at Blue Door" the
word before the capitalised name says that an employer follows, because it mostly
stands before known employers. Every capitalised name is scored by the words before
it over all posts, so one odd post decides nothing.

Places are matched with one edit allowed: two spellings that are one inserted,
deleted or replaced character apart become equal when the right character is left out
of each, so a join on these shortened forms finds all candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions import text as tx
from jobtide.operators import extract
from jobtide.operators.entities import LOCATION, ORGANIZATION, gazetteer_matches
from jobtide.sources.tables import stored_copy

# A word or sign, then a run of capitalised words; what stands before a name is never capitalised itself.
CAPITALISED = (r"(?:(?<![\p{L}\p{N}])((?!\p{Lu})[\p{L}\p{N}]+|[^\s\p{L}\p{N}])\s*)?"
               r"(?<![\p{L}\p{N}])(\p{Lu}[\p{L}\p{N}]*+(?:[ ]\p{Lu}[\p{L}\p{N}]*+)*+)")
SHORTEST_INEXACT = 5  # characters of a place that may be misspelled


def _folded(name: Column) -> Column:
    return F.array_join(tx.tokens(name), " ")


def capitalised_names(posts: DataFrame) -> DataFrame:
    """``name, key, before, n``: capitalised names, their folded form, the word before them and how often."""
    found = F.arrays_zip(F.regexp_extract_all("text", F.lit(CAPITALISED), F.lit(1)).alias("before"),
                         F.regexp_extract_all("text", F.lit(CAPITALISED), F.lit(2)).alias("name"))
    rows = posts.where(F.col("text").isNotNull()).select(F.explode(found).alias("f")).select("f.*")
    counted = rows.groupBy("name", F.lower("before").alias("before")).agg(F.count(F.lit(1)).alias("n"))
    return counted.withColumn("key", _folded(F.col("name")))


def discover_companies(posts: DataFrame, names: DataFrame, mentions: DataFrame, least_share: float = 0.5,
                       fewest_posts: int = 3) -> DataFrame:
    """(name, posts): organizations named in posts that neither ``names`` nor ``mentions`` know.

    Of the names that follow a word, some share is known to be organizations. A name is
    taken for one when this share, averaged over its places, is at least ``least_share``, and
    at least ``fewest_posts`` posts contain it. Names compare by their tokens, ignoring
    case; the most frequent spelling is returned.
    """
    listed = names.select("name", "type").unionByName(mentions.select("name", "type")).select(
        _folded(F.col("name")).alias("key"), (F.col("type") == ORGANIZATION).alias("_company")).where("key != ''")
    known = listed.groupBy("key").agg(F.max("_company").alias("_company"))
    seen = capitalised_names(posts).join(known, "key", "left")
    company = F.coalesce(F.col("_company"), F.lit(False))
    contexts = seen.groupBy("before").agg((F.sum(F.when(company, F.col("n")).otherwise(0)) / F.sum("n")).alias("_share"))
    scored = seen.where(F.col("_company").isNull()).join(contexts, "before").groupBy("key").agg(
        (F.sum(F.col("_share") * F.col("n")) / F.sum("n")).alias("_score"), F.max_by("name", F.struct("n", "name")).alias("name"))
    found = stored_copy(scored.where(F.col("_score") >= least_share).select("name", F.lit(ORGANIZATION).alias("type")), "new-names")
    holding = gazetteer_matches(posts, found).select("post_id", "name").distinct()
    return holding.groupBy("name").agg(F.count(F.lit(1)).alias("posts")).where(F.col("posts") >= fewest_posts)


def _shortened(name: Column) -> Column:
    """A name and all its forms with one character left out."""
    without = F.transform(F.sequence(F.lit(1), F.char_length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.char_length(name))))
    return F.array_distinct(F.concat(F.array(name), without))


def _token_runs(text: Column, longest: Column) -> Column:
    """Every run of up to ``longest`` neighbouring tokens with its first token's number."""
    def runs(tokens: Column) -> Column:
        each = F.transform(tokens, lambda _, i: F.transform(
            F.sequence(F.lit(1), F.least(longest, F.size(tokens) - i)),
            lambda n: F.struct(i.alias("start"), F.array_join(F.slice(tokens, i + 1, n), " ").alias("run"))))
        return F.flatten(each)

    return F.transform(F.array(tx.tokens(text)), runs)[0]


def places_spelled_otherwise(posts: DataFrame, names: DataFrame) -> DataFrame:
    """(post_id, location, edits): listed places in posts whose location is only the default.

    A run of tokens matches a place if it is equal, or one edit away from a place of
    at least five characters. The fewest edits win, then the first run, the longest place, the
    smallest name.
    """
    places = names.where(F.col("type") == LOCATION).select("name", _folded(F.col("name")).alias("_place")).where("_place != ''")
    longest = F.coalesce(places.agg(F.max(F.size(F.split("_place", " "))) + 1).scalar(), F.lit(1))
    text = F.col("text")
    fell_back = ~tx.is_empty_text(text) & extract.location_col(text, F.col("city"), default="").eqNullSafe(F.lit(""))
    unplaced = posts.where(fell_back).select("post_id", "text", longest.alias("_longest"))
    runs = unplaced.select("post_id", F.explode(_token_runs(text, F.col("_longest"))).alias("_r")).select("post_id", "_r.*")
    sizes = places.agg(F.min(F.char_length("_place")) - 1, F.max(F.char_length("_place")) + 1)
    shortest, widest = (sizes.select(c).scalar() for c in sizes.columns)
    runs = runs.where(F.char_length("run").between(shortest, widest))
    keyed = places.select("name", "_place", F.explode(_shortened(F.col("_place"))).alias("_key"))
    pairs = runs.withColumn("_key", F.explode(_shortened(F.col("run")))).join(keyed, "_key")
    edits = F.levenshtein("run", "_place")
    allowed = F.when(F.char_length("_place") >= SHORTEST_INEXACT, 1).otherwise(0)
    best = pairs.where(edits <= allowed).groupBy("post_id").agg(F.min(F.struct(
        edits.alias("edits"), "start", (-F.char_length("name")).alias("shorter"), "name")).alias("_b"))
    return best.select("post_id", F.col("_b.name").alias("location"), F.col("_b.edits").cast("int").alias("edits"))
