"""A learned organization and place tagger.

Training turns annotated posts into a lexicon: every organization or place
name the annotator reported, normalized to its lower-cased tokens, with the
type it was given most often, how often, and how consistently. The listed
names (the gazetteer) join the lexicon as well. Tagging is the gazetteer
matcher of ``entities`` run with the lexicon, so it works on posts the
annotator never saw. Training and tagging are joins and aggregations; the
lexicon is never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions import text as tx
from jobtide.operators.entities import LOCATION, ORGANIZATION, tag_entities
from jobtide.sources.tables import stored_copy

KINDS = (ORGANIZATION, LOCATION)


def _norm(name):
    return F.array_join(tx.tokens(name), " ")


def holdout_split(mentions: DataFrame, holdout_percent: int = 20) -> tuple[DataFrame, DataFrame]:
    """Annotated rows split by a hash of the post id into (train, held out)."""
    bucket = F.pmod(F.xxhash64("post_id"), F.lit(100))
    return (mentions.where(bucket >= holdout_percent), mentions.where(bucket < holdout_percent))


def train_lexicon(mentions: DataFrame, names: DataFrame | None = None, min_support: int = 2,
                  min_purity: float = 0.6) -> DataFrame:
    """(name, type, support, purity): names to tag, learned from annotations.

    A name is kept when it was reported at least ``min_support`` times and
    its most frequent type covers at least ``min_purity`` of its reports.
    The spelling kept is the most frequent one. Listed names are added with
    their listed type.
    """
    rows = (mentions.where(F.col("type").isin(*KINDS))
            .select("post_id", "pos", F.trim(F.col("name")).alias("name"), "type").distinct()
            .withColumn("key", _norm(F.col("name"))).where(F.col("key") != F.lit("")))
    per_type = rows.groupBy("key", "type").agg(F.count(F.lit(1)).alias("_n"),
                                             F.mode("name").alias("_spelling"))
    per_key = per_type.groupBy("key").agg(
        F.max_by(F.struct("type", "_spelling", "_n"), F.struct("_n", "type")).alias("_top"),
        F.sum("_n").alias("_all"))
    learned = per_key.select(
        F.col("_top._spelling").alias("name"), F.col("_top.type").alias("type"),
        F.col("_top._n").cast("bigint").alias("support"),
        (F.col("_top._n") / F.col("_all")).alias("purity"))
    learned = learned.where((F.col("support") >= min_support) & (F.col("purity") >= min_purity))
    if names is None:
        return learned
    listed = names.where(F.col("type").isin(*KINDS)).select(
        "name", "type", F.lit(None).cast("bigint").alias("support"), F.lit(1.0).alias("purity"))
    listed_keys = listed.select(_norm(F.col("name")).alias("key"))
    only_learned = learned.withColumn("key", _norm(F.col("name"))).join(listed_keys, "key", "left_anti").drop("key")
    return listed.unionByName(only_learned)


def tag_posts(posts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(post_id, pos, name, type) found with the lexicon, which is stored first."""
    return tag_entities(posts, stored_copy(lexicon.select("name", "type"), "lexicon"))


def unseen_posts(posts: DataFrame, mentions: DataFrame) -> DataFrame:
    """Posts that have no annotation at all."""
    return posts.join(mentions.select("post_id").distinct(), "post_id", "left_anti")


def train_entity_tagger(mentions: DataFrame, posts: DataFrame, names: DataFrame) -> DataFrame:
    """(post_id, pos, name, type): learned tags of the posts never annotated."""
    lexicon = train_lexicon(mentions, names)
    return tag_posts(unseen_posts(posts, mentions), lexicon)


def holdout_scores(mentions: DataFrame, posts: DataFrame, names: DataFrame | None = None,
                   holdout_percent: int = 20) -> DataFrame:
    """One row of precision and recall on held-out annotated posts.

    Truth is the set of (post, normalized name, type) the annotator reported
    for held-out posts; predictions are the tagger's on the same posts,
    trained without them.
    """
    train, held = holdout_split(mentions, holdout_percent)
    lexicon = train_lexicon(train, names)
    held_posts = posts.join(held.select("post_id").distinct(), "post_id", "left_semi")
    pred = (tag_posts(held_posts, lexicon)
            .select("post_id", _norm(F.col("name")).alias("key"), "type").distinct())
    truth = (held.where(F.col("type").isin(*KINDS))
             .select("post_id", _norm(F.col("name")).alias("key"), "type")
             .where(F.col("key") != F.lit("")).distinct())
    sides = pred.withColumn("_predicted", F.lit(True)).unionByName(truth.withColumn("_predicted", F.lit(False)))
    each = sides.groupBy("post_id", "key", "type").agg(
        F.bool_or("_predicted").alias("_found"), F.bool_or(~F.col("_predicted")).alias("_true"))
    counts = each.agg(F.count_if(F.col("_found") & F.col("_true")).alias("true_positives"),
                      F.count_if("_found").alias("predicted"), F.count_if("_true").alias("annotated"))
    return counts.select("*", F.try_divide("true_positives", "predicted").alias("precision"),
                         F.try_divide("true_positives", "annotated").alias("recall"))
