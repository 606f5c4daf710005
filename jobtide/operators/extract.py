"""Listing extraction: job titles, location, links, and the listing row.

Every operator here is a single projection over its input, so extraction
runs in one pass inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide import vocab
from jobtide.functions import text as tx
from jobtide.functions.time import ts_lit


def job_titles_col(text: Column, titles=vocab.JOB_TITLES) -> Column:
    """All non-overlapping title matches, text order, spelled as written."""
    return tx.all_matches(text, titles)


def location_col(text: Column, city: Column, cities=vocab.CITIES,
                 default: str = vocab.DEFAULT_CITY) -> Column:
    """The post's place name, else the first city in the text, else the default.

    Empty or null text passes the place name through unchanged, even when it
    is null or blank; a non-blank place name is kept untrimmed.
    """
    from_text = F.coalesce(tx.first_match(text, cities), F.lit(default))
    usable_city = city.isNotNull() & ~tx.is_blank(city)
    return (F.when(tx.is_empty_text(text), city)
            .when(usable_city, city)
            .otherwise(from_text))


def tag_job_titles(posts: DataFrame, titles=vocab.JOB_TITLES) -> DataFrame:
    """``post_id`` and ``job_titles`` for every post."""
    return posts.select("post_id", job_titles_col(F.col("text"), titles).alias("job_titles"))


def resolve_location(posts: DataFrame, cities=vocab.CITIES,
                     default: str = vocab.DEFAULT_CITY) -> DataFrame:
    """``post_id`` and the chosen ``location`` for every post."""
    return posts.select("post_id", location_col(F.col("text"), F.col("city"), cities, default)
                        .alias("location"))


def normalize_links(posts: DataFrame) -> DataFrame:
    """``post_id`` and ``job_urls``: links lower-cased, order and repeats kept."""
    return posts.select("post_id", tx.lower_links(F.col("urls")).alias("job_urls"))


def listing_columns(run_at: Column, titles=vocab.JOB_TITLES, cities=vocab.CITIES,
                    default: str = vocab.DEFAULT_CITY) -> list[Column]:
    text = F.col("text")
    return [
        F.col("post_id"),
        F.coalesce(text, F.lit("")).alias("text"),
        job_titles_col(text, titles).alias("job_titles"),
        F.coalesce(F.col("author"), F.lit("")).alias("company"),
        location_col(text, F.col("city"), cities, default).alias("location"),
        tx.lower_links(F.col("urls")).alias("job_urls"),
        run_at.cast("timestamp").alias("processed_at"),
    ]


def build_listings(posts: DataFrame, run_ts, titles=vocab.JOB_TITLES, cities=vocab.CITIES,
                   default: str = vocab.DEFAULT_CITY) -> DataFrame:
    """Exactly one listing per post, stamped with the run time (not the post time).

    ``run_ts`` is a UTC time string, a datetime, or a timestamp Column.
    """
    run_at = run_ts if isinstance(run_ts, Column) else ts_lit(run_ts)
    return posts.select(*listing_columns(run_at, titles, cities, default))


def first_text_url(posts: DataFrame) -> DataFrame:
    """``post_id`` and ``job_url``: the first link written in the text, or ''."""
    return posts.select("post_id", tx.first_link(F.col("text")).alias("job_url"))


def build_listings_basic(posts: DataFrame, titles=vocab.BASIC_JOB_TITLES,
                         cities=vocab.BASIC_CITIES,
                         default: str = vocab.BASIC_DEFAULT_CITY) -> DataFrame:
    """Basic listing per post: small vocabularies, location from the text only.

    Accented city spellings fold case too ('SAN JOSÉ'); the place name column
    is not consulted.
    """
    text = F.col("text")
    return posts.select(
        "post_id",
        F.coalesce(text, F.lit("")).alias("text"),
        tx.all_matches(text, titles).alias("job_titles"),
        F.coalesce(F.col("author"), F.lit("")).alias("company"),
        F.coalesce(tx.first_match(text, cities, unicode_case=True), F.lit(default)).alias("location"),
        tx.first_link(text).alias("job_url"),
    )


def extraction_counters(posts: DataFrame, titles=vocab.BASIC_JOB_TITLES) -> DataFrame:
    """One row: empty posts, non-empty posts without a title, without a link."""
    text = F.col("text")
    empty = tx.is_empty_text(text)
    no_title = ~F.coalesce(text.rlike(tx.vocabulary_regex(titles)), F.lit(False))
    return posts.agg(
        F.count_if(empty).alias("empty_tweets"),
        F.count_if(~empty & no_title).alias("no_job"),
        F.count_if(~empty & ~tx.has_link(text)).alias("no_url"),
    )


def listings_display(listings: DataFrame) -> DataFrame:
    """Titles and links each joined with ', ' into one display string."""
    return listings.select(
        "listing_key",
        F.coalesce(F.array_join("job_titles", ", "), F.lit("")).alias("job_list"),
        F.coalesce(F.array_join("job_urls", ", "), F.lit("")).alias("job_url"),
    )
