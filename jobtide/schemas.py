"""Declared schemas of every table the library reads or writes.

Tables are always read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_TS = T.TimestampType()
_SA = T.ArrayType(T.StringType(), True)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The keyed post store.
TWEETS = _struct(
    ("post_id", _L), ("text", _S), ("author", _S), ("hashtags", _SA), ("urls", _SA),
    ("country", _S), ("city", _S), ("created_at", _TS), ("stored_at", _TS),
    ("source", _S), ("namespace", _S), ("ancestor", _S),
)

# Raw search results: one status JSON per row.
STATUS_FEED = _struct(
    ("fetch_id", _L), ("fetched_at", _TS), ("query", _S), ("page", _I), ("body", _S),
)

# Listings written by extraction runs.
JOB_LISTINGS = _struct(
    ("listing_key", _S), ("post_id", _L), ("text", _S), ("job_titles", _SA),
    ("company", _S), ("location", _S), ("job_urls", _SA), ("processed_at", _TS),
    ("namespace", _S), ("ancestor", _S),
)

# Entities found in post text by an annotator.
ENTITY_MENTIONS = _struct(
    ("post_id", _L), ("pos", _I), ("name", _S), ("type", _S), ("salience", _D),
    ("annotated_at", _TS),
)

# Front-end searches.
SEARCH_REQUESTS = _struct(
    ("request_id", _L), ("requested_at", _TS), ("jobtype", _S), ("joblocation", _S),
    ("session", _S),
)

# Listings that users opened from a search.
LISTING_OPENS = _struct(("open_id", _L), ("request_id", _L), ("listing_key", _S), ("opened_at", _TS))

# Names of organizations and places (a gazetteer).
KNOWN_NAMES = _struct(("name", _S), ("type", _S))

# The hashtag list, one tag per row with a leading '#'.
TAG_LIST = _struct(("tag", _S))

# Logged extraction launches.
EXTRACT_RUNS = _struct(("run_id", _L), ("run_ts", _S), ("hours", _I))

TABLES = {
    "tweets": TWEETS,
    "status_feed": STATUS_FEED,
    "job_listings": JOB_LISTINGS,
    "entity_mentions": ENTITY_MENTIONS,
    "search_requests": SEARCH_REQUESTS,
    "listing_opens": LISTING_OPENS,
    "known_names": KNOWN_NAMES,
    "tag_list": TAG_LIST,
    "extract_runs": EXTRACT_RUNS,
}

# Parsed post rows, as normalized from statuses.
POST_COLUMNS = ("post_id", "text", "author", "hashtags", "urls", "country", "city", "created_at")

# A listing as extraction produces it.
LISTING_COLUMNS = (
    "post_id", "text", "job_titles", "company", "location", "job_urls", "processed_at",
)

# A status body as far as the library reads it.
STATUS_BODY = _struct(
    ("id", _L),
    ("text", _S),
    ("created_at", _S),
    ("user", _struct(("screen_name", _S))),
    ("entities", _struct(
        ("urls", T.ArrayType(_struct(("expanded_url", _S)), True)),
        ("hashtags", T.ArrayType(_struct(("text", _S)), True)),
    )),
    ("place", _struct(("name", _S), ("country", _S))),
)
