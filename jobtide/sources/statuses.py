"""Raw status JSON: flattening into post rows and quarantine of bad bodies.

Each body is parsed once into a typed struct. Spark's JSON reader keeps the
fields it can convert and leaves the rest null, so a string ``id`` or a
fractional one comes back as a null ``id`` while the text still parses.
Whether the body is JSON at all is checked separately.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import schemas
from jobtide.functions.time import parse_status_time
from jobtide.session import checkpoint_root

REASONS = ("malformed", "missing_id", "bad_time")


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENDED = T.ArrayType(T.StructType([*schemas.STATUS_BODY.fields, T.StructField("_end", T.BooleanType())]))


def _parsed(raw: DataFrame) -> DataFrame:
    """``raw`` with ``_j``: the parsed body, null unless the body is one JSON object and nothing else.

    The body is parsed once, as the first element of an array that ends with a
    marker. Trailing text breaks the array and a second value shifts the marker.
    The generated row keeps later filters from parsing again.
    """
    whole = F.from_json(F.concat(F.lit("["), F.col("body"), F.lit(',{"_end":true}]')), _ENDED, _STRICT)
    rows = raw.withColumn("_a", F.explode(F.array(F.struct(whole.alias("v"))))).withColumn("_a", F.col("_a.v"))
    ended = (F.size("_a") == 2) & F.get("_a", F.lit(1))["_end"]
    return rows.withColumn("_j", F.when(ended, F.get("_a", F.lit(0)))).drop("_a")


def _other_json(body: Column) -> Column:
    """Whether a body that is no object is still valid JSON: an array or a plain value."""
    values = F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", _STRICT)
    return F.coalesce(F.size(values) == 2, F.lit(False))


def _post_columns(j: str = "_j") -> list[Column]:
    place = F.col(f"{j}.place")
    no_place = place.isNull()
    return [
        F.col(f"{j}.id").alias("post_id"),
        F.col(f"{j}.text").alias("text"),
        F.col(f"{j}.user.screen_name").alias("author"),
        F.coalesce(F.col(f"{j}.entities.hashtags.text"), F.array().cast("array<string>")).alias("hashtags"),
        F.coalesce(F.col(f"{j}.entities.urls.expanded_url"), F.array().cast("array<string>")).alias("urls"),
        F.when(no_place, F.lit("")).otherwise(place.getField("country")).alias("country"),
        F.when(no_place, F.lit("")).otherwise(place.getField("name")).alias("city"),
        parse_status_time(F.col(f"{j}.created_at")).alias("created_at"),
    ]


def with_reason(raw: DataFrame) -> DataFrame:
    """Parsed statuses with their post columns and the first failing reason.

    ``reason`` is null for a body that becomes a post with a valid time;
    'bad_time' rows still become posts (with a null time).
    """
    p = _parsed(raw)
    j = F.col("_j")
    reason = (F.when(j.isNull() & ~_other_json(F.col("body")), F.lit("malformed"))
              .when(j.getField("id").isNull(), F.lit("missing_id"))
              .when(parse_status_time(j.getField("created_at")).isNull(), F.lit("bad_time")))
    extra = [c for c in raw.columns if c not in ("body",)]
    return p.select(*extra, "body", *_post_columns(), reason.alias("reason"))


def posts_of(rows: DataFrame) -> DataFrame:
    """The post rows of ``with_reason`` output: bodies with an id, time or not."""
    keep = rows.where(F.col("reason").isNull() | (F.col("reason") == F.lit("bad_time")))
    carried = [c for c in rows.columns if c not in ("body", "reason", *schemas.POST_COLUMNS)]
    return keep.select(*carried, *schemas.POST_COLUMNS)


def rejects_of(rows: DataFrame) -> DataFrame:
    """The quarantine rows of ``with_reason`` output: (fetch_id, reason, body)."""
    return rows.where(F.col("reason").isNotNull()).select("fetch_id", "reason", "body")


def normalize_statuses(raw: DataFrame) -> DataFrame:
    """Post rows of every body that is JSON with an integer id, one per fetch.

    No ``place`` gives '' for city and country; a place lacking a field gives
    null for it. Hashtags and links keep order and repeats, [] when missing.
    The status time is read in UTC, null when it does not fit the format.
    """
    return posts_of(with_reason(raw))


def quarantine_statuses(raw: DataFrame) -> DataFrame:
    """Fetched statuses that cannot become posts, with the first failing reason."""
    return rejects_of(with_reason(raw))


QUARANTINE_SCHEMA = "fetch_id bigint, reason string, body string"


def write_quarantine(raw: DataFrame, path: str) -> DataFrame:
    """Append quarantined statuses to their own table at ``path``; returns it.

    Fetches already set aside (by fetch id) are skipped, so rerunning a poll
    over the same fetches appends nothing. The quarantine holds bad bodies
    only, so reading its fetch ids is cheap next to the feed.
    """
    spark = raw.sparkSession
    bad = quarantine_statuses(raw)
    try:
        held = spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select("fetch_id")
    except AnalysisException:
        held = None
    if held is not None:
        checkpoint_root(spark)
        # The new rows are materialized before the append, since the anti join reads the same folder.
        bad = bad.join(held, "fetch_id", "left_anti").checkpoint(eager=True)
    bad.write.mode("append").parquet(path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
