"""Listing search, ordering and facets.

Ranked outputs use ``with_global_rank`` (range partitioning plus offsets)
rather than a window without partition key. Answering logged searches never
pairs requests with listings: listings are first reduced to facets (count
and best listing per location, per title, per both, and overall), and each
distinct request shape is looked up in them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide import vocab
from jobtide.functions.ranking import with_global_rank


def company_order(descending: bool = True) -> list[Column]:
    """Company (code points), then post id with nulls last, then listing key."""
    company = F.col("company").desc() if descending else F.col("company").asc()
    return [company, F.col("post_id").asc_nulls_last(), F.col("listing_key").asc()]


def listing_filter(job: str | None, location: str | None) -> Column:
    """Exact, case-sensitive match of a job title element and of the location.

    ``None`` or the front end's wildcards ('Anything', 'Bay Area') match all.
    """
    cond = F.lit(True)
    if job not in (None, "", vocab.ANY_JOB):
        cond = cond & F.coalesce(F.array_contains("job_titles", F.lit(job)), F.lit(False))
    if location not in (None, "", vocab.ANY_LOCATION):
        cond = cond & F.coalesce(F.col("location") == F.lit(location), F.lit(False))
    return cond


def search_listings(final: DataFrame, job: str | None = None, location: str | None = None,
                    descending: bool = True) -> DataFrame:
    """(rank, listing_key, company) of matching final listings, ranked by company."""
    hits = final.where(listing_filter(job, location)).select("listing_key", "post_id", "company")
    ranked = with_global_rank(hits, company_order(descending))
    return ranked.select("rank", "listing_key", "company")


def prefilter_for_search(listings: DataFrame, job: str | None, location: str | None) -> DataFrame:
    """Stored listings that can still match after enrichment.

    Enrichment never changes titles and only fills null locations, so the
    title test holds before the join and a location test keeps nulls too.
    """
    cond = F.lit(True)
    if job not in (None, "", vocab.ANY_JOB):
        cond = cond & F.coalesce(F.array_contains("job_titles", F.lit(job)), F.lit(False))
    if location not in (None, "", vocab.ANY_LOCATION):
        cond = cond & (F.col("location").isNull() | (F.col("location") == F.lit(location)))
    return listings.where(cond)


def staged_by_location_job(listings: DataFrame, location: str = "Oakland") -> DataFrame:
    """(rank, listing_key, min_title): titled listings of one location by smallest title."""
    hits = listings.where((F.col("location") == F.lit(location)) & (F.size("job_titles") > 0))
    hits = hits.select("listing_key", "post_id", F.array_min("job_titles").alias("min_title"))
    ranked = with_global_rank(hits, [F.col("min_title"), F.col("post_id").asc_nulls_last(),
                                     F.col("listing_key")])
    return ranked.select("rank", "listing_key", "min_title")


def listings_newest_first(listings: DataFrame) -> DataFrame:
    """(rank, listing_key, processed_at): latest run first, then post id, then key."""
    rows = listings.select("listing_key", "post_id", "processed_at")
    ranked = with_global_rank(rows, [F.col("processed_at").desc(), F.col("post_id").asc_nulls_last(),
                                     F.col("listing_key")])
    return ranked.select("rank", "listing_key", "processed_at")


def location_job_facets(final: DataFrame) -> DataFrame:
    """(location, title, listings): listings per location and distinct title."""
    per = final.select("location", F.explode(F.array_distinct("job_titles")).alias("title"))
    return per.groupBy("location", "title").agg(F.count(F.lit(1)).alias("listings"))


def _request_shape(requests: DataFrame) -> DataFrame:
    job_any = F.col("jobtype").isNull() | F.col("jobtype").isin("", vocab.ANY_JOB)
    loc_any = F.col("joblocation").isNull() | F.col("joblocation").isin("", vocab.ANY_LOCATION)
    return requests.select(
        "request_id",
        F.when(job_any, F.lit(None).cast("string")).otherwise(F.col("jobtype")).alias("job"),
        F.when(loc_any, F.lit(None).cast("string")).otherwise(F.col("joblocation")).alias("loc"),
        job_any.alias("job_any"), loc_any.alias("loc_any"))


def asked_for(requests: DataFrame) -> DataFrame:
    """``request_id, job, location`` as asked; the front end's wildcard where nothing was."""
    def asked(column, any_value):
        return F.when(F.col(column).isNull() | (F.col(column) == ""), F.lit(any_value)).otherwise(F.col(column))

    return requests.select("request_id", asked("jobtype", vocab.ANY_JOB).alias("job"),
                           asked("joblocation", vocab.ANY_LOCATION).alias("location"))


def searches_finding(listings: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns with the ``job`` and ``location`` of every kind of search that finds the listing.

    A title that is itself spelled like the wildcard gives no second row.
    """
    jobs = F.array_distinct(F.concat("job_titles", F.array(F.lit(vocab.ANY_JOB))))
    places = F.array_distinct(F.array_compact(F.array("location", F.lit(vocab.ANY_LOCATION))))
    return listings.select(*kept, F.explode(jobs).alias("job"), places.alias("_places")).select(
        *kept, "job", F.explode("_places").alias("location"))


def ranks_among_results(ranked: DataFrame, wanted: DataFrame, span: int = 100_000) -> DataFrame:
    """``rank`` added to ``wanted`` (job, location, place): the listing's place among that search's results.

    ``ranked`` has all listings with their ``place`` in the order of results. Result lists
    are not written out: results are counted for each stretch of ``span`` places, and
    only stretches with a wanted listing are numbered. So a search that finds every
    listing is counted in many small groups.
    """
    kind, stretch = ["job", "location"], F.floor(F.col("place") / F.lit(span)).alias("stretch")
    found = searches_finding(ranked, "place").join(wanted.select(*kind).distinct(), kind, "left_semi").select(*kind, "place", stretch)
    earlier = Window.partitionBy(*kind).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = found.groupBy(*kind, "stretch").agg(F.count(F.lit(1)).alias("_n")).select(
        *kind, "stretch", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    asked = wanted.select("*", stretch)
    near = found.join(asked.select(*kind, "stretch").distinct(), [*kind, "stretch"], "left_semi")
    numbered = near.withColumn("_nth", F.row_number().over(Window.partitionBy(*kind, "stretch").orderBy("place")))
    return (asked.join(numbered, [*kind, "stretch", "place"]).join(before, [*kind, "stretch"])
            .select(*wanted.columns, (F.col("_before") + F.col("_nth")).alias("rank")))


def search_quality(requests: DataFrame, opens: DataFrame, final: DataFrame) -> DataFrame:
    """(job, location, requests, opened, mrr): how far up users found the first listing that they opened.

    An open counts when the listing is among the results of its request. ``mrr`` is the mean of
    one divided by the highest opened place, with 0 for requests without such an open.
    """
    asked = asked_for(requests)
    columns = final.select("listing_key", "post_id", "company", "location", "job_titles")
    ranked = with_global_rank(columns, company_order(), "place")
    opened = opens.where(F.col("request_id").isNotNull()).select("request_id", "listing_key").distinct()
    places = ranked.select("listing_key", "place", "job_titles", F.col("location").alias("_at"))
    finds = (((F.col("job") == vocab.ANY_JOB) | F.array_contains("job_titles", F.col("job")))
             & ((F.col("location") == vocab.ANY_LOCATION) | (F.col("location") == F.col("_at"))))
    first = (opened.join(asked, "request_id").join(places, "listing_key").where(finds)
             .groupBy("request_id", "job", "location").agg(F.min("place").alias("place")))
    wanted = first.groupBy("job", "location", "place").agg(F.count(F.lit(1)).alias("_n")).checkpoint(eager=True)
    gained = ranks_among_results(ranked, wanted).groupBy("job", "location").agg(
        F.sum("_n").alias("opened"), F.sum(F.col("_n") / F.col("rank")).alias("_gain"))
    return asked.groupBy("job", "location").agg(F.count(F.lit(1)).alias("requests")).join(
        gained, ["job", "location"], "left").select(
        "job", "location", "requests", F.coalesce("opened", F.lit(0)).alias("opened"),
        (F.coalesce("_gain", F.lit(0.0)) / F.col("requests")).alias("mrr"))


def _count_and_first(rows: DataFrame, job: bool, location: bool) -> DataFrame:
    """Matches and first listing per title, location, both or neither.

    The first listing has the greatest company, then the smallest post id and key.
    Grouping by company first finds it without sorting listings.
    """
    keys = ["job"] * job + ["loc"] * location
    place = F.struct(F.col("post_id").isNull(), F.col("post_id"), F.col("listing_key"))
    companies = rows.groupBy(*keys, "company").agg(F.count(F.lit(1)).alias("matches"), F.min(place).alias("_first"))
    greatest = F.struct(F.col("company").isNotNull(), F.col("company"))
    none = F.lit(None).cast("string")
    return companies.groupBy(*keys).agg(
        F.sum("matches").alias("matches"), F.max_by("_first", greatest)["listing_key"].alias("first_key")).select(
        F.lit(not job).alias("job_any"), F.lit(not location).alias("loc_any"), (F.col("job") if job else none).alias("job"),
        (F.col("loc") if location else none).alias("loc"), "matches", "first_key")


def search_facets(final: DataFrame) -> DataFrame:
    """Matches and first listing for every shape a search can take.

    Shapes: (title, location), (any, location), (title, any), (any, any).
    """
    rows = final.select("listing_key", "post_id", "company", F.col("location").alias("loc"), "job_titles")
    titled = rows.withColumn("job", F.explode(F.array_distinct("job_titles")))
    placed = F.col("loc").isNotNull()
    return (_count_and_first(titled.where(placed), True, True)
            .unionByName(_count_and_first(titled, True, False))
            .unionByName(_count_and_first(rows.where(placed), False, True))
            .unionByName(_count_and_first(rows, False, False)))


def answer_search_requests(requests: DataFrame, final: DataFrame) -> DataFrame:
    """(request_id, matches, first_key) for every logged search.

    Requests are reduced to their distinct shapes before the facet lookup;
    the answers, one row per distinct shape, are then joined back to the
    requests. A popular shape is one row on the answer side, and adaptive
    execution broadcasts that side or splits a skewed request partition.
    """
    shaped = _request_shape(requests)
    keys = ["job_any", "loc_any", "job", "loc"]
    shapes = shaped.select(*keys).distinct()
    facets = search_facets(final)
    cond = [shapes[k].eqNullSafe(facets[k]) for k in keys]
    answered = shapes.join(facets, cond, "left").select(
        *[shapes[k] for k in keys], F.coalesce(facets["matches"], F.lit(0)).alias("matches"),
        facets["first_key"])
    back = [shaped[k].eqNullSafe(answered[k]) for k in keys]
    out = shaped.join(answered, back, "left")
    return out.select(shaped["request_id"], F.coalesce(answered["matches"], F.lit(0)).cast("bigint")
                      .alias("matches"), answered["first_key"])
