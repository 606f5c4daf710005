"""Structured Streaming jobs: continuous ingest, extraction and trend counts.

They all read a folder of status-feed Parquet files (``fetch_id``,
``fetched_at``, ``query``, ``page``, ``body``) as a stream with the declared
schema. Progress lives in the checkpoint folder, which replaces the poller's
id cursor: a restarted query resumes after the last committed batch.

* ``start_ingest``   upserts hiring posts into a ``PostStore`` per batch, and
  can set the batch's bad bodies aside in the same pass. The upsert keeps the
  row with the highest fetch id, so replaying a batch after a failure changes
  nothing.
* ``start_listings`` turns each post into one listing in a ``ListingStore``,
  which skips posts it already holds; the first fetch's row is the listing.
* ``start_trends``   counts words and links per 20-hour window of post time.
  Each post id counts once; every batch appends its own counts, and their sum
  is the result.
* ``start_closed_trends`` counts the same, but publishes each window once, after it
  has closed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide import schemas, vocab
from jobtide.functions import text as tx
from jobtide.operators import extract, filters, ingest
from jobtide.sources import statuses
from jobtide.sources.listing_store import ListingStore
from jobtide.sources.post_store import DEFAULT_BLOCK_BITS, PostStore, block_of

WINDOW = "20 hours"


def read_feed_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.STATUS_FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_quarantine(spark: SparkSession, source_dir: str, quarantine_path: str, checkpoint: str,
                     available_now: bool = True, files_per_batch: int | None = None):
    """Stream statuses that cannot become posts into the quarantine table."""
    bad = statuses.quarantine_statuses(read_feed_stream(spark, source_dir, files_per_batch))
    writer = bad.writeStream.format("parquet").option("path", quarantine_path) \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return _trigger(writer, available_now, "17 minutes").start()


def start_ingest(spark: SparkSession, source_dir: str, store: PostStore, checkpoint: str,
                 available_now: bool = True, files_per_batch: int | None = None,
                 interval: str = "17 minutes", quarantine_path: str | None = None):
    """Continuously upsert hiring posts from the feed into ``store``.

    Each batch is parsed once. With ``quarantine_path``, the same batch's bad
    bodies are written to the quarantine table in a partition of the batch
    id, which a replayed batch rewrites rather than appends to.
    """
    feed = read_feed_stream(spark, source_dir, files_per_batch)

    def ingest_batch(raw: DataFrame, batch_id: int) -> None:
        rows = statuses.with_reason(raw).persist()
        if quarantine_path:
            (statuses.rejects_of(rows).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine_path))
        hiring = statuses.posts_of(rows).where(filters.hiring_posts_predicate())
        seq = ingest.sequence_batch(hiring).select(*schemas.POST_COLUMNS, ingest.SEQ)
        store.upsert(ingest.latest_per_post(seq))
        rows.unpersist()

    writer = feed.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def first_fetches(posts: DataFrame) -> DataFrame:
    """Each post with a readable time once, as its first fetch in these rows."""
    return ingest.union_batches([posts.where(F.col("created_at").isNotNull())])


def start_listings(spark: SparkSession, source_dir: str, store: ListingStore, checkpoint: str,
                   available_now: bool = True, files_per_batch: int | None = None,
                   interval: str = "20 hours", namespace: str = "default", ancestor: str = "root"):
    """Continuously append one listing per newly fetched post to ``store``.

    A post's first fetch in a batch is its listing, and ``ListingStore.append``
    skips posts already listed in the scope, so neither a later fetch nor a
    replayed batch appends anything. The store is the only memory, and only the
    id blocks of a batch are read from it. Run ``start_quarantine`` on the same
    folder to set bad bodies aside.
    """
    feed = read_feed_stream(spark, source_dir, files_per_batch)

    def append_batch(raw: DataFrame, batch_id: int) -> None:
        firsts = first_fetches(statuses.normalize_statuses(raw)).persist()
        store.append(firsts.select(*extract.listing_columns(F.current_timestamp())), namespace, ancestor, origin="stream")
        firsts.unpersist()

    writer = feed.writeStream.foreachBatch(append_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def trend_items(posts: DataFrame, stopwords=vocab.STOPWORDS) -> DataFrame:
    """(window_start, kind, item) rows: distinct words and every lower-cased link."""
    words = F.transform(tx.words(F.col("text"), stopwords), lambda w: F.struct(F.lit("word").alias("kind"), w.alias("item")))
    links = F.transform(F.filter("urls", lambda u: u.isNotNull()),
                        lambda u: F.struct(F.lit("url").alias("kind"), F.lower(u).alias("item")))
    none = F.array().cast("array<struct<kind:string,item:string>>")
    items = F.concat(F.coalesce(words, none), F.coalesce(links, none))
    return posts.select(F.window("created_at", WINDOW).getField("start").alias("window_start"),
                        F.explode(items).alias("_item")).select("window_start", "_item.kind", "_item.item")


COUNTED = "post_id bigint, batch_id bigint, id_block bigint"
COUNTS = "window_start timestamp, kind string, item string, count bigint, batch_id bigint"


def start_trends(spark: SparkSession, source_dir: str, counts_path: str, checkpoint: str,
                 available_now: bool = True, files_per_batch: int | None = None,
                 interval: str = "20 hours", block_bits: int = DEFAULT_BLOCK_BITS):
    """Continuously count words and links per window into a table of partial counts.

    Each batch counts the posts that no earlier batch has counted, as their first
    fetch, and appends its counts. Which posts were counted is kept in a table by
    block of the time-ordered post id, so a batch reads only the blocks it
    touches. Both tables are partitioned by batch, and a replayed batch ignores
    and rewrites its own partitions, so it counts nothing twice. Each task writes
    one range of ids, so a batch adds a few files to the table, not one for every
    task and block.
    """
    feed = read_feed_stream(spark, source_dir, files_per_batch)
    counted_path = f"{counts_path}_posts"

    def write(rows: DataFrame, path: str, batch_id: int, *layout: str) -> None:
        (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *layout).parquet(path))

    write(spark.createDataFrame([], "post_id bigint, id_block bigint"), counted_path, -1, "id_block")

    def count_batch(raw: DataFrame, batch_id: int) -> None:
        firsts = (first_fetches(statuses.normalize_statuses(raw).select("post_id", "fetch_id", "text", "urls", "created_at"))
                  .withColumn("id_block", block_of(F.col("post_id"), block_bits)).persist())
        blocks = [row[0] for row in firsts.select("id_block").distinct().collect()]  # one number per block
        counted = (spark.read.schema(COUNTED).parquet(counted_path)
                   .where((F.col("batch_id") < batch_id) & F.col("id_block").isin(blocks)).select("post_id"))
        new = firsts.join(counted, "post_id", "left_anti")
        counts = trend_items(new).groupBy("window_start", "kind", "item").agg(F.count(F.lit(1)).alias("count"))
        write(counts, counts_path, batch_id)
        write(new.select("post_id", "id_block").repartitionByRange("post_id"), counted_path, batch_id, "id_block")
        firsts.unpersist()

    writer = feed.writeStream.foreachBatch(count_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def start_closed_trends(spark: SparkSession, source_dir: str, trends_path: str, checkpoint: str, available_now: bool = True,
                        files_per_batch: int | None = None, interval: str = "17 minutes", delay: str = WINDOW):
    """Publish the word and link counts of each window once, after it has closed.

    A window closes when a post has been read that is ``delay`` younger than its end; posts
    of the window that come later are left out. Until then the stream's state holds its
    posts, each once, as first fetched; after that only the published rows remain. All posts
    of a window arrive in one batch, which writes the window's partition; a batch replayed
    after a failure writes the same again.
    """
    posts = statuses.normalize_statuses(read_feed_stream(spark, source_dir, files_per_batch))
    timed = posts.where(F.col("created_at").isNotNull()).withWatermark("created_at", delay)
    closed = timed.groupBy(F.window("created_at", WINDOW), "post_id").agg(
        F.min_by(F.struct("text", "urls", "created_at"), "fetch_id").alias("post")).select("post.*")

    def publish(batch: DataFrame, batch_id: int) -> None:
        counts = trend_items(batch).groupBy("window_start", "kind", "item").agg(F.count(F.lit(1)).alias("count"))
        (counts.repartition("window_start").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_start").parquet(trends_path))

    writer = closed.writeStream.outputMode("append").foreachBatch(publish).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_closed_trends(spark: SparkSession, trends_path: str) -> DataFrame:
    """The published counts: ``window_start, kind, item, count``."""
    published = spark.read.schema("kind string, item string, count bigint, window_start timestamp").parquet(trends_path)
    return published.select("window_start", "kind", "item", "count")


def read_trends(spark: SparkSession, counts_path: str) -> DataFrame:
    """Total count per (window_start, kind, item) over all batches."""
    counts = spark.read.schema(COUNTS).parquet(counts_path)
    return counts.groupBy("window_start", "kind", "item").agg(F.sum("count").alias("count"))


def paths(root: str) -> dict[str, str]:
    """Standard sink and checkpoint folders below one stream folder."""
    names = ("store", "quarantine", "listings", "trends", "ckpt_ingest", "ckpt_quarantine",
             "ckpt_listings", "ckpt_trends", "closed_trends", "ckpt_closed_trends")
    return {n: os.path.join(root, n) for n in names}
