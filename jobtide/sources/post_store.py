"""The keyed post store: Parquet partitioned by blocks of the time-ordered post id.

Post ids grow with time, so the store is partitioned by the id's high bits
(``post_id >> block_bits``): every block holds the posts of one stretch of
time. New posts from a poll sit above the stored id cursor and fall into the
newest block; a backfill of a few days touches a few blocks. An upsert reads
only the blocks its batch touches, merges the batch in, and swaps the merged
blocks in with a dynamic partition overwrite, so its cost follows the batch,
not the store. Rerunning an upsert with the same batch leaves the store as it
was.

Writes are range-partitioned on the post id: each task writes one contiguous
id range, so a large block is spread over many tasks and files, and each file
covers a narrow id range (its min/max statistics let point lookups skip it).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import schemas
from jobtide.operators.ingest import SEQ, latest_per_post

BLOCK = "id_block"
# Ids carry milliseconds in the bits above bit 22, so 2**(48 - 22) ms, about
# 18.6 hours of posts, share a block.
DEFAULT_BLOCK_BITS = 48
MOST_BLOCKS = 128  # folders that a new store starts with, at most

# Every column of a stored post, its scope and write time included, then the store's own.
STORE_SCHEMA = T.StructType(
    list(schemas.TWEETS.fields)
    + [T.StructField(SEQ, T.LongType(), True), T.StructField(BLOCK, T.LongType(), True)]
)


def block_of(post_id, block_bits: int):
    return F.shiftright(post_id, block_bits)


def block_bits_for(posts: DataFrame, most: int = MOST_BLOCKS) -> int:
    """Block bits with which ``posts`` fall in at most ``most`` blocks, DEFAULT_BLOCK_BITS or more.

    Every block is a folder that each read of the store lists, so posts of many years
    need wider blocks than posts of a few months. A store must always be opened with
    the bits it was created with. One number per default block reaches the driver,
    2**16 at most.
    """
    ids = posts.where(F.col("post_id").isNotNull())
    blocks = {row[0] for row in ids.select(block_of(F.col("post_id"), DEFAULT_BLOCK_BITS)).distinct().collect()}
    bits = DEFAULT_BLOCK_BITS
    while len(blocks) > max(most, 2):  # ids below and above zero never share a block
        blocks, bits = {block >> 1 for block in blocks}, bits + 1
    return bits


class PostStore:
    """A post store at ``path``, partitioned into id blocks of ``2**block_bits`` ids.

    Rows that come without a scope, source or write time get the store's
    ``namespace``, ``ancestor`` and ``source`` and the current time.
    """

    def __init__(self, spark: SparkSession, path: str, block_bits: int = DEFAULT_BLOCK_BITS,
                 namespace: str = "default", ancestor: str = "root", source: str = "poll"):
        self.spark = spark
        self.path = path
        self.block_bits = block_bits
        self._defaults = {"stored_at": F.current_timestamp(), "source": F.lit(source),
                          "namespace": F.lit(namespace), "ancestor": F.lit(ancestor)}

    def _complete(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({c: v for c, v in self._defaults.items() if c not in rows.columns})

    def _write(self, rows: DataFrame, overwrite_touched: bool) -> None:
        laid = rows.select(*STORE_SCHEMA.fieldNames()[:-1]).withColumn(
            BLOCK, block_of(F.col("post_id"), self.block_bits))
        writer = laid.write.mode("overwrite")
        if overwrite_touched:
            writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BLOCK).parquet(self.path)

    def create(self, posts: DataFrame) -> "PostStore":
        """Write ``posts`` as the initial store; rows get no write sequence."""
        rows = self._complete(posts).select(*schemas.TWEETS.fieldNames()).withColumn(SEQ, F.lit(None).cast("bigint"))
        self._write(rows.repartitionByRange("post_id"), overwrite_touched=False)
        return self

    def read(self) -> DataFrame:
        """Every stored row, with its write sequence and block."""
        return self.spark.read.schema(STORE_SCHEMA).parquet(self.path)

    def posts(self) -> DataFrame:
        """The stored posts, one row per post id."""
        return self.read().select(*schemas.POST_COLUMNS)

    def max_post_id(self) -> DataFrame:
        """One row (max_id): the highest stored post id, read from the newest block only.

        The newest block is the highest of the store's folder names, which a
        reader lists anyway; only that block's files are scanned for ids.
        """
        stored = self.read()
        blocks = [int(m[1]) for m in (re.search(rf"/{BLOCK}=(-?\d+)/", f) for f in stored.inputFiles()) if m]
        newest = stored.where(F.col(BLOCK) == max(blocks)) if blocks else stored
        return newest.agg(F.max("post_id").alias("max_id"))

    def merged(self, batch: DataFrame) -> DataFrame:
        """All rows of the blocks that ``batch`` (post columns plus ``ingest_seq``) falls in, with the batch merged in.

        ``batch`` is used twice, so it should be a stored table. Its blocks are gathered
        to the driver: one integer per block of the id range it spans. Stored rows and
        batch rows are shuffled once, by id range; the merge (one row per post id)
        runs inside that partitioning.
        """
        batch = self._complete(batch).withColumn(BLOCK, block_of(F.col("post_id"), self.block_bits))
        touched = [r[0] for r in batch.select(BLOCK).distinct().collect()]
        cols = schemas.TWEETS.fieldNames() + [SEQ]
        current = self.read().where(F.col(BLOCK).isin(touched))
        return latest_per_post(current.select(*cols).unionByName(batch.select(*cols)).repartitionByRange("post_id"))

    def replace(self, merged: DataFrame) -> None:
        """Put whole blocks in place of the stored ones, with a dynamic partition overwrite.

        Spark writes them to a staging folder of the job and swaps them in at commit. A
        job that fails before its commit leaves the store as it was. One that breaks off
        during the swap can leave a block out; if the rows were stored, doing it again
        with them completes it.
        """
        self._write(merged, overwrite_touched=True)

    def upsert(self, batch: DataFrame) -> int:
        """Merge ``batch`` into the store; returns the number of blocks rewritten.

        The merged blocks are not kept elsewhere: a job that has to survive a stop
        during the swap stores them first (``merged``, then ``replace``).
        """
        batch = self._complete(batch).cache()
        blocks = batch.select(block_of(F.col("post_id"), self.block_bits)).distinct().count()
        if blocks:
            self.replace(self.merged(batch))
        batch.unpersist()
        return blocks
