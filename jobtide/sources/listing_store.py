"""The listing store: Parquet partitioned by storage scope and post-id block.

A listing's key is derived from its post id and scope, so writing the same
post twice in one scope produces the same key, and ``append`` only appends
posts that have no listing in the scope yet: the first write stays and a
rerun appends nothing.

Within a scope, listings are partitioned by the block of their time-ordered
post id, as in the post store. New listings come from recent posts, so the
check for already stored posts reads only the few blocks the new listings
fall in, not every stored id of the scope. Listings without a post id sit in
the null block and never match a stored listing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtide import schemas
from jobtide.session import checkpoint_root
from jobtide.sources.post_store import BLOCK, DEFAULT_BLOCK_BITS, block_of

ORIGIN = "origin"

STORE_SCHEMA = T.StructType(list(schemas.JOB_LISTINGS.fields) + [T.StructField(ORIGIN, T.StringType(), True)])
STORE_COLUMNS = STORE_SCHEMA.fieldNames()
_FILE_SCHEMA = T.StructType(list(STORE_SCHEMA.fields) + [T.StructField(BLOCK, T.LongType(), True)])
_LAYOUT = ("namespace", "ancestor", BLOCK)


def listing_key(post_id: Column, namespace: Column, ancestor: Column) -> Column:
    """32 hex characters identifying a post's listing within a scope."""
    return F.md5(F.concat_ws("\u0001", post_id.cast("string"), namespace, ancestor))


class ListingStore:
    """Listings at ``path``, partitioned by ``namespace``, ``ancestor`` and post-id block."""

    def __init__(self, spark: SparkSession, path: str, block_bits: int = DEFAULT_BLOCK_BITS):
        self.spark = spark
        self.path = path
        self.block_bits = block_bits
        checkpoint_root(spark)

    def _write(self, rows: DataFrame, mode: str) -> None:
        laid = rows.select(*STORE_COLUMNS).withColumn(BLOCK, block_of(F.col("post_id"), self.block_bits))
        laid.write.mode(mode).partitionBy(*_LAYOUT).parquet(self.path)

    def create(self, listings: DataFrame, origin: str = "stored") -> "ListingStore":
        """Write existing listings (keys kept) as the initial store."""
        rows = listings.select(*schemas.JOB_LISTINGS.fieldNames()).withColumn(ORIGIN, F.lit(origin))
        self._write(rows.repartitionByRange("namespace", "ancestor", "post_id"), "overwrite")
        return self

    def _files(self) -> DataFrame:
        return self.spark.read.schema(_FILE_SCHEMA).parquet(self.path)

    def read(self) -> DataFrame:
        return self._files().select(*STORE_COLUMNS)

    def listings(self) -> DataFrame:
        """Every stored listing, without the store's own columns."""
        return self._files().select(*schemas.JOB_LISTINGS.fieldNames())

    def scope(self, namespace: str, ancestor: str) -> DataFrame:
        """Rows of one scope; the scope predicate prunes partitions."""
        df = self.read()
        return df.where((F.col("namespace") == F.lit(namespace)) & (F.col("ancestor") == F.lit(ancestor)))

    def _keyed(self, listings: DataFrame, namespace: str, ancestor: str) -> DataFrame:
        return listings.select(
            listing_key(F.col("post_id"), F.lit(namespace), F.lit(ancestor)).alias("listing_key"),
            *schemas.LISTING_COLUMNS,
            F.lit(namespace).alias("namespace"), F.lit(ancestor).alias("ancestor"))

    def _stored_ids(self, namespace: str, ancestor: str, blocks: list[int]) -> DataFrame:
        """Stored post ids of the scope in the given blocks (partition filters only)."""
        files = self._files()
        scoped = files.where((F.col("namespace") == F.lit(namespace)) & (F.col("ancestor") == F.lit(ancestor))
                             & F.col(BLOCK).isin(blocks))
        return scoped.select("post_id")

    def new_in_scope(self, listings: DataFrame, namespace: str = "default", ancestor: str = "root") -> DataFrame:
        """Keyed listings whose post has no listing in the scope yet.

        The blocks of the listings' post ids are gathered to the driver (one
        integer per block their ids span), so only those blocks are read.
        """
        keyed = self._keyed(listings, namespace, ancestor)
        ids = keyed.select(block_of(F.col("post_id"), self.block_bits).alias(BLOCK)).where(F.col(BLOCK).isNotNull())
        blocks = [r[0] for r in ids.distinct().collect()]
        stored = self._stored_ids(namespace, ancestor, blocks)
        # Listings of one post share a key; one stays. Those without a post id are told apart by their row.
        unkeyed = F.when(F.col("post_id").isNull(), F.monotonically_increasing_id())
        once = keyed.withColumn("_unkeyed", unkeyed).dropDuplicates(["post_id", "_unkeyed"])
        return once.join(stored, "post_id", "left_anti").select(*schemas.JOB_LISTINGS.fieldNames())

    def append(self, listings: DataFrame, namespace: str = "default", ancestor: str = "root",
               origin: str = "new") -> DataFrame:
        """Append listings not yet stored in the scope; returns what was appended.

        The new rows are checkpointed before the write so that the rows
        reported are exactly the rows written, even though the anti join
        reads the store that the write then extends.
        """
        fresh = self.new_in_scope(listings, namespace, ancestor).withColumn(ORIGIN, F.lit(origin))
        fresh = fresh.checkpoint(eager=True)
        self._write(fresh.repartitionByRange("post_id"), "append")
        return fresh
